"""The order and customer data model: schemas, data quality rules and change feed definitions."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cupel.operators.changes import ChangeFeed


def schema_of(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

ORDER = schema_of(
    o_orderkey=LongType(),
    o_custkey=LongType(),
    o_orderstatus=StringType(),
    o_totalprice=MONEY,
    o_orderdate=DateType(),
    o_orderpriority=StringType(),
    o_clerk=StringType(),
    o_shippriority=IntegerType(),
    o_comment=StringType(),
)

CUSTOMER = schema_of(
    c_custkey=LongType(),
    c_name=StringType(),
    c_address=StringType(),
    c_nationkey=LongType(),
    c_phone=StringType(),
    c_acctbal=MONEY,
    c_mktsegment=StringType(),
    c_comment=StringType(),
)
CUSTOMER_ATTRIBUTES = tuple(CUSTOMER.names[1:])

CHANGE_CONTROL = schema_of(_src_action=StringType(), _src_insert_dt=TimestampType())
CUSTOMER_CHANGE = schema_of(CUSTOMER, CHANGE_CONTROL)

EVENT = schema_of(
    event_id=LongType(),
    event_time=TimestampType(),
    event_type=StringType(),
    origin=schema_of(
        job_id=StringType(),
        update_id=StringType(),
        flow_name=StringType(),
        batch_id=LongType(),
    ),
    details=StringType(),
)

# Input table schemas. ``load_no`` is the zero-based index of the load that appended the row.
INPUT_SCHEMAS = {
    "orders_raw": schema_of(ORDER, load_no=IntegerType()),
    "landing_lines": schema_of(
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
        load_no=IntegerType(),
    ),
    "customer_snapshot": CUSTOMER,
    "customer_feed": schema_of(CUSTOMER_CHANGE, load_no=IntegerType()),
    "customer_exports": schema_of(
        CUSTOMER, exported_at=TimestampType(), load_no=IntegerType()
    ),
    "event_log": EVENT,
}

# Data quality rules, keyed by the names shown in reports.
ORDER_STATUSES = ("O", "F", "P")
ORDER_RULES = {
    "Valid Order Status": f"o_orderstatus IN {ORDER_STATUSES}",
    "Valid Order Price": "o_totalprice > 0",
}
CUSTOMER_RULES = {"Valid Market Segment": "c_mktsegment IS NOT NULL"}

# The SCD type 1 table keeps the control columns and applies deletes (D) and truncates (T).
CUSTOMER_LATEST = ChangeFeed.over(
    CUSTOMER_CHANGE.names,
    keys=["c_custkey"],
    sequence="_src_insert_dt",
    deletes="_src_action = 'D'",
    truncates="_src_action = 'T'",
)

# The SCD type 2 table excludes the control columns and is never truncated.
CUSTOMER_HISTORY = ChangeFeed.over(
    CUSTOMER_CHANGE.names,
    keys=["c_custkey"],
    sequence="_src_insert_dt",
    excluded=CHANGE_CONTROL.names,
    deletes="_src_action = 'D'",
)
