"""Silver and gold: valid orders with their current customer, and sales per status and segment."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cupel.functions.columns import validate_name, quoted, sql_string
from cupel.model import CUSTOMER, MONEY_SUM, ORDER, schema_of
from cupel.operators.history import END, START
from cupel.operators.joins import lookup_join
from cupel.operators.quality import QUARANTINE_FLAG_COLUMN
from cupel.operators.sales import SEGMENT, STATUS, aggregate_sales
from cupel.operators.sizing import fits_broadcast
from cupel.operators.validation import union_with_labels, align_totals
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dimensions import Scd2Table
from cupel.streaming.totals import RunningTotals
from cupel.streaming.update import INSERT_DATE_COLUMN, Batch, BatchReport, Flow, Update

# Config key and default for the order statuses that get their own gold view.
STATUS_SETTING = "custom.orderStatus"
DEFAULT_STATUSES = "NA"

SILVER_SCHEMA = schema_of(
    schema_of(ORDER, **{QUARANTINE_FLAG_COLUMN: BooleanType()}),
    CUSTOMER,
    **{name: TimestampType() for name in (START, END, INSERT_DATE_COLUMN)},
)
BY_SEGMENT = schema_of(**{SEGMENT: StringType()})
BY_STATUS_AND_SEGMENT = schema_of(**{STATUS: StringType(), SEGMENT: StringType()})
SALES = schema_of(orders_count=LongType(), sales_sum=MONEY_SUM)


def parse_statuses(raw_statuses: str) -> list[str]:
    """Parse a comma-separated list into trimmed, distinct statuses, preserving order.

    Raises:
        ValueError: A status is not a valid view name suffix, or two differ only by case.
    """
    statuses = list(
        dict.fromkeys(
            validate_name(status.strip()) for status in raw_statuses.split(",")
        )
    )
    if len({status.lower() for status in statuses}) < len(statuses):
        raise ValueError(f"The statuses {statuses} must differ in more than case")
    return statuses


def get_configured_statuses(spark: SparkSession) -> list[str]:
    return parse_statuses(spark.conf.get(STATUS_SETTING, DEFAULT_STATUSES))


class SilverTable(AppendTable):
    """Valid orders enriched with the customer version that was current at load time.

    Attributes:
        customer_columns: Maps each history column to its name in silver. Names that collide with
            an order column are prefixed with ``c_``; the rest are unchanged.
    """

    def __init__(
        self, warehouse: Warehouse, orders: StructType, history: Scd2Table, **options
    ):
        self._history, self.customer_columns = history, {}
        versions = history.current()
        order_columns = {name.lower() for name in orders.names}
        for column in versions.columns:
            name = column
            while name.lower() in order_columns or (
                name != column and name in versions.columns
            ):
                name = f"c_{name}"
            self.customer_columns[column] = name
        customer_schema = versions.withColumnsRenamed(self.customer_columns).schema
        schema = schema_of(
            orders, customer_schema, **{INSERT_DATE_COLUMN: TimestampType()}
        )
        metadata = {"comment": "valid orders with their customer", "quality": "silver"}
        super().__init__(warehouse, "orders_silver", schema, **metadata, **options)

    def flow_from(
        self,
        valid_orders: DataFrame,
        skewed_like: Callable[[], DataFrame] | None = None,
    ) -> Flow:
        """Build a flow that joins each batch of orders to the current customer versions.

        Args:
            skewed_like: Returns stored orders used to detect skewed customer keys. This scans one
                column, whereas checking the batch itself would reread the entire batch.
        """

        def write_batch(batch: Batch) -> BatchReport:
            customers = self._history.current().withColumnsRenamed(
                self.customer_columns
            )
            join_keys = {"o_custkey": self.customer_columns["c_custkey"]}
            skew_reference = (
                skewed_like() if skewed_like and not fits_broadcast(customers) else None
            )
            enriched = lookup_join(
                batch.rows, customers, join_keys, skewed_like=skew_reference
            )
            row_count = self.append(batch.stamped(enriched), batch.tag)
            return BatchReport(row_count, row_count)

        return Flow(self.folder.name, valid_orders, write_batch)

    def join_query(self, orders: str) -> str:
        """Return the same join as SQL over an orders view, for use without materializing it."""
        columns = (
            f"c.{quoted(old)} AS {quoted(new)}"
            for old, new in self.customer_columns.items()
        )
        return (
            f"SELECT o.*, {', '.join(columns)} FROM {orders} o "
            f"LEFT JOIN {self._history.qualified_name} c "
            f"ON o.o_custkey = c.c_custkey AND c.{END} IS NULL"
        )


class GoldTable(RunningTotals):
    """Sales by status and segment, stored once and served through views.

    ``orders_gold`` shows sales per segment; ``orders_gold_<status>`` limits them to one status.

    Args:
        statuses: The statuses that get a view. Defaults to the ``custom.orderStatus`` setting.
    """

    def __init__(
        self, warehouse: Warehouse, statuses: Sequence[str] | None = None, **options
    ):
        if statuses is None:
            statuses = get_configured_statuses(warehouse.spark)
        self._views = {
            status: f"orders_gold_{validate_name(status).lower()}"
            for status in statuses
        }
        metadata = {
            "comment": "sales per order status and market segment",
            "quality": "gold",
        }
        super().__init__(
            warehouse,
            "status_sales_gold",
            BY_STATUS_AND_SEGMENT,
            SALES,
            **metadata,
            **options,
        )
        if self.published:
            self._create_views()

    def publish(self) -> None:
        super().publish()
        self._create_views()

    def flow_from(self, silver: DataFrame) -> Flow:
        """Build a flow that adds each batch of a silver stream to the running totals."""
        projected = silver.select("o_orderkey", "o_totalprice", STATUS, SEGMENT)
        return Flow(
            self.folder.name,
            projected,
            lambda batch: self.add(
                batch.of(aggregate_sales(batch.rows, STATUS, SEGMENT))
            ),
        )

    def by_segment(self) -> DataFrame:
        """Return a snapshot of ``orders_gold`` that is unaffected by later updates."""
        return self.spark.sql(_build_segment_query("{totals}"), totals=self.read())

    def status_outputs(self) -> dict[str, DataFrame]:
        """Read the view for each configured status from the catalog."""
        return {
            status: self.warehouse.read(view) for status, view in self._views.items()
        }

    def _create_views(self) -> None:
        create_view = partial(self.warehouse.create_view, quality="gold")
        totals_table = self.qualified_name
        create_view(
            "orders_gold",
            _build_segment_query(totals_table),
            comment="sales per market segment",
        )
        for status, view in self._views.items():
            create_view(
                view,
                f"SELECT * EXCEPT ({STATUS}) FROM {totals_table} WHERE {STATUS} = {sql_string(status)}",
                comment=f"aggregated gold table for {status}",
            )


def _build_segment_query(totals_table: str) -> str:
    return f"""
        SELECT {SEGMENT}, sum(orders_count) AS orders_count,
               CAST(sum(sales_sum) AS {MONEY_SUM.simpleString()}) AS sales_sum,
               max({INSERT_DATE_COLUMN}) AS {INSERT_DATE_COLUMN}
        FROM {totals_table} GROUP BY {SEGMENT}"""


class SalesMart:
    """Incrementally maintains silver and gold from a stream of valid orders.

    An order keeps the segment it was loaded with, so the totals drift from a full recomputation as
    customers change. Use ``rebuild`` for a full refresh.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        valid_orders: DataFrame,
        history: Scd2Table,
        statuses: Sequence[str] | None = None,
        skewed_like: Callable[[], DataFrame] | None = None,
    ):
        self._warehouse = warehouse
        self._orders = valid_orders
        self._history = history
        self._statuses = statuses
        self._skewed_like = skewed_like
        self._rebuilds = warehouse.root / "rebuilds"
        self.silver, self.gold = self._tables(
            self._last_rebuild("finished"), published=True
        )

    def advance(self, update: Update) -> None:
        """Process the orders that arrived since the last update."""
        self._fill(update, self.silver, self.gold)

    def rebuild(self, update: Update) -> None:
        """Rejoin all orders to the current customers, using new tables and checkpoints.

        Readers see the old tables until the new ones are complete. On failure, the old tables
        stay published.
        """
        generation = self._last_rebuild("started") + 1
        (self._rebuilds / f"started-{generation}").write_text(update.id)
        silver, gold = self._tables(generation, published=False)
        self._fill(update, silver, gold)
        (self._rebuilds / f"finished-{generation}").write_text(update.id)
        self.silver, self.gold = silver, gold
        silver.publish()
        gold.publish()

    def restate_gold(self) -> None:
        """Recompute gold if amendments to silver have left the two out of sync."""
        if not self.discrepancies().isEmpty():
            totals = aggregate_sales(self.silver.read(), STATUS, SEGMENT)
            timestamped = totals.withColumn(INSERT_DATE_COLUMN, F.current_timestamp())
            self.gold.replace(timestamped, f"restated_{self.gold.version}")

    def every_silver(self) -> list[SilverTable]:
        """Return the current silver table and all superseded or unfinished generations."""
        other_generations = set(range(self._last_rebuild("started") + 1)) - {
            self._last_rebuild("finished")
        }
        return [
            self.silver,
            *(
                self._tables(generation, published=False)[0]
                for generation in other_generations
            ),
        ]

    def reconcile(self) -> DataFrame:
        """Compare silver row counts with gold order counts for each configured status.

        Gold counts non-null order keys, so ``null_key_rows`` explains any difference between
        consistent tables.
        """
        status_views = self.gold.status_outputs()
        silver_counts = (
            self.silver.read()
            .filter(F.col(STATUS).isin(*status_views))
            .groupBy(STATUS)
            .agg(
                F.count("*").alias("silver_rows"),
                F.count_if(F.col("o_orderkey").isNull()).alias("null_key_rows"),
            )
        )
        count_exprs = (
            F.sum("orders_count").alias("gold_orders"),
            F.count("*").alias("gold_rows"),
        )
        counts_by_status = {
            status: df.agg(*count_exprs) for status, df in status_views.items()
        }
        gold_counts = union_with_labels(counts_by_status, STATUS)
        return align_totals([silver_counts, gold_counts], [STATUS]).select(
            STATUS,
            "silver_rows",
            "gold_orders",
            "gold_rows",
            "null_key_rows",
            (F.col("silver_rows") == F.col("gold_orders")).alias("counts_match"),
        )

    def discrepancies(self) -> DataFrame:
        """Return all status and segment groups, configured or not, where gold and silver differ."""
        group_keys = [STATUS, SEGMENT]
        silver_totals = aggregate_sales(self.silver.read(), *group_keys).toDF(
            *group_keys, "silver_count", "silver_sales"
        )
        aligned = align_totals(
            [silver_totals, self.gold.read().drop(INSERT_DATE_COLUMN)], group_keys
        )
        return aligned.filter(
            "silver_count != orders_count OR silver_sales != sales_sum"
        )

    def _fill(self, update: Update, silver: SilverTable, gold: GoldTable) -> None:
        update.run(
            silver.flow_from(self._orders, self._skewed_like),
            gold.flow_from(silver.stream()),
        )

    def _tables(
        self, generation: int, published: bool
    ) -> tuple[SilverTable, GoldTable]:
        options = {"generation": generation, "published": published}
        gold = GoldTable(self._warehouse, self._statuses, **options)
        return (
            SilverTable(self._warehouse, self._orders.schema, self._history, **options),
            gold,
        )

    def _last_rebuild(self, stage: str) -> int:
        generations = (
            int(name.partition("-")[2]) for name in self._rebuilds.names(stage)
        )
        return max(generations, default=0)
