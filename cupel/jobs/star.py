"""A star schema: an SCD Type 2 customer dimension with surrogate keys, and an order fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cupel.functions.times import first_full_utc_day
from cupel.model import CUSTOMER_CHANGE, CUSTOMER_HISTORY, ORDER, schema_of
from cupel.operators.changes import ChangeFeed
from cupel.operators.conform import conform_to_schema
from cupel.operators.history import START, join_as_of_day
from cupel.operators.joins import lookup_join, sparse_join
from cupel.session import materialize
from cupel.sinks.keyed import BUCKET_COLUMN
from cupel.sinks.snapshot import PartitionedTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dimensions import Scd2Table
from cupel.streaming.update import Batch, Flow, Update, run_update

CUSTOMER_SK = "customer_sk"

# Surrogate key of the unknown member, used for orders with no matching customer version.
UNKNOWN_SK = 0

LOAD = "_load"
VERSION_KEY = ["c_custkey", CUSTOMER_HISTORY.sequence]
KEYED_CHANGES = replace(
    CUSTOMER_HISTORY, values=(*CUSTOMER_HISTORY.values, CUSTOMER_SK)
)
CUSTOMER_DATE_KEY = ["o_custkey", "o_orderdate"]
STORED_VERSIONS = ChangeFeed(("c_custkey",), START, (CUSTOMER_SK,))


class SalesStar:
    """Maintains ``dim_customer`` and ``fact_orders`` from streams of changes and valid orders.

    Each fact references the customer version in effect at the start of its order date in UTC. A
    version's surrogate key never changes, even if a later record wins the tie-break. Late-arriving
    changes rewrite only the partitions (month and load) with facts whose foreign key changes.
    """

    def __init__(
        self, warehouse: Warehouse, valid_orders: DataFrame, changes: DataFrame
    ):
        self._warehouse = warehouse
        self.customers = Scd2Table(
            warehouse,
            "dim_customer",
            KEYED_CHANGES,
            schema_of(CUSTOMER_CHANGE, **{CUSTOMER_SK: LongType()}),
            comment="every version of every customer, under a surrogate key",
            quality="gold",
        )
        self.facts = OrderFacts(warehouse)
        unknown_member = warehouse.spark.sql(
            f"SELECT {UNKNOWN_SK} AS {CUSTOMER_SK}, 'unknown' AS {BUCKET_COLUMN}"
        )
        self.customers.replace_partitions(
            conform_to_schema(unknown_member, self.customers.schema), "unknown_member"
        )
        self._flows = (
            Flow(self.customers.name, changes, self._store_changes, rereads=True),
            Flow(
                self.facts.name,
                valid_orders.select(*ORDER.names),
                self._store_orders,
                rereads=True,
            ),
        )

    def update(self) -> Update:
        """Apply new customer changes, correct the affected facts, and load new orders."""
        return run_update(self._warehouse, *self._flows)

    def _store_changes(self, batch: Batch) -> None:
        changes = batch.rows.filter(CUSTOMER_HISTORY.is_usable)
        surrogate_keys = self._surrogate_keys(changes)
        keyed_changes = materialize(
            lookup_join(changes, surrogate_keys, VERSION_KEY), "keyed"
        )
        self.customers.apply(batch.of(keyed_changes))
        if self.facts.version:
            self._correct_facts(surrogate_keys)

    def _store_orders(self, batch: Batch) -> None:
        partition_value = F.concat_ws(
            "_", F.date_format("o_orderdate", "yyyy-MM"), F.lit(batch.tag)
        )
        facts = self._referenced(batch.rows, self.customers.read()).withColumn(
            LOAD, partition_value
        )
        self.facts.replace_partitions(facts, batch.tag)

    def _surrogate_keys(self, changes: DataFrame) -> DataFrame:
        """Look up each version's surrogate key, or generate one above the current maximum."""
        existing_keys = self.customers.read().select("c_custkey", START, CUSTOMER_SK)
        new_key = (
            existing_keys.agg(F.max(CUSTOMER_SK)).scalar()
            + 1
            + F.monotonically_increasing_id()
        )
        versions = changes.select(*VERSION_KEY).distinct()
        joined = lookup_join(
            versions, existing_keys.toDF(*VERSION_KEY, CUSTOMER_SK), VERSION_KEY
        )
        return materialize(
            joined.withColumn(CUSTOMER_SK, F.coalesce(CUSTOMER_SK, new_key)), "keys"
        )

    def _correct_facts(self, changes: DataFrame) -> None:
        key_updates = self._moved_references(changes)
        key_lookup = key_updates.select(
            *CUSTOMER_DATE_KEY, F.col(CUSTOMER_SK).alias("_after"), LOAD
        )

        def filter_affected_partitions(facts: DataFrame) -> DataFrame:
            return facts.join(
                F.broadcast(key_updates.select(LOAD).distinct()), LOAD, "left_semi"
            )

        def apply_key_updates(facts: DataFrame) -> DataFrame:
            joined = sparse_join(facts, key_lookup, [*CUSTOMER_DATE_KEY, LOAD])
            return joined.withColumn(CUSTOMER_SK, F.coalesce("_after", CUSTOMER_SK))

        self.facts.amend(filter_affected_partitions, apply_key_updates, gather=False)

    def _moved_references(self, changes: DataFrame) -> DataFrame:
        """Return the new surrogate key for each customer, date and partition with stale facts."""
        first_day = first_full_utc_day(F.min(CUSTOMER_HISTORY.sequence)).alias(
            "_first_day"
        )
        references = self.facts.references()
        effective_dates = changes.groupBy(F.col("c_custkey").alias("o_custkey")).agg(
            first_day
        )
        is_late = F.col("_first_day") <= references.agg(F.max("o_orderdate")).scalar()
        effective_dates = materialize(effective_dates.filter(is_late), "reach")
        in_affected_range = F.expr("o_orderdate >= _first_day")
        candidates = lookup_join(
            references, effective_dates, ["o_custkey"], "left_semi", in_affected_range
        ).distinct()
        candidates = materialize(
            candidates.withColumnRenamed(CUSTOMER_SK, "_before"), "suspects"
        )
        customer_keys = materialize(
            candidates.selectExpr("o_custkey AS c_custkey").distinct(), "buyers"
        )
        versions = sparse_join(
            self.customers.read(), customer_keys, ["c_custkey"], "left_semi"
        )
        key_updates = self._referenced(candidates, versions).filter(
            F.col(CUSTOMER_SK) != F.col("_before")
        )
        return materialize(key_updates.drop("_before").distinct(), "moves")

    @staticmethod
    def _referenced(orders: DataFrame, versions: DataFrame) -> DataFrame:
        """Add each order's customer surrogate key as of its order date, or ``UNKNOWN_SK``."""
        joined = join_as_of_day(
            orders,
            ["o_custkey"],
            "o_orderdate",
            versions,
            STORED_VERSIONS,
            [CUSTOMER_SK],
        )
        surrogate_key = F.coalesce(F.col("then")[CUSTOMER_SK], F.lit(UNKNOWN_SK))
        return joined.withColumn(CUSTOMER_SK, surrogate_key).drop("then", "now")


class OrderFacts(PartitionedTable):
    """Orders with their ``customer_sk``, partitioned by order month and batch."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            "fact_orders",
            schema_of(ORDER, **{CUSTOMER_SK: LongType(), LOAD: StringType()}),
            partition_by=LOAD,
            comment="valid orders with the key of their customer version",
            quality="gold",
        )

    def references(self) -> DataFrame:
        """Return the customer key, order date, ``customer_sk`` and partition of every fact."""
        return self._stored().select(*CUSTOMER_DATE_KEY, CUSTOMER_SK, LOAD)

    @property
    def _shown_columns(self) -> list[str]:
        return self.schema.names[:-1]
