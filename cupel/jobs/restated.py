"""Sales per segment, with past orders restated when a customer changes segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cupel.jobs.sales import BY_SEGMENT, SALES
from cupel.model import CUSTOMER_HISTORY, MONEY_SUM, schema_of
from cupel.operators.history import START, build_candidate_versions
from cupel.operators.joins import null_safe_join
from cupel.operators.sales import SEGMENT
from cupel.session import cached
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.totals import RunningTotals
from cupel.streaming.update import Batch, Flow

KEY = "c_custkey"
MEASURES = schema_of(SALES, order_rows=LongType())


class RestatedSales:
    """Maintains gold incrementally, matching a full recomputation without rereading old orders.

    A ledger stores each customer's totals and current version. For each customer in a batch, the
    old totals are retracted from the old segment and the new totals are added to the new segment.
    """

    def __init__(
        self, warehouse: Warehouse, valid_orders: DataFrame, changes: DataFrame
    ):
        entries = _build_ledger_entries(valid_orders, changes)
        self._ledger = KeyedTable(
            warehouse, "buyer_ledger", entries.schema, [KEY], published=False
        )
        self.gold = RunningTotals(
            warehouse,
            "restated_sales_gold",
            BY_SEGMENT,
            MEASURES,
            comment="all sales under each customer's present segment",
            quality="gold",
        )
        self.flow = Flow(self.gold.name, entries, self._store)

    def _store(self, batch: Batch) -> None:
        with cached(_aggregate_by_customer(batch.rows)) as entries:
            # Update gold first, because its corrections are computed from the pre-merge ledger.
            corrections = _compute_corrections(self._ledger.read_near(entries), entries)
            self.gold.add(batch.of(corrections), keep="order_rows > 0")
            self._ledger.merge(entries, batch.tag, _update_ledger)


def _build_ledger_entries(valid_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Union order amounts and customer versions into one stream of ledger entries."""
    amounts = valid_orders.select(
        F.col("o_custkey").alias(KEY),
        F.col("o_orderkey").isNotNull().cast("long").alias("orders_count"),
        F.col("o_totalprice").cast(MONEY_SUM).alias("sales_sum"),
        F.lit(1).cast("long").alias("order_rows"),
    )
    feed = CUSTOMER_HISTORY.up_to(SEGMENT)
    version = F.struct(START, *feed.tie_break).alias("version")
    versions = build_candidate_versions(changes, feed).select(KEY, version)
    return amounts.unionByName(versions, allowMissingColumns=True)


def _aggregate_by_customer(entries: DataFrame) -> DataFrame:
    sums = (
        F.zeroifnull(F.sum(m.name)).cast(m.dataType).alias(m.name) for m in MEASURES
    )
    return entries.groupBy(KEY).agg(*sums, F.max("version").alias("version"))


def _update_ledger(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    return _aggregate_by_customer(ledger.unionByName(entries))


def _compute_corrections(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return two rows per affected customer: one retracts the old totals and one adds the new."""
    previous_state = ledger.select(
        KEY, F.struct(*MEASURES.names, "version").alias("_old")
    )
    old_totals = {name: F.zeroifnull(F.col("_old")[name]) for name in MEASURES.names}

    def build_correction(version: Column, amounts: dict[str, Column]) -> Column:
        measure_columns = (
            amounts[m.name].cast(m.dataType).alias(m.name) for m in MEASURES
        )
        return F.struct(version[SEGMENT].alias(SEGMENT), *measure_columns)

    retraction = build_correction(
        F.col("_old.version"), {name: -amount for name, amount in old_totals.items()}
    )
    addition = build_correction(
        F.greatest("_old.version", "version"),
        {name: amount + F.col(name) for name, amount in old_totals.items()},
    )
    joined = null_safe_join(entries, previous_state, [KEY], "left")
    return joined.select(F.inline(F.array(retraction, addition)))
