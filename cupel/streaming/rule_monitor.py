"""Daily totals of quality rule results, aggregated from a stream of job events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from cupel.functions.times import utc_day
from cupel.model import schema_of
from cupel.operators.events import rule_results
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.distinct import DeduplicatedTable
from cupel.streaming.totals import RunningTotals
from cupel.streaming.update import INSERT_DATE_COLUMN, Batch, BatchReport, Flow

DAILY_RULE_KEY_SCHEMA = schema_of(
    event_day=DateType(), dataset=StringType(), expectation=StringType()
)
RECORD_COUNTS_SCHEMA = schema_of(passing_records=LongType(), failing_records=LongType())


class DailyRuleTotals:
    """Aggregates rule results by day, counting late and duplicate events exactly once."""

    def __init__(self, warehouse: Warehouse):
        result_schema = schema_of(
            DAILY_RULE_KEY_SCHEMA,
            RECORD_COUNTS_SCHEMA,
            event_id=LongType(),
            result_no=IntegerType(),
        )
        self._counted = DeduplicatedTable(
            warehouse, "rule_results", result_schema, published=False
        )
        self._totals = RunningTotals(
            warehouse,
            "daily_rule_totals",
            DAILY_RULE_KEY_SCHEMA,
            schema_of(schema_of(results=LongType()), RECORD_COUNTS_SCHEMA),
            comment="rule results per UTC day",
        )

    def flow_from(self, events_df: DataFrame) -> Flow:
        """Build a flow that updates the totals from a stream of flattened events."""
        results_df = rule_results(events_df, "event_id", "event_time").withColumns(
            {
                "event_day": utc_day(F.col("event_time")),
                "passing_records": F.zeroifnull("passed_records"),
                "failing_records": F.zeroifnull("failed_records"),
            }
        )
        return Flow(
            self._totals.name,
            results_df.select(*self._counted.schema.names),
            self._store,
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop(INSERT_DATE_COLUMN)

    def _store(self, batch: Batch) -> BatchReport:
        report = self._counted.append_unseen(batch)
        new_results_df = self._counted.read_batches([batch.tag])
        self._totals.add(batch.of(new_results_df.withColumn("results", F.lit(1))))
        return report
