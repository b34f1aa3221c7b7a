"""Erase customers' personal data (PII) from everything that a job stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_of
from cupel.jobs.medallion import MedallionJob
from cupel.operators.changes import TRUNCATE
from cupel.operators.joins import sparse_join
from cupel.operators.sizing import fits_broadcast
from cupel.session import run_concurrently, materialize
from cupel.sinks.append import AppendTable
from cupel.sinks.snapshot import PartitionedTable
from cupel.sources.files import Location

PERSONAL_COLUMNS = ("c_name", "c_address", "c_phone", "c_comment")


def erase_customers(
    job: MedallionJob,
    requests: DataFrame,
    sources: Sequence[AppendTable] = (),
    columns: Sequence[str] = PERSONAL_COLUMNS,
) -> list[str]:
    """Set ``columns`` to null in every stored row for each ``c_custkey`` in ``requests``.

    Other values and row counts are unchanged, so gold is unaffected. Only files and partitions that
    still contain the data are rewritten, so the call is idempotent. Flows do not reprocess the
    rewritten rows as new input. Run this between updates.

    Args:
        sources: Stored copies of the change feed to redact as well.

    Returns:
        The superseded files and directories written by earlier runs. They are no longer read, but
        erasure is complete only once they are deleted. Those written by this run are removed here.
    """
    keys = materialize(
        requests.selectExpr("c_custkey", "true AS _requested").distinct(), "keys"
    )

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        # A stored truncate record has no key, but still contains its original column values.
        is_truncate = F.col(TRUNCATE) if TRUNCATE in df.columns else F.lit(False)
        should_erase = F.col("_requested").isNotNull() | is_truncate
        return sparse_join(df, keys, ["c_custkey"]).withColumn("_erases", should_erase)

    def find_rows_to_redact(df: DataFrame) -> DataFrame:
        has_personal_data = any_of(F.col(name).isNotNull() for name in columns)
        return flag_for_erasure(df.filter(has_personal_data)).filter("_erases")

    def redact_rows(df: DataFrame) -> DataFrame:
        return flag_for_erasure(df).withColumns(
            {c: F.when(~F.col("_erases"), F.col(c)) for c in columns}
        )

    def redact_table(table: AppendTable | PartitionedTable) -> None:
        table.amend(find_rows_to_redact, redact_rows, gather=not fits_broadcast(keys))
        for path in table.superseded() if isinstance(table, PartitionedTable) else ():
            table.warehouse.retire(Location(table.spark, path))

    tables = [*sources, *job.customer_layers()]
    run_concurrently(
        job.warehouse.spark,
        *(lambda table=table: redact_table(table) for table in tables)
    )
    job.declare_views()
    return sorted({path for table in tables for path in table.warehouse.retired()})
