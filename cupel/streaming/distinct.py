"""Stream deduplication without a watermark, so duplicates may arrive arbitrarily late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import sql_in_condition, quoted
from cupel.operators.joins import build_bloom_filter, probably_in
from cupel.operators.sizing import fits_broadcast
from cupel.operators.validation import union_with_labels
from cupel.session import cached
from cupel.sinks.append import AppendTable
from cupel.sources.files import Location
from cupel.streaming.update import Batch, BatchReport

DIGEST_COLUMN = "_digest"

# Rows are hashed as JSON. These options keep full precision and are independent of session settings.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


class DeduplicatedTable(AppendTable):
    """An append-only table that deduplicates rows using null-safe equality.

    The table itself serves as the deduplication state: each row's digest is stored in a hidden
    column. That column is scanned with a Bloom filter of the batch's digests, and only the matching
    rows are shuffled and compared with the batch on the data columns.
    """

    def append_unseen(self, batch: Batch) -> BatchReport:
        """Deduplicate the batch and append the rows not already written by an earlier batch."""
        hashed_df = self._declared(batch.rows).withColumn(
            DIGEST_COLUMN, _digest(F.struct("*"))
        )
        previous_paths = [
            self._batch_folder(tag).path for tag in self.tags() if tag != batch.tag
        ]
        if not previous_paths:
            return BatchReport(
                rows_written=self.append(hashed_df.distinct(), batch.tag)
            )
        with cached(hashed_df):
            existing_df = self.spark.read.schema(hashed_df.schema).parquet(
                *previous_paths
            )
            combined_df = union_with_labels(
                {True: hashed_df, False: _suspects(existing_df, hashed_df)}, "_new"
            )
            # Aggregate instead of joining, so partial aggregation collapses duplicates before the shuffle.
            distinct_df = combined_df.groupBy(*map(quoted, hashed_df.columns)).agg(
                F.every("_new").alias("_new")
            )
            return BatchReport(
                rows_written=self.append(distinct_df.filter("_new"), batch.tag)
            )

    def _write(self, rows: DataFrame, folder: Location) -> None:
        rows.select(*map(quoted, self.schema.names), DIGEST_COLUMN).write.parquet(
            folder.path
        )


def _suspects(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return existing rows the batch may duplicate. Files with no match have only digests read."""
    if fits_broadcast(existing_df):
        return existing_df
    bloom_filter = build_bloom_filter(batch, DIGEST_COLUMN)
    file_column = "_metadata.file_name"
    matched_files_df = (
        probably_in(
            existing_df.select(DIGEST_COLUMN, file_column), DIGEST_COLUMN, bloom_filter
        )
        .select("file_name")
        .distinct()
    )
    file_names = [name for (name,) in matched_files_df.collect()]
    return probably_in(
        existing_df.filter(sql_in_condition(file_column, file_names)),
        DIGEST_COLUMN,
        bloom_filter,
    )


def _digest(row: Column) -> Column:
    return F.unhex(
        F.substring(F.sha2(F.to_json(row, LOSSLESS_JSON_OPTIONS), 256), 1, 32)
    )
