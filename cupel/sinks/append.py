"""An append-only table that supports writes from multiple flows."""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import validate_name, quoted
from cupel.operators.sizing import TABLE_CODEC
from cupel.operators.tally import ObservedMetrics
from cupel.session import clone_session
from cupel.sinks.table import Table, Transform
from cupel.sources.files import Location
from cupel.sources.tables import stream_folder

BATCH_COLUMN = "_batch"
FILE, FILE_LIST = "_file", "_files.json"

# Read each file unsplit in its own task, and write its rows without a sort.
WHOLE_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(2**40),
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


class AppendTable(Table):
    """An append-only table with one directory per batch, supporting batch and streaming reads.

    Spark's built-in file sink keeps one commit log per directory, so a second query writing there
    silently loses batches. This table tags batches per flow, so flows can be added at any time.
    """

    def append(self, df: DataFrame, tag: str) -> int:
        """Append ``df`` unless batch ``tag`` is already committed, and return its row count.

        ``df`` is evaluated exactly once either way, so ``ObservedMetrics`` on it always complete.
        """
        metrics = ObservedMetrics(df, F.count("*").alias("rows"))
        if self.holds(tag):
            metrics.rows.write.format("noop").mode("append").save()
        else:
            with self.warehouse.draft_of(self._batch_folder(tag)) as staging_dir:
                self._write(metrics.rows, staging_dir)
        if self.published:
            self.warehouse.forget_files(self.name)
        return metrics.result()["rows"]

    def holds(self, tag: str) -> bool:
        return self._batch_folder(tag).exists()

    def tags(self) -> list[str]:
        return [
            name.partition("=")[2] for name in self.folder.names(f"{BATCH_COLUMN}=")
        ]

    def read(self) -> DataFrame:
        # Spark treats two reads of one directory as identical, even if files were added in between.
        return self.read_batches(self.tags())

    def read_batches(self, tags: Sequence[str]) -> DataFrame:
        """Read the batches with the given tags."""
        return self._read_folders(
            [self._batch_folder(tag) for tag in tags], BATCH_COLUMN
        )

    def stream(self) -> DataFrame:
        """Stream the existing rows, followed by rows appended later by any flow."""
        stream_df = stream_folder(
            self.spark, self.folder.path, self._file_schema(BATCH_COLUMN)
        )
        return stream_df.select(*map(quoted, self.schema.names))

    def add_columns(self, columns: StructType) -> None:
        """Add any missing ``columns`` without rewriting files. They are null for existing rows."""
        missing = [
            field
            for field in columns.toNullable()
            if field.name not in self.schema.names
        ]
        self.schema = StructType([*self.schema, *missing])
        if missing and self.published:
            self._register()

    def amend(self, select: Transform, rewrite: Transform, gather: bool = True) -> None:
        """Replace files containing a row matched by ``select``, passing all rows to ``rewrite``.

        File names are preserved, so streams do not reprocess files they have already read. Both
        transforms must preserve the ``_file`` column. Files are replaced one at a time; if this
        is interrupted, the next call completes the pending replacements first.

        Args:
            gather: Whether to repartition rows by source file. Not needed if ``rewrite`` scans its
                input once and uses only filters, projections or broadcast joins.

        Raises:
            ValueError: ``gather`` is false and a file's rows were split across tasks. The table
                is left unchanged.
        """
        self._finish_amendment()
        if not self.tags():
            return
        path_expr = f"regexp_extract(_metadata.file_path, '.*/({BATCH_COLUMN}=.*)')"
        files_df = (
            select(self.read().withColumn(FILE, F.expr(path_expr)))
            .select(FILE)
            .distinct()
        )
        if not (files := [file for (file,) in files_df.collect()]):
            return
        session = (
            self.spark if gather else clone_session(self.spark, WHOLE_FILE_SETTINGS)
        )
        existing_df = self._read_folders(
            [self.folder / file for file in files], BATCH_COLUMN, session
        )
        rewritten_df = rewrite(existing_df.withColumn(FILE, F.expr(path_expr)))
        data_columns = (
            quoted(name) for name in self.schema.names if name != self.partition_by
        )
        with self.warehouse.draft_of(self._amendment) as staging_dir:
            output_df = rewritten_df.select(*data_columns, F.md5(FILE).alias(FILE))
            writer = (
                output_df.repartition(FILE) if gather else output_df
            ).write.partitionBy(FILE)
            writer.option("maxRecordsPerFile", 0).parquet(
                staging_dir.path, compression=TABLE_CODEC
            )
            partition_by_file = {
                file: f"{FILE}={hashlib.md5(file.encode()).hexdigest()}"
                for file in files
            }
            written_partitions = set(staging_dir.names(FILE))
            if len(staging_dir.find(f"{FILE}=*/part-*")) > len(written_partitions):
                raise ValueError(
                    "This rewrite moves rows between tasks, so they must be gathered"
                )
            manifest = {
                file: name if name in written_partitions else None
                for file, name in partition_by_file.items()
            }
            (staging_dir / FILE_LIST).write_text(json.dumps(manifest))
        self._finish_amendment()

    @property
    def _amendment(self) -> Location:
        return (self.warehouse.root / "amendments").make_folder() / self.folder.name

    def _finish_amendment(self) -> None:
        """Replace original files with their staged rewrites, and remove files with no rows left."""
        pending_dir = self._amendment
        if not pending_dir.exists():
            return
        for file, partition in json.loads(
            (pending_dir / FILE_LIST).read_text()
        ).items():
            old_file = self.folder / file
            new_file = partition and pending_dir.find_last(f"{partition}/part-*")
            if (new_file or not partition) and old_file.exists():
                self.warehouse.retire(old_file)
            if new_file:
                new_file.move_to(old_file)
        self.warehouse.retire(pending_dir)
        if self.published:
            self.warehouse.forget_files(self.name)

    def _batch_folder(self, tag: str) -> Location:
        return self.folder / f"{BATCH_COLUMN}={validate_name(tag)}"

    def _register(self) -> None:
        if self.partition_by:
            raise ValueError(
                "A partitioned append table is for staging and cannot be published"
            )
        options = "OPTIONS (recursiveFileLookup 'true')"
        self._point_catalog(self.name, self.schema, self.folder, options=options)
