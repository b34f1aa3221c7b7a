"""Replay recorded loads into live sources so that a job processes them incrementally."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.operators.sizing import (
    TABLE_CODEC,
    ensure_size_estimate,
    get_shuffle_partitions,
)
from cupel.session import run_concurrently, clone_session, setting
from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import Location
from cupel.sources.landing import escape_file_name
from cupel.sources.tables import read_input, stream_folder

# Ways to split the recorded rows into deliveries, with one SQL predicate per delivery.
EARLY_LOADS = "load_no <= 3"
LATER_LOADS = "load_no > 3"
ONE_DELIVERY = ("true",)
TWO_DELIVERIES = (EARLY_LOADS, LATER_LOADS)
THREE_DELIVERIES = ("load_no <= 0", "load_no BETWEEN 1 AND 3", LATER_LOADS)

# Maximum lines per part file, so that large files are not written by a single task.
LINES_PER_PART = 250_000

# Part files are small enough to use a non-splittable compression codec.
PART_CODEC = "gzip"

# File systems limit directory names to 255 bytes, and the ``file_name=`` prefix uses ten.
MAX_NAME_BYTES = 245


class SourceReplay:
    """Replay recorded data into the initially empty source directories of a new warehouse.

    Register the sources that the job needs, then iterate. Each iteration moves the next delivery
    into every source and yields its 1-based number.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        label: str,
        deliveries: Sequence[str] = TWO_DELIVERIES,
    ):
        self.warehouse = Warehouse.scratch(spark, label)
        self._spark = spark
        self._data_dir = data_dir
        self._deliveries = deliveries
        sources_dir = self.warehouse.root.temporary_child("sources")
        self._outbox = sources_dir / "waiting"
        self._inbox = sources_dir / "delivered"
        self._packing: list[Callable[[], None]] = []
        self._sources: list[str] = []

    def stream(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Register the recorded table ``name`` and stream its ``columns`` as append-only data."""
        # Keep one writer open per delivery to avoid a sort, which would spill to disk.
        settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(self._deliveries) + 1)
        }
        source_df = read_input(
            clone_session(self._spark, settings), self._data_dir, name
        )
        deliveries_df = source_df.select(
            *columns, _delivery_number(self._deliveries)
        ).dropna(subset="delivery")
        writer = deliveries_df.write.partitionBy("delivery").option(
            "compression", TABLE_CODEC
        )
        self._packing.append(partial(writer.parquet, (self._outbox / name).path))
        return stream_folder(self._spark, self._open(name), deliveries_df.schema).drop(
            "delivery"
        )

    def landing_folder(self) -> str:
        """Register a landing directory for the recorded files and return its path."""
        lines = read_input(self._spark, self._data_dir, "landing_lines")
        staging_dir = self._outbox / "landing"
        self._packing.append(
            partial(
                write_files,
                lines,
                staging_dir,
                self._deliveries,
                compression=PART_CODEC,
            )
        )
        return self._open("landing")

    def __iter__(self) -> Iterator[int]:
        run_concurrently(self._spark, *self._packing)
        for delivery_no in range(1, len(self._deliveries) + 1):
            for name in self._sources:
                partition_dir = (
                    self._outbox / name / f"delivery={delivery_no}"
                ).make_folder()
                partition_dir.move_to(self._inbox / name / partition_dir.name)
            yield delivery_no

    def _open(self, name: str) -> str:
        self._sources.append(name)
        return (self._inbox / name).make_folder().path


def land_all_files(warehouse: Warehouse, data_dir: str) -> str:
    """Write all recorded files to a landing directory in one delivery and return its path."""
    landing_dir = warehouse.root.temporary_child("landing")
    lines = read_input(warehouse.spark, data_dir, "landing_lines")
    write_files(lines, landing_dir, compression=PART_CODEC)
    return landing_dir.path


def write_files(
    lines: DataFrame,
    output_dir: Location,
    deliveries: Sequence[str] = ONE_DELIVERY,
    lines_per_part: int = LINES_PER_PART,
    compression: str = "none",
) -> None:
    """Write recorded lines as part files under new ``<output_dir>/delivery=<n>`` partitions.

    Each file is assigned to the delivery whose predicate matches its first line's ``load_no``.
    Executors write the parts directly to the location they are read from. See
    ``cupel.sources.landing`` for the directory layout.
    """
    lines = lines.withColumn("part", F.expr(f"line_no div {lines_per_part}"))
    parts = ensure_size_estimate(
        lines.groupBy("file_name", "part")
        .agg(F.min_by("load_no", "line_no").alias("load_no"))
        .withColumn(
            "load_no", F.min_by("load_no", "part").over(Window.partitionBy("file_name"))
        )
        .select("file_name", "part", _delivery_number(deliveries))
    )
    # Readers strip a leading byte order mark (BOM), so double it when it is part of the data.
    escaped_text = F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "$0$0").alias(
        "line_text"
    )
    first_lines = lines.filter("line_no = 1").select("file_name", escaped_text)
    header_lines = parts.join(first_lines, "file_name", "left").withColumn(
        "line_no", F.lit(1)
    )
    data_lines = lookup_join(
        lines.filter("line_no > 1"), parts, ["file_name", "part"], "inner"
    )

    partition_columns = ["delivery", "file_name", "part"]
    sorted_lines = (
        data_lines.drop("load_no")
        .unionByName(header_lines.fillna({"line_text": ""}))
        .withColumn("file_name", _folder_name(F.col("file_name")))
        .repartition(get_shuffle_partitions(lines), *partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
    )
    writer = (
        sorted_lines.drop("line_no")
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", 0)
    )
    # Disable concurrent writers, because their sort-based fallback may not preserve line order.
    with setting(lines.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "0"):
        writer.text(output_dir.path, compression=compression, lineSep="\r\n")


def _folder_name(name: Column) -> Column:
    """Escape a file name, replacing its middle with a hash if it is empty or too long."""
    shortened = F.concat(
        F.left(name, F.lit(10)), F.sha2(name, 256), F.right(name, F.lit(4))
    )
    has_valid_length = F.length(escape_file_name(name)).between(1, MAX_NAME_BYTES)
    return escape_file_name(F.when(has_valid_length, name).otherwise(shortened))


def _delivery_number(predicates: Sequence[str]) -> Column:
    cases = (
        F.when(F.expr(predicate), n) for n, predicate in enumerate(predicates, start=1)
    )
    return F.coalesce(*cases).alias("delivery")
