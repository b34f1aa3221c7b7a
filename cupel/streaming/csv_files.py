"""Incremental CSV ingestion from a landing folder, with a fixed or evolving schema."""

import re
import string
from collections.abc import Callable, Collection
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from cupel.functions.columns import is_true
from cupel.functions.csv import is_blank, is_header, split_fields, typed, unquote
from cupel.model import schema_of
from cupel.operators.csv_records import CSV_SUFFIX, parse_records
from cupel.operators.joins import lookup_join
from cupel.session import cached, materialize
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import Location
from cupel.sources.landing import list_hidden_files, original_file_path, stream_lines
from cupel.streaming.update import Batch, BatchReport, Flow

REJECTED_FILE_SCHEMA = schema_of(
    file_path=StringType(), line_count=LongType(), reason=StringType()
)
ADDED_COLUMN_SCHEMA = schema_of(header_name=StringType(), column_name=StringType())

# Source file path of each record. It is stored only if the target table declares this column.
SOURCE_FILE_COLUMN = "_source_file"


class CsvLoader:
    """Parses new CSV files into typed records and logs the files it rejects.

    Spark's CSV source either maps columns by position, which misreads reordered columns, or fails
    the whole stream on the first header mismatch. This loader skips the file and leaves it in place.

    Attributes:
        refused: The ``<name>_refused`` table of files rejected as ``bad_header`` or ``hidden_name``.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, folder: str, schema: StructType
    ):
        self._name, self._schema = name, schema
        self._folder = Location(warehouse.spark, folder)
        self._lines = stream_lines(warehouse.spark, folder)
        self.refused = AppendTable(
            warehouse,
            f"{name}_refused",
            REJECTED_FILE_SCHEMA,
            comment="landing files that were not loaded",
            quality="bronze",
        )

    def flow_into(self, target: AppendTable) -> Flow:
        """Build a flow that appends all records to ``target`` without validation."""

        def append_batch(batch: Batch) -> BatchReport:
            target.add_columns(batch.rows.drop(SOURCE_FILE_COLUMN).schema)
            row_count = target.append(batch.rows, batch.tag)
            return BatchReport(row_count, row_count)

        return self.flow(append_batch)

    def flow(self, write_records: Callable[[Batch], BatchReport | None]) -> Flow:
        """Build a flow that reads each file once and passes parsed batches to ``write_records``."""

        def process_batch(batch: Batch) -> BatchReport | None:
            # The IDs increase within a file split and are stable across rereads of the batch.
            numbered_df = batch.rows.withColumn(
                "_line", F.monotonically_increasing_id()
            )
            with cached(numbered_df) as lines_df, cached(
                self._check_headers(lines_df)
            ) as files_df:
                self.refused.append(
                    _summarize_rejected_files(files_df.filter("NOT _accepted")),
                    batch.tag,
                )
                accepted_df = files_df.filter("_accepted")
                return write_records(
                    batch.of(self._records(lines_df, accepted_df, batch.tag))
                )

        return Flow(
            self._name, self._lines, process_batch, prepare=self._refuse_hidden_files
        )

    def _records(self, lines_df: DataFrame, files_df: DataFrame, tag: str) -> DataFrame:
        return parse_records(
            _get_data_lines(lines_df, files_df), self._schema, [SOURCE_FILE_COLUMN]
        )

    def _check_headers(self, lines_df: DataFrame) -> DataFrame:
        """Return each file or part's first line ID and whether that line is the expected header."""
        in_first_split = F.col("in_first_split")
        is_valid_header = in_first_split & is_header(
            F.col("line_text"), self._schema.names
        )
        first_line_id = F.min(F.when(in_first_split, F.col("_line")))
        files_df = lines_df.groupBy("uri").agg(
            F.count("*").alias("_lines"),
            first_line_id.alias("_first"),
            is_true(
                first_line_id == F.min(F.when(is_valid_header, F.col("_line")))
            ).alias("_accepted"),
        )
        with_path_df = files_df.withColumn(
            SOURCE_FILE_COLUMN, original_file_path(F.col("uri"))
        )
        return with_path_df.filter(F.col(SOURCE_FILE_COLUMN).endswith(CSV_SUFFIX))

    def _refuse_hidden_files(self) -> None:
        """Log each hidden file as rejected once, so its producer can rename and resend it."""
        if not (paths := list_hidden_files(self._folder)):
            return
        rows = [(path, None, "hidden_name") for path in paths]
        hidden_df = self.refused.spark.createDataFrame(rows, REJECTED_FILE_SCHEMA)
        new_hidden_df = hidden_df.join(self.refused.read(), "file_path", "left_anti")
        if not new_hidden_df.isEmpty():
            self.refused.append(new_hidden_df, f"hidden_{len(self.refused.tags())}")


class EvolvingCsvLoader(CsvLoader):
    """A CSV loader with schema evolution: each new header field is added as a string column.

    Header names are matched case-insensitively (ASCII only), and a duplicate name resolves to its
    first occurrence. A column is null for files that lack it, including those loaded earlier.

    Attributes:
        added: The ``<name>_columns`` table, which maps each ``header_name`` to its ``column_name``.
            The two differ only when the header name cannot be used as a column name.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, folder: str, schema: StructType
    ):
        super().__init__(warehouse, name, folder, schema)
        self.added = AppendTable(
            warehouse,
            f"{name}_columns",
            ADDED_COLUMN_SCHEMA,
            comment="columns that landing files added",
        )

    def columns(self) -> dict[str, str]:
        """Return the header-to-column mapping for all columns added so far."""
        return dict(sorted(self.added.read().collect()))

    def flow_into(self, target: AppendTable) -> Flow:
        target.add_columns(
            schema_of(**dict.fromkeys(self.columns().values(), StringType()))
        )
        return super().flow_into(target)

    def _records(self, lines_df: DataFrame, files_df: DataFrame, tag: str) -> DataFrame:
        header = F.translate(
            "line_text", string.ascii_uppercase, string.ascii_lowercase
        )
        header_names = F.transform(split_fields(header), unquote).alias("_names")
        header_lines_df = lookup_join(
            lines_df, files_df, ["uri"], "inner", F.expr("_line = _first")
        )
        headers_df = materialize(
            header_lines_df.select(*files_df.columns, header_names), "headers"
        )
        column_mapping = self._grow(
            headers_df.select(F.explode("_names")).distinct(), tag
        )

        fields = split_fields(F.col("line_text"))
        column_exprs = {
            column: typed(
                unquote(F.get(fields, F.array_position("_names", name) - 1)),
                StringType(),
            )
            for name, column in column_mapping.items()
        }
        parsed_df = parse_records(
            _get_data_lines(lines_df, headers_df),
            self._schema,
            [SOURCE_FILE_COLUMN, "line_text", "_names"],
        )
        extra_columns = (expr.alias(column) for column, expr in column_exprs.items())
        return parsed_df.select(SOURCE_FILE_COLUMN, *self._schema.names, *extra_columns)

    def _grow(self, header_names_df: DataFrame, tag: str) -> dict[str, str]:
        """Register a column for each new header name and return the mapping of all added columns."""
        existing_columns, new_columns = self.columns(), {}
        for name in sorted(
            {name for (name,) in header_names_df.collect()}
            - {"", *self._schema.names, *existing_columns}
        ):
            new_columns[name] = _sanitize_column_name(
                name,
                {
                    *self._schema.names,
                    *existing_columns.values(),
                    *new_columns.values(),
                },
            )
        if new_columns:
            self.added.append(
                self.added.spark.createDataFrame(
                    new_columns.items(), ADDED_COLUMN_SCHEMA
                ),
                tag,
            )
        return existing_columns | new_columns


def _get_data_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the lines of the given files, excluding headers and blank lines."""
    is_record = (F.col("_line") != F.col("_first")) & ~is_blank(F.col("line_text"))
    return lookup_join(lines_df, files_df, ["uri"], "inner").filter(is_record)


def _summarize_rejected_files(parts_df: DataFrame) -> DataFrame:
    """Return one row per rejected file. The header, repeated in every part, is counted once."""
    # There is only one row per rejected part, so coalesce to avoid a shuffle in every batch.
    return (
        parts_df.coalesce(1)
        .groupBy(F.col(SOURCE_FILE_COLUMN).alias("file_path"))
        .agg(
            (F.sum("_lines") - F.count("*") + 1).alias("line_count"),
            F.lit("bad_header").alias("reason"),
        )
    )


def _sanitize_column_name(header_name: str, existing_names: Collection[str]) -> str:
    """Return a unique column name valid in every catalog, changing the header name only if needed."""
    base_name = re.sub(r"[^a-z0-9_]", "_", header_name).lstrip("_") or "column"
    candidates = (
        f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
    )
    return next(name for name in candidates if name not in existing_names)
