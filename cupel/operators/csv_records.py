"""Parse CSV lines into typed records, parse errors and a per-file audit.

Input rows have the columns ``file_name``, ``line_no`` and ``line_text``. A file is loaded if its
name ends in ``.csv`` and its first line begins with the schema's column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.csv import is_blank, is_header, split_fields, typed, unquote
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import with_row_number
from cupel.operators.quality import Rules, is_valid
from cupel.operators.sizing import ensure_size_estimate
from cupel.session import materialize

CSV_SUFFIX = ".csv"


def filter_record_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the non-blank data lines of CSV files that have a valid header."""
    csv_lines_df = lines_df.filter(F.col("file_name").endswith(CSV_SUFFIX))
    valid_files_df = ensure_size_estimate(
        csv_lines_df.filter(_is_valid_header(schema)).select("file_name")
    )
    return lookup_join(
        csv_lines_df.filter(_is_record()), valid_files_df, ["file_name"], "left_semi"
    )


def parse_records(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into the typed columns of ``schema``, passing through the ``keep`` columns.

    Empty, missing and unparsable fields become null. Extra fields are ignored.
    """
    typed_cols = (
        typed(F.col(field.name), field.dataType).alias(field.name) for field in schema
    )
    return _extract_raw_fields(lines_df, schema, keep).select(*keep, *typed_cols)


def find_parse_errors(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Return one row per ``missing`` or ``unparsable`` field, with its raw value if present."""
    errors = []
    for field in schema:
        raw_value = F.col(field.name)
        is_unparsable = (raw_value != "") & typed(raw_value, field.dataType).isNull()
        error = F.struct(
            F.lit(field.name).alias("column_name"),
            F.when(raw_value.isNull(), "missing")
            .otherwise("unparsable")
            .alias("problem"),
            raw_value.alias("raw_value"),
        )
        errors.append(F.when(raw_value.isNull() | is_unparsable, error))
    return (
        _extract_raw_fields(lines_df, schema, keep)
        .select(*keep, F.explode(F.array(*errors)).alias("_finding"))
        .filter("_finding IS NOT NULL")
        .select(*keep, "_finding.*")
    )


def audit_files(lines_df: DataFrame, schema: StructType, rules: Rules) -> DataFrame:
    """Return each file's load outcome, line and record counts, and the first file it duplicates.

    Files are fingerprinted by a sum of line digests, which allows partial aggregation in each task.
    Only files with matching fingerprints are then compared line by line.
    """
    parsed_df = parse_records(
        lines_df, schema, keep=["file_name", "line_no", "line_text"]
    )
    file_stats_df = (
        _with_digest(parsed_df, "line_no")
        .groupBy("file_name")
        .agg(
            F.bool_or(_is_valid_header(schema)).alias("_good_header"),
            F.count("*").alias("line_count"),
            F.count_if(_is_record()).alias("records"),
            F.count_if(_is_record() & ~is_valid(rules)).alias("invalid_records"),
            ((F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))).alias(
                "_has_gaps"
            ),
            _fingerprint(),
        )
    )
    files_df = _rehash_files_with_gaps(materialize(file_stats_df, "files"), lines_df)

    first_files_df = files_df.groupBy("_fingerprint").agg(
        F.min("file_name").alias("_first")
    )
    candidates_df = lookup_join(files_df, first_files_df, ["_fingerprint"]).filter(
        "file_name != _first"
    )
    duplicates_df = _verify_duplicate_files(
        materialize(candidates_df.select("file_name", "_first"), "copies"), lines_df
    )
    outcome = (
        F.when(~F.col("file_name").endswith(CSV_SUFFIX), "ignored")
        .when(~F.col("_good_header"), "bad_header")
        .otherwise("loaded")
    )
    return files_df.join(duplicates_df, "file_name", "left").select(
        "file_name",
        outcome.alias("outcome"),
        "line_count",
        *(
            F.when(outcome == "loaded", F.col(count_col)).otherwise(0).alias(count_col)
            for count_col in ("records", "invalid_records")
        ),
        F.col("_first").alias("copy_of"),
    )


def _is_valid_header(schema: StructType) -> Column:
    return (F.col("line_no") == 1) & is_header(F.col("line_text"), schema.names)


def _is_record() -> Column:
    return (F.col("line_no") > 1) & ~is_blank(F.col("line_text"))


def _extract_raw_fields(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Extract each schema field as an unquoted string, or null if the line has too few fields."""
    # Exploding a one-element array stops Spark from inlining the split into every later filter.
    fields = F.explode(F.array(split_fields(F.col("line_text")))).alias("_fields")
    raw_cols = (
        unquote(F.get("_fields", i)).alias(name) for i, name in enumerate(schema.names)
    )
    return lines_df.select(*keep, fields).select(*keep, *raw_cols)


def _with_digest(lines_df: DataFrame, position_col: str) -> DataFrame:
    return lines_df.withColumn(
        "_digest", F.sha2(F.concat_ws(":", position_col, "line_text"), 256)
    )


def _fingerprint() -> Column:
    """Build a file fingerprint from the exact sums of three 56-bit chunks of the line digests."""
    chunks = (
        F.conv(F.substring("_digest", pos, 14), 16, 10).cast("long")
        for pos in (1, 15, 29)
    )
    sums = (F.sum(chunk.cast("decimal(18,0)")) for chunk in chunks)
    return F.concat_ws(":", *sums).alias("_fingerprint")


def _verify_duplicate_files(candidates_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the candidate files that match their ``_first`` file line by line."""
    file_names_df = candidates_df.select(
        F.explode(F.array("file_name", "_first")).alias("file_name")
    )
    file_lines_df = materialize(
        lookup_join(lines_df, file_names_df.distinct(), ["file_name"], "left_semi")
    )
    numbered_df = with_row_number(file_lines_df, ["file_name"], "line_no", "_position")
    line_cols = ["file_name", "_position", "line_text"]
    actual_df = lookup_join(
        numbered_df, candidates_df, ["file_name"], "left_semi"
    ).select(*line_cols)
    expected_df = lookup_join(
        numbered_df.withColumnRenamed("file_name", "_first"),
        candidates_df,
        ["_first"],
        "inner",
    )
    unmatched_df = (
        actual_df.union(expected_df.select(*line_cols))
        .groupBy(*line_cols)
        .count()
        .filter("count = 1")
    )
    return candidates_df.join(unmatched_df, "file_name", "left_anti")


def _rehash_files_with_gaps(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Recompute the fingerprints of files with line number gaps, using consecutive positions."""
    gap_files_df = files_df.filter("_has_gaps").drop("_fingerprint")
    if gap_files_df.isEmpty():
        return files_df
    file_lines_df = lookup_join(
        lines_df, gap_files_df.select("file_name"), ["file_name"], "left_semi"
    )
    renumbered_df = with_row_number(
        file_lines_df, ["file_name"], "line_no", "_position"
    )
    rehashed_df = (
        _with_digest(renumbered_df, "_position")
        .groupBy("file_name")
        .agg(_fingerprint())
    )
    return materialize(
        files_df.filter("NOT _has_gaps").unionByName(
            gap_files_df.join(rehashed_df, "file_name")
        )
    )
