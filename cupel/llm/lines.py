"""Boilerplate removal: drop lines that appear on many distinct sites.

A line repeated a million times on one site may be that site's content, whereas a line shared by
many sites is boilerplate such as a licence, cookie notice or menu.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.copies import filter_original_mentions
from cupel.llm.corpus import (
    ROW_KEY,
    evaluate_once,
    row_key,
    materialize_and_clean_up,
    join_decisions,
)
from cupel.operators.joins import lookup_join

WHITESPACE_CHARS = " \t\r\v\f"

# An estimate is trusted if it is more than this many standard errors from the threshold.
SKETCH_MARGIN_STDDEVS = 8


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    count_copies: bool = True,
) -> DataFrame:
    """Remove every occurrence of lines that appear on at least ``min_sites`` sites.

    Returns ``doc`` (the input row with cleaned text), ``n_lines`` and ``n_removed`` for each row.
    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept. If
    ``count_copies`` is false, exact and near duplicates of a document do not add to a line's site
    count, so a widely copied text keeps its own lines. Other boilerplate is still removed from
    the duplicates.

    Null text stays null and has no lines; empty text has one line; long text is never truncated.
    A null site does not add to any site count, but its documents are still cleaned. Duplicate rows
    and rows with null ids are cleaned like any others, and all other columns pass through
    regardless of name. Empty input returns no rows.
    """
    line_hashes = F.transform(_lines(F.col("text")), _hash_line)
    occurrences = materialize_and_clean_up(
        docs.select(
            *row_key(),
            F.col(site_col).cast("string").alias("site"),
            F.posexplode(line_hashes).alias("position", "line"),
        ).filter(F.col("line").isNotNull()),
        "lines",
    )
    boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    if not count_copies:
        shared_occurrences = lookup_join(
            occurrences, boilerplate, ["line"], "left_semi"
        )
        original_occurrences = filter_original_mentions(
            docs, shared_occurrences, site_col
        )
        boilerplate = find_boilerplate_lines(
            original_occurrences, min_sites, sketch_bits
        )
    removals = (
        lookup_join(occurrences.drop("site"), boilerplate, ["line"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("removed"))
    )
    text = F.col("doc.text")
    removed_positions = F.col("removed")
    cleaned_text = F.when(removed_positions.isNull(), text).otherwise(
        _remove_lines_at(_lines(text), removed_positions)
    )
    return join_decisions(
        docs, materialize_and_clean_up(removals, "removals"), "left"
    ).select(
        F.col("doc").withField("text", cleaned_text).alias("doc"),
        F.zeroifnull(F.array_size(_lines(text))).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(removed_positions)).cast("long").alias("n_removed"),
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Tasks build a HyperLogLog sketch of ``2**sketch_bits`` registers per line, and the aggregation
    merges them, so a line in every document costs one small sketch per task. Exact distinct counts
    are computed only for lines whose estimate is close to the threshold.
    """
    margin = 1 + min_sites * SKETCH_MARGIN_STDDEVS * 1.04 / math.sqrt(2**sketch_bits)
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("site", sketch_bits)
    ).alias("sites")
    candidates = materialize_and_clean_up(
        occurrences.groupBy("line")
        .agg(approx_site_count)
        .filter(F.col("sites") >= min_sites - margin),
        "contenders",
    )
    is_above_margin = F.col("sites") > min_sites + margin
    verified_lines = (
        lookup_join(
            occurrences,
            candidates.filter(~is_above_margin).select("line"),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return materialize_and_clean_up(
        candidates.filter(is_above_margin).union(verified_lines).select("line"),
        "boilerplate",
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line(line: Column) -> Column:
    """Return a 128-bit hash of the trimmed line, or null if the line is blank."""
    return F.unhex(F.md5(F.nullif(F.btrim(line, F.lit(WHITESPACE_CHARS)), F.lit(""))))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda i: line_array[i]), "\n"
        )

    return evaluate_once(lines, join_remaining_lines)
