"""Shared helpers for corpus operators: tokenization, row keys and joining results to documents.

Operators compute their decisions on narrow rows and shuffle the text at most once, to apply them.
This requires neither unique ids nor particular column names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.joins import (
    build_bloom_filter,
    certainly_not_in,
    lookup_join,
    probably_in,
    sparse_join,
)
from cupel.operators.sizing import estimate_size_bytes, fits_broadcast
from cupel.session import materialize_step, setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["_id", "_content"]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A scan cannot split a row group across tasks, so a table with few row groups leaves cores idle.
SMALL_TABLE_BYTES = 32 * 2**20
MIN_BYTES_PER_TASK = 256 * 2**10


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key(*extra_key_cols: str) -> list[Column]:
    """Build two non-null key columns from ``doc_id``, ``text`` and ``extra_key_cols``."""
    return [
        F.zeroifnull(F.col("doc_id").cast("long")).alias("_id"),
        F.xxhash64("doc_id", *map(F.xxhash64, ["text", *extra_key_cols])).alias(
            "_content"
        ),
    ]


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, *extra_key_cols: str
) -> DataFrame:
    """Wrap each document in a ``doc`` struct and join it to ``decisions`` on the row key."""
    keyed_docs = docs.select(*row_key(*extra_key_cols), F.struct("*").alias("doc"))
    if how == "left":
        return sparse_join(keyed_docs, decisions, ROW_KEY)
    if how != "left_anti" or fits_broadcast(decisions):
        return lookup_join(keyed_docs, decisions, ROW_KEY, how)
    # Most documents are not marked for removal, so a Bloom filter lets them skip the shuffle.
    bloom_filter = build_bloom_filter(decisions, "_content")
    false_positives = lookup_join(
        probably_in(keyed_docs, "_content", bloom_filter), decisions, ROW_KEY, how
    )
    return certainly_not_in(keyed_docs, "_content", bloom_filter).union(false_positives)


def materialize_and_clean_up(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and delete its upstream shuffle files."""
    return stored_step(df.sparkSession, lambda: df, label)


def stored_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` and delete its shuffle files and intermediate tables."""
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_step(spark, step, label)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work; return a large one as is."""
    size_bytes = estimate_size_bytes(df) or 0
    num_partitions = min(
        size_bytes // MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    needs_repartition = (
        size_bytes < SMALL_TABLE_BYTES and len(df.inputFiles()) < num_partitions
    )
    return df.repartition(num_partitions) if needs_repartition else df
