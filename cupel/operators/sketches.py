"""Single-pass approximate aggregations using fixed-size, mergeable sketches.

Sketches are merged in two stages, so no single task has to combine those of every input partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

MERGE_GROUPS = 256

# Theta sketches keep the 2**14 smallest hashes: exact up to that cardinality, then within 0.8% (one
# standard error). Unlike a HyperLogLog estimate, the result does not depend on row order.
DISTINCT_LOG_SIZE = 14

# KLL sketches of this size have a rank error below 0.02%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and a persistable distinct-count sketch of each column, per group."""
    sketch_aggs = (
        F.theta_sketch_agg(name, DISTINCT_LOG_SIZE).alias(name) for name in columns
    )
    return _merge_sketches(
        _group_for_partial_agg(df, by).agg(_row_count(), *sketch_aggs), by, columns
    )


def estimate_distinct(
    sketches_df: DataFrame, by: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Roll up sketches to the ``by`` grain and estimate distinct counts for the given columns."""
    merged_df = _merge_sketches(sketches_df, by, list(columns_by_alias.values()))
    counts = (
        F.theta_sketch_estimate(column).alias(name)
        for name, column in columns_by_alias.items()
    )
    return merged_df.select(*by, "row_count", *counts)


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``row_count`` and an observed ``value`` near each percentile ``pct``.

    The column may be an integer or a decimal of up to 18 digits. Values are sketched as unscaled
    integers to avoid floating-point error. Nulls are excluded.
    """
    data_type = df.schema[column].dataType
    scale_factor = F.expr(f"1e-{getattr(data_type, 'scale', 0)}BD")
    unscaled = (F.col(column) * 10 ** getattr(data_type, "scale", 0)).cast("long")
    merged_df = (
        _group_for_partial_agg(df.dropna(subset=column), by)
        .agg(
            _row_count(),
            F.kll_sketch_agg_bigint(unscaled, QUANTILE_SKETCH_SIZE).alias("_sketch"),
        )
        .groupBy(*by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.kll_merge_agg_bigint("_sketch", QUANTILE_SKETCH_SIZE).alias("_sketch"),
        )
        .filter("row_count > 0")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "_sketch", F.lit([pct / 100 for pct in percentiles])
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), quantiles)).alias(
        "pct", "value"
    )
    unscaled_df = merged_df.select(*by, "row_count", pairs)
    return unscaled_df.withColumn(
        "value", (F.col("value") * scale_factor).cast(data_type)
    )


def find_heavy_hitters(
    df: DataFrame, key: str, share: float, tolerance: float
) -> DataFrame:
    """Return keys found in at least ``share`` of the non-null-key rows, with ``approx_rows``.

    No key below ``share - tolerance`` is reported, and each count's error is less than half the
    tolerance, as a fraction of ``total_rows``. The sketch guarantees this for any input.
    """
    # A frequent-items sketch that tracks m keys has an error of at most 3.5 / m of the row count.
    max_tracked = math.ceil(8 / tolerance)
    threshold = share - tolerance / 2
    top_k = math.ceil(1 / (share - tolerance))
    sketch_agg = F.call_function(
        "approx_top_k_accumulate", F.col(key), F.lit(max_tracked)
    )
    return (
        _group_for_partial_agg(df.filter(F.col(key).isNotNull()), [])
        .agg(_row_count(), sketch_agg.alias("_sketch"))
        .groupBy(F.lit(True))
        .agg(
            F.sum("row_count").alias("total_rows"),
            F.expr(f"approx_top_k_combine(_sketch, {max_tracked})").alias("_sketch"),
        )
        .select(
            "total_rows", F.inline(F.expr(f"approx_top_k_estimate(_sketch, {top_k})"))
        )
        .filter(F.col("count") >= F.col("total_rows") * threshold)
        .select(
            F.col("item").alias(key), F.col("count").alias("approx_rows"), "total_rows"
        )
    )


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _group_for_partial_agg(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_part", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *by, "_part"
    )


def _merge_sketches(
    sketches_df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    union_aggs = (
        F.theta_union_agg(name, DISTINCT_LOG_SIZE).alias(name) for name in columns
    )
    return sketches_df.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"), *union_aggs
    )
