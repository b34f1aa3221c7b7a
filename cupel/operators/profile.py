"""Data profiling: column statistics, distribution drift and outlier bounds."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.operators.sizing import get_shuffle_partitions
from cupel.session import materialize

# Keeps floating-point error from removing a value that lies exactly on a bound.
BOUND_TOLERANCE_FACTOR = 1 + 1e-12

# A task holds the values it counts in memory, at a few hundred bytes each. Tasks are sized by
# cell count rather than file size, which depends on compression.
CELLS_PER_TASK = 1_000_000
SPLITS_PER_TASK = 16


def profile_columns(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min and max, per group and column.

    All value counts come from one scan. Min and max are computed on each column's original type
    and then cast to string.
    """
    counts_df = _value_counts(rows.select(*dict.fromkeys([*by, *columns])), by, columns)
    has_value = F.coalesce(
        *(F.when(F.col(c).isNotNull(), True) for c in columns), F.lit(False)
    )
    group_cols = (F.col("_group")[name].alias(name) for name in by)
    return counts_df.groupBy(*group_cols, "column_name").agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.when(has_value, 0).otherwise(F.col("_rows"))).alias("null_rows"),
        F.count_if(has_value).alias("distinct_values"),
        F.coalesce(*(F.min(column).cast("string") for column in columns)).alias(
            "min_value"
        ),
        F.coalesce(*(F.max(column).cast("string") for column in columns)).alias(
            "max_value"
        ),
    )


def _value_counts(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count ``_rows`` per group, ``column_name`` and value. The other value columns are null.

    Large inputs are salted and pre-aggregated so that frequent values do not cause skew, then
    aggregated by value. Both stages scale the partition count with the input to bound task size.
    """

    def build_cell_struct(name: str) -> Column:
        values = (
            F.when(F.lit(other == name), F.col(other)).alias(other) for other in columns
        )
        return F.struct(F.lit(name).alias("column_name"), *values)

    cells = F.inline(F.array(*map(build_cell_struct, columns)))
    cell_keys = ["_group", "column_name", *columns]
    group_key = F.struct(*by).alias("_group")
    row_count = F.count("*").alias("_rows")
    min_partitions = math.ceil(rows.count() * len(columns) / CELLS_PER_TASK)
    if min_partitions <= 1:
        return rows.select(group_key, cells).groupBy(*cell_keys).agg(row_count)

    num_partitions = max(min_partitions, get_shuffle_partitions(rows))
    salt_hash = F.xxhash64(F.spark_partition_id(), *columns)
    return (
        rows.withColumn(
            "_share", F.pmod(salt_hash, F.lit(num_partitions * SPLITS_PER_TASK))
        )
        .repartition(num_partitions, "_share")
        .select("_share", group_key, cells)
        .groupBy("_share", *cell_keys)
        .agg(row_count)
        .repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .agg(F.sum("_rows").alias("_rows"))
    )


def compute_distribution_drift(
    rows: DataFrame, load_col: str, columns: Sequence[str]
) -> DataFrame:
    """Measure distribution drift per load and column, using the first load as the baseline.

    ``drift`` is the total variation distance: the fraction of rows that would have to change to
    match the baseline. ``unseen_rows`` counts rows whose value, null included, is not in it.
    """
    string_df = rows.select(
        load_col, *(F.col(column).cast("string") for column in columns)
    )
    unpivoted_df = string_df.unpivot(load_col, list(columns), "column_name", "_value")
    counts_df = unpivoted_df.groupBy(
        load_col, F.struct("column_name", "_value").alias("_cell")
    ).count()
    counts_df = materialize(counts_df.withColumnRenamed("count", "n"), "value_counts")
    load_sizes_df = materialize(
        rows.groupBy(load_col).agg(F.count("*").alias("total_rows")), "load_sizes"
    )
    baseline_load, baseline_size = load_sizes_df.orderBy(load_col).first() or (None, 0)

    baseline_df = counts_df.filter(F.col(load_col) == F.lit(baseline_load)).selectExpr(
        "_cell", "n AS first_n"
    )
    joined_df = lookup_join(
        lookup_join(counts_df, baseline_df, ["_cell"]),
        load_sizes_df,
        [load_col],
        "inner",
    )
    # Compare proportions over a common denominator so the sum is exact regardless of row order.
    excess = F.expr(
        f"greatest(CAST(n AS decimal(18,0)) * {baseline_size}L"
        " - CAST(ifnull(first_n, 0) AS decimal(18,0)) * total_rows, 0)"
    )
    return joined_df.groupBy(load_col, "_cell.column_name", "total_rows").agg(
        F.expr("sum(IF(first_n IS NULL, n, 0))").alias("unseen_rows"),
        (F.sum(excess).cast("double") / F.col("total_rows") / baseline_size).alias(
            "drift"
        ),
    )


def compute_sigma_clipped_range(
    rows: DataFrame,
    by: Sequence[str],
    column: str,
    num_stddevs: float = 3,
    max_passes: int = 20,
) -> DataFrame:
    """Compute per-group outlier bounds for a positive, long-tailed column by sigma clipping.

    Each pass removes the values whose logarithm is more than ``num_stddevs`` standard deviations
    from the mean, until a pass would remove none. Passes read a materialized histogram of the
    distinct values rather than the input rows, and only for groups that have not converged.

    Returns:
        The group columns, ``total_rows``, ``kept_rows``, and the ``lower`` and ``upper`` bounds.
    """
    counts_df = rows.groupBy(F.struct(*by).alias("_group"), column).agg(
        F.count("*").alias("n")
    )
    histogram_df = materialize(
        counts_df.select("_group", F.log(column).alias("x"), "n"), "histogram"
    )
    active_bounds_df = histogram_df.groupBy("_group").agg(
        F.sum("n").alias("total_rows"),
        F.expr("sum(n * x) / sum(n)").alias("centre"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    clip_distance = F.col("deviation") * (num_stddevs * BOUND_TOLERANCE_FACTOR)
    has_converged = (
        F.greatest(F.col("most") - F.col("mean"), F.col("mean") - F.col("least"))
        <= clip_distance
    )

    result_dfs = []
    for iteration in range(max_passes + 1):
        moments_df = materialize(
            _compute_clipped_moments(histogram_df, active_bounds_df), "moments"
        )
        if iteration == max_passes or moments_df.filter(~has_converged).isEmpty():
            result_dfs.append(moments_df)
            break
        result_dfs.append(moments_df.filter(has_converged))
        active_bounds_df = moments_df.filter(~has_converged).select(
            "_group",
            "total_rows",
            F.col("mean").alias("centre"),
            F.greatest("least", F.col("mean") - clip_distance).alias("low"),
            F.least("most", F.col("mean") + clip_distance).alias("high"),
        )

    margin = F.col("deviation") * num_stddevs
    return reduce(DataFrame.union, result_dfs).select(
        "_group.*",
        "total_rows",
        "kept_rows",
        F.exp(F.col("mean") - margin).alias("lower"),
        F.exp(F.col("mean") + margin).alias("upper"),
    )


def _compute_clipped_moments(
    histogram_df: DataFrame, bounds_df: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of the values within each group's bounds.

    Values are centered on the previous mean to keep the variance numerically stable.
    """
    stats_df = (
        lookup_join(histogram_df, bounds_df, ["_group"], "inner")
        .filter("x BETWEEN low AND high")
        .groupBy("_group", "total_rows", "centre")
        .agg(
            F.sum("n").alias("kept_rows"),
            F.expr("sum(n * (x - centre)) / sum(n)").alias("shift"),
            F.expr("sum(n * (x - centre) * (x - centre)) / sum(n)").alias("square"),
            F.min("x").alias("least"),
            F.max("x").alias("most"),
        )
    )
    return stats_df.selectExpr(
        "_group",
        "total_rows",
        "kept_rows",
        "least",
        "most",
        "IF(least = most, least, centre + shift) AS mean",
        "IF(least = most, 0, sqrt(greatest(square - shift * shift, 0))) AS deviation",
    )
