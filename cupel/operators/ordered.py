"""Skew-resistant window functions for keys that are too large for one task.

A standard window sends all rows of a key to one task. This module samples a few rows per shuffle
partition by hash as range *boundaries*. These split their key into *slices*, and windows are
partitioned by key and slice. Typical keys rarely contain a boundary, while a hot key gets slices in
proportion to its size. Results are exact regardless of which boundaries are chosen.

``order_col`` must not be null. It must also be unique within a key, unless ``ties`` lists all other
columns. In that case, rows are deduplicated by key and ``order_col``, keeping the row with the
highest ``ties`` values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.columns import count_at_most, is_true
from cupel.operators.joins import HotKeys, null_safe_join
from cupel.operators.ranking import get_max_per_key
from cupel.operators.sizing import (
    fits_broadcast,
    get_min_split_rows,
    get_shuffle_partitions,
)

# These limits bound the size of every broadcast in this module. Larger inputs get larger slices.
BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 2**16 - 1

SLICE = "_slice"
SLICE_START = "_slice_start"
SLICE_END = "_slice_end"


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's slice index and slice bounds. A key's outermost bounds are null."""
    return _deduplicate_ties(
        _assign_slices(df, keys, order_col, ties), keys, order_col, ties
    )


def next_order_value(keys: Sequence[str], order_col: str) -> Column:
    """Return the key's next ``order_col`` value in ``with_range_slices`` output, or null if none."""
    return F.coalesce(F.lead(order_col).over(_slice_window(keys, order_col)), SLICE_END)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Mapping[str, Column | str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the ``lead`` of ``columns``: their values in the key's next row, or null in its last."""
    # A boundary row starts its own slice and is replicated to the end of the previous slice.
    is_boundary = is_true(F.col(order_col) == F.col(SLICE_START))
    replicated = _echo(
        _assign_slices(df, keys, order_col, ties), is_boundary, SLICE, -1
    )
    lead_cols = {
        name: F.lead(column).over(_slice_window(keys, order_col))
        for name, column in columns.items()
    }
    lead_df = _deduplicate_ties(replicated, keys, order_col, ties).withColumns(
        lead_cols
    )
    return lead_df.filter("NOT _echo").drop(SLICE, SLICE_START, SLICE_END, "_echo")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based ``row_number`` within each key, as a bigint."""
    sliced_df = with_range_slices(df, keys, order_col)
    cumulative_window = Window.partitionBy(*keys).orderBy(SLICE)
    # Only keys that contain a boundary are included, so there are at most two rows per boundary.
    offsets = (
        sliced_df.filter(F.coalesce(SLICE_START, SLICE_END).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(F.count("*").alias("_rows"))
        .select(
            *keys,
            SLICE,
            (F.sum("_rows").over(cumulative_window) - F.col("_rows")).alias("_offset"),
        )
    )
    return (
        null_safe_join(sliced_df, F.broadcast(offsets), [*keys, SLICE], "left")
        .withColumn(
            output_col,
            F.zeroifnull("_offset")
            + F.row_number().over(_slice_window(keys, order_col)),
        )
        .drop(SLICE, SLICE_START, SLICE_END, "_offset")
    )


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    length: int,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums over up to ``length`` preceding rows. They are null in a key's first row."""
    block_size = max(get_min_split_rows(df), length)
    numbered = with_row_number(df, keys, order_col, "_position")
    blocks = numbered.withColumn("_block", F.expr(f"_position div {block_size}"))
    is_block_tail = F.col("_position") % block_size >= block_size - length
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_position")
        .rowsBetween(-length, -1)
    )
    return (
        _echo(blocks, is_block_tail, "_block", +1)
        .withColumns(
            {name: F.sum(column).over(window) for name, column in sums.items()}
        )
        .filter("NOT _echo")
        .drop("_position", "_block", "_echo")
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, ties: Sequence[str]
) -> DataFrame:
    sample_hash = F.xxhash64(*keys, order_col)
    boundary_limit = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df), MAX_BOUNDARIES
    )
    boundaries = (
        df.select(*keys, order_col)
        .filter(F.pmod(sample_hash, F.lit(get_min_split_rows(df))) == 0)
        .distinct()
        .orderBy(sample_hash, *keys, order_col)
        .limit(boundary_limit)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(order_col)).alias("_fences"))
    )
    if ties and not fits_broadcast(df) and HotKeys(df, [*keys, order_col]):
        # Boundaries cannot split rows with the same order value, so deduplicate large groups first.
        df = get_max_per_key(df, [*keys, order_col], ties)
    return (
        null_safe_join(df, F.broadcast(boundaries), keys, "left")
        .withColumn(
            SLICE, count_at_most(F.col("_fences"), F.col(order_col), boundary_limit)
        )
        .withColumns(
            {
                SLICE_START: F.get("_fences", F.col(SLICE) - 1),
                SLICE_END: F.get("_fences", SLICE),
            }
        )
        .drop("_fences")
    )


def _deduplicate_ties(
    sliced_df: DataFrame, keys: Sequence[str], order_col: str, ties: Sequence[str]
) -> DataFrame:
    """Deduplicate tied rows using the same shuffle and sort as later windows over the slices."""
    if not ties:
        return sliced_df
    is_superseded = is_true(
        F.lead(order_col).over(_slice_window(keys, order_col, *ties))
        == F.col(order_col)
    )
    return (
        sliced_df.withColumn("_beaten", is_superseded)
        .filter("NOT _beaten")
        .drop("_beaten")
    )


def _slice_window(keys: Sequence[str], *order_cols: str) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE).orderBy(*order_cols)


def _echo(
    df: DataFrame, condition: Column, partition_col: str, offset: int
) -> DataFrame:
    """Replicate matching rows into an adjacent window partition, flagging copies with ``_echo``."""
    copy_flags = F.when(condition, F.expr("array(false, true)")).otherwise(
        F.expr("array(false)")
    )
    replicated = df.withColumn("_echo", F.explode(copy_flags))
    return replicated.withColumn(
        partition_col, F.expr(f"{partition_col} + IF(_echo, {offset}, 0)")
    )
