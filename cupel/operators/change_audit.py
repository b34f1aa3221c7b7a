"""Change feed audits: conflicting changes, late arrivals and the net effect of each load.

Window partitions here hold at most one row per load, so key skew cannot make them large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import is_true
from cupel.functions.times import whole_seconds_between
from cupel.operators.changes import DELETE, TRUNCATE, ChangeFeed, get_valid_changes
from cupel.operators.joins import lookup_join
from cupel.operators.sizing import ensure_size_estimate

EFFECTS = ("inserted", "updated", "removed")


def find_sequence_conflicts(
    changes_df: DataFrame, feed: ChangeFeed, compare_cols: Sequence[str], load_col: str
) -> DataFrame:
    """Return each (key, sequence) whose changes differ in ``compare_cols``, with the winner."""
    group_cols = [*feed.keys, feed.sequence]
    valid_df = changes_df.dropna(subset=group_cols)
    # Run the full-width distinct counts only on the few changes with a duplicate key and sequence.
    duplicate_keys_df = (
        valid_df.groupBy(*group_cols).count().filter("count > 1").drop("count")
    )
    return (
        lookup_join(
            valid_df, ensure_size_estimate(duplicate_keys_df), group_cols, "left_semi"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("change_rows"),
            F.count_distinct(F.struct(*compare_cols)).alias("variants"),
            F.count_distinct(load_col).alias("loads"),
            F.max(F.struct(feed.is_delete.alias(DELETE), *feed.values)).alias("winner"),
        )
        .filter("variants > 1")
        .withColumn("has_delete", F.col("winner")[DELETE])
    )


def lateness_by_load(
    changes_df: DataFrame, feed: ChangeFeed, load_col: str
) -> DataFrame:
    """Summarize late changes per load: those older than an earlier load's change to their key."""
    keys = list(feed.keys)
    event_time = F.col(feed.sequence)
    valid_df = changes_df.dropna(subset=[*keys, feed.sequence]).select(
        *keys, load_col, feed.sequence
    )
    prior_loads = (
        Window.partitionBy(*keys)
        .orderBy(load_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_keys_df = (
        valid_df.groupBy(*keys, load_col)
        .agg(F.min(event_time).alias("_oldest"), F.max(event_time).alias("_newest"))
        .withColumn("_seen", F.max("_newest").over(prior_loads))
        .filter("_oldest < _seen")
        .select(*keys, load_col, "_seen")
    )
    is_late = event_time < F.col("_seen")
    lateness = F.when(is_late, whole_seconds_between(event_time, F.col("_seen")))
    return (
        lookup_join(valid_df, ensure_size_estimate(late_keys_df), [*keys, load_col])
        .groupBy(load_col)
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_late).alias("late_changes"),
            F.count_distinct(*(F.when(is_late, F.col(key)) for key in keys)).alias(
                "late_keys"
            ),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def net_changes_by_load(
    changes_df: DataFrame, feed: ChangeFeed, compare_cols: Sequence[str], load_col: str
) -> DataFrame:
    """Count the keys that each load inserted, updated and removed in the SCD type 1 table.

    Instead of building a snapshot per load, this tracks each key's latest change across loads and
    looks up the load that truncates it in an array holding at most one truncate per load.
    """
    valid_df = get_valid_changes(changes_df, feed, load_col)
    current_load = F.col(load_col)
    truncates_df = (
        valid_df.filter(TRUNCATE)
        .groupBy(load_col)
        .agg(F.max(feed.sequence).alias("through"))
        .agg(F.collect_list(F.struct(load_col, "through")))
    )
    window = Window.partitionBy(*feed.keys).orderBy(load_col)
    transitions_df = (
        valid_df.filter(~F.col(TRUNCATE))
        .groupBy(*feed.keys, load_col)
        .agg(F.max(F.struct(feed.sequence, *feed.tie_break)).alias("_best"))
        .withColumn("_after", F.max("_best").over(window))
        .withColumns(
            {
                "_before": F.lag("_after").over(window),
                "_next": F.lead(load_col).over(window),
            }
        )
        .withColumn("_truncates", truncates_df.scalar())
    )

    def get_truncate_load(change: Column) -> Column:
        truncates = F.filter(
            "_truncates", lambda x: x["through"] >= change[feed.sequence]
        )
        return F.array_min(truncates[load_col])

    before, after = F.col("_before"), F.col("_after")
    existed_before = is_true(~before[DELETE]) & ~is_true(
        get_truncate_load(before) < current_load
    )
    exists_after = ~after[DELETE] & ~is_true(get_truncate_load(after) <= current_load)
    has_changed = F.struct(*(before[c] for c in compare_cols)) != F.struct(
        *(after[c] for c in compare_cols)
    )
    direct_effect = (
        F.when(exists_after & ~existed_before, "inserted")
        .when(existed_before & ~exists_after, "removed")
        .when(exists_after & has_changed, "updated")
    )
    # If a key is truncated before its next change, attribute the removal to the truncate's load.
    removal_load = F.when(
        exists_after & ~is_true(get_truncate_load(after) >= F.col("_next")),
        get_truncate_load(after),
    )
    effects_df = transitions_df.select(
        F.stack(
            F.lit(2), current_load, direct_effect, removal_load, F.lit("removed")
        ).alias(load_col, "_effect")
    ).dropna()

    all_loads_df = changes_df.select(load_col).distinct()
    counts_df = (
        effects_df.unionByName(all_loads_df, allowMissingColumns=True)
        .groupBy(load_col)
        .agg(
            *(
                F.count_if(F.col("_effect") == effect).alias(effect)
                for effect in EFFECTS
            )
        )
    )
    row_delta = F.col("inserted") - F.col("removed")
    return counts_df.withColumn(
        "total_rows", F.sum(row_delta).over(Window.orderBy(load_col))
    )
