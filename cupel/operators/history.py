"""SCD Type 2 history: each version of a key with its validity interval ``[__start_at, __end_at)``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import count_at_most, is_true
from cupel.functions.times import first_full_utc_day, floor_divide
from cupel.operators.changes import DELETE, ChangeFeed
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import (
    SLICE,
    SLICE_END,
    SLICE_START,
    next_order_value,
    with_range_slices,
    with_lead,
)
from cupel.operators.ranking import get_max_per_key
from cupel.operators.sizing import ensure_size_estimate

START, END = "__start_at", "__end_at"

# Calendar days per page of a key's timeline. This caps the length of the arrays built for a key.
PAGE_DAYS = 511


def build_candidate_versions(
    changes: DataFrame, feed: ChangeFeed, *extra_cols: str
) -> DataFrame:
    """Turn each non-truncate change with a key and sequence into a version starting at that sequence."""
    valid_changes = changes.filter(
        feed.has_key & F.col(feed.sequence).isNotNull() & ~feed.is_truncate
    )
    start = F.col(feed.sequence).alias(START)
    return valid_changes.select(
        *feed.keys, *feed.values, start, feed.is_delete.alias(DELETE), *extra_cols
    )


def with_validity_intervals(candidates: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Deduplicate versions by key and start, and end each at the start of the key's next version."""
    versions = with_range_slices(candidates, feed.keys, START, feed.tie_break)
    return versions.select(
        *candidates.columns, next_order_value(feed.keys, START).alias(END)
    )


def build_history(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build a gapless history with one open version per key. Deletes are ordinary versions."""
    history = with_validity_intervals(build_candidate_versions(changes, feed), feed)
    return history.select(*feed.keys, *feed.values, START, END)


def build_history_with_gaps(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build a history in which a delete closes the current version without opening a new one."""
    lead_cols = {END: START, "_next_deletes": DELETE}
    versions = with_lead(
        build_candidate_versions(changes, feed),
        feed.keys,
        START,
        lead_cols,
        feed.tie_break,
    )
    ended_by_delete = is_true("_next_deletes").alias("ended_by_delete")
    return versions.filter(~F.col(DELETE)).select(
        *feed.keys, *feed.values, START, END, ended_by_delete
    )


def merge_versions(
    existing: DataFrame, candidates: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Merge versions into ``with_validity_intervals`` output. Late arrivals split existing intervals."""
    return with_validity_intervals(existing.drop(END).unionByName(candidates), feed)


def filter_open_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key in a history."""
    return history.filter(F.col(END).isNull())


def get_current_versions(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the open versions of ``build_history`` in one aggregation, without building intervals."""
    latest_versions = get_max_per_key(
        build_candidate_versions(changes, feed), feed.keys, [START, *feed.tie_break]
    )
    return latest_versions.select(*feed.keys, *feed.values, START)


def diff_intervals(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the versions that a merge added, closed or shortened, labelled by ``effect``."""
    old = before.select(
        *keys, START, F.col(END).alias("old_end_at"), F.lit(True).alias("_known")
    )
    new = after.select(*keys, START, F.col(END).alias("new_end_at"))
    is_new = F.col("_known").isNull()
    changed = new.join(old, [*keys, START], "left").filter(
        is_new | ~F.col("old_end_at").eqNullSafe(F.col("new_end_at"))
    )
    latest_starts = filter_open_versions(before).select(
        *keys, F.col(START).alias("_newest")
    )
    effect = (
        F.when(is_new & (F.col(START) < F.col("_newest")), "backfilled")
        .when(is_new, "appended")
        .when(F.col("old_end_at").isNull(), "closed")
        .otherwise("shortened")
    )
    return lookup_join(ensure_size_estimate(changed), latest_starts, keys).select(
        *keys, START, "old_end_at", "new_end_at", effect.alias("effect")
    )


def get_value_changes(
    changes: DataFrame, feed: ChangeFeed, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return consecutive versions that differ in a tracked column, as ``old`` and ``new`` structs."""
    tracked_values = F.struct(*tracked_cols)
    lead_cols = {"changed_at": START, "new": tracked_values}
    pairs = with_lead(
        build_candidate_versions(changes, feed),
        feed.keys,
        START,
        lead_cols,
        feed.tie_break,
    )
    changed_pairs = pairs.filter(tracked_values != F.col("new"))
    return changed_pairs.select(
        *feed.keys, "changed_at", tracked_values.alias("old"), "new"
    )


def get_column_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build an audit trail with one row per changed column and its old and new values as strings."""
    old, new = F.col("old"), F.col("new")
    column_diffs = (
        F.when(
            ~old[name].eqNullSafe(new[name]),
            F.struct(
                F.lit(name).alias("column_name"),
                old[name].cast("string").alias("old_value"),
                new[name].cast("string").alias("new_value"),
            ),
        )
        for name in feed.values
    )
    return (
        get_value_changes(changes, feed, feed.values)
        .select(
            *feed.keys, "changed_at", F.explode(F.array(*column_diffs)).alias("_cell")
        )
        .filter("_cell IS NOT NULL")
        .select(*feed.keys, "changed_at", "_cell.*")
    )


def build_tracked_history(
    changes: DataFrame, feed: ChangeFeed, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history of only the tracked columns, with a count of ``versions`` per interval.

    Runs of equal values are first merged within each slice of a key. Only a slice's first and last
    runs can continue into another slice, so only those are merged again per key.
    """
    keys = list(feed.keys)
    intervals = with_range_slices(
        build_candidate_versions(changes, feed), keys, START, feed.tie_break
    ).withColumns(
        {
            END: next_order_value(keys, START),
            "_state": F.struct(*tracked_cols),
            "versions": F.lit(1),
        }
    )
    runs = _merge_adjacent_intervals(
        intervals, [*keys, SLICE], carried=[SLICE_START, SLICE_END]
    )
    at_boundary = is_true(
        (F.col(START) == F.col(SLICE_START)) | (F.col(END) == F.col(SLICE_END))
    )
    # Give each interior run its own window partition so that it passes through unchanged.
    tagged_runs = runs.withColumn("_apart", F.when(~at_boundary, F.col(START)))
    return _merge_adjacent_intervals(tagged_runs, [*keys, "_apart"]).select(
        *keys, "_state.*", START, END, "versions"
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, partition_cols: list[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Merge contiguous intervals that have the same ``_state``."""
    window = Window.partitionBy(*partition_cols).orderBy(START)
    is_contiguous = F.lag(END).over(window) == F.col(START)
    continues_run = is_contiguous & (F.lag("_state").over(window) == F.col("_state"))
    return (
        intervals.withColumn("_opens", (~is_true(continues_run)).cast("int"))
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*partition_cols, *carried, "_run", "_state")
        .agg(
            F.min(START).alias(START),
            F.max_by(END, START).alias(END),
            F.sum("versions").alias("versions"),
        )
    )


def get_versions_as_of(
    changes: DataFrame, feed: ChangeFeed, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each key's version at each of the given timestamps, with the timestamp in ``as_of``.

    Only the last change at or before each timestamp matters, so each key is first reduced to at
    most one row per timestamp, regardless of the length of its history.
    """
    sorted_timestamps = sorted(set(timestamps))
    timeline = F.array(*map(F.lit, sorted_timestamps)).cast("array<timestamp>")
    just_before_start = F.timestamp_micros(F.unix_micros(START) - 1)
    indexed_versions = build_candidate_versions(changes, feed).withColumn(
        "_first", count_at_most(timeline, just_before_start, len(sorted_timestamps))
    )
    latest_versions = get_max_per_key(
        indexed_versions.filter(F.col(START) <= F.array_max(timeline)),
        [*feed.keys, "_first"],
        [START, *feed.tie_break],
    )
    window = Window.partitionBy(*feed.keys).orderBy("_first")
    num_timestamps = F.lead("_first", default=len(sorted_timestamps)).over(
        window
    ) - F.col("_first")
    as_of = F.explode(F.slice(timeline, F.col("_first") + 1, F.col("_reach"))).alias(
        "as_of"
    )
    return latest_versions.withColumn("_reach", num_timestamps).select(
        as_of, *feed.keys, *feed.values, START
    )


def join_as_of_day(
    facts: DataFrame,
    fact_keys: Sequence[str],
    date_col: str,
    changes: DataFrame,
    feed: ChangeFeed,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Join each fact to the version valid at 00:00 UTC on its ``date_col`` and to the latest version.

    These are added as the structs ``then`` and ``now``, which hold ``__start_at`` and the tracked
    columns and are null if there is no such version. Each key's versions are reduced to one per day
    and grouped into pages of ``PAGE_DAYS`` days. A fact joins only the page covering its date and
    finds its version by binary search, so a hot key's facts are never joined to all its versions.
    """
    keys = list(feed.keys)
    dated_versions = build_candidate_versions(changes, feed).withColumn(
        "_day", first_full_utc_day(F.col(START))
    )
    daily_versions = get_max_per_key(
        dated_versions, [*keys, "_day"], [START, *feed.tie_break]
    )
    entry = F.struct("_day", F.struct(START, *tracked_cols).alias("_version"))
    pages = daily_versions.groupBy(
        *keys, floor_divide(F.unix_date("_day"), PAGE_DAYS).alias("_page")
    ).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries"),
        F.min("_day").alias("_first_day"),
    )
    window = Window.partitionBy(*keys).orderBy("_page")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    page_keys = [f"_page_key{i}" for i in range(len(keys))]
    pages = pages.select(
        *(F.col(key).alias(name) for key, name in zip(keys, page_keys)),
        F.col("_entries._day").alias("_days"),
        F.col("_entries._version").alias("_versions"),
        F.when(F.row_number().over(window) > 1, F.col("_first_day")).alias("_from"),
        F.lead("_first_day").over(window).alias("_until"),
        F.last(F.element_at("_entries._version", -1))
        .over(unbounded_window)
        .alias("now"),
    )
    # A key's first page also matches facts with an earlier or null date.
    meets_lower_bound = F.col("_from").isNull() | (F.col(date_col) >= F.col("_from"))
    in_page_range = meets_lower_bound & ~is_true(F.col(date_col) >= F.col("_until"))
    joined = lookup_join(
        facts, pages, dict(zip(fact_keys, page_keys, strict=True)), where=in_page_range
    )
    as_of_version = F.get(
        "_versions", count_at_most(F.col("_days"), F.col(date_col), PAGE_DAYS) - 1
    )
    return joined.select(*facts.columns, as_of_version.alias("then"), "now")
