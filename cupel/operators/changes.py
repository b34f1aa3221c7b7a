"""Change data capture (CDC): derive the latest state of each key from an out-of-order feed.

The latest change is selected with a max aggregation, so results do not depend on arrival order,
batching or duplicates, and Spark can partially aggregate each key before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_of, any_of, is_true
from cupel.operators.ranking import get_max_per_key

DELETE, TRUNCATE = "_is_delete", "_is_truncate"
CLEARED_AT = "_cleared_at"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed of full row images.

    The change with the highest sequence takes precedence. Ties go to a delete, and then to the
    change with the greatest ``values``, compared in the given order with nulls lowest.

    Attributes:
        keys: The primary key columns.
        sequence: The column that orders the changes to a key.
        values: The non-key columns to keep. Unlisted columns are excluded from the target.
        deletes: A SQL condition for changes that delete their key.
        truncates: A SQL condition for changes that delete every key with no strictly later change.
    """

    keys: tuple[str, ...]
    sequence: str
    values: tuple[str, ...]
    deletes: str | None = None
    truncates: str | None = None

    @classmethod
    def over(
        cls,
        columns: Sequence[str],
        keys: Sequence[str],
        sequence: str,
        excluded: Sequence[str] = (),
        **conditions: str,
    ) -> "ChangeFeed":
        """Create a feed whose target keeps all ``columns`` except those in ``excluded``."""
        value_cols = (
            name for name in columns if name not in {*keys, sequence, *excluded}
        )
        return cls(tuple(keys), sequence, tuple(value_cols), **conditions)

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.values, self.sequence]

    @property
    def tie_break(self) -> list[str]:
        """The columns that break ties between flagged changes with the same key and sequence."""
        return [DELETE, *self.values]

    @property
    def is_truncate(self) -> Column:
        condition = F.expr(self.truncates or "false")
        # Unlike ``is_true``, this form allows predicate pushdown, skipping nearly all row groups.
        return condition.isNotNull() & condition

    @property
    def is_delete(self) -> Column:
        return is_true(self.deletes or "false") & ~self.is_truncate

    @property
    def has_key(self) -> Column:
        return all_of(F.col(key).isNotNull() for key in self.keys)

    @property
    def is_usable(self) -> Column:
        """Whether a change is valid: it has a sequence, and either has a key or is a truncate."""
        return F.col(self.sequence).isNotNull() & (self.has_key | self.is_truncate)

    def up_to(self, value_col: str) -> "ChangeFeed":
        """Return a copy without the values after ``value_col``, which cannot affect its result."""
        return replace(self, values=self.values[: self.values.index(value_col) + 1])


def get_valid_changes(
    changes_df: DataFrame, feed: ChangeFeed, *extra_cols: str
) -> DataFrame:
    """Return the valid changes, with delete and truncate flags added.

    The keys of truncates are set to null so that they all fall into one group.
    """
    keys = (F.when(~feed.is_truncate, F.col(key)).alias(key) for key in feed.keys)
    flags = (feed.is_delete.alias(DELETE), feed.is_truncate.alias(TRUNCATE))
    return changes_df.filter(feed.is_usable).select(
        *keys, *feed.values, feed.sequence, *flags, *extra_cols
    )


def get_rejected_changes(changes_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the invalid changes with their original columns and a rejection ``reason``."""
    reason = F.when(F.col(feed.sequence).isNull(), "null_sequence").otherwise(
        "null_key"
    )
    return changes_df.filter(~feed.is_usable).withColumn("reason", reason)


def last_truncate_sequence(flagged_df: DataFrame, sequence: str) -> Column:
    """Return the sequence of the latest truncate, or null, as a scalar subquery."""
    return flagged_df.filter(TRUNCATE).agg(F.max(sequence)).scalar()


def compact_changes(flagged_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Compact the output of ``get_valid_changes`` to the changes that determine current state.

    Keeps the latest truncate and each key's latest change after it. Deletes are retained as
    tombstones so that an older, late-arriving change cannot reinsert a key.
    """
    if feed.truncates:
        is_truncated = is_true(
            F.col(feed.sequence) <= last_truncate_sequence(flagged_df, feed.sequence)
        )
        flagged_df = flagged_df.filter(F.col(TRUNCATE) | ~is_truncated)
    return get_max_per_key(
        flagged_df, feed.keys, [feed.sequence, *feed.tie_break, TRUNCATE]
    )


def get_latest_records(changes_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest record for each key that is neither deleted nor truncated (SCD type 1)."""
    compacted_df = compact_changes(get_valid_changes(changes_df, feed), feed)
    return compacted_df.filter(~F.col(DELETE) & ~F.col(TRUNCATE)).select(*feed.columns)


def to_partial_updates(changes_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Convert changes to partial updates, in which a null value means "unchanged".

    Each value is paired with the sequence at which it was set. A delete or truncate sets no values
    and records its sequence in ``_cleared_at``.
    """
    is_removal = F.col(DELETE) | F.col(TRUNCATE)
    sequence = F.col(feed.sequence)
    return get_valid_changes(changes_df, feed).select(
        *feed.keys,
        *(F.when(~is_removal, F.col(name)).alias(name) for name in feed.values),
        F.when(~is_removal, sequence).alias(feed.sequence),
        *(
            F.when(~is_removal & F.col(name).isNotNull(), sequence).alias(_set_at(name))
            for name in feed.values
        ),
        F.when(is_removal, sequence).alias(CLEARED_AT),
        TRUNCATE,
    )


def merge_partial_updates(updates_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Merge the output of ``to_partial_updates`` into one equivalent update per key.

    The result does not depend on batching. A key is active if its merged sequence is not null.
    """
    latest_exprs = {name: F.max(F.struct(_set_at(name), name)) for name in feed.values}
    merged_df = updates_df.groupBy(*feed.keys, TRUNCATE).agg(
        *(expr.alias(name) for name, expr in latest_exprs.items()),
        F.max(feed.sequence).alias(feed.sequence),
        F.max(CLEARED_AT).alias(CLEARED_AT),
    )
    if feed.truncates:
        cleared_at = F.greatest(
            CLEARED_AT, last_truncate_sequence(updates_df, CLEARED_AT)
        )
        merged_df = merged_df.withColumn(CLEARED_AT, cleared_at)

    def null_if_cleared(column: Column, set_at: Column) -> Column:
        return F.when(~is_true(set_at <= F.col(CLEARED_AT)), column)

    sequences = {name: F.col(name)[_set_at(name)] for name in feed.values}
    return merged_df.select(
        *feed.keys,
        *(
            null_if_cleared(F.col(name)[name], seq).alias(name)
            for name, seq in sequences.items()
        ),
        null_if_cleared(F.col(feed.sequence), F.col(feed.sequence)).alias(
            feed.sequence
        ),
        *(
            null_if_cleared(seq, seq).alias(_set_at(name))
            for name, seq in sequences.items()
        ),
        CLEARED_AT,
        TRUNCATE,
    )


def diff_snapshot(
    target_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between a full snapshot and the target, with a ``change_kind``.

    ``new`` and ``changed`` rows have the snapshot's values and ``gone`` rows have the target's.
    Both inputs must have unique, non-null keys.
    """
    value_cols = [name for name in snapshot_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined_df = target_df.select(*keys, F.struct(*value_cols).alias("_old")).join(
        snapshot_df.select(*keys, F.struct(*value_cols).alias("_new")),
        list(keys),
        "full",
    )
    change_kind = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "gone")
        .when(
            any_of(~old[name].eqNullSafe(new[name]) for name in value_cols), "changed"
        )
    )
    diff_df = joined_df.select(
        *keys, F.coalesce(new, old).alias("_row"), change_kind.alias("change_kind")
    )
    return diff_df.filter("change_kind IS NOT NULL").select(
        *keys, "_row.*", "change_kind"
    )


def _set_at(value_col: str) -> str:
    return f"_{value_col}_set_at"
