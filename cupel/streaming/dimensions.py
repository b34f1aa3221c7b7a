"""Slowly changing dimension (SCD) tables, maintained incrementally from a change feed."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import quoted
from cupel.operators.changes import (
    DELETE,
    TRUNCATE,
    ChangeFeed,
    compact_changes,
    merge_partial_updates,
    to_partial_updates,
    get_valid_changes,
)
from cupel.operators.history import END, START, build_candidate_versions, merge_versions
from cupel.operators.joins import lookup_join, sparse_join
from cupel.operators.sizing import fits_broadcast
from cupel.session import materialize, create_empty_df
from cupel.sinks.keyed import (
    BUCKET_COLUMN,
    MergeFunction,
    KeyedTable,
    RangePartitionedTable,
    bucket_name,
)
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.update import Batch, Flow

CLOSED_PARTITION_PREFIX = "closed_"


class DimensionTable(KeyedTable):
    """Base class for tables that apply changes idempotently and in any order.

    The table also stores internal state, hidden from readers, to handle late-arriving changes.
    Changes without a key or sequence are skipped; ``get_rejected_changes`` returns them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        feed: ChangeFeed,
        feed_schema: StructType,
        **options,
    ):
        self.feed = feed
        schema = self._state_schema(create_empty_df(warehouse.spark, feed_schema))
        super().__init__(warehouse, name, schema, feed.keys, **options)

    def flow_from(self, changes_df: DataFrame) -> Flow:
        return Flow(self.name, changes_df, self.apply, rereads=True)

    def apply(self, batch: Batch) -> None:
        """Merge a batch of changes, skipping batches that were already merged."""
        truncate_condition = self.feed.is_truncate if self.feed.truncates else None
        self.merge(
            batch.rows.filter(self.feed.is_usable),
            batch.tag,
            self._combine,
            truncate_condition,
        )

    @abstractmethod
    def _state_schema(self, changes_df: DataFrame) -> StructType:
        """Derive the storage schema from the change feed's schema."""

    @abstractmethod
    def _combine(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the existing rows with the changes applied."""


class Scd1Table(DimensionTable):
    """SCD Type 1: the latest row per key. Tombstones and the last truncate are stored but hidden."""

    def _state_schema(self, changes_df: DataFrame) -> StructType:
        return get_valid_changes(changes_df, self.feed).schema

    def _combine(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return compact_changes(
            existing_df.unionByName(get_valid_changes(changes_df, self.feed)), self.feed
        )

    @property
    def _shown_columns(self) -> list[str]:
        return self.feed.columns

    @property
    def _shown_rows(self) -> str:
        return f"NOT {DELETE} AND NOT {TRUNCATE}"


class Scd1RangeTable(Scd1Table, RangePartitionedTable):
    """SCD Type 1, range-partitioned on an increasing integer key. Truncates are not supported."""


class Scd1PartialUpdateTable(DimensionTable):
    """SCD Type 1 with partial updates: each column holds its latest non-null value."""

    def _state_schema(self, changes_df: DataFrame) -> StructType:
        return to_partial_updates(changes_df, self.feed).schema

    def _combine(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return merge_partial_updates(
            existing_df.unionByName(to_partial_updates(changes_df, self.feed)),
            self.feed,
        )

    @property
    def _shown_columns(self) -> list[str]:
        return self.feed.columns

    @property
    def _shown_rows(self) -> str:
        return f"{quoted(self.feed.sequence)} IS NOT NULL"


class Scd2Table(DimensionTable):
    """SCD Type 2: every version of each key, valid from ``__start_at`` to ``__end_at``.

    Open versions are bucketed by key. Each merge writes the versions it closes to separate
    partitions, one per bucket, which are rewritten only if a late-arriving change affects a version
    they contain. Update cost therefore scales with the affected data, not the length of the history.
    """

    def current(self) -> DataFrame:
        """Return the current (open) version of each key."""
        buckets = [
            value
            for value in self.partition_values()
            if not value.startswith(CLOSED_PARTITION_PREFIX)
        ]
        return self._stored(buckets).select(*self._shown_columns)

    def _rewrite(
        self,
        batch_df: DataFrame,
        tag: str,
        merge_fn: MergeFunction,
        affected_buckets: list[str],
        num_buckets: int,
    ) -> None:
        affected_partitions, affected_df, unchanged_df = self._closed_versions(
            batch_df, affected_buckets
        )
        merged_df = merge_fn(
            self._stored(affected_buckets).union(affected_df).drop(BUCKET_COLUMN),
            batch_df,
        )
        bucket = bucket_name(self._key_hash, num_buckets)
        closed_partition = F.concat(
            F.lit(CLOSED_PARTITION_PREFIX), bucket, F.lit(f"_{tag}")
        )
        bucketed_df = merged_df.unionByName(
            unchanged_df.drop(BUCKET_COLUMN)
        ).withColumn(
            BUCKET_COLUMN,
            F.when(F.col(END).isNull(), bucket).otherwise(closed_partition),
        )
        self.replace_partitions(
            self._by_bucket(bucketed_df, num_buckets),
            tag,
            affected_buckets + affected_partitions,
        )

    def _closed_versions(
        self, batch_df: DataFrame, affected_buckets: list[str]
    ) -> tuple[list[str], DataFrame, DataFrame]:
        """Return the closed partitions to rewrite, and their affected and unaffected versions."""
        num_buckets = self._bucket_count()
        unaffected_buckets = {
            f"{bucket_id}of{num_buckets}" for bucket_id in range(num_buckets)
        } - set(affected_buckets)
        candidate_partitions = [
            name
            for name in self.partition_values(CLOSED_PARTITION_PREFIX)
            if name.split("_")[1] not in unaffected_buckets
        ]
        closed_df = self._stored(candidate_partitions)
        if not candidate_partitions or (
            not unaffected_buckets and fits_broadcast(closed_df)
        ):
            return candidate_partitions, closed_df, self._stored([])

        min_sequence_df = batch_df.groupBy(*self.keys).agg(
            F.min(self.feed.sequence).alias("_earliest")
        )
        min_sequence_df = materialize(min_sequence_df, "reach")
        is_affected = F.col(END) > F.col("_earliest")
        # Unlike the per-key bound, this global bound is pushed down, so the scan skips older row groups.
        recent_df = closed_df.filter(
            F.col(END) > min_sequence_df.agg(F.min("_earliest")).scalar()
        )
        matched_df = lookup_join(
            recent_df.select(*self.keys, END, BUCKET_COLUMN),
            min_sequence_df,
            self.keys,
            "inner",
            is_affected,
        )
        matched_df = materialize(matched_df.drop(END).distinct(), "hits")
        affected_partitions = [
            name for (name,) in matched_df.select(BUCKET_COLUMN).distinct().collect()
        ]
        return affected_partitions, *(
            sparse_join(
                self._stored(affected_partitions),
                matched_df.drop(BUCKET_COLUMN),
                self.keys,
                how,
                is_affected,
            )
            for how in ("left_semi", "left_anti")
        )

    def _state_schema(self, changes_df: DataFrame) -> StructType:
        return (
            build_candidate_versions(changes_df, self.feed)
            .selectExpr("*", f"{START} AS {END}")
            .schema
        )

    def _combine(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return merge_versions(
            existing_df, build_candidate_versions(changes_df, self.feed), self.feed
        )

    @property
    def _shown_columns(self) -> list[str]:
        return [*self.feed.keys, *self.feed.values, START, END]
