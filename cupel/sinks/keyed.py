"""Key-based upserts into Parquet tables, without ``MERGE INTO``."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import count_at_most, long_array
from cupel.operators.joins import build_bloom_filter, certainly_not_in, probably_in
from cupel.operators.sizing import (
    is_much_larger,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from cupel.session import materialize
from cupel.sinks.snapshot import PartitionedTable
from cupel.sinks.warehouse import Warehouse

BUCKET_COLUMN = "_bucket"
BUCKET_BYTES_SETTING = "spark.cupel.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**16
MIN_KEY = -(2**63)

# Merge output is rebalanced only if a task would write more than MAX_FILES_PER_TASK files,
# each smaller than MIN_FILE_BYTES.
MAX_FILES_PER_TASK = 32
MIN_FILE_BYTES = 2**20

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable(PartitionedTable):
    """A table hash-bucketed by key, where a merge rewrites only the affected buckets.

    The first batch determines the initial bucket count. The table is rebucketed whenever it
    doubles in size, so a small batch rewrites at most one bucket per key at any table size.
    Bucket names, such as ``3of16``, also encode the bucket count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        **options,
    ):
        self.keys = list(keys)
        bucketed_schema = StructType(list(schema)).add(BUCKET_COLUMN, "string")
        super().__init__(
            warehouse, name, bucketed_schema, partition_by=BUCKET_COLUMN, **options
        )

    def merge(
        self,
        batch: DataFrame,
        tag: str,
        merge_fn: MergeFunction,
        affects_all_keys: Column | None = None,
    ) -> None:
        """Replace the existing rows for the batch's keys with ``merge_fn(existing, batch)``.

        Each tag is applied at most once. ``merge_fn`` may also receive rows for other keys and
        must return those unchanged.

        Args:
            affects_all_keys: Predicate for batch rows that affect every key, such as truncates.
                ``merge_fn`` may store them under the all-null key, whose rows are then included
                in every merge.
        """
        if self._is_replay(tag):
            return
        num_buckets = self._bucket_count()
        affected_buckets = _all_bucket_names(num_buckets)
        existing = self._stored(affected_buckets)
        required_buckets = self._buckets_needed(existing, batch)
        should_prune = num_buckets > 1 or is_much_larger(existing, batch)

        if required_buckets >= 2 * num_buckets:
            num_buckets = required_buckets
        elif should_prune and (
            affects_all_keys is None or batch.filter(affects_all_keys).isEmpty()
        ):
            hashes = self._key_hashes(batch, with_null_key=affects_all_keys is not None)
            affected_buckets = _get_buckets_for_hashes(hashes, num_buckets)
            if fits_broadcast(batch):
                merge_fn = self._bypassing_others(merge_fn, hashes)
            else:
                merge_fn = self._bypassing_most_others(merge_fn, hashes)
        self._rewrite(batch, tag, merge_fn, affected_buckets, num_buckets)

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the batch's keys map to."""
        return self._stored(
            _get_buckets_for_hashes(self._key_hashes(batch), self._bucket_count())
        ).drop(BUCKET_COLUMN)

    def _rewrite(
        self,
        batch: DataFrame,
        tag: str,
        merge_fn: MergeFunction,
        affected_buckets: list[str],
        num_buckets: int,
    ) -> None:
        """Merge the batch into the affected buckets, hashing the output into ``num_buckets``."""
        merged = merge_fn(self._stored(affected_buckets).drop(BUCKET_COLUMN), batch)
        bucketed = merged.withColumn(
            BUCKET_COLUMN, bucket_name(self._key_hash, num_buckets)
        )
        self.replace_partitions(
            self._by_bucket(bucketed, num_buckets), tag, affected_buckets
        )

    def _by_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Rebalance by bucket if needed to avoid small files. Skewed buckets are split."""
        file_bytes = self._bucket_bytes // get_shuffle_partitions(df)
        needs_rebalance = (
            num_buckets > MAX_FILES_PER_TASK and file_bytes < MIN_FILE_BYTES
        )
        return df.hint("rebalance", BUCKET_COLUMN) if needs_rebalance else df

    @property
    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))

    @property
    def _shown_columns(self) -> list[str]:
        return [name for name in self.schema.names if name != BUCKET_COLUMN]

    @property
    def _key_hash(self) -> Column:
        """The hash of the keys, cast to their declared types as numeric width affects the hash."""
        return F.xxhash64(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        )

    def _buckets_needed(self, *dfs: DataFrame) -> int:
        total_bytes = sum(estimate_size_bytes(df) or 0 for df in dfs)
        return min(total_bytes // self._bucket_bytes + 1, MAX_BUCKETS)

    def _bucket_count(self) -> int:
        matches = (
            re.fullmatch(r"\d+of(\d+)", value) for value in self.partition_values()
        )
        return next((int(match[1]) for match in matches if match), 0)

    def _key_hashes(self, batch: DataFrame, with_null_key: bool = False) -> DataFrame:
        hashes = batch.select(self._key_hash.alias("_hash"))
        return (
            hashes.union(self.spark.sql("SELECT xxhash64(NULL)"))
            if with_null_key
            else hashes
        )

    def _bypassing_others(
        self, merge_fn: MergeFunction, hashes: DataFrame
    ) -> MergeFunction:
        """Restrict ``merge_fn`` to keys with these hashes, so other rows avoid a shuffle.

        ``hashes`` must be small enough to broadcast.
        """

        def merge_matched(existing: DataFrame, batch: DataFrame) -> DataFrame:
            matched, unmatched = (
                existing.join(
                    F.broadcast(hashes), self._key_hash == F.col("_hash"), join_type
                )
                for join_type in ("left_semi", "left_anti")
            )
            return unmatched.unionByName(merge_fn(matched, batch))

        return merge_matched

    def _bypassing_most_others(
        self, merge_fn: MergeFunction, hashes: DataFrame
    ) -> MergeFunction:
        """Like ``_bypassing_others``, but broadcast a Bloom filter to allow any number of hashes."""
        bloom_filter = materialize(build_bloom_filter(hashes, "_hash"), "hashes")

        def merge_candidates(existing: DataFrame, batch: DataFrame) -> DataFrame:
            candidates, unmatched = (
                filter_fn(
                    existing.withColumn("_hash", self._key_hash), "_hash", bloom_filter
                ).drop("_hash")
                for filter_fn in (probably_in, certainly_not_in)
            )
            return unmatched.unionByName(merge_fn(candidates, batch))

        return merge_candidates


class RangePartitionedTable(KeyedTable):
    """A keyed table range-partitioned on a single non-null integer key.

    Suited to keys that increase over time, such as order numbers. New keys only extend the last
    range and recent keys are co-located, whereas hashing would spread each batch across the table.
    Each range is named after its lower bound and is split at about twice the target size.
    """

    def merge(
        self,
        batch: DataFrame,
        tag: str,
        merge_fn: MergeFunction,
        affects_all_keys: Column | None = None,
    ) -> None:
        if affects_all_keys is not None:
            raise ValueError("A range table takes no changes that concern every key")
        if self._is_replay(tag):
            return
        lower_bounds = self._range_starts()
        affected_ranges = self._ranges_of(batch, lower_bounds)
        existing = self._stored(affected_ranges).drop(BUCKET_COLUMN)
        lower_bounds = sorted(
            {*lower_bounds, *self._splits(existing, batch, lower_bounds)}
        )
        if fits_broadcast(batch) and is_much_larger(existing, batch):
            merge_fn = self._bypassing_others(merge_fn, self._key_hashes(batch))
        bucketed = merge_fn(existing, batch).withColumn(
            BUCKET_COLUMN, self._range_name(lower_bounds)
        )
        self.replace_partitions(
            self._by_bucket(bucketed, len(lower_bounds)), tag, affected_ranges
        )

    def read_near(self, batch: DataFrame) -> DataFrame:
        return self._stored(self._ranges_of(batch, self._range_starts())).drop(
            BUCKET_COLUMN
        )

    def _range_starts(self) -> list[int]:
        return sorted({MIN_KEY, *map(int, self.partition_values())})

    def _range_name(self, lower_bounds: Sequence[int]) -> Column:
        [key], bounds_array = self.keys, long_array(lower_bounds)
        return F.get(
            bounds_array, count_at_most(bounds_array, F.col(key), len(lower_bounds)) - 1
        ).cast("string")

    def _ranges_of(self, batch: DataFrame, lower_bounds: Sequence[int]) -> list[str]:
        return [
            name
            for (name,) in batch.select(self._range_name(lower_bounds))
            .distinct()
            .collect()
        ]

    def _splits(
        self, existing: DataFrame, batch: DataFrame, lower_bounds: Sequence[int]
    ) -> list[int]:
        """Return split points for oversized ranges.

        Candidates are key quantiles spaced one target range size apart. A range is split only if
        it contains more than one.
        """
        required_ranges = self._buckets_needed(existing, batch)
        if required_ranges < 3:
            return []
        percentiles = F.expr(
            f"array({', '.join(f'{i / required_ranges}D' for i in range(1, required_ranges))})"
        )
        keys = existing.select(*self.keys).union(batch.select(*self.keys))
        split_points = (
            keys.agg(
                F.percentile_approx(self.keys[0], percentiles, 100 * required_ranges)
            ).first()[0]
            or []
        )
        points_per_range = Counter(
            bisect_right(lower_bounds, point) for point in split_points
        )
        return [
            point
            for point in split_points
            if points_per_range[bisect_right(lower_bounds, point)] > 1
        ]


def bucket_name(key_hash: Column, num_buckets: int) -> Column:
    bucket_id = F.pmod(key_hash, F.lit(num_buckets)) if num_buckets > 1 else F.lit(0)
    return F.concat(bucket_id.cast("string"), F.lit(f"of{num_buckets}"))


def _all_bucket_names(num_buckets: int) -> list[str]:
    return [f"{bucket_id}of{num_buckets}" for bucket_id in range(num_buckets)]


def _get_buckets_for_hashes(hashes: DataFrame, num_buckets: int) -> list[str]:
    """Collect the names of the buckets that the key hashes map to (at most ``MAX_BUCKETS``)."""
    if num_buckets <= 1:
        return _all_bucket_names(num_buckets)
    names = hashes.select(bucket_name(F.col("_hash"), num_buckets)).distinct()
    return [name for (name,) in names.collect()]
