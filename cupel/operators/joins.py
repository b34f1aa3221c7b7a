"""Many-to-one joins that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StringType

from cupel.functions.columns import quoted
from cupel.operators.sizing import (
    is_much_larger,
    estimate_size_bytes,
    fits_broadcast,
    fits_hash_join,
    get_min_split_rows,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

# Column types used to compute a salt. Nested types are excluded because maps cannot be hashed.
HASHABLE_TYPES = NumericType | StringType | DatetimeType

# Hot keys are split into parts, sized so that this many fill an average shuffle partition.
PARTS_PER_PARTITION = 4

# Sample size. The lower bound guards against inflated size estimates from upstream joins.
SAMPLED_BYTES_PER_PARTITION = 256 * 2**10
MIN_SAMPLED_FRACTION = 1e-4
MIN_SAMPLED_ROWS_PER_PART = 4

# Maximum Bloom filter size in 64-bit words. False positives stay rare up to ten million values.
BLOOM_WORDS = 2**20


class HotKeys:
    """Detects keys that are too large for one task by sampling, and splits them by salting.

    A row's salt is derived from its values and its input partition. This spreads even duplicate
    rows and, unlike a random salt, is deterministic when a task is retried.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        num_partitions = get_shuffle_partitions(rows)
        size_bytes = estimate_size_bytes(rows)
        target_fraction = (
            num_partitions * SAMPLED_BYTES_PER_PARTITION / size_bytes
            if size_bytes
            else 1.0
        )
        fraction = min(max(target_fraction, MIN_SAMPLED_FRACTION), 1.0)
        sample = rows.select(F.xxhash64(*keys).alias("_hot")).sample(fraction, seed=0)
        # Collect once so that both sides of a join use the same salts. The rollup adds the sample
        # size. There cannot be more hot keys than parts, which bounds the broadcast list.
        num_parts = num_partitions * PARTS_PER_PARTITION
        counts = dict(
            sample.rollup("_hot").count().orderBy(F.desc("count")).take(num_parts + 1)
        )
        avg_part_rows = counts.pop(None, 0) / num_parts
        part_rows = max(
            avg_part_rows,
            get_min_split_rows(rows) * fraction,
            MIN_SAMPLED_ROWS_PER_PART,
        )
        self._salts = {
            key_hash: math.ceil(n / part_rows)
            for key_hash, n in counts.items()
            if n > part_rows
        }
        self._types = [rows.schema[key].dataType for key in keys]

    def __bool__(self) -> bool:
        return bool(self._salts)

    def salted(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salt values in the ``_salt`` column."""
        hashable_cols = (
            quoted(field.name)
            for field in rows.schema
            if isinstance(field.dataType, HASHABLE_TYPES)
        )
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
        return self._with_salt(
            rows, keys, F.zeroifnull(F.pmod(row_hash, F.col("_salts")).cast("int"))
        )

    def replicated(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_salt(
            rows, keys, F.expr("explode(sequence(0, ifnull(_salts, 1) - 1))")
        )

    def _with_salt(
        self, rows: DataFrame, keys: Sequence[str], salt: Column
    ) -> DataFrame:
        if not self:
            return rows.withColumn(SALT_COLUMN, F.lit(0))
        values_sql = ", ".join(
            f"({key_hash}L, {num_salts})" for key_hash, num_salts in self._salts.items()
        )
        salt_counts = rows.sparkSession.sql(
            f"VALUES {values_sql} AS hot (_hot, _salts)"
        )
        key_hash = F.xxhash64(
            *(
                F.col(key).try_cast(data_type)
                for key, data_type in zip(keys, self._types)
            )
        )
        joined = rows.join(F.broadcast(salt_counts), key_hash == F.col("_hot"), "left")
        return joined.withColumn(SALT_COLUMN, salt).drop("_hot", "_salts")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a table with few rows per key.

    The lookup table is broadcast if it is known to be small enough. If the facts are that small
    instead, as in an incremental update, their keys are broadcast to prefilter the lookup table.
    Otherwise both sides are shuffled, and hot keys, including null, are salted across tasks.

    Args:
        on: Join keys common to both sides, which appear once in the result, or a mapping from
            fact columns to lookup columns. Except for common keys, column names must not overlap.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: An additional join condition.
        skewed_like: A DataFrame to sample for hot keys if ``facts`` is expensive to read twice.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    alias_to_key = {f"_key{i}": key for i, key in enumerate(key_mapping)}
    lookup = lookup.withColumns(
        {alias: F.col(key_mapping[key]) for alias, key in alias_to_key.items()}
    )
    lookup = lookup.drop(*(key for key in key_mapping if key_mapping[key] == key))
    conditions = [F.col(key) == F.col(alias) for alias, key in alias_to_key.items()]

    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif fits_broadcast(facts) and is_much_larger(lookup, facts):
        lookup = lookup.join(
            F.broadcast(facts.select(*key_mapping)), conditions, "left_semi"
        )
    else:
        use_hash_join = fits_hash_join(lookup)
        if hot_keys := HotKeys(
            facts if skewed_like is None else skewed_like, list(key_mapping)
        ):
            facts = hot_keys.salted(facts, list(key_mapping))
            lookup = hot_keys.replicated(lookup, list(alias_to_key)).withColumnRenamed(
                SALT_COLUMN, "_copy"
            )
            conditions.append(F.col(SALT_COLUMN) == F.col("_copy"))
        if use_hash_join:
            # A shuffle hash join avoids sorting the facts but cannot spill, hence the size check.
            lookup = lookup.hint("shuffle_hash")
    if where is not None:
        conditions.append(where)
    return facts.join(lookup, conditions, how).drop(*alias_to_key, SALT_COLUMN, "_copy")


def sparse_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` where few facts match. A Bloom filter lets most skip the shuffle.

    Both sides may be read more than once, so they should be materialized.
    """
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, keys, how, where)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(lookup.schema[key].dataType) for key in keys)
    )
    bloom_filter = build_bloom_filter(
        lookup.select(key_hash.alias("_digest")), "_digest"
    )
    candidates, unmatched = (
        filter_fn(facts.withColumn("_digest", key_hash), "_digest", bloom_filter).drop(
            "_digest"
        )
        for filter_fn in (probably_in, certainly_not_in)
    )
    joined = lookup_join(candidates, lookup, keys, how, where)
    keep_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def build_bloom_filter(rows: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's values, as a DataFrame of at most ``BLOOM_WORDS`` rows."""
    word_index, bitmask = _bloom_bits(column)
    return rows.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))


def probably_in(rows: DataFrame, column: str, bloom_filter: DataFrame) -> DataFrame:
    """Return rows that pass the Bloom filter, including any false positives, without a shuffle."""
    return _bloom_join(rows, column, bloom_filter, "left_semi")


def certainly_not_in(
    rows: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows rejected by the Bloom filter, the complement of ``probably_in``."""
    return _bloom_join(rows, column, bloom_filter, "left_anti")


def _bloom_join(
    rows: DataFrame, column: str, bloom_filter: DataFrame, how: str
) -> DataFrame:
    word_index, bitmask = _bloom_bits(column)
    conditions = [
        word_index == F.col("_word"),
        bitmask.bitwiseAND(F.col("_bits")) == bitmask,
    ]
    return rows.join(F.broadcast(bloom_filter), conditions, how)


def _bloom_bits(column: str) -> tuple[Column, Column]:
    """Return a value's word index in the Bloom filter and the mask of its four bits in that word."""
    hash_sql = f"xxhash64({quoted(column)})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return F.expr(f"pmod({hash_sql}, {BLOOM_WORDS})"), F.expr(bitmask_sql)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on common ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    key_to_alias = {key: f"_key{i}" for i, key in enumerate(keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_to_alias.items()
    ]
    return left.join(right.withColumnsRenamed(key_to_alias), conditions, how).drop(
        *key_to_alias.values()
    )
