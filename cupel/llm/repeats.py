"""Find the few duplicate keys in a very large dataset, such as all passage hashes of a corpus.

Records are packed into arrays before the shuffle, one row per input slice and key bucket. This
takes a fraction of the time and disk space of shuffling one row per record.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from cupel.llm.batches import (
    lists,
    is_duplicated,
    release_memory,
    find_run_boundaries,
    slice_batches,
)
from cupel.operators.sizing import estimate_size_bytes, get_shuffle_partitions

# Bytes of stored text per bucket, about a million words. Each bucket must fit in memory.
INPUT_BYTES_PER_BUCKET = 4 * 2**20


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate how many buckets ``docs`` needs, assuming at most one record per word."""
    size_bytes = estimate_size_bytes(docs)
    if size_bytes is None:
        return 64 * get_shuffle_partitions(docs)
    return min(
        max(
            math.ceil(size_bytes / INPUT_BYTES_PER_BUCKET), get_shuffle_partitions(docs)
        ),
        2**30,
    )


def find_duplicate_records(
    docs: DataFrame,
    num_buckets: int,
    extract: Callable[[pa.RecordBatch], pa.RecordBatch],
    record_schema: str,
    summarize: Callable[[pa.Table], pa.Table] = lambda records: records,
    output_schema: str | None = None,
) -> DataFrame:
    """Return every record that shares its 64-bit ``key`` with another record.

    When a key is duplicated within a slice, only one record goes to that key's bucket. The rest are
    known duplicates and are distributed evenly across buckets, so hot keys do not cause skew.

    Args:
        extract: Extracts records from a slice of ``docs``, which must have a ``text`` column.
        summarize: Aggregates one bucket's duplicate records before they are returned.
    """
    fields = StructType.fromDDL(f"{record_schema}, repeats boolean")
    packed_schema = StructType(
        [StructField(f.name, ArrayType(f.dataType)) for f in fields]
    )

    def extract_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _bucket_records(extract(batch), num_buckets)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        records = unpack(bucket)
        duplicate_mask = records["repeats"].to_numpy() | is_duplicated(
            records["key"].to_numpy()
        )
        result = summarize(records.drop_columns("repeats").filter(duplicate_mask))
        release_memory()
        return result

    return (
        docs.mapInArrow(extract_and_bucket, packed_schema.add("bucket", "integer"))
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, output_schema or record_schema)
    )


def pack(records: pa.RecordBatch, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, collecting each column into an array."""
    # A stable sort keeps each document's records together, so the columns compress well.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bounds = find_run_boundaries(bucket_ids[order])
    sorted_records = records.take(order)
    columns = {
        name: lists(sorted_records[name], bounds)
        for name in sorted_records.column_names
    }
    return pa.record_batch(
        {**columns, "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32)}
    )


def unpack(packed_rows: pa.Table) -> pa.Table:
    """Flatten packed rows back into one row per record."""
    names = packed_rows.drop_columns("bucket").column_names
    return pa.table({name: pc.list_flatten(packed_rows[name]) for name in names})


def _bucket_records(records: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    keys = records["key"].to_numpy()
    duplicate_mask = is_duplicated(keys)
    duplicate_indices = np.flatnonzero(duplicate_mask)
    extra_indices = np.delete(
        duplicate_indices, np.unique(keys[duplicate_indices], return_index=True)[1]
    )
    bucket_ids = keys % num_buckets
    if len(extra_indices):
        bucket_ids[extra_indices] = (
            bucket_ids[0]
            + np.arange(len(extra_indices)) * num_buckets // len(extra_indices)
        ) % num_buckets
    return pack(records.append_column("repeats", pa.array(duplicate_mask)), bucket_ids)
