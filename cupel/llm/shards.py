"""Write rows to sorted, sharded files in a custom format, and read them back.

Rows are range-partitioned into shards by key, and each task writes its shard as a series of files.
A file is renamed to its final name only when complete, and the manifest is committed only after
all files are. Output depends only on the rows, so a retried task rewrites identical bytes.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import count_at_most
from cupel.sources.files import Location, escape_glob

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, bytes bigint, sha256 string, records bigint, items bigint"
)

# These cap the key sample used to compute range boundaries. Larger inputs get larger shards.
MAX_SHARDS = 2**16
MAX_SAMPLED_KEYS = 2**20
SAMPLED_KEYS_PER_SHARD = 512
MIN_SHARD_BYTES = 2**20


class Chunk(NamedTuple):
    """Bytes that must not be split across files, with their record and item (e.g. token) counts."""

    data: bytes
    records: int
    items: int


def compute_range_boundaries(
    sizes: DataFrame, shard_bytes: int, min_shards: int
) -> list[int]:
    """Return the ``key`` boundaries that split rows into shards of roughly equal total ``bytes``.

    Keys are sampled by hash, so unlike Spark's range partitioning, the result is deterministic.
    """
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    target_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    n_shards = min(target_shards, total_bytes // MIN_SHARD_BYTES, MAX_SHARDS)
    if n_shards < 2:
        return []
    bytes_per_key = max(
        total_bytes // min(SAMPLED_KEYS_PER_SHARD * n_shards, MAX_SAMPLED_KEYS), 1
    )
    sample = sizes.filter(
        F.pmod(F.xxhash64("key"), F.lit(bytes_per_key)) < F.col("bytes")
    )
    keys = sample.agg(F.sort_array(F.collect_set("key"))).first()[0]
    return sorted(
        {keys[len(keys) * i // n_shards] for i in range(1, n_shards)} if keys else ()
    )


def write_shards(
    rows: DataFrame,
    sort_columns: Sequence[str],
    boundaries: Sequence[int],
    folder: str,
    suffix: str,
    file_bytes: int,
    encode: Callable[[Iterable[pa.RecordBatch]], Iterator[Chunk]],
    preamble: Callable[[str], bytes],
) -> DataFrame:
    """Write ``rows`` to a new or empty ``folder`` and return the manifest, with one row per file.

    Reading the files in name order yields the rows sorted by ``sort_columns``, nulls first.

    Args:
        boundaries: The result of ``compute_range_boundaries`` for the first sort column.
        file_bytes: Maximum file size. Only a file with a single chunk may exceed it.
        encode: Encodes the batches of one shard as chunks.
        preamble: Returns the header bytes for a given file name.
    """
    target = Location(rows.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    path = target.make_folder().path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            name_template = f"part-{first['_shard'][0].as_py():05d}-{{:05d}}{suffix}"
            for entry in _write_rolling_files(
                path,
                name_template,
                encode(chain([first], batches)),
                file_bytes,
                preamble,
            ):
                yield pa.RecordBatch.from_pylist([entry])

    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").try_cast(
        "array<bigint>"
    )
    manifest = (
        rows.withColumn(
            "_shard",
            count_at_most(boundary_array, F.col(sort_columns[0]), len(boundaries)),
        )
        .repartitionById(len(boundaries) + 1, "_shard")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    with target.draft_of(target / MANIFEST) as staging:
        manifest.write.parquet(staging.path)
    return read_manifest(rows.sparkSession, path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the committed files, each with its full ``path``. Unlisted files are orphans."""
    path = Location(spark, folder).path
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{escape_glob(path)}/{MANIFEST}"
    )
    return manifest.withColumn("path", F.concat(F.lit(f"{path}/"), "file"))


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest so that its files are read in parallel."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")


def open_file(path: str) -> pa.NativeFile:
    """Open a file listed in a manifest for reading within a task."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=2**20)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_rolling_files(
    folder: str,
    names: str,
    chunks: Iterator[Chunk],
    max_bytes: int,
    preamble: Callable[[str], bytes],
) -> Iterator[dict]:
    """Write chunks to numbered files, rolling over when the next chunk would not fit."""
    fs, root = _resolve_filesystem(folder)
    chunk, file_index = next(chunks, None), 0
    while chunk:
        name = names.format(file_index)
        header = preamble(name)
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        digest = hashlib.sha256(header)
        size = len(header)
        records = 0
        items = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(header)
            while chunk and (not records or size + len(chunk.data) <= max_bytes):
                file.write(chunk.data)
                digest.update(chunk.data)
                size += len(chunk.data)
                records += chunk.records
                items += chunk.items
                chunk = next(chunks, None)
        fs.move(temp_path, f"{root}/{name}")
        yield dict(
            file=name,
            bytes=size,
            sha256=digest.hexdigest(),
            records=records,
            items=items,
        )
        file_index += 1
