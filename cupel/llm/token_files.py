"""Read and write token files: token ids in ``doc_id`` order, range coded in independent blocks.

A file is ``MAGIC`` followed by blocks. Each block has a header, a document index and compressed
token ids. It holds whole documents and can be decoded independently. One checksum covers the
stored bytes, and another covers the decoded ids.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.llm.batches import to_binary_array, lengths_to_offsets, slice_batches
from cupel.llm.corpus import materialize_and_clean_up
from cupel.llm.range_coder import compress, decompress
from cupel.llm.shards import (
    Chunk,
    open_file,
    compute_range_boundaries,
    read_manifest,
    repartition_by_file,
    write_shards,
)
from cupel.llm.word_encoder import WordEncoder

MAGIC = b"CUPELTK1"

# Byte lengths of the compressed index and ids, the CRC-32 of both, and the decoded ids' CRC-32.
HEADER_FORMAT = "<IIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

TEXT_BYTES_PER_SHARD = 256 * 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    block_ids: int = 2_000_000,
    file_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Tokenize ``docs`` into a new ``folder``, in ascending ``doc_id`` order; return its manifest.

    ``tokenizer_file`` is a ``tokenizers`` JSON file compatible with ``WordEncoder``. ``eos_id`` is
    appended to each document; no other special tokens are added. A block is flushed at the first
    document boundary where it holds at least ``block_ids`` tokens.

    Null or empty text is encoded as just ``eos_id``, and long texts are never truncated. Null ids
    sort first; rows with duplicate ids are all written, ordered by text. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = materialize_and_clean_up(
        texts.selectExpr("doc_id AS key", "octet_length(text) AS bytes"), "sizes"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    boundaries = compute_range_boundaries(
        sizes, TEXT_BYTES_PER_SHARD, min_shards=parallelism
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
        encoder = WordEncoder(tokenizer_json)
        index = np.empty(0, INDEX_ENTRY)
        ids = np.empty(0, np.int32)
        for batch in slice_batches(batches, "text", 4 * 2**20):
            batch_ids, offsets = encoder.encode(batch["text"])
            index = np.concatenate(
                [index, _index(batch["doc_id"], np.diff(offsets) + 1)]
            )
            ids = np.concatenate([ids, np.insert(batch_ids, offsets[1:], eos_id)])
            while len(ids) >= block_ids:
                doc_offsets = lengths_to_offsets(index["n_tokens"])
                n_docs = np.searchsorted(doc_offsets, block_ids)
                yield _block(index[:n_docs], ids[: doc_offsets[n_docs]])
                index = index[n_docs:]
                ids = ids[doc_offsets[n_docs] :]
        if len(index):
            yield _block(index, ids)

    sort_columns = ["doc_id", "text"]
    return write_shards(
        texts,
        sort_columns,
        boundaries,
        folder,
        ".tokens",
        file_bytes,
        encode,
        lambda _: MAGIC,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, global ``start`` offset, ``n_tokens`` and ``packed_ids`` per document.

    The ids are little-endian unsigned 32-bit integers. A corrupt or truncated file raises an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_documents(
                    entry["path"], entry["start"], entry["items"]
                )

    # An unpartitioned window is fine here: the manifest has only one small row per file.
    start_offset = F.sum("items").over(Window.orderBy("file")) - F.col("items")
    return repartition_by_file(
        read_manifest(spark, folder).withColumn("start", start_offset)
    ).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    )


def _index(doc_ids: pa.Array, lengths: np.ndarray) -> np.ndarray:
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), is_null, lengths], INDEX_ENTRY
    )


def _block(index: np.ndarray, ids: np.ndarray) -> Chunk:
    compressed_index = zlib.compress(index.tobytes())
    compressed_ids = compress(ids)
    checksums = zlib.crc32(compressed_index + compressed_ids), zlib.crc32(
        ids.astype("<u4")
    )
    header = struct.pack(
        HEADER_FORMAT, len(compressed_index), len(compressed_ids), *checksums
    )
    return Chunk(header + compressed_index + compressed_ids, len(index), len(ids))


def _read_documents(
    path: str, start: int, expected_count: int
) -> Iterator[pa.RecordBatch]:
    position = start
    with open_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        while len(header := file.read(HEADER_BYTES)) == HEADER_BYTES:
            index_bytes, ids_bytes, body_checksum, ids_checksum = struct.unpack(
                HEADER_FORMAT, header
            )
            body = file.read(index_bytes + ids_bytes)
            if zlib.crc32(body) != body_checksum:
                raise ValueError(f"{path} has a block that fails its checksum")
            ids = decompress(body[index_bytes:])
            if zlib.crc32(ids) != ids_checksum:
                raise ValueError(f"{path} has a block whose ids fail their checksum")
            index = np.frombuffer(zlib.decompress(body[:index_bytes]), INDEX_ENTRY)
            offsets = lengths_to_offsets(index["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        index["doc_id"].copy(), mask=index["is_null"].copy()
                    ),
                    "start": position + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "packed_ids": to_binary_array(ids, 4 * offsets),
                }
            )
            position += len(ids)
    if position - start != expected_count:
        raise ValueError(
            f"{path} holds {position - start} ids, but its manifest lists {expected_count}"
        )
