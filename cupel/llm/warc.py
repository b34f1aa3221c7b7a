"""Archive web pages as byte-for-byte reproducible WARC files."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.batches import SLICE_SIZE, slice_batches
from cupel.llm.corpus import materialize_and_clean_up
from cupel.llm.shards import (
    Chunk,
    open_file,
    compute_range_boundaries,
    read_manifest,
    repartition_by_file,
    write_shards,
)
from cupel.llm.warc_records import (
    Capture,
    info_record,
    build_page_record,
    read_pages,
    sha256,
)
from cupel.operators.joins import lookup_join

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, payload binary, file string"
)

# Sharding depends only on the input pages, not on the cluster that writes them.
PAYLOAD_BYTES_PER_SHARD = 4 * 2**30
MIN_SHARDS = 32
HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per page to a new ``folder`` in ``page_id`` order; return its manifest.

    The payload is ``html`` in UTF-8. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the smallest id gets a response record and the others get revisit records. Files
    roll over before exceeding ``file_bytes`` compressed. ``date`` is every record's capture time.

    Null html becomes an empty payload, pages are never truncated, and a missing URL becomes
    ``about:blank``. Pages with a null id sort first and are never revisit targets. Each duplicate
    row gets a record, and rows that tie for the smallest id are all responses. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    captures = pages.select(F.col("page_id").cast("long"), "url", payload)
    index = materialize_and_clean_up(
        captures.selectExpr(
            "page_id", "url", "length(payload) AS bytes", "sha2(payload, 256) AS digest"
        ),
        "digests",
    )
    sizes = index.select(
        F.col("page_id").alias("key"), (index.bytes + HEADER_BYTES).alias("bytes")
    )
    boundaries = compute_range_boundaries(sizes, PAYLOAD_BYTES_PER_SHARD, MIN_SHARDS)
    # A marker's null payload sorts it just before its page, which avoids shuffling payloads to join.
    revisit_markers = _find_revisits(index.where(index.bytes >= min_revisit_bytes))
    return write_shards(
        captures.unionByName(revisit_markers, allowMissingColumns=True),
        ["page_id", "payload", "url"],
        boundaries,
        folder,
        ".warc.gz",
        file_bytes,
        encode=partial(_records, date=date),
        preamble=partial(info_record, date=date),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ``write_warc`` archive, one row per page. A corrupt or truncated file raises an error.

    Revisits have a null ``payload`` but keep its size and digest. ``refers_to`` is the original's id.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                for rows in _read_page_batches(entry):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_by_file(read_manifest(spark, folder)).mapInArrow(
        parse, RECORD_SCHEMA
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``digest`` and ``original`` of each page with a duplicate payload."""
    capture = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = index.groupBy("digest").agg(
        F.min(capture).alias("original"), F.count("*").alias("n")
    )
    duplicated = materialize_and_clean_up(
        originals.where("n > 1 AND original IS NOT NULL"), "originals"
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    matched = lookup_join(index, duplicated, ["digest"], "inner", is_revisit)
    return matched.select("page_id", "digest", "original")


def _records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[Chunk]:
    page_id, originals = None, {}
    for batch in slice_batches(batches, "payload"):
        for row in batch.to_pylist():
            if row["page_id"] != page_id:
                page_id, originals = row["page_id"], {}
            if row["payload"] is None:
                originals[row["digest"]] = Capture(**row["original"])
                continue
            page = Capture(page_id, row["url"])
            digest = sha256(row["payload"])
            record = build_page_record(
                page, row["payload"], digest, date, originals.get(digest)
            )
            yield Chunk(record, 1, len(row["payload"]))


def _read_page_batches(entry: dict) -> Iterator[list[dict]]:
    """Yield the pages of a manifest entry's file in batches of bounded size."""
    rows, batch_bytes, n_pages = [], 0, 0
    with open_file(entry["path"]) as file:
        for n_pages, page in enumerate(read_pages(file), 1):
            rows.append(page | {"file": entry["file"]})
            batch_bytes += page["payload_bytes"] + HEADER_BYTES
            if batch_bytes >= SLICE_SIZE:
                yield rows
                rows, batch_bytes = [], 0
    if n_pages != entry["records"]:
        raise ValueError(
            f"{entry['path']} holds {n_pages} pages, not the {entry['records']} listed"
        )
    yield rows
