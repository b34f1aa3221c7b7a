"""Deduplicate passages across a corpus with sharded suffix arrays, keeping first occurrences.

A suffix array of the whole corpus is too large for one task. Texts are instead split into
overlapping pieces so that equal windows always land in the same shard (see ``cupel.llm.windows``):

1. Shuffle only the anchor hashes. A piece with a unique anchor cannot contain duplicates.
2. Fetch the bytes of the remaining pieces, and split groups that are too large for one task.
3. Build suffix arrays of each task's groups and emit every window after its first occurrence.
4. Join the duplicate spans back to their documents and remove them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import release_memory, slice_batches
from cupel.llm.corpus import (
    evaluate_once,
    repartition_if_small,
    materialize_and_clean_up,
)
from cupel.llm.repeats import estimate_bucket_count, find_duplicate_records
from cupel.llm.windows import (
    POSITION_COLUMNS,
    cut_spans,
    find_pieces,
    find_duplicate_spans,
)
from cupel.operators.joins import lookup_join
from cupel.operators.sizing import get_min_split_rows

DOCUMENT_KEY = ["doc_id", "variant"]

# A skewed group is split into pieces of eight windows, then into single windows if still skewed.
FIRST_BAND_WIDTH = 8

# Overlap makes pieces larger than their texts, so shards run in passes that free shuffle files.
NUM_PASSES = 3


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. Returns each row's
    ``doc_id``, ``n_bytes``, ``n_removed``, removed UTF-8 byte ``spans``, and ``kept`` bytes.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id cannot be
    ordered, so they are kept intact and excluded from matching. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("The length must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    )
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    num_buckets = estimate_bucket_count(docs)
    candidates = find_duplicate_records(
        repartition_if_small(texts_with_id),
        num_buckets,
        partial(find_pieces, length=length),
        "key bigint, doc_id bigint, variant int, start int, windows tinyint, lead tinyint",
    )
    pieces = _split_skewed_groups(
        _with_piece_bytes(_with_salt_counts(candidates), texts_with_id, length), length
    )

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        shard_spans = find_duplicate_spans(shard, length)
        release_memory()
        return shard_spans

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(cut_spans, slice_batches(batches, "text"))

    def run_pass(pass_index: int) -> DataFrame:
        shards = pieces.withColumn("shard", F.pmod("key", F.lit(num_buckets)))
        pass_shards = shards.filter(F.col("shard") % NUM_PASSES == pass_index).groupBy(
            "shard"
        )
        return materialize_and_clean_up(
            pass_shards.applyInArrow(
                find_shard_duplicates, "doc_id long, variant int, span long"
            ),
            "matches",
        )

    duplicate_spans = reduce(DataFrame.union, map(run_pass, range(NUM_PASSES)))
    spans = duplicate_spans.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    spans = materialize_and_clean_up(
        spans.agg(F.collect_list("span").alias("spans")), "spans"
    )
    return lookup_join(texts, spans, DOCUMENT_KEY).mapInArrow(
        remove_spans,
        "doc_id bigint, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, stop: bigint>>, kept binary",
    )


def _with_piece_bytes(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each piece, processing at most 64 KiB of a text at a time."""
    pieces_by_chunk = (
        candidates.withColumn("stretch", F.shiftright("start", 16))
        .repartition(*DOCUMENT_KEY, "stretch")
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.collect_set(F.struct("key", "start", "windows", "lead", "salts")).alias(
                "pieces"
            )
        )
    )

    def extract_pieces(text_bytes: Column) -> Column:
        def with_bytes(piece: Column) -> Column:
            size = piece["windows"].cast("int") + (length - 1)
            return piece.withField(
                "bytes", F.substring(text_bytes, piece["start"] + 1, size)
            )

        return F.transform("pieces", with_bytes)

    pieces = lookup_join(
        texts,
        materialize_and_clean_up(pieces_by_chunk, "anchors"),
        DOCUMENT_KEY,
        "inner",
    ).select(
        *DOCUMENT_KEY,
        F.inline(evaluate_once(F.col("text").cast("binary"), extract_pieces)),
    )
    return materialize_and_clean_up(
        pieces.select(
            "key", *POSITION_COLUMNS, F.col("lead").cast("int"), "salts", "bytes"
        ),
        "pieces",
    )


def _with_salt_counts(pieces: DataFrame) -> DataFrame:
    """Add ``salts``, the salt count that splits a key into task-sized groups; null if not skewed."""
    pieces = materialize_and_clean_up(pieces, "keyed")
    salt_count = F.ceil(F.count("*") / get_min_split_rows(pieces)).alias("salts")
    skewed_keys = materialize_and_clean_up(
        pieces.groupBy("key").agg(salt_count).filter("salts > 1"), "crowds"
    )
    return lookup_join(pieces, skewed_keys, ["key"])


def _split_skewed_groups(pieces: DataFrame, length: int) -> DataFrame:
    """Re-key the pieces so that every group has a bounded size.

    A common passage, such as one in a third of all documents, causes skew. Its identical pieces
    are grouped by salted key, where all but the earliest are detected as duplicates. Only the
    earliest continue, split into narrower bands keyed on more bytes, until no group is skewed.
    """
    levels = []
    for width in chain([FIRST_BAND_WIDTH], repeat(1)):
        salt = F.pmod(F.xxhash64(*POSITION_COLUMNS, F.lit(len(levels))), "salts")
        key = F.when(salt.isNull(), F.col("key")).otherwise(
            F.xxhash64("key", "bytes", salt)
        )
        salted = pieces.withColumn("key", key)
        levels.append(salted.select("key", *POSITION_COLUMNS, "bytes"))
        skewed = salted.filter("salts IS NOT NULL")
        if skewed.isEmpty():
            return reduce(DataFrame.union, levels)
        first_occurrences = skewed.groupBy("key", "lead", "bytes").agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("first")
        )
        bands = _split_into_bands(
            first_occurrences.select("first.*", "lead", "bytes"), width, length
        )
        pieces = materialize_and_clean_up(_with_salt_counts(bands), "pieces")


def _split_into_bands(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces into bands of windows whose anchors lie within the same ``width`` offsets.

    Equal windows fall into the same band. The windows in a band share all but ``width - 1`` of
    their bytes, and these common bytes around the anchor are hashed into the new key.
    """
    last_lead = f"(lead - length(bytes) + {length})"
    bands = f"sequence({last_lead} div {width}, lead div {width})"
    common_bytes = (
        f"substr(bytes, int(lead - band * {width}) + 1, {length - width + 1})"
    )
    return (
        pieces.selectExpr("*", f"explode({bands}) AS band")
        .selectExpr(
            "*",
            f"int(lead - least(lead, (band + 1) * {width} - 1)) AS first_window",
            f"int(lead - greatest({last_lead}, band * {width})) AS last_window",
        )
        .selectExpr(
            f"xxhash64(band, {common_bytes}) AS key",
            *DOCUMENT_KEY,
            "start + first_window AS start",
            "lead - first_window AS lead",
            f"substr(bytes, first_window + 1, last_window - first_window + {length}) AS bytes",
        )
    )
