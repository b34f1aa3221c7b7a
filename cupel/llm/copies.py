"""Distinguish lines repeated by duplicate documents from lines shared by unrelated documents.

Each text is compared with the most duplicated text containing the same line, so the cost is linear
rather than quadratic in the number of line mentions.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import slice_batches
from cupel.llm.corpus import (
    ROW_KEY,
    row_key,
    repartition_if_small,
    materialize_and_clean_up,
)
from cupel.operators.joins import lookup_join, sparse_join

ORIGINAL_KEY = ["original_id", "original_content"]

# Minimum word-bigram Jaccard similarity for a near-duplicate, over either the full texts or only
# the lines that differ. The latter can be lower because a shared footer does not contribute to it.
OVERALL_SIMILARITY_THRESHOLD = 0.8
EDITED_SIMILARITY_THRESHOLD = 0.5

PROFILE_CACHE_SIZE = 32

TextProfile = tuple[set[bytes], set[tuple[bytes, bytes]]]


def filter_original_mentions(
    docs: DataFrame, mentions: DataFrame, site_column: str
) -> DataFrame:
    """Return the ``line`` and ``site`` of ``mentions``, excluding exact and near-duplicate texts.

    Among identical texts with a non-null site, the row with the smallest id is the original.
    """
    first_row = F.min(
        F.struct(*row_key(), F.col(site_column).cast("string").alias("site"))
    )
    unique_docs = materialize_and_clean_up(
        docs.filter(F.col(site_column).isNotNull())
        .groupBy(F.unhex(F.md5("text")))
        .agg(first_row.alias("row"), (-F.count("*")).alias("rank"))
        .select("row.*", "rank"),
        "versions",
    )
    lines = mentions.select(*ROW_KEY, "line")
    ranked_mentions = materialize_and_clean_up(
        lookup_join(lines, unique_docs, ROW_KEY, "inner"), "held"
    )
    originals = materialize_and_clean_up(
        ranked_mentions.groupBy("line")
        .agg(F.min(F.struct("rank", *ROW_KEY)).alias("row"))
        .select("line", "row._id", "row._content")
        .toDF("line", *ORIGINAL_KEY),
        "originals",
    )
    candidate_pairs = (
        lookup_join(ranked_mentions, originals, ["line"], "inner")
        .filter(F.struct(*ROW_KEY) != F.struct(*ORIGINAL_KEY))
        .select(*ROW_KEY, *ORIGINAL_KEY)
        .distinct()
    )
    near_duplicates = _find_near_duplicates(
        docs.select(*row_key(), "text"),
        materialize_and_clean_up(candidate_pairs, "pairs"),
    )
    return materialize_and_clean_up(
        lookup_join(ranked_mentions, near_duplicates, ROW_KEY, "left_anti").select(
            "line", "site"
        ),
        "own",
    )


def _find_near_duplicates(texts: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Return the row keys of texts that are near-duplicates of an original they are paired with."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_profile = lru_cache(PROFILE_CACHE_SIZE)(_build_text_profile)
        for batch in slice_batches(batches, "text"):
            text_columns = (
                batch[name].cast(pa.large_binary()) for name in ("text", "original")
            )
            is_duplicate = [
                _is_near_duplicate(get_profile(a.as_py()), get_profile(b.as_py()))
                for a, b in zip(*text_columns)
            ]
            yield batch.select(ROW_KEY).filter(pa.array(is_duplicate, pa.bool_()))

    original_keys = materialize_and_clean_up(
        candidate_pairs.select(*ORIGINAL_KEY).distinct().toDF(*ROW_KEY), "wanted"
    )
    originals = sparse_join(texts, original_keys, ROW_KEY, "left_semi").dropDuplicates(
        ROW_KEY
    )
    originals = materialize_and_clean_up(
        originals.toDF(*ORIGINAL_KEY, "original"), "texts"
    )
    candidate_texts = sparse_join(
        repartition_if_small(texts), candidate_pairs, ROW_KEY, "inner"
    )
    text_pairs = lookup_join(
        candidate_texts, originals, ORIGINAL_KEY, "inner", skewed_like=candidate_pairs
    )
    return materialize_and_clean_up(
        text_pairs.mapInArrow(compare_pairs, "_id bigint, _content bigint").distinct(),
        "copies",
    )


def _build_text_profile(text: bytes) -> TextProfile:
    lines = {line.strip() for line in text.lower().split(b"\n")}
    return lines, _extract_bigrams(lines)


def _extract_bigrams(lines: Iterable[bytes]) -> set[tuple[bytes, bytes]]:
    """Return the word bigrams within each line, padding the line start with an empty token."""
    return set(chain.from_iterable(pairwise([b"", *line.split()]) for line in lines))


def _is_near_duplicate(left: TextProfile, right: TextProfile) -> bool:
    (left_lines, left_bigrams), (right_lines, right_bigrams) = left, right
    intersection_size = len(left_bigrams & right_bigrams)
    union_size = len(left_bigrams) + len(right_bigrams) - intersection_size
    if intersection_size >= OVERALL_SIMILARITY_THRESHOLD * union_size:
        return True
    unchanged_count = len(_extract_bigrams(left_lines & right_lines))
    return intersection_size - unchanged_count >= EDITED_SIMILARITY_THRESHOLD * (
        union_size - unchanged_count
    )
