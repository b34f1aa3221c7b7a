"""Pseudonymize personal data (PII) with realistic surrogates, consistently across a corpus.

Unlike placeholders, surrogates keep the text natural. An entity maps to the same surrogate
everywhere, regardless of formatting, and distinct entities never share one.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import slice_batches
from cupel.llm.corpus import repartition_if_small, materialize_and_clean_up
from cupel.llm.entities import PII_PREFILTER_PATTERN, GIVEN_NAMES, find_mentions
from cupel.llm.lookalikes import generate_surrogate, match_formatting
from cupel.operators.joins import lookup_join

ENTITY = ["kind", "value"]
SURROGATE = ["kind", "surrogate"]

SPAN_FIELDS = [("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]
SPANS_TYPE = "array<struct<start: int, stop: int, kind: string>>"
MENTIONS_TYPE = "array<struct<start: int, stop: int, kind: string, value: string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, surrogate ``spans`` and ``n_entities`` per row.

    Names, email and IP addresses, phone, card, bank account and social security numbers, and
    credentials are replaced. The result is deterministic for a given ``key`` and corpus. Keep the
    key secret: anyone who has it can verify guesses of the original values.

    Texts without mentions, including null and empty ones, are returned unchanged and not shuffled.
    Texts are scanned in full, regardless of length. Duplicate rows and null ids get no special
    handling. Other columns are ignored, and empty input returns no rows.
    """
    if not key:
        raise ValueError("The key must not be empty")
    scanned = _with_mentions(
        repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    )
    is_clean = F.size("mentions") == 0
    flagged = scanned.filter(~is_clean).withColumn(
        "row", F.monotonically_increasing_id()
    )
    flagged = materialize_and_clean_up(flagged, "flagged")
    mentions = flagged.select("row", F.inline("mentions"))
    edit = F.struct("start", "stop", *ENTITY, "surrogate")
    edits = (
        lookup_join(mentions, assign_surrogates(mentions, key), ENTITY, "inner")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )
    rewritten = _apply_surrogates(
        flagged.join(edits, "row").select("doc_id", "text", "edits")
    )
    clean = scanned.filter(is_clean).select(
        "doc_id", "text", F.array().cast(SPANS_TYPE).alias("spans")
    )
    return clean.union(rewritten).withColumn("n_entities", F.size("spans").cast("long"))


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each ``kind`` and ``value`` pair a ``surrogate`` that is unique within its kind.

    A surrogate never equals a real value in the corpus, except that one given name may replace
    another. On a collision, the smallest value keeps the surrogate and the others are retried.
    """
    pending = materialize_and_clean_up(mentions.select(*ENTITY).distinct(), "entities")
    real_values = pending.filter(~F.col("kind").isin(*GIVEN_NAMES)).toDF(*SURROGATE)
    assigned = pending.withColumn("surrogate", F.col("value")).limit(0)
    for attempt in count():
        accepted = materialize_and_clean_up(
            _generate_candidates(pending, key, attempt)
            .filter("surrogate != value")
            .join(
                real_values.union(assigned.select(*SURROGATE)), SURROGATE, "left_anti"
            )
            .groupBy(*SURROGATE)
            .agg(F.min("value").alias("value")),
            "surrogates",
        )
        assigned = assigned.unionByName(accepted)
        pending = materialize_and_clean_up(
            pending.join(accepted, ENTITY, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return assigned


def _with_mentions(texts: DataFrame) -> DataFrame:
    arrow_type = pa.list_(pa.struct([*SPAN_FIELDS, ("value", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            mentions = [[]] * len(batch)
            may_have_pii = pc.match_substring_regex(
                batch["text"], PII_PREFILTER_PATTERN
            ).fill_null(False)
            for row in np.flatnonzero(may_have_pii):
                mentions[row] = find_mentions(batch["text"][row].as_py())
            yield batch.append_column("mentions", pa.array(mentions, arrow_type))

    return texts.mapInArrow(
        scan, f"doc_id bigint, text string, mentions {MENTIONS_TYPE}"
    )


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                generate_surrogate(key, attempt=attempt, **row)
                for row in batch.to_pylist()
            ]
            yield batch.append_column("surrogate", pa.array(candidates, pa.string()))

    return entities.mapInArrow(generate, "kind string, value string, surrogate string")


def _apply_surrogates(docs: DataFrame) -> DataFrame:
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts, spans = zip(
                *map(
                    _apply_edits, batch["text"].to_pylist(), batch["edits"].to_pylist()
                )
            )
            span_array = pa.array(spans, pa.list_(pa.struct(SPAN_FIELDS)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": texts, "spans": span_array}
            )

    return docs.mapInArrow(rewrite, f"doc_id bigint, text string, spans {SPANS_TYPE}")


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, value, surrogate in map(dict.values, edits):
        replacement = match_formatting(text[start:stop], kind, value, surrogate)
        parts += text[cursor:start], replacement
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = stop
        shift = shift + len(replacement) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans
