"""Byte-level BPE: encode text to token ids with character offsets, and decode ids losslessly."""

import base64
import json
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cupel.llm.batches import (
    to_binary_array,
    lists,
    lengths_to_offsets,
    slice_batches,
    flatten_text_bytes,
)
from cupel.llm.corpus import repartition_if_small
from cupel.llm.word_encoder import WordEncoder

# The pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def bytes_to_unicode() -> dict[int, int]:
    """Map each byte to the code point that represents it in a vocabulary.

    Visible Latin-1 characters map to themselves; the rest get consecutive code points from 256.
    """
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + n for n, byte in enumerate(invisible_bytes)
    }


class ByteVocabulary:
    """A byte-level tokenizer's JSON ``definition`` and the byte sequence for each token id."""

    def __init__(self, definition: str):
        self.definition = definition
        id_to_token = {
            id_: token
            for token, id_ in json.loads(definition)["model"]["vocab"].items()
        }
        byte_decoder = {
            code_point: byte for byte, code_point in bytes_to_unicode().items()
        }
        self.spellings = pa.array(
            (
                id_to_token[id_].translate(byte_decoder).encode("latin-1")
                if id_ in id_to_token
                else None
            )
            for id_ in range(max(id_to_token) + 1)
        )


@cache
def vocabulary_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
    """Build a vocabulary from a tiktoken-format file of base64 tokens and their ranks."""
    pairs = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    byte_encoder = bytes_to_unicode()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
        for token, rank in pairs
    }
    merges = filter(
        None, (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    )
    tokenizer = Tokenizer(models.BPE(ranks, list(merges), ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return ByteVocabulary(tokenizer.to_str())


def encode_texts(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids``, and character offsets ``starts`` and ``ends``.

    If a character is split across tokens, each token's span includes it. No special tokens are
    added and texts are never truncated. Null and empty texts produce empty lists. Rows are
    processed independently, so null or duplicate document ids pass through. Other columns are
    ignored, and empty input returns no rows.
    """
    definition = vocabulary.definition
    char_counts, starts_mid_char = _character_counts(vocabulary.spellings)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or WordEncoder(definition)
            ids, row_offsets = encoder.encode(batch["text"])
            char_offsets = lengths_to_offsets(char_counts[ids]).astype(np.int32)
            doc_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
            columns = {
                "ids": ids,
                "starts": char_offsets[:-1] - doc_starts - starts_mid_char[ids],
                "ends": char_offsets[1:] - doc_starts,
            }
            list_columns = {
                name: lists(values, row_offsets) for name, values in columns.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **list_columns})

    return repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).mapInArrow(
        encode, "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"
    )


def decode_ids(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into ``decoded`` bytes and ``text``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers. Bytes are concatenated before
    UTF-8 decoding, so characters split across tokens are preserved. If a list starts or ends
    mid-character, ``decoded`` keeps the partial bytes and ``text`` shows U+FFFD.

    Null lists are treated as empty, and null ids are skipped. An out-of-vocabulary id raises an
    error. Rows are processed independently, other columns are ignored, and empty input returns no
    rows.
    """
    token_bytes = vocabulary.spellings

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 2**19):
            raw_ids = batch["ids"].flatten()
            row_offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            row_offsets = lengths_to_offsets(
                raw_ids.is_valid().to_numpy(zero_copy_only=False)
            )[row_offsets]
            ids = raw_ids.drop_null()
            data, token_offsets = flatten_text_bytes(token_bytes.take(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "packed_ids": to_binary_array(
                        ids.to_numpy().astype("<u4"), 4 * row_offsets
                    ),
                    "decoded": to_binary_array(data, token_offsets[row_offsets]),
                }
            )

    return (
        df.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
        .mapInArrow(decode, "doc_id bigint, packed_ids binary, decoded binary")
        .withColumn("text", F.make_valid_utf8(F.col("decoded").cast("string")))
    )


def _find_last_merge(token: str, ranks: Mapping[str, int]) -> tuple[str, str] | None:
    """Return the final BPE merge pair that produces ``token``, or None if there is none.

    A token only forms where no merge has crossed its boundaries, so its merge sequence is the same
    in context as in isolation.
    """
    parts = list(token)
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts) if len(parts) == 2 else None


def _character_counts(token_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return how many characters start in each token, and whether it starts mid-character."""
    data, offsets = flatten_text_bytes(token_bytes)
    is_continuation = data & 0xC0 == 0x80
    return (
        np.diff(lengths_to_offsets(~is_continuation)[offsets]).astype(np.int32),
        is_continuation[offsets[:-1]],
    )
