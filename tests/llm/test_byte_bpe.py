import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import word_encoder
from cupel.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    vocabulary_from_ranks,
)
from cupel.llm.plans import BYTE_VOCABULARY
from cupel.llm.word_encoder import WordEncoder, get_vocabulary_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    generate_text,
)

CHARACTERS = " \n\t\r.,'aZ1é漢🙂Σ\x1c\x85\xa0\u0301\u2003\u3000"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "the", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_from_ranks(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return WordEncoder(vocabulary.definition)


@pytest.fixture(scope="module")
def by_ranks():
    return build_tiktoken_encoder()


def build_tiktoken_encoder():
    pairs = map(
        bytes.split,
        Path(get_vocabulary_path(BYTE_VOCABULARY)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    options = dict(pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding("ranks", **options).encode_ordinary


def encode_by_word(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_word_encoder_matches_tiktoken(encoder, by_ranks, texts):
    assert encode_by_word(encoder, texts) == list(map(by_ranks, texts))


def test_cache_eviction_preserves_token_ids(encoder, by_ranks, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_BYTES", 100)
    for text in (generate_text(seed, 50, vocabulary=60) for seed in range(3)):
        assert encode_by_word(encoder, [text]) == [by_ranks(text)]


def test_edge_case_rows_round_trip_with_correct_offsets(spark, vocabulary, by_ranks):
    rows = make_edge_case_rows() + [(1, "a" * 5000, "a"), (2, "Привет, мир. 𝔘𝔫𝔦 ", "a")]
    encoded_df = encode_texts(documents(spark, rows), vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert sort_rows(
        (row.doc_id, row.ids, list(zip(row.starts, row.ends)))
        for row in encoded_df.collect()
    ) == sort_rows(
        (doc_id, by_ranks(text or ""), tokenizer.encode(text or "").offsets)
        for doc_id, text, _ in rows
    )
    decoded_rows = listed(decode_ids(encoded_df, vocabulary), "doc_id", "text")
    assert decoded_rows == sort_rows((doc_id, text or "") for doc_id, text, _ in rows)


def test_decoding_partial_character_preserves_bytes(spark, vocabulary, by_ranks):
    ids = by_ranks("a𓀀")
    rows = [(1, ids[:-1]), (2, ids[-1:]), (3, None), (4, [None, ids[0]])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    head, tail, null_array, null_element = (
        decode_ids(df, vocabulary).orderBy("doc_id").collect()
    )
    assert head.decoded + tail.decoded == "a𓀀".encode()
    assert (head.text, tail.text, null_array.text, null_element.text) == (
        "a�",
        "�",
        "",
        "a",
    )


def test_empty_table(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )
