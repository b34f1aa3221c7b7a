from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cupel.llm import shards
from cupel.llm.plans import WORD_VOCABULARY
from cupel.llm.range_coder import MAX_ID, compress, decompress
from cupel.llm.token_files import read_token_files, write_token_files
from cupel.llm.word_encoder import WordEncoder, get_vocabulary_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_byte_bpe import EDGE_CASE_TEXTS, encode_by_word


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def whole(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, whole, texts):
    assert encode_by_word(encoder, texts) == list(map(whole, texts))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ID), max_size=80))
def test_range_coder_round_trip(ids):
    assert decompress(compress(np.array(ids, np.int32))).tolist() == ids


def bits_per_id(ids):
    compressed = compress(ids)
    assert np.array_equal(decompress(compressed), ids)
    return 8 * len(compressed) / len(ids)


def test_each_context_model_order_meets_compression_target():
    rng, size = np.random.default_rng(0), 200_003
    assert bits_per_id(rng.integers(256, size=size)) < 8.2
    assert bits_per_id(rng.geometric(0.5, size)) < 2.4
    assert bits_per_id(np.resize(rng.permutation(1000), size)) < 0.6
    # Each of the 200 IDs has many successors in this cycle, but almost every bigram has only one.
    assert bits_per_id(np.resize(rng.integers(200, size=2000), size)) < 1.2
    assert bits_per_id(np.zeros(size, np.int32)) < 0.1


def test_compress_rejects_out_of_range_ids():
    with pytest.raises(ValueError):
        compress(np.array([MAX_ID + 1]))


def test_files_contain_all_documents_in_id_order(
    spark, tmp_path, tokenizer_file, whole, monkeypatch
):
    monkeypatch.setattr(shards, "MIN_SHARD_BYTES", 60_000)
    rows = [
        (n * 37 % 101 - 50, generate_text(n, 150), "a") for n in range(100)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "token files")
    docs = documents(spark, rows)
    manifest = write_token_files(
        docs, output_dir, tokenizer_file, 2, block_ids=9000, file_bytes=9000
    )
    assert manifest.count() > 3

    expected, offset = [], 0
    for doc_id, text, _ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = whole(text or "") + [2]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    actual = read_token_files(spark, output_dir).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda data: data[:-1] + bytes([data[-1] ^ 1]), "checksum"),
        (lambda data: data[:8], "lists"),
    ],
)
def test_read_detects_corrupt_files(spark, tmp_path, tokenizer_file, damage, complaint):
    write_token_files(
        documents(spark, [(1, generate_text(1, 50), "a")]),
        str(tmp_path),
        tokenizer_file,
        2,
    )
    [file] = tmp_path.glob("*.tokens")
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(PythonException, match=complaint):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path, tokenizer_file):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_file, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
