"""Test the built-in corpus plans on the sample tables against SQL or Python reference results."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from cupel.llm import plans, plans_sql
from cupel.llm.word_encoder import get_vocabulary_path
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.test_byte_bpe import build_tiktoken_encoder
from tests.llm.test_passages import brute_force_passage_removal

SQL_BY_PLAN = {
    plans.jaccard_groups: plans_sql.SHINGLE_GROUPS,
    plans.boilerplate_lines: plans_sql.TEXTS_WITHOUT_BOILERPLATE,
    plans.warc_archive: plans_sql.ARCHIVED_PAGES,
}

# Matches the PII and credential formats that appear in the sample documents.
PII_PATTERN = re.compile(
    r"\S+@\S+com|(?:\d+\.){3}\d+|555-\d{4}|\b\d{16}\b|AKIA\w+|[0-9a-f]{18,}"
)


@pytest.fixture(scope="module")
def texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(sorted(collect_rows(table)))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_sql(spark, medium_dir, plan):
    assert_matches_sql(plan(spark, medium_dir), SQL_BY_PLAN[plan], medium_dir)


@pytest.mark.parametrize("plan", [plans.source_mix, plans.host_quality])
def test_mixing_and_quality_plans_use_no_python_udfs(
    spark, small_dir, texts, monkeypatch, plan
):
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        physical_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = plan(spark, small_dir)
    assert result.count() == len(texts)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian",
        "".join(physical_plans) + get_physical_plan(result),
    )


def test_replaces_all_pii_and_leaves_clean_texts_unchanged(spark, small_dir, texts):
    for doc_id, text, n_entities in plans.pii_surrogates(spark, small_dir).collect():
        pii_values = PII_PATTERN.findall(texts[doc_id])
        assert n_entities == len(pii_values)
        assert (
            not any(map(text.__contains__, pii_values))
            if pii_values
            else text == texts[doc_id]
        )


def test_byte_level_digests(spark, small_dir, texts):
    encoded = map(build_tiktoken_encoder(), texts.values())
    assert_same_rows(
        plans.byte_bpe_round_trip(spark, small_dir),
        (
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
            for (doc_id, text), ids in zip(texts.items(), encoded)
        ),
    )


def test_passage_digests(spark, small_dir, texts):
    expected = brute_force_passage_removal(list(texts.items()), 100)
    assert_same_rows(
        plans.repeated_passages(spark, small_dir),
        (
            (*counts, len(spans), sha256(retained_bytes))
            for *counts, spans, retained_bytes in expected
        ),
    )


def test_token_archive_checksums(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(plans.WORD_VOCABULARY))
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    )
    ids = [np.array([*token_ids, 2], "<u4") for token_ids in encoded]
    assert_same_rows(
        plans.token_archive(spark, small_dir),
        zip(
            texts,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        ),
    )
