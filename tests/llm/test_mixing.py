from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    generate_text,
)


def make_corpus(counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]


def test_redistributes_excess_budget_from_capped_sources(any_spark):
    docs = documents(
        any_spark, make_corpus({"Z": 300, "a": 1, "é": 70, "🙂": 100, None: 129})
    )
    weights = assign_round_robin_weights(docs, (1, 2, 3))
    assert dict(weights.collect()) == {"Z": 1, "a": 2, "é": 3, "🙂": 1, None: 2}
    plan = plan_mix(docs, weights).collect()
    # "a" hits its cap first, and its excess takes "é" to its cap; the rest share 6,000 - 30 - 2,100 words.
    targets = {"Z": 967.5, "a": 30, "é": 2100, "🙂": 967.5, None: 1935}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, copies in {
        "Z": {0, 1},
        "a": {3},
        "é": {3},
        "🙂": {0, 1},
        None: {1, 2},
    }.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.copies for row in source_rows} == copies
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 5


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs = documents(spark, make_corpus({"a": 3000, "unlisted": 10}))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")

    def sample_doc_ids(df, seed):
        plan = plan_mix(
            df, weights, 0.1, quality=lambda _: F.col("doc_id") % 2 * 3 + 1, seed=seed
        )
        return {row.doc_id for row in plan.filter("copies > 0").collect()}

    sampled_ids = sample_doc_ids(docs, seed=0)
    assert len(sampled_ids) == 301 and max(sampled_ids) < 3000
    assert sum(doc_id % 2 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.79, abs=0.07)
    assert (
        sample_doc_ids(docs.repartition(7), seed=0)
        == sampled_ids
        != sample_doc_ids(docs, seed=1)
    )


def test_mix_matches_planned_copies_for_edge_case_rows(any_spark):
    rows = make_corpus({"a": 20}) + make_edge_case_rows() + [(1, "", "without words")]
    docs = documents(any_spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    sizes = [
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, _ in rows
    ]
    assert listed(plan, "doc_id", "size") == sort_rows(sizes)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    planned_counts = Counter(
        (r.doc_id, r.source) for r in plan.collect() for _ in range(r.copies)
    )
    assert Counter(listed(mixed, "doc_id", "source")) == planned_counts


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(
            docs, plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
        ).count()
        == 0
    )
