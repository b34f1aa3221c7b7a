import random
from collections import Counter

import pytest

from cupel.llm.quality import (
    MAX_PRIOR_STRENGTH,
    drop_rejected,
    fit_prior,
    evaluate_quality,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    generate_text,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_python_reference(any_spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "#", "🙂 ", "\r\n", "<|> "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 8], k=n)) for n in range(150)]
    repeated_phrase = generate_text("echo", 9)
    texts += [
        f"{repeated_phrase} {generate_text('between', n)} {repeated_phrase}"
        for n in (41, 42)
    ]
    texts += [generate_text(1, 19), generate_text(1, 20), "x " * 8, "x " * 9]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_rows()
    quality_df = evaluate_quality(documents(any_spark, rows))
    expected = sort_rows(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text, _ in rows
    )
    assert listed(quality_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected


def test_rejects_host_only_with_sufficient_evidence(any_spark):
    host_counts = {"spam": (40, 36), "tiny": (3, 2), None: (10, 9)}
    host_counts |= {f"good{n}": (30, n) for n in range(8)}
    doc_labels = [
        (host, n < n_bad)
        for host, (n_docs, n_bad) in host_counts.items()
        for n in range(n_docs)
    ]
    rows = [
        (n, "short" if is_bad else generate_text(n, 30), host)
        for n, (host, is_bad) in enumerate(doc_labels)
    ]
    docs = documents(any_spark, rows)
    accepted_df = drop_rejected(docs, evaluate_quality(docs))
    assert accepted_df.columns == docs.columns
    expected = [row for row in rows if row[1] != "short" and row[2] != "spam"]
    assert listed(accepted_df, "doc_id", "text", "source") == sort_rows(expected)


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    doc_counts = [rng.choice([2, 20, 200]) for _ in range(4000)]
    host_counts = [
        (n, rng.binomialvariate(n, rng.betavariate(3, 12))) for n in doc_counts
    ]
    prior = fit_prior(
        spark.createDataFrame(host_counts, "documents long, failures long")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.02)
    assert prior.strength == pytest.approx(15, rel=0.3)
    equal_rates_df = spark.createDataFrame(
        [(10, 1), (20, 2)], "documents long, failures long"
    )
    assert fit_prior(equal_rates_df).strength == MAX_PRIOR_STRENGTH


def test_empty_table(spark):
    docs = documents(spark, [])
    assert drop_rejected(docs, evaluate_quality(docs)).count() == 0
