import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.passages import remove_repeated_passages
from cupel.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


@settings(max_examples=500, deadline=None)
@given(st.binary(max_size=40) | st.lists(st.integers(0, 2), max_size=120).map(bytes))
def test_suffix_array_matches_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def brute_force_passage_removal(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=lambda row: row[0] or 0):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            len(data),
            sum(removal_mask),
            [(r[0], r[-1] + 1) for r in runs],
            retained_bytes,
        )
    return sort_rows((row[0], *results[row[:2]]) for row in rows)


def run_passage_removal(spark, rows, length):
    return sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in remove_repeated_passages(documents(spark, rows), length).collect()
    )


def test_duplicates_shared_passages_and_periodic_text_match_brute_force(any_spark):
    base = generate_text("base", 300)
    passage = generate_text("passage", 30)
    texts = [base, base, *(replace_random_words(base, n, n) for n in range(1, 9))]
    texts += [
        f"{generate_text(n, 25, 3)} {passage} {generate_text(-n, 25, 3)}"
        for n in range(1, 40)
    ]
    texts += [f"({base[200:299]})", f"[{base[400:500]}]", base[:60], base[60:120]]
    texts += ["a" * 99, "a" * 100, "a" * 700, "b" * 101, "é🙂" * 90, "xyz " * 200]
    ids = random.Random(0).sample(range(-30, 100), len(texts))
    rows = [
        (doc_id, text, "a") for doc_id, text in zip(ids, texts)
    ] + make_edge_case_rows()
    rows += [(None, base, "a"), (500, base, "a"), (500, base, "a")]
    assert run_passage_removal(any_spark, rows, 100) == brute_force_passage_removal(
        rows, 100
    )


@pytest.mark.parametrize("length", [1, 9, 20])
def test_short_strings_over_small_alphabet_match_brute_force(large_spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aaab", k=5 * n)), "a") for n in range(30)]
    assert run_passage_removal(
        large_spark, rows, length
    ) == brute_force_passage_removal(rows, length)


def test_empty_table(spark):
    assert run_passage_removal(spark, [], 100) == []
