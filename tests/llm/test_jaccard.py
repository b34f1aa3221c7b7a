import random
from fractions import Fraction
from itertools import combinations

import pytest

from cupel.llm import jaccard
from cupel.llm.jaccard import deduplicate_by_group, find_similarity_groups
from cupel.llm.shingles import HASH_BITS, prefix_signatures
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    replace_random_words,
    sort_rows,
    listed,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
)


def brute_force_groups(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for _, text, _ in rows:
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    ids = [row[0] for row in rows]
    return sort_rows(
        zip(ids, map(len, shingle_sets), compute_component_ids(ids, edges))
    )


def run_jaccard_grouping(spark, rows, shingle_size, threshold_pct):
    groups_df = find_similarity_groups(
        documents(spark, rows), shingle_size, threshold_pct / 100
    )
    return listed(groups_df, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]
)
def test_similar_sets_share_a_signature_after_positional_filtering(threshold):
    rng = random.Random(0)
    for _ in range(1500):
        frequency_levels = rng.choice([[1], [6], [12], [1, 6, 7, 12], [6, 12]])
        union_size = rng.randrange(1, 120)
        tokens = [
            rng.choice(frequency_levels) << HASH_BITS | rng.getrandbits(HASH_BITS)
            for _ in range(union_size)
        ]
        if rng.random() < 0.5:
            tokens.sort(reverse=True)
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        split_index = rng.randint(overlap, union_size)
        signatures = [
            {
                key
                for key, max_overlap in prefix_signatures(
                    sorted(doc_tokens), len(doc_tokens), threshold
                )
                if max_overlap >= overlap
            }
            for doc_tokens in (
                tokens[:split_index],
                tokens[:overlap] + tokens[split_index:],
            )
        ]
        assert signatures[0] & signatures[1]


def test_frequent_tokens_are_never_indexed_alone():
    tokens = sorted(6 << HASH_BITS | n * 7919 for n in range(200))
    other_tokens = sorted([tokens[0], *(token + 1 for token in tokens[1:])])
    first, second = (
        dict(prefix_signatures(doc_tokens, 200, Fraction(4, 5)))
        for doc_tokens in (tokens, other_tokens)
    )
    assert not first.keys() & second.keys()


def test_groups_match_brute_force(any_spark):
    base = generate_text("base", 200)
    edit_chain = [generate_text("chain", 150)]
    boundary_words = generate_text("tie", 23).split()
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        base.upper(),
        *edit_chain,
        *(replace_random_words(base, n, 1 + n % 7) for n in range(70)),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
    ]
    texts += [
        "a b",
        "A\tb\n",
        "a b c",
        "É",
        "é",
        "",
        None,
        *[generate_text("copy", 30)] * 20,
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    rows = [
        (doc_id, text, "a") for doc_id, text in zip(ids, texts)
    ] + make_edge_case_rows()
    assert run_jaccard_grouping(any_spark, rows, 4, 85) == brute_force_groups(
        rows, 4, 85
    )


@pytest.mark.parametrize("affordable", [0, 16])
def test_groups_match_brute_force_with_only_frequent_words(
    spark, monkeypatch, affordable
):
    monkeypatch.setattr(jaccard, "AFFORDABLE_PAIRS_PER_ENTRY", affordable)
    rows = [(n, generate_text(n, 3 + n % 25, vocabulary=24), "a") for n in range(300)]
    assert run_jaccard_grouping(spark, rows, 1, 75) == brute_force_groups(rows, 1, 75)


def test_deduplication_keeps_one_row_per_group(spark):
    base = generate_text("base", 200)
    rows = [
        (3, base, "a"),
        (2, replace_random_words(base, 1, 1), "b"),
        (4, base, "c"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    deduplicated_df = deduplicate_by_group(docs, find_similarity_groups(docs))
    assert deduplicated_df.columns == docs.columns
    assert listed(deduplicated_df, "doc_id", "text", "source") == sort_rows(
        {rows[1], *make_edge_case_rows()}
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert deduplicate_by_group(docs, find_similarity_groups(docs)).count() == 0
