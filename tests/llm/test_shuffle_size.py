"""Test that the corpus operators limit peak shuffle disk usage, using synthetic random text."""

from cupel.llm.jaccard import find_similarity_groups
from cupel.llm.lines import remove_boilerplate
from tests.builders import (
    create_df,
    generate_incompressible_text,
    measure_shuffle_bytes,
    collect_stage_metrics,
)
from tests.comparison import assert_same_rows


def test_no_single_stage_shuffles_all_shingle_hashes(spark):
    texts = [" ".join(generate_incompressible_text(n, 4000)) for n in range(100)]
    docs = create_df(
        spark, enumerate([*texts, f"{texts[0]} more"]), "doc_id long, text string"
    )
    groups = []
    stages = collect_stage_metrics(
        spark, lambda: groups.append(find_similarity_groups(docs, width=10))
    )
    assert max(stage.shuffleWriteBytes() for stage in stages) < 0.7 * 8 * 4000 * len(
        texts
    )
    expected = [(n, n % len(texts)) for n in range(len(texts) + 1)]
    assert_same_rows(groups[0].select("doc_id", "component_id"), expected)


def test_texts_without_a_shared_line_are_not_shuffled(large_spark):
    texts = [generate_incompressible_text(n, 20_000) for n in range(200)]
    rows = [
        (n, f"site{n}", text + "\nfooter" * (n < 10)) for n, text in enumerate(texts)
    ]
    docs = create_df(large_spark, rows, "doc_id long, source string, text string")
    cleaned = []

    def collect_cleaned_texts():
        cleaned.extend(
            remove_boilerplate(docs, count_copies=False).select("doc.text").collect()
        )

    assert measure_shuffle_bytes(large_spark, collect_cleaned_texts) < 0.5 * sum(
        map(len, texts)
    )
    assert sorted(text for (text,) in cleaned) == sorted(texts)
