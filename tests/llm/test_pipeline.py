from collections import Counter

import corpus_pipeline
from cupel.session import materialize, get_scratch_root
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    listed,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_byte_bpe import build_tiktoken_encoder


def test_each_stage_processes_previous_stage_output(spark):
    footer = generate_text("footer", 60)
    clean_texts = {n: generate_text(n, 150) for n in range(36)}
    rows = [
        (n, f"{text}\n{footer}", f"site{n % 12:02d}") for n, text in clean_texts.items()
    ]
    # The last text is a near-duplicate of the first document only after the footer is removed.
    bad_texts = [
        "too short",
        "again and " * 50,
        footer,
        replace_random_words(clean_texts[0], 0, 1),
    ]
    rows += [
        (n, text, "site00") for n, text in enumerate(bad_texts, start=100)
    ] + make_edge_case_rows()

    docs = documents(spark, rows)
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        results[name] = docs = materialize(stage(spark, docs, ""))

    def get_doc_ids(stage):
        return sorted(
            n for (n,) in listed(results[stage].filter("doc_id < 9000"), "doc_id")
        )

    assert get_doc_ids("quality_rules") == [*clean_texts, 102, 103]
    assert get_doc_ids("line_dedup") == [*clean_texts, 103]
    assert (
        dict(listed(results["near_dedup"].filter("doc_id < 9000"), "doc_id", "text"))
        == clean_texts
    )
    assert set(Counter(get_doc_ids("source_mix")).values()) == {3}
    encode = build_tiktoken_encoder()
    expected = sort_rows(
        (n, encode(text)) for n, text in listed(results["source_mix"], "doc_id", "text")
    )
    assert listed(results["byte_bpe"], "doc_id", "ids") == expected


def test_cross_source_dedup_keeps_one_intact_copy(spark):
    footer = generate_text("footer", 20)
    sites = [f"site{n:02d}" for n in range(12)]
    exact_dup_text, near_dup_text = (
        "\n".join(generate_text(f"{name}{n}", 60) for n in range(4)) for name in "ab"
    )
    unique_texts = {200 + n: generate_text(n, 150) for n in range(12)}
    rows = [(n, exact_dup_text, site) for n, site in enumerate(sites)]
    # These near-duplicates are all distinct, but each contains every line of the first.
    rows += [(100, f"{near_dup_text}\n{footer}", sites[0])]
    rows += [
        (101 + n, f"{near_dup_text}\nvia {site}\n{footer}", site)
        for n, site in enumerate(sites)
    ]
    rows += [
        (n, f"{text}\n{footer}", site)
        for (n, text), site in zip(unique_texts.items(), sites)
    ]
    # Boilerplate-only pages are dropped regardless of how many duplicates they have.
    rows += [(300 + n, footer, site) for n, site in enumerate(sites)]

    cleaned = materialize(corpus_pipeline.line_dedup(spark, documents(spark, rows), ""))
    deduplicated = corpus_pipeline.near_dedup(spark, cleaned, "")
    assert listed(deduplicated, "doc_id", "text") == sort_rows(
        {0: exact_dup_text, 100: near_dup_text, **unique_texts}.items()
    )


def test_empty_corpus_yields_no_tokens_and_retains_only_stage_outputs(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    existing_names = set(get_scratch_root(spark).names())
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (["doc_id", "n_tokens", "ids"], 0)
    output_names = [
        name.rpartition("_")[0]
        for name in set(get_scratch_root(spark).names()) - existing_names
    ]
    assert sorted(output_names) == sorted(dict(corpus_pipeline.STAGES))
