from cupel.llm.lines import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    listed,
    make_edge_case_rows,
    generate_text,
)


def test_removes_only_lines_meeting_min_sites(any_spark):
    cases = [
        (1, "menu\nfirst\n\nduo", "a", "first\n\nduo", 1),
        (2, " menu\r\nsecond\n\nduo\nmenu", "b", "second\n\nduo", 2),
        (3, "menu", "c", "", 1),
        (3, "menu", "c", "", 1),
        (3, "own\n\nmenu\n", "c", "own\n\n", 1),
        (None, "duo\nmenu", None, "duo", 1),
        *((10 + n, "own\nMenu", "c", "own\nMenu", 0) for n in range(30)),
        *((*row, row[1], 0) for row in make_edge_case_rows()),
    ]
    docs = documents(any_spark, [case[:3] for case in cases])
    cleaned = remove_boilerplate(docs, min_sites=3)
    columns = "doc.doc_id", "doc.text", "doc.line", "n_lines", "n_removed"
    assert listed(cleaned, *columns) == sort_rows(
        (
            doc_id,
            expected_text,
            "extra",
            0 if text is None else text.count("\n") + 1,
            n_removed,
        )
        for doc_id, text, _, expected_text, n_removed in cases
    )
    assert cleaned.select("doc.*").columns == docs.columns


def test_site_count_excludes_near_duplicates_but_includes_short_pages_with_long_footer(
    any_spark,
):
    title = generate_text("title", 8)
    body = generate_text("body", 200)
    footer = generate_text("footer", 60)
    duplicates = [
        (n, f"{title}\n{replace_random_words(body, n, 20 if n else 0)}", f"site{n}")
        for n in range(5)
    ]
    duplicates += [(None, generate_text("no ids", 40), f"site{n}") for n in range(5)]
    pages = [(7, generate_text(n, 20), f"site{n}") for n in range(3)]
    rows = [(n, f"{text}\n{footer}", site) for n, text, site in duplicates[:5] + pages]
    docs = documents(any_spark, rows + duplicates[5:] + make_edge_case_rows())
    cleaned = remove_boilerplate(docs, min_sites=3, count_copies=False)
    expected = sort_rows(duplicates + pages + make_edge_case_rows())
    assert listed(cleaned, "doc.doc_id", "doc.text", "doc.source") == expected


def test_boilerplate_threshold_is_exact_with_low_precision_sketch(spark):
    line_sites = spark.sql(
        "SELECT line, string(line * 10000 + site) AS site "
        "FROM explode(concat(array(10, 3000), sequence(490, 510))) AS lines(line), "
        "LATERAL explode(sequence(1, line)) AS sites(site)"
    )
    boilerplate = find_boilerplate_lines(line_sites, min_sites=500, sketch_bits=7)
    assert sorted(row.line for row in boilerplate.collect()) == [*range(500, 511), 3000]


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0
