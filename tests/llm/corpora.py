"""Small synthetic text corpora for tests."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc _id _content _salt _shard _key0 key size line host kept n_words copies weight removed "
    "digest node spans ids variant mentions a.b"
).split()


def generate_text(seed, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_row = (first_id, generate_text("repeated", 40), "a")
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "one",
        "Ünï çödé 漢字 🙂 x\x00y " * 12,
        generate_text("long", 30_000),
    ]
    return [
        duplicate_row,
        duplicate_row,
        (first_id, generate_text("same id", 40), "b"),
        (None, generate_text("no id", 40), "a"),
        (None, None, None),
        (first_id + 1, generate_text("no source", 40), None),
        *((first_id + 2 + n, text, "b") for n, text in enumerate(texts)),
    ]


def documents(spark, rows, schema="doc_id long, text string, source string"):
    """Create a DataFrame from ``rows``, adding ``CLASHING_COLUMNS`` to expose name collisions."""
    extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    return (
        spark.createDataFrame(rows, schema).coalesce(3).selectExpr("*", *extra_columns)
    )


def listed(df, *columns) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def compute_component_ids(ids: list, edges) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]
