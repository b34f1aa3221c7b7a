"""Tests for CSV ingestion using synthetic files, including malformed ones."""

import gzip
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from cupel.model import INPUT_SCHEMAS
from cupel.operators import csv_records
from cupel.operators.csv_records import audit_files, find_parse_errors, parse_records
from cupel.plans.replay import TWO_DELIVERIES, write_files
from cupel.session import setting
from cupel.sinks.append import AppendTable
from cupel.sources.files import Location
from cupel.streaming.csv_files import CsvLoader, EvolvingCsvLoader
from cupel.streaming.update import run_update
from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows

ITEM_SCHEMA = (
    StructType().add("n", "integer").add("price", DecimalType(5, 2)).add("day", "date")
)
ITEM_SCHEMA = ITEM_SCHEMA.add("note", "string")
HEADER = "n,price,day,note"

EXPECTED_ROWS_BY_LINE = {
    "1,2.5,2024-02-29,plain": (1, Decimal("2.50"), date(2024, 2, 29), "plain"),
    '"-007","1.005","","a,""b""\\"': (-7, Decimal("1.01"), None, 'a,"b"\\'),
    "+1,1e2,2024-2-9, kept ,extra": (None, None, None, " kept "),
    "2147483648,999.995,2023-02-29,": (None, None, None, None),
    " 1,.5,2024-02-29T00:00": (None, Decimal("0.50"), None, None),
    '1,"1,200"': (1, None, None, None),
    ',,,"' + 'x"",' * 50_000 + '"': (None, None, None, 'x",' * 50_000),
}


def test_fields_are_parsed_strictly_and_independently(spark):
    lines_df = create_df(
        spark, [(line,) for line in EXPECTED_ROWS_BY_LINE], "line_text string"
    )
    assert collect_rows(parse_records(lines_df, ITEM_SCHEMA)) == list(
        EXPECTED_ROWS_BY_LINE.values()
    )


def test_parse_errors_distinguish_missing_empty_and_unparsable_fields(spark):
    lines_df = create_df(
        spark, [(1, '" 1",,soon'), (2, ",,,,extra")], "line_no int, line_text string"
    )
    assert_same_rows(
        find_parse_errors(lines_df, ITEM_SCHEMA, ["line_no"]),
        [
            (1, "n", "unparsable", " 1"),
            (1, "day", "unparsable", "soon"),
            (1, "note", "missing", None),
        ],
    )


def test_fingerprint_collision_does_not_mark_file_as_duplicate(spark, monkeypatch):
    monkeypatch.setattr(
        csv_records, "_fingerprint", lambda: F.lit("same").alias("_fingerprint")
    )
    files = {"a": "xy", "copy": "xy", "longer": "xyz", "shorter": "x", "swapped": "yx"}
    lines = [
        (name, n, line, 0)
        for name, content in files.items()
        for n, line in enumerate(content, 1)
    ]
    audit_df = audit_files(
        create_df(spark, lines, INPUT_SCHEMAS["landing_lines"]), ITEM_SCHEMA, {}
    )
    assert_same_rows(audit_df.select("file_name", "copy_of").dropna(), [("copy", "a")])


@pytest.fixture
def load(warehouse, tmp_path):
    """Return a function that ingests new files from ``tmp_path`` and returns all loaded ``n`` values."""

    def update_and_read():
        table = AppendTable(warehouse, "items", ITEM_SCHEMA)
        run_update(
            warehouse,
            CsvLoader(warehouse, "files", str(tmp_path), ITEM_SCHEMA).flow_into(table),
        )
        return sorted(
            (row[0] for row in collect_rows(table.read())), key=lambda n: (n is None, n)
        )

    return update_and_read


def test_files_are_loaded_incrementally_exactly_once(load, tmp_path):
    assert load() == []
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1\n\n  \n1\n{HEADER}")
    (tmp_path / "header only.csv").write_text(HEADER)
    for ignored_name in ("b.txt", "b.CSV", "b.csv.tmp"):
        (tmp_path / ignored_name).write_text(f"{HEADER}\n2\n")
    assert load() == [1, 1, None]

    (tmp_path / "b.csv.tmp").rename(tmp_path / "b.csv")
    (tmp_path / "windows.csv").write_bytes(f"{HEADER}\r\n3\r\n".encode("utf-8-sig"))
    (tmp_path / "archived.csv").write_text(f"{HEADER},tenth\n4\n")
    os.utime(tmp_path / "archived.csv", (86_400, 86_400))
    assert load() == load() == [1, 1, 2, 3, 4, None]


def test_files_with_invalid_header_are_rejected(load, warehouse, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n1\n")
    (tmp_path / "swapped.csv").write_text("price,n,day,note\n2,3\n")
    (tmp_path / "headless.csv").write_text(f"4\n{HEADER}\n5\n")
    (tmp_path / "packed.csv").write_bytes(gzip.compress(HEADER.encode(), mtime=0))
    assert load() == [1]
    rejected = {
        Path(row[0]).stem: row[-1]
        for row in collect_rows(warehouse.read("files_refused"))
    }
    assert rejected == dict.fromkeys(["swapped", "headless", "packed"], "bad_header")


def test_only_first_line_is_header_when_file_is_split_across_tasks(
    load, spark, tmp_path
):
    body = "".join(f"{n}\n{HEADER}\n" for n in range(300))
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{body}")
    (tmp_path / "headless.csv").write_text(body)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert load() == [*range(300), *[None] * 300]


def test_hidden_files_are_reported_once(load, warehouse, tmp_path):
    (tmp_path / "day").mkdir()
    for name in ("_a.csv", "day/.b.csv", "_SUCCESS"):
        (tmp_path / name).write_text(f"{HEADER}\n1\n")
    assert load() == load() == []
    rejected = [
        (Path(path).name, reason)
        for path, _, reason in collect_rows(warehouse.read("files_refused"))
    ]
    assert sorted(rejected) == [(".b.csv", "hidden_name"), ("_a.csv", "hidden_name")]


def test_write_files_preserves_line_order(spark, tmp_path):
    lines = [
        ("long.csv", n, f"line {n}", 5 if n == 1 else 0) for n in range(2500, 0, -1)
    ]
    lines_df = create_df(
        spark, [*lines, ("short.txt", 1, "", 0)], INPUT_SCHEMAS["landing_lines"]
    )
    write_files(
        lines_df,
        Location(spark, str(tmp_path / "new")),
        TWO_DELIVERIES,
        lines_per_part=1000,
    )

    [short_file] = tmp_path.glob("new/delivery=1/file_name=short.txt/*/part-*")
    assert short_file.read_bytes() == b"\r\n"
    paths = sorted(tmp_path.glob("new/delivery=2/file_name=long.csv/*/part-*"))
    parts = [path.read_text().splitlines() for path in paths]
    assert [part[0] for part in parts] == ["line 1"] * 3
    assert [line for part in parts for line in part[1:]] == [
        f"line {n}" for n in range(2, 2501)
    ]


def test_multipart_file_is_treated_as_one_file_with_original_name(
    load, warehouse, tmp_path
):
    files = {
        "bad two+~é*.csv": ["wrong"] * 60,
        "_a.csv": [HEADER, *"1" * 30],
        "b.txt": ["wrong"],
    }
    lines = [
        (name, n, line, 0)
        for name, content in files.items()
        for n, line in enumerate(content, 1)
    ]
    lines_df = create_df(warehouse.spark, lines, INPUT_SCHEMAS["landing_lines"])
    write_files(
        lines_df, Location(warehouse.spark, str(tmp_path / "new")), lines_per_part=25
    )
    assert load() == [1] * 30
    [(path, *rejection_details)] = collect_rows(warehouse.read("files_refused"))
    assert (Path(path).name, *rejection_details) == (
        "bad two+~é*.csv",
        60,
        "bad_header",
    )


def test_schema_evolution_adds_extra_header_columns_across_restarts(
    warehouse, tmp_path
):
    files = [
        f"{HEADER}\n1,,,,unnamed",
        f'{HEADER},"Via",,via,N\n2,,,, a ,b,c,d',
        f"{HEADER},_batch,via\n3,,,,e,f\n4",
    ]
    for i, content in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(content)
        table = AppendTable(warehouse, "items", ITEM_SCHEMA)
        loader = EvolvingCsvLoader(warehouse, "files", str(tmp_path), ITEM_SCHEMA)
        run_update(warehouse, loader.flow_into(table))
    assert loader.columns() == {"_batch": "batch", "via": "via"}
    assert_same_rows(
        warehouse.read("items").select("n", "via", "batch"),
        [(1, None, None), (2, " a ", None), (3, "f", "e"), (4, None, None)],
    )
