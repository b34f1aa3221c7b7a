"""Small synthetic input tables with ties, nulls, skewed keys and malformed text."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.model import INPUT_SCHEMAS, ORDER

HEADER = ",".join(ORDER.names)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
LOAD_IDS = [-1, 0, 0, 1, 3, 3, 4, 6, 7, 9]
# The last two sort one way as UTF-8 bytes and the other way as UTF-16 code units.
UNICODE_STRINGS = [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "\N{GRINNING FACE}",
]
TEXTS = [None, "", " ", "a", "B", "b ", *UNICODE_STRINGS, 'x,"y"\\']
SEGMENTS = [
    None,
    "",
    "MARINE",
    "MARINE",
    "marine",
    "MARINE ",
    "ENERGY",
    "ENERGY",
    "ÉNERGIE",
]
STATUSES = [
    *"OOOFFFPP",
    None,
    "",
    "NA",
    "o",
    " f ",
    "\tP",
    "\N{FULLWIDTH LATIN CAPITAL LETTER O}",
]
PRICES = [
    None,
    "0.00",
    "-5.00",
    "0.01",
    "10.50",
    "10.50",
    "99.99",
    "100000.00",
    "100000.01",
]

PLAIN_SCHEMAS = {
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderstatus": pa.string(),
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
            "o_orderpriority": pa.string(),
        }
    ),
    "customer": pa.schema({"c_custkey": pa.int64(), "c_mktsegment": pa.string()}),
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as a directory of two Parquet files. Omitted tables are empty."""
    schemas = {name: to_arrow_schema(schema) for name, schema in INPUT_SCHEMAS.items()}
    for name, schema in {**schemas, **PLAIN_SCHEMAS}.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = pa.Table.from_pylist(rows[part::2], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "orders_raw": _add_duplicates(rng, [_order(rng) for _ in range(500)])
        + _build_mostly_valid_load(),
        "landing_lines": _generate_landing_lines(rng),
        "customer_snapshot": [(key, *_random_attributes(rng)) for key in range(3, 40)],
        "customer_feed": _add_duplicates(rng, _changes(rng)),
        "event_log": _generate_events(rng),
        "orders": _generate_plain_orders(rng),
        "customer": [(key, rng.choice(SEGMENTS)) for key in range(20)],
        "customer_exports": _add_duplicates(rng, _generate_exports(rng)),
    }


def _random_customer_key(rng: random.Random) -> int | None:
    return rng.choice([6, 6, 6, 6, None, -(2**63), *rng.sample(range(60), 6)])


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    redelivered_rows = [
        (*row[:-1], rng.choice(LOAD_IDS)) for row in rng.sample(rows, 40)
    ]
    return rows + rng.sample(rows, 40) + redelivered_rows


def _order(rng: random.Random) -> tuple:
    order_date = NEW_YEAR.date() + timedelta(days=rng.randrange(-2, 70))
    return (
        rng.choice([None, 7, 2**63 - 1, *rng.sample(range(200), 6)]),
        _random_customer_key(rng),
        rng.choice(STATUSES),
        _to_decimal(rng.choice([*PRICES, "9999999999999999.99"])),
        rng.choice([None, date(1969, 12, 31), date(2031, 5, 5), *[order_date] * 9]),
        rng.choice([None, "1-RUSH", "2-FAST", "5-DEFERRED"]),
        rng.choice([None, "Desk-0001", "desk-0002"]),
        rng.choice([None, 0, 1]),
        rng.choice([*TEXTS, "two\nlines"]),
        rng.choice(LOAD_IDS),
    )


def _build_mostly_valid_load() -> list[tuple]:
    """Build a load in which exactly one of twenty rows is invalid."""
    order_date = date(2022, 2, 2)
    return [
        (n, 1, "O", Decimal(n), order_date, "1-RUSH", "Desk-0001", 0, "", 2)
        for n in range(20)
    ]


def _generate_plain_orders(rng: random.Random) -> list[tuple]:
    prices = [
        None,
        1.005,
        2.675,
        0.004,
        0.005,
        -1.0,
        99.99,
        1e15,
        1e16,
        math.inf,
        math.nan,
    ]
    timestamps = [None, datetime(1969, 12, 31, 23, 59), datetime(2024, 3, 10, 2, 30)]
    return [
        (
            key,
            _random_customer_key(rng),
            *map(rng.choice, (STATUSES, prices, timestamps)),
            "1-RUSH",
        )
        for key in range(200)
    ]


def _random_attributes(rng: random.Random) -> tuple:
    return (
        rng.choice([None, "a", "a", "a", "B"]),
        rng.choice([None, " ", " ", " ", f"{rng.randrange(300)} Quay"]),
        rng.choice([None, 1, 1, 1]),
        rng.choice([None, "", "", "", f"{rng.randrange(300)} Quay"]),
        _to_decimal(rng.choice([None, "-0.50", "0.00", "0.00"])),
        rng.choice(SEGMENTS),
        rng.choice(TEXTS),
    )


def _changes(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> datetime | None:
        near_midnight = timedelta(
            days=rng.randrange(0, 63, 31), microseconds=rng.randint(-1, 1)
        )
        typical = timedelta(hours=12 * rng.randrange(-4, 140))
        outlier = timedelta(days=rng.choice([-20_000, 700, 1500]))
        offset = rng.choice([None, outlier, *[near_midnight] * 4, *[typical] * 8])
        return None if offset is None else NEW_YEAR + offset

    actions = [*"IIIIIIDD", None, "U", "d", "t"]
    changes = [
        (
            _random_customer_key(rng),
            *_random_attributes(rng),
            rng.choice(actions),
            random_timestamp(),
            rng.choice(LOAD_IDS),
        )
        for _ in range(400)
    ]
    truncates = [(None, 0, 1), (6, 31, 5), (None, 10, 7), (None, None, 0)]
    return changes + [
        (
            key,
            *_random_attributes(rng),
            "T",
            None if day is None else NEW_YEAR + timedelta(day),
            load_id,
        )
        for key, day, load_id in truncates
    ]


def _generate_exports(rng: random.Random) -> list[tuple]:
    """Generate out-of-order exports split across loads, including one with only a null key."""
    versions_by_key = {
        key: [_random_attributes(rng) for _ in range(2)] for key in [None, *range(25)]
    }
    rows = [(None, *versions_by_key[None][0], NEW_YEAR + timedelta(200), 5)]
    for day, load_id in [
        (0, 3),
        (1, 0),
        (40, 5),
        (41, 5),
        (90, 0),
        (150, 7),
        (300, 4),
        (-30, 6),
    ]:
        for key, (baseline, variant) in versions_by_key.items():
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                attributes = rng.choice([*[baseline] * 4, variant])
                row_load_id = rng.choice([*[load_id] * 5, 9])
                rows.append((key, *attributes, NEW_YEAR + timedelta(day), row_load_id))
    return rows


def _random_csv_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(
            ["", "   ", "\t", HEADER, "END OF FILE", ",,,,,,,,", "#1,2,O,3"]
        )

    def random_field(typical_values: list[str], edge_cases: list[str]) -> str:
        text = rng.choice(edge_cases if rng.random() < 0.25 else typical_values)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    numbers = [
        "",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "-0",
        "007",
        "1e2",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    numbers += [str(2**63), str(-(2**63))]
    prices = [
        "",
        "1.005",
        "0.004",
        ".5",
        "5.",
        "-.5",
        ".",
        "1,200",
        "1e3",
        "NaN",
        "1" + "0" * 16,
    ]
    dates = [
        "",
        "2023-02-29",
        "2024-1-05",
        "2024-01-05T00",
        "0000-01-01",
        "1582-10-10",
        "20240105",
    ]
    fields = [
        random_field([str(rng.randrange(200))], numbers),
        random_field(["6", str(rng.randrange(60))], numbers),
        random_field([*"OFP"], ["", "NA", " O", "null"]),
        random_field(["10.50", "99.99", "3"], prices),
        random_field(["2024-01-05", "2024-02-29"], dates),
        random_field(["1-RUSH"], ["", " "]),
        random_field(["Desk-0001"], ["", "\\"]),
        random_field(["0", "1"], ["", "high", str(2**31)]),
        random_field(
            ["plain"], [*TEXTS[1:], '"', "a\rb", "ends\r", 'long "quote", ' * 2000]
        ),
        "extra",
    ]
    return ",".join(fields[: rng.choice([1, 4, 8, 9, 9, 9, 9, 9, 9, 10])])


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    def generate_lines(count: int) -> list[str]:
        return [_random_csv_line(rng) for _ in range(count)]

    redelivered_lines = [HEADER, *generate_lines(12)]
    files = {
        "big.csv": [HEADER, *generate_lines(200)],
        "first.csv": redelivered_lines,
        "first (again) 100%.csv": redelivered_lines,
        "Copy.txt": redelivered_lines,
        "shuffled.csv": [HEADER, *reversed(redelivered_lines[1:])],
        "_hidden.csv": [HEADER, *generate_lines(5)],
        "a:b/[c]*.csv": [HEADER, *generate_lines(5)],
        "shouted.CSV": [HEADER, *generate_lines(5)],
        "partial.csv.tmp": [HEADER, *generate_lines(5)],
        "header_only.csv": [HEADER],
        "quoted_header.csv": [
            '"' + HEADER.replace(",", '","') + '"',
            *generate_lines(20),
        ],
        "tenth_column.csv": [HEADER + ",o_channel", *generate_lines(20)],
        "longer_name.csv": [HEADER + "s", *generate_lines(5)],
        "swapped.csv": [
            HEADER.replace("o_orderkey,o_custkey", "o_custkey,o_orderkey"),
            *generate_lines(5),
        ],
        "late_header.csv": ["", HEADER, *generate_lines(5)],
        "marked.csv": ["\N{BYTE ORDER MARK}" + HEADER, *redelivered_lines[1:]],
        "no_header.csv": generate_lines(5),
    }
    numbered_lines = {
        name: list(enumerate(lines, start=1)) for name, lines in files.items()
    }
    numbered_lines["gaps.csv"] = [
        (3 * i + 1, line) for i, line in enumerate(redelivered_lines)
    ]
    numbered_lines["no_first_line.csv"] = list(enumerate(redelivered_lines, start=2))
    return [
        (name, line_no, line, rng.choice(LOAD_IDS))
        for name, lines in numbered_lines.items()
        for line_no, line in lines
    ]


def _random_event_details(rng: random.Random, event_type: str) -> str | None:
    def random_count() -> object:
        return rng.choice(
            [0, 0, 1, 3, 10, 90, 2**40, 2**40, 1.5, "7", None, True, 2**70, [1]]
        )

    def random_expectation() -> object:
        fields = {
            "name": rng.choice(["rule", "rule", "Rule", 'it\'s "é"']),
            "dataset": rng.choice(["orders", "orders", "changes"]),
            "passed_records": random_count(),
            "failed_records": random_count(),
        }
        partial_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.7
        }
        return rng.choice([*[fields] * 8, partial_fields, None, 5])

    expectations = rng.choice(
        [
            *[[random_expectation() for _ in range(3)]] * 6,
            [],
            None,
            {"name": "no array"},
        ]
    )
    payload = {
        "state": rng.choice(["RUNNING", "COMPLETED", "FAILED", None]),
        "metrics": {"num_output_rows": random_count()},
        "data_quality": {"expectations": expectations},
    }
    text = json.dumps({rng.choice([*[event_type] * 6, "flow_progress"]): payload})
    return rng.choice(
        [*[text] * 20, None, "", text[:-1], text[:40], text + "x", f"[{text}]"]
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    events = []
    event_types = [
        "create_update",
        "flow_progress",
        "flow_progress",
        "update_progress",
        "user_action",
    ]
    for event_id in range(600):
        update_index = rng.randrange(25)
        event_type = rng.choice(event_types)
        origin = {
            "job_id": rng.choice(["main", "main", "main", "Main", "other", None]),
            "update_id": rng.choice([*[f"u{update_index}"] * 12, None]),
            "flow_name": rng.choice(["a", "b", None]),
            "batch_id": rng.choice([0, None]),
        }
        minutes = update_index // 2 * 60 + rng.choice([-13, -3, 0, 0, 7, 10, 30]) - 180
        event_time = NEW_YEAR + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1])
        )
        nullable_origin = rng.choice([*[origin] * 20, None])
        events.append(
            (
                event_id,
                event_time,
                event_type,
                nullable_origin,
                _random_event_details(rng, event_type),
            )
        )
    return events + rng.sample(events, 80)
