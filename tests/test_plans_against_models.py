"""Compare report plans with pure Python reference models on the edge-case tables."""

import csv
from collections import Counter, defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, time, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import pytest

from cupel.model import CUSTOMER_ATTRIBUTES, ORDER
from cupel.plans import available_plans
from cupel.plans.inputs import RUN_TIME
from tests.awkward_tables import HEADER, generate_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, collect_rows

TABLES = generate_edge_case_tables(seed=7)
Order = namedtuple(
    "Order", "key buyer status price day priority clerk ship comment load"
)
Change = namedtuple(
    "Change", "key name address nation phone balance segment comment action at load"
)
CHANGES = [Change(*row) for row in TABLES["customer_feed"]]
ORDERS = [Order(*row) for row in TABLES["orders_raw"]]

# The landing files contain well-formed copies of orders, so the models don't need a CSV parser.
FILE_ORDERS = [
    row._replace(comment=row.comment or None)
    for row in ORDERS[::3]
    if "\n" not in (row.comment or "")
]


class Echo:
    write = staticmethod(str)


LINES = [csv.writer(Echo, lineterminator="").writerow(row[:9]) for row in FILE_ORDERS]
FILES = {
    "b.csv": [HEADER, *LINES, " "],
    "a.txt": [HEADER, *LINES, " "],
    "headless.csv": [*LINES, HEADER, " "],
}

MODELS = {}


def model(func):
    MODELS[func.__name__] = func
    return func


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def valid(orders):
    return [
        row for row in orders if row.status in ("O", "F", "P") and (row.price or 0) > 0
    ]


def filter_valid_changes(changes):
    return [row for row in changes if row.key is not None and row.at is not None]


def winner(rows):
    return max(
        rows,
        key=lambda r: (r.at, r.action == "D", [(v is not None, v) for v in r[1:8]]),
    )


def build_histories(changes):
    return {
        key: [
            winner(tied)
            for _, tied in sorted(group_by(rows, lambda row: row.at).items())
        ]
        for key, rows in group_by(
            filter_valid_changes(changes), lambda row: row.key
        ).items()
    }


def get_last_truncate_time(changes):
    truncate_times = (row.at for row in changes if row.action == "T" and row.at)
    return max(truncate_times, default=datetime.min.replace(tzinfo=UTC))


def latest(changes):
    truncated_at = get_last_truncate_time(changes)
    latest_versions = (versions[-1] for versions in build_histories(changes).values())
    return {
        row.key: row[:8]
        for row in latest_versions
        if row.at > truncated_at and row.action != "D"
    }


def get_version_as_of_order_date(order, histories):
    midnight = order.day and datetime.combine(order.day, time(), UTC)
    candidates = [
        version
        for version in histories.get(order.buyer, [])
        if midnight and version.at <= midnight
    ]
    return candidates[-1] if candidates else None


def as_text(value):
    return (
        None
        if value is None
        else f"{value:.2f}" if isinstance(value, Decimal) else str(value)
    )


def sales(orders):
    return sum(row.price for row in orders)


@model
def cdc_sequence_conflicts():
    for group_key, rows in group_by(
        filter_valid_changes(CHANGES), lambda row: (row.key, row.at)
    ).items():
        if (variant_count := len({row[:9] for row in rows})) > 1:
            selected = winner(rows)
            load_count = len({row.load for row in rows})
            yield *group_key, len(
                rows
            ), variant_count, load_count, selected.action == "D", selected.segment, selected.balance


@model
def scd1_net_changes_by_load():
    for load in {row.load for row in CHANGES}:
        old, new = (
            latest([r for r in CHANGES if r.load < end]) for end in (load, load + 1)
        )
        updated_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
        yield load, len(new.keys() - old.keys()), updated_count, len(
            old.keys() - new.keys()
        ), len(new)


@model
def late_change_profile():
    for load, rows in group_by(
        filter_valid_changes(CHANGES), lambda row: row.load
    ).items():
        prior_histories = build_histories([row for row in CHANGES if row.load < load])
        late_changes = [
            row
            for row in rows
            if row.key in prior_histories and row.at < prior_histories[row.key][-1].at
        ]
        delays = [
            (prior_histories[row.key][-1].at - row.at) // timedelta(seconds=1)
            for row in late_changes
        ]
        yield load, len(rows), len(late_changes), len(
            {row.key for row in late_changes}
        ), max(delays, default=None)


@model
def snapshot_diff_changes():
    current = latest(CHANGES)
    snapshot = {row[0]: row for row in TABLES["customer_snapshot"]}
    for key, row in (current | snapshot).items():
        if current.get(key) != snapshot.get(key):
            change_type = (
                "new"
                if key not in current
                else "changed" if key in snapshot else "gone"
            )
            yield *row, "D" if change_type == "gone" else "I", RUN_TIME, change_type


@model
def scd1_scd2_divergence():
    for key, (*_, last_version) in build_histories(CHANGES).items():
        if key not in latest(CHANGES):
            reason = (
                "truncated"
                if last_version.at <= get_last_truncate_time(CHANGES)
                else "deleted"
            )
            orders = [row for row in valid(ORDERS) if row.buyer == key]
            yield key, last_version.at, reason, len(orders), sales(orders)


@model
def scd2_late_backfill():
    def get_validity_intervals(versions):
        return dict(pairwise([*(version.at for version in versions), None]))

    prior_histories = build_histories([row for row in CHANGES if row.load <= 3])
    for key, versions in build_histories(CHANGES).items():
        old_intervals = get_validity_intervals(prior_histories.get(key, []))
        for start, end in get_validity_intervals(versions).items():
            if start not in old_intervals:
                is_late = old_intervals and start < max(old_intervals)
                yield key, start, None, end, "backfilled" if is_late else "appended"
            elif old_intervals[start] != end:
                yield key, start, old_intervals[start], end, (
                    "shortened" if old_intervals[start] else "closed"
                )


@model
def scd2_with_deletes():
    for versions in build_histories(
        [row for row in CHANGES if row.action != "T"]
    ).values():
        for row, next_row in pairwise([*versions, None]):
            if row.action != "D":
                yield *row[:8], row.at, next_row and next_row.at, bool(
                    next_row and next_row.action == "D"
                )


@model
def scd2_segment_periods():
    for key, versions in build_histories(CHANGES).items():
        periods = [
            list(period) for _, period in groupby(versions, lambda row: row.segment)
        ]
        for period, next_period in pairwise([*periods, None]):
            yield key, period[0].segment, period[0].at, next_period and next_period[
                0
            ].at, len(period)


@model
def segment_transitions():
    version_pairs = [
        pair
        for versions in build_histories(CHANGES).values()
        for pair in pairwise(versions)
    ]
    for (old, new), transitions in group_by(
        version_pairs, lambda pair: (pair[0].segment, pair[1].segment)
    ).items():
        if old != new:
            yield old, new, len(transitions), len({row.key for row, _ in transitions})


@model
def customer_column_changes():
    for old, new in (
        pair
        for versions in build_histories(CHANGES).values()
        for pair in pairwise(versions)
    ):
        for name, *values in zip(CUSTOMER_ATTRIBUTES, old[1:], new[1:]):
            if values[0] != values[1]:
                yield new.key, new.at, name, *map(as_text, values)


@model
def orders_asof_customer():
    histories = build_histories(CHANGES)
    for row in valid(ORDERS):
        as_of = get_version_as_of_order_date(row, histories)
        current = histories.get(row.buyer, [None])[-1]
        customer_fields = (
            as_of and as_of.at,
            as_of and as_of.segment,
            current and current.segment,
        )
        yield row.key, row.buyer, row.day, row.price, *customer_fields


@model
def sales_by_segment_at_order_date():
    for segments, rows in group_by(
        orders_asof_customer(), lambda row: row[-2:]
    ).items():
        yield *segments, sum(row[0] is not None for row in rows), sum(
            row[3] for row in rows
        )


@model
def sales_star_schema():
    for update_no, last_load in enumerate([0, 3, 99], start=1):
        histories = build_histories([row for row in CHANGES if row.load <= last_load])
        orders = [row for row in valid(ORDERS) if row.load <= last_load]
        facts = group_by(
            orders, lambda row: get_version_as_of_order_date(row, histories)
        )
        yield update_no, None, None, None, len(facts[None]), sales(facts[None])
        for row in (version for versions in histories.values() for version in versions):
            yield update_no, row.key, row.at, row.segment, len(facts[row]), sales(
                facts[row]
            )


@model
def orphan_orders():
    for customer_key, orders in group_by(valid(ORDERS), lambda row: row.buyer).items():
        first_seen_load = min(
            (
                row.load
                for row in filter_valid_changes(CHANGES)
                if row.key == customer_key
            ),
            default=None,
        )
        if orphans := [
            row
            for row in orders
            if first_seen_load is None or row.load < first_seen_load
        ]:
            yield customer_key, len(orphans), sales(orphans), min(
                row.load for row in orphans
            ), first_seen_load


@model
def orders_column_profile():
    for load, rows in group_by(ORDERS, lambda row: row.load).items():
        for name, column in zip(ORDER.names, zip(*rows)):
            distinct_values = set(column) - {None}
            min_max = as_text(min(distinct_values)), as_text(max(distinct_values))
            yield load, name, len(rows), column.count(None), len(
                distinct_values
            ), *min_max


@model
def load_distribution_drift():
    loads = group_by(ORDERS, lambda row: row.load)
    for load, rows in loads.items():
        for col_index in (2, 5, 6, 7):
            baseline, current = (
                Counter(row[col_index] for row in batch)
                for batch in (loads[min(loads)], rows)
            )
            frequency_diffs = (
                abs(baseline[v] / baseline.total() - current[v] / current.total())
                for v in baseline | current
            )
            unseen_count = sum(
                n for value, n in current.items() if value not in baseline
            )
            yield load, ORDER.names[col_index], len(rows), unseen_count, sum(
                frequency_diffs
            ) / 2


@model
def trace_bad_orders():
    for key in {row.key for row in ORDERS} - {None}:
        raw_rows, file_rows = (
            [row for row in feed if row.key == key] for feed in (ORDERS, FILE_ORDERS)
        )
        bronze_count = len(valid(raw_rows))
        silver_count = len(valid(raw_rows + file_rows))
        if silver_count < len(raw_rows + file_rows):
            union_count = bronze_count + len(file_rows)
            yield key, len(raw_rows), bronze_count, len(
                file_rows
            ), union_count, union_count - silver_count, silver_count


@model
def trace_bad_customers():
    active_customers = latest(CHANGES)
    for key, rows in group_by(CHANGES, lambda row: row.key).items():
        if key is not None and (
            invalid_count := sum(row.segment is None for row in rows)
        ):
            yield key, len(rows), invalid_count, int(key in active_customers), len(
                {row.at for row in filter_valid_changes(rows)}
            )


@model
def duplicate_order_audit():
    for key in {row.key for row in ORDERS} - {None}:
        table_rows, file_rows = (
            [r for r in valid(feed) if r.key == key] for feed in (ORDERS, FILE_ORDERS)
        )
        if len(rows := table_rows + file_rows) > 1:
            excess_sales = sales(rows) - max(row.price for row in rows)
            yield key, len(table_rows), len(file_rows), len(
                {row[:9] for row in rows}
            ), excess_sales


@model
def landing_file_audit():
    line_count = len(LINES) + 2
    invalid_count = len(LINES) - len(valid(FILE_ORDERS))
    yield "a.txt", "ignored", line_count, 0, 0, None
    yield "b.csv", "loaded", line_count, len(LINES), invalid_count, "a.txt"
    yield "headless.csv", "bad_header", line_count, 0, 0, None


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the plans in a thread pool and yield their futures, keyed by plan name."""
    lines = [
        (name, n, line, 0)
        for name, file_lines in FILES.items()
        for n, line in enumerate(file_lines, 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("models"), TABLES | {"landing_lines": lines}
    )
    plans = available_plans()
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda plan=plans[name]: plan(spark, data_dir).toArrow())
        for name in MODELS
    }
    pool.shutdown(cancel_futures=True)


def round_floats(rows):
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


@pytest.mark.parametrize("name", MODELS)
def test_plan_matches_reference_model(results, name):
    result = results[name].result()
    expected = round_floats(MODELS[name]())
    assert expected
    compared_columns = [
        column for column in result.column_names if column != "customer_sk"
    ]
    assert_same_rows(
        round_floats(collect_rows(result.select(compared_columns))), expected
    )


def test_surrogate_keys_are_unique_and_stable(results):
    dimension_rows = {
        row[1:4] for row in collect_rows(results["sales_star_schema"].result())
    }
    surrogate_keys = {row[0] for row in dimension_rows} - {None}
    versions = {row[1:] for row in dimension_rows}
    assert len(dimension_rows) == len(surrogate_keys) == len(versions)
