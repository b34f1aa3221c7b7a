"""Test that dimension tables match a Python reference model regardless of how changes are batched."""

from collections import defaultdict
from dataclasses import replace

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from cupel.jobs.customers import CustomerTables
from cupel.model import CUSTOMER_CHANGE
from cupel.operators.changes import (
    ChangeFeed,
    compact_changes,
    get_latest_records,
    get_valid_changes,
)
from cupel.session import run_concurrently
from cupel.sinks.editable import EditableTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dimensions import Scd2Table, Scd1Table, Scd1PartialUpdateTable
from cupel.streaming.update import run_update
from tests.builders import at, batch, make_change, create_df
from tests.comparison import assert_same_rows, collect_rows

SCHEMA = "shop int, item string, x int, y string, seq int, op string"
FEED = ChangeFeed(
    ("shop", "item"), "seq", ("x", "y"), deletes="op = 'D'", truncates="op = 'T'"
)

CHANGES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, None]),
        st.sampled_from(["a", "b"]),
        st.sampled_from([None, -1, 2]),
        st.sampled_from([None, "", "z"]),
        st.sampled_from([*range(8), None]),
        st.sampled_from([*"IIIIIIIDDT", None]),
    ),
    min_size=6,
    max_size=15,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def rank(row):
    *_, x, y, seq, op = row
    return seq, op == "D", (x is not None, x), (y is not None, y)


def group_changes_by_key(changes):
    changes_by_key = defaultdict(list)
    for row in changes:
        if row[0] is not None and row[4] is not None:
            changes_by_key[row[:2]].append(row)
    return {key: sorted(rows, key=rank) for key, rows in changes_by_key.items()}


def filter_after_last_op(op, rows):
    cutoff_seq = max(
        (row[4] for row in rows if row[5] == op and row[4] is not None), default=-1
    )
    return [row for row in rows if row[4] is not None and row[4] > cutoff_seq]


def expected_latest(changes):
    latest_rows = (
        rows[-1]
        for rows in group_changes_by_key(filter_after_last_op("T", changes)).values()
    )
    return [row[:5] for row in latest_rows if row[5] != "D"]


def expected_patched(changes):
    def get_last_non_null(rows, column):
        non_null_updates = [
            (row[4], row[column]) for row in rows if row[column] is not None
        ]
        return max(non_null_updates)[1] if non_null_updates else None

    active_changes = {
        key: filter_after_last_op("D", rows)
        for key, rows in group_changes_by_key(
            filter_after_last_op("T", changes)
        ).items()
    }
    return [
        (*key, get_last_non_null(rows, 2), get_last_non_null(rows, 3), rows[-1][4])
        for key, rows in active_changes.items()
        if rows
    ]


def expected_history(changes):
    history = []
    for rows in group_changes_by_key(changes).values():
        versions = list({row[4]: row[:5] for row in rows}.values())
        end_seqs = [version[4] for version in versions[1:]] + [None]
        history += [(*version, end_seq) for version, end_seq in zip(versions, end_seqs)]
    return history


@HYPOTHESIS_SETTINGS
@given(batches=st.lists(CHANGES_STRATEGY, min_size=3, max_size=3))
def test_incremental_batches_match_full_recompute(large_spark, batches):
    # Seed enough unrelated keys to span several buckets, with some rows preceding any truncate.
    seed_rows = [(3 + n // 3, "c", 0, "old", n % 8, "I") for n in range(450)]
    batches = [seed_rows, *batches]
    warehouse = Warehouse.scratch(large_spark, "test")
    schema = create_df(large_spark, [], SCHEMA).schema
    reference_models = {
        Scd1Table(warehouse, "latest", FEED, schema): expected_latest,
        Scd1PartialUpdateTable(warehouse, "patched", FEED, schema): expected_patched,
        Scd2Table(
            warehouse, "history", replace(FEED, truncates=None), schema
        ): expected_history,
    }

    def apply_and_verify(table):
        for batch_id, rows in [*enumerate(batches), (1, batches[1])]:
            table.apply(batch(large_spark, rows, SCHEMA, f"batch_{batch_id}"))
        assert_same_rows(
            warehouse.read(table.name), reference_models[table](sum(batches, []))
        )

    run_concurrently(
        large_spark,
        *(lambda table=table: apply_and_verify(table) for table in reference_models),
    )


@HYPOTHESIS_SETTINGS
@given(past=CHANGES_STRATEGY, future=CHANGES_STRATEGY)
def test_compaction_is_idempotent_and_preserves_latest_records(spark, past, future):
    def compact(rows):
        feed = replace(FEED, values=("x", "y", "op"))
        changes = create_df(spark, rows, SCHEMA)
        return collect_rows(
            compact_changes(get_valid_changes(changes, feed), feed).select(
                changes.columns
            )
        )

    compacted_rows = compact(past)
    assert_same_rows(compact(compacted_rows), compacted_rows)
    latest_df = get_latest_records(
        create_df(spark, compacted_rows + future, SCHEMA), FEED
    )
    assert_same_rows(latest_df, expected_latest(past + future))


def test_closed_versions_are_rewritten_only_when_affected_by_a_change(large_spark):
    warehouse = Warehouse.scratch(large_spark, "test")
    feed = replace(FEED, truncates=None)
    table = Scd2Table(
        warehouse, "history", feed, create_df(large_spark, [], SCHEMA).schema
    )
    applied_changes = []

    def apply_and_get_closed_files(*sequences):
        rows = [(1, "hot", 0, "", sequence, "I") for sequence in sequences]
        table.apply(batch(large_spark, rows, SCHEMA, f"batch_{len(applied_changes)}"))
        applied_changes.extend(rows)
        assert_same_rows(table.read(), expected_history(applied_changes))
        return {path for path in table.read().inputFiles() if "=closed_" in path}

    initial_files = apply_and_get_closed_files(*range(0, 1000, 2))
    assert initial_files and not initial_files & set(table.current().inputFiles())
    on_time_files = apply_and_get_closed_files(998, 1010, 1020)
    assert initial_files < on_time_files
    assert apply_and_get_closed_files(1005) & on_time_files == initial_files
    assert not apply_and_get_closed_files(501) & initial_files
    apply_and_get_closed_files(-5)


def test_individual_cdc_events_update_customer_scd_tables(warehouse):
    feed = EditableTable(warehouse, "feed", CUSTOMER_CHANGE)
    customers = CustomerTables(warehouse, feed.stream())
    flow = customers.flow_into(customers.latest, customers.history)

    def apply_and_get_latest(*changes):
        feed.insert_values(changes)
        assert run_update(warehouse, flow).rows_read(flow) == len(changes)
        return dict(
            collect_rows(
                warehouse.read("customer_scd1").select("c_custkey", "c_mktsegment")
            )
        )

    assert apply_and_get_latest(
        make_change(6, "SEED", -72), make_change(7, "SEED", -72)
    ) == {6: "SEED", 7: "SEED"}
    assert apply_and_get_latest(make_change(6, "EDIT", 0)) == {6: "EDIT", 7: "SEED"}
    assert apply_and_get_latest(make_change(6, "LATE", -24)) == {6: "EDIT", 7: "SEED"}
    assert apply_and_get_latest(make_change(6, "GONE", 1, "D")) == {7: "SEED"}
    assert apply_and_get_latest(make_change(6, "STALE", 0.5)) == {7: "SEED"}
    assert apply_and_get_latest(make_change(None, None, 2, "T")) == {}
    assert apply_and_get_latest(
        make_change(8, "AT_TRUNCATE", 2), make_change(9, None, 3)
    ) == {9: None}
    assert apply_and_get_latest(
        make_change(None, None, 1, "T"), make_change(9, "UNDATED", None)
    ) == {9: None}

    versions = (
        warehouse.read("customer_scd2").filter("c_custkey = 6").orderBy("__START_AT")
    )
    assert collect_rows(versions.select("c_mktsegment", "__start_at", "__end_at")) == [
        ("SEED", at(-72), at(-24)),
        ("LATE", at(-24), at(0)),
        ("EDIT", at(0), at(0.5)),
        ("STALE", at(0.5), at(1)),
        ("GONE", at(1), None),
    ]
    assert_same_rows(
        customers.rejected.read().select("reason", "rejected_by"),
        [("null_key", "scd2"), ("null_key", "scd2"), ("null_sequence", "both")],
    )
