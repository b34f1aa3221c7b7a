from cupel.plans.history import customer_history_lookup, customers_as_of_month_start
from tests.awkward_tables import write_tables
from tests.builders import at, make_change
from tests.comparison import assert_same_rows, collect_rows


def test_lookup_returns_versions_oldest_first(large_spark, awkward_dir):
    versions = collect_rows(customer_history_lookup(large_spark, awkward_dir))
    assert [row[0] for row in versions] == list(range(1, len(versions) + 1))
    assert [row[-1] for row in versions] == [row[-2] for row in versions[1:]] + [None]


def test_unknown_customer_has_no_versions(spark, awkward_dir):
    assert customer_history_lookup(spark, awkward_dir, customer=123_456).isEmpty()


def test_as_of_timestamps_are_inclusive_and_order_independent(spark, tmp_path):
    changes = [
        (*make_change(6, segment, hours), 0)
        for segment, hours in (("OLD", 0), ("NEW", 48))
    ]
    data_dir = write_tables(tmp_path, {"customer_feed": changes})
    counts_df = customers_as_of_month_start(
        spark, data_dir, [at(48), at(-24), at(24), at(48)]
    )
    assert_same_rows(
        counts_df, [(at(24).date(), "OLD", 1, 0), (at(48).date(), "NEW", 1, 0)]
    )
    assert customers_as_of_month_start(spark, data_dir, []).isEmpty()
