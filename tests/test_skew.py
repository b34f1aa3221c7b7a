"""Test that skew-aware joins and windows match native Spark results and distribute hot keys."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.operators.ordered import with_lead, with_row_number, with_preceding_sums
from cupel.operators.ranking import get_top_n_per_group
from cupel.operators.sizing import SPLIT_ROWS_SETTING, fits_broadcast
from cupel.session import setting
from tests.builders import create_df, get_physical_plan
from tests.comparison import assert_same_rows


def window_by_key():
    return Window.partitionBy("key").orderBy("id")


def make_skewed_df(spark, num_rows=600):
    """Build a DataFrame where 1/3 of keys are 0, 1/6 are null, and the rest occur about twice."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id div 4 END AS key"
    return spark.range(num_rows, numPartitions=32).selectExpr(
        "id", key_expr, "id % 7 AS amount"
    )


@pytest.fixture
def wide_spark(spark):
    """Create a session with 32 uncoalesced shuffle partitions, so their sizes can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(SPLIT_ROWS_SETTING, "50")
    return session


def get_max_partition_share(df):
    max_row_hash = F.max(F.xxhash64(*df.columns))
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), max_row_hash
    )
    row_counts = [partition[1] for partition in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(any_spark, how):
    facts_df = make_skewed_df(any_spark)
    lookup_df = create_df(
        any_spark, [(0, "hot"), (5, "cold"), (None, "never")], "key int, name string"
    )
    expected_df = facts_df.join(lookup_df, "key", how)
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how).select(expected_df.columns),
        expected_df,
    )


def test_lookup_is_broadcast_only_when_known_to_be_small(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )
    large_lookup_df = spark.range(10**9).toDF("key")
    for facts_df in (make_skewed_df(spark), make_skewed_df(spark, 2_000_000)):
        plan = get_physical_plan(lookup_join(facts_df, large_lookup_df, ["key"]))
        assert re.findall(r"(\w+Join) .*, \[_key0.*LeftOuter", plan) == [
            "SortMergeJoin"
        ]


def test_uses_shuffled_hash_join_when_lookup_fits_per_partition(spark):
    lookup_df = spark.range(2_000_000).selectExpr("id AS key", "-id AS name")
    joined_df = lookup_join(make_skewed_df(spark, 2_000_000), lookup_df, ["key"])
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert tuple(
        joined_df.selectExpr("count(*)", "bool_and(name <=> -key)").first()
    ) == (2e6, True)


def test_small_fact_table_prefilters_large_lookup_with_semi_join(spark):
    facts_df = make_skewed_df(spark)
    lookup_df = spark.range(2_000_000).selectExpr("id AS key", "-id AS name")
    joined_df = lookup_join(facts_df, lookup_df, ["key"])
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.selectExpr("*", "-key"))


def test_lookup_join_distributes_duplicate_rows_of_hot_key(wide_spark):
    keys_df = make_skewed_df(wide_spark, 60_000).select("key")
    lookup_df = wide_spark.range(20_000).selectExpr("id AS key", "-id AS name")
    assert get_max_partition_share(keys_df.join(lookup_df, "key", "left")) > 0.33
    assert get_max_partition_share(lookup_join(keys_df, lookup_df, ["key"])) < 0.1


@pytest.mark.parametrize("slice_rows", ["1", "7", "1000000"])
def test_skew_aware_windows_match_native_windows(spark, slice_rows):
    df = make_skewed_df(spark)
    with setting(spark, SPLIT_ROWS_SETTING, slice_rows):
        assert_same_rows(
            with_lead(df, ["key"], "id", {"next": "amount"}),
            df.withColumn("next", F.lead("amount").over(window_by_key())),
        )
        assert_same_rows(
            with_row_number(df, ["key"], "id", "position"),
            df.withColumn("position", F.row_number().over(window_by_key())),
        )
        assert_same_rows(
            with_preceding_sums(df, ["key"], "id", 5, {"recent": "amount"}),
            df.withColumn(
                "recent", F.sum("amount").over(window_by_key().rowsBetween(-5, -1))
            ),
        )


def test_skew_aware_windows_distribute_hot_key(wide_spark):
    df = make_skewed_df(wide_spark, 60_000)
    assert (
        get_max_partition_share(
            df.withColumn("next", F.lead("id").over(window_by_key()))
        )
        > 0.33
    )
    assert get_max_partition_share(with_lead(df, ["key"], "id", {"next": "id"})) < 0.1
    assert get_max_partition_share(with_row_number(df, ["key"], "id", "position")) < 0.1
    assert (
        get_max_partition_share(
            with_preceding_sums(df, ["key"], "id", 5, {"sum": "amount"})
        )
        < 0.1
    )


def test_tie_breaking_reuses_window_shuffle(wide_spark):
    df = make_skewed_df(wide_spark, 60_000).selectExpr("key", "id div 12 AS day", "id")
    lead_df = with_lead(df, ["key"], "day", {"next": "id"}, ties=["id"])
    assert "SortAggregate" not in get_physical_plan(lead_df)
    deduplicated_df = df.groupBy("key", "day").agg(F.max("id").alias("id"))
    assert_same_rows(
        lead_df, deduplicated_df.withColumn("next", F.lead("id").over(window_by_key()))
    )


def test_large_tie_groups_are_aggregated_before_window(wide_spark):
    df = make_skewed_df(wide_spark, 60_000).selectExpr("key", "0 AS day", "id")
    lead_df = with_lead(df, ["key"], "day", {"next": "id"}, ties=["id"])
    assert "partial_max" in get_physical_plan(lead_df)
    assert_same_rows(lead_df, df.groupBy("key", "day").agg(F.max("id"), F.lit(None)))


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = get_top_n_per_group(
        make_skewed_df(spark), ["amount"], [F.desc("id")], 1, "rank"
    )
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert_same_rows(top_df.select("id"), [(n,) for n in range(593, 600)])
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        get_top_n_per_group(make_skewed_df(spark), ["amount"], ["id"], 10**6, "rank")
