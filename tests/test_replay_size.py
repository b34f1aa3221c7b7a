"""Test that replayed deliveries are compressed and match the input rows, using synthetic data."""

from cupel.model import INPUT_SCHEMAS
from cupel.plans.replay import SourceReplay
from tests.builders import create_df, local, generate_incompressible_text, make_order
from tests.comparison import assert_same_rows


def test_replayed_deliveries_are_smaller_than_raw_text(spark, tmp_path):
    orders = [
        (*make_order(n, 6)[:-1], generate_incompressible_text(n), n % 8)
        for n in range(1000)
    ]
    lines = [("a.csv", n + 1, generate_incompressible_text(n), 0) for n in range(1000)]
    for name, rows in {"orders_raw": orders, "landing_lines": lines}.items():
        create_df(spark, rows, INPUT_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    replay = SourceReplay(spark, str(tmp_path), "test")
    replay.stream("orders_raw")
    replay.landing_folder()
    assert list(replay) == [1, 2]

    [delivered_dir] = local(replay.warehouse.root).glob("sources_*/delivered")
    for source in ("orders_raw", "landing"):
        size_bytes = sum(
            file.stat().st_size for file in (delivered_dir / source).rglob("part-*")
        )
        assert size_bytes < 0.75 * 1000 * len(generate_incompressible_text(0))
    assert_same_rows(
        spark.read.parquet(f"{delivered_dir}/orders_raw").drop("delivery"), orders
    )
    landing_df = spark.read.text(f"{delivered_dir}/landing").select("value")
    assert_same_rows(landing_df, [(line[2],) for line in lines])
