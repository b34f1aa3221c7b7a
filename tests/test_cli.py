import shutil

import pyarrow.parquet as pq
import pytest

from cupel.cli import main
from cupel.plans import available_plans
from cupel.plans.gold_sql import PLAIN_TABLE_SEGMENT_SALES
from tests.awkward_tables import write_tables
from tests.builders import make_change, make_order
from tests.comparison import assert_matches_sql


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that asserts success and returns stdout with spaces removed."""

    def run(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_deployment_end_to_end(command, tmp_path):
    orders = [
        (*row, 0)
        for row in (make_order(1, 6), make_order(2, 6, "o"), make_order(3, 6, "O", 500))
    ]
    snapshot_rows = [make_change(6, "MARINE", 0)[:8]]
    write_tables(tmp_path, {"orders_raw": orders, "customer_snapshot": snapshot_rows})
    source_paths = (
        tmp_path / "orders_raw.parquet",
        tmp_path / "customer_snapshot.parquet",
    )
    config = tmp_path / "job.toml"
    config.write_text(f"""
        {command("setup", tmp_path / "sources", "cli_sources", *source_paths)}
        root = "{tmp_path / "job"}"
        namespace = "cli_job"
        statuses = "O"

        [order_rules]
        open = "o_orderstatus = 'O'"
        modest = "o_totalprice < 100"
        """)
    assert "|orders_bronze|modest|2|1|" in command("update", config)
    assert "|2|1|0|0|0|0|0|" in command("trace", config, "orders", 2)
    assert command("repair", config).startswith("1orders")
    command("update", config, "--full-refresh", "--run-time", "2030-01-01")
    assert "|MARINE|2|20.00|2030-01-01" in command("report", config)
    assert "|O|2|2|1|0|true|" in command("validate", config)
    assert "|3|modest|" in command(
        "sql",
        config,
        "SELECT o_orderkey, failed_rules FROM cli_job.orders_bronze_dropped",
    )
    command(
        "sql",
        config,
        "SELECT * FROM cli_job.orders_silver",
        "--output",
        tmp_path / "silver",
    )
    assert pq.read_table(tmp_path / "silver")["load_no"].to_pylist() == [0, 0]

    silver_batch = next((tmp_path / "job" / "tables" / "orders_silver__1").iterdir())
    shutil.copytree(silver_batch, f"{silver_batch}_stray_copy")
    assert main(["validate", str(config)]) == 1


def test_plans_can_be_listed_and_run(command, spark, small_dir, tmp_path):
    assert len(command("plans").splitlines()) == len(available_plans())
    command("run", "segment_sales", small_dir, "--output", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, PLAIN_TABLE_SEGMENT_SALES, small_dir)
