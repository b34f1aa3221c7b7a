import re
from pathlib import Path

from pyspark.sql.types import StructType

from cupel.jobs.config import JobConfig
from cupel.model import ORDER_RULES
from cupel.sinks.editable import EditableTable
from tests.comparison import assert_same_rows

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def extract_code_block(language):
    return re.search(f"```{language}\n(.*?)```", README, re.DOTALL).group(1)


def test_example_job_config_matches_default_rules(tmp_path):
    (tmp_path / "job.toml").write_text(extract_code_block("toml"))
    assert JobConfig.load(tmp_path / "job.toml").order_rules == ORDER_RULES


def test_example_job_runs(warehouse, tmp_path):
    schema = StructType.fromDDL("shop int, item string, price int, changed_at int")
    source = EditableTable(warehouse, "price_changes", schema)
    source.insert_values([(1, "tea", 3, 10), (1, "tea", 4, 20), (1, "tea", -1, 30)])
    code = extract_code_block("python").replace(
        "sources.price_changes", source.qualified_name
    )
    exec(code.replace("/lake", f"{tmp_path}/my lake"), {"spark": warehouse.spark})
    assert_same_rows(
        warehouse.spark.table("prices.price_history"),
        [(1, "tea", 3, 10, 20), (1, "tea", 4, 20, None)],
    )
