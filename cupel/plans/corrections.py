"""Corrections to data the job has already written: customer PII erasure and load rollback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.jobs.erasure import PERSONAL_COLUMNS, erase_customers
from cupel.jobs.medallion import MedallionJob
from cupel.jobs.reversible import ReversibleJob
from cupel.model import CUSTOMER_CHANGE, MONEY_SUM
from cupel.operators.sales import SEGMENT
from cupel.operators.validation import union_with_labels, align_totals
from cupel.plans.replay import SourceReplay, land_all_files
from cupel.session import materialize
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input, stream_input


def customer_erasure(
    spark: SparkSession, data_dir: str, keys: Sequence[int] = (6,)
) -> DataFrame:
    """Run the job, then erase PII for the given customers and any customer with a delete event.

    Returns the row count, remaining PII value count, and balance or sales total per table and
    customer. Erasure must not change the balances or sales.
    """
    warehouse = Warehouse.scratch(spark, "erasure")
    changes_df = read_input(spark, data_dir, "customer_feed")
    feed_table = AppendTable(warehouse, "customer_feed", CUSTOMER_CHANGE)
    feed_table.append(changes_df, "copy")
    orders_df = stream_input(spark, data_dir, "orders_raw").drop("load_no")
    job = MedallionJob(
        warehouse, orders_df, feed_table.stream(), land_all_files(warehouse, data_dir)
    )
    job.update()
    should_erase = F.col("c_custkey").isin(*keys) | (F.col("_src_action") == "D")
    erase_customers(job, changes_df.filter(should_erase), sources=[feed_table])

    pii_count = sum(F.col(name).isNotNull().cast("long") for name in PERSONAL_COLUMNS)
    amount_cols = dict.fromkeys(
        [feed_table, job.customers.latest, job.customers.history], "c_acctbal"
    )
    layers = {
        table.name: table.read().select("c_custkey", F.lit(1), pii_count, amount_col)
        for table, amount_col in {
            **amount_cols,
            job.sales.silver: "o_totalprice",
        }.items()
    }
    gold_df = job.sales.gold.read()
    layers["orders_gold"] = gold_df.selectExpr(
        "NULL", "sum(orders_count)", "0", "sum(sales_sum)"
    )
    columns = "c_custkey", "row_count", "personal_values", "amount"
    union_df = union_with_labels(
        {name: df.toDF(*columns) for name, df in layers.items()}, "dataset"
    )
    return align_totals(
        [union_df.withColumn("amount", F.col("amount").cast(MONEY_SUM))],
        ["dataset", "c_custkey"],
    )


def medallion_load_rollback(
    spark: SparkSession, data_dir: str, load_no: int = 5
) -> DataFrame:
    """Run the job in two updates, then roll back one load's orders, files and customer changes.

    Returns row counts and amounts per layer and market segment, before and after the rollback.
    """
    replay = SourceReplay(spark, data_dir, "rollback")
    changes_df = replay.stream("customer_feed").withColumnRenamed(
        "load_no", "c_load_no"
    )
    job = ReversibleJob(
        replay.warehouse,
        replay.stream("orders_raw"),
        changes_df,
        replay.landing_folder(),
    )
    for _ in replay:
        job.update()
    before_df = materialize(_compute_layer_totals(job, "before"), "before")

    in_load = F.col("load_no") == load_no
    files_df = read_input(spark, data_dir, "landing_lines").filter(
        in_load & (F.col("line_no") == 1)
    )
    job.withdraw(in_load, files_df.select("file_name"), F.col("c_load_no") == load_no)
    return align_totals(
        [before_df, _compute_layer_totals(job, "after")], ["dataset", SEGMENT]
    ).select(
        "dataset", SEGMENT, "rows_before", "rows_after", "amount_before", "amount_after"
    )


def _compute_layer_totals(job: MedallionJob, suffix: str) -> DataFrame:
    orders, customers = job.orders, job.customers
    order_exprs = "string(NULL)", "1", "o_totalprice"
    customer_exprs = SEGMENT, "1", "c_acctbal"
    layers = {
        "orders_union": orders.union.read().selectExpr(*order_exprs),
        "orders_quarantine": orders.quarantine.read().selectExpr(*order_exprs),
        "customer_scd1": customers.latest.read().selectExpr(*customer_exprs),
        "customer_scd2": customers.history.read().selectExpr(*customer_exprs),
        "customer_current": customers.history.current().selectExpr(*customer_exprs),
        "orders_silver": job.sales.silver.read().selectExpr(
            SEGMENT, "1", "o_totalprice"
        ),
        "orders_gold": job.sales.gold.read().select(
            SEGMENT, "orders_count", "sales_sum"
        ),
    }
    normalized_layers = {
        name: df.toDF(SEGMENT, "rows", "amount") for name, df in layers.items()
    }
    return (
        union_with_labels(normalized_layers, "dataset")
        .groupBy("dataset", SEGMENT)
        .agg(
            F.sum("rows").alias(f"rows_{suffix}"),
            F.sum("amount").cast(MONEY_SUM).alias(f"amount_{suffix}"),
        )
    )
