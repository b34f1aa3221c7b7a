"""Compute layers in one batch pass to backfill another system or validate streaming output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cupel.model import CUSTOMER_HISTORY, CUSTOMER_LATEST, CUSTOMER_RULES, ORDER_RULES
from cupel.operators.changes import get_latest_records
from cupel.operators.history import build_history
from cupel.operators.quality import compute_rule_metrics
from cupel.operators.validation import union_with_labels
from cupel.plans.inputs import to_validated_orders, read_file_orders
from cupel.sources.tables import read_input


def expect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule metrics for each raw feed as a dry run, without writing or dropping rows."""
    metrics = {
        "orders_raw": compute_rule_metrics(
            read_input(spark, data_dir, "orders_raw"), ORDER_RULES
        ),
        "landing_files": compute_rule_metrics(
            read_file_orders(spark, data_dir), ORDER_RULES
        ),
        "customer_feed": compute_rule_metrics(
            read_input(spark, data_dir, "customer_feed"), CUSTOMER_RULES
        ),
    }
    return union_with_labels(metrics, "dataset").drop("sole_failures")


def quarantine_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders from both feeds that pass validation and reach the silver layer."""
    table_orders_df = to_validated_orders(read_input(spark, data_dir, "orders_raw"))
    return table_orders_df.unionByName(
        to_validated_orders(read_file_orders(spark, data_dir))
    )


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, treating every change as an upsert."""
    cdc_config = replace(CUSTOMER_LATEST, deletes=None, truncates=None)
    return get_latest_records(read_input(spark, data_dir, "customer_feed"), cdc_config)


def scd1_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 table with deletes but no truncates, to undo an accidental truncate."""
    changes_df = read_input(spark, data_dir, "customer_feed").filter(
        ~CUSTOMER_LATEST.is_truncate
    )
    return get_latest_records(changes_df, replace(CUSTOMER_LATEST, truncates=None))


def scd1_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 table that the job maintains, applying both deletes and truncates."""
    return get_latest_records(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_LATEST
    )


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table that the job maintains."""
    return build_history(read_input(spark, data_dir, "customer_feed"), CUSTOMER_HISTORY)
