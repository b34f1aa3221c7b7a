"""Data quality reports for the providers of order files."""

from pyspark.sql import DataFrame, SparkSession

from cupel.model import ORDER, ORDER_RULES
from cupel.operators.csv_records import (
    audit_files,
    find_parse_errors,
    filter_record_lines,
)
from cupel.operators.quality import filter_invalid
from cupel.plans.inputs import read_file_orders
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input

LINE_KEY_COLUMNS = ["file_name", "line_no"]


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is loaded, rejected or ignored, and which file it duplicates."""
    return audit_files(read_input(spark, data_dir, "landing_lines"), ORDER, ORDER_RULES)


def csv_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or unparsable fields that load as null, by file, line and column."""
    lines = filter_record_lines(read_input(spark, data_dir, "landing_lines"), ORDER)
    return find_parse_errors(lines, ORDER, keep=LINE_KEY_COLUMNS)


def quarantined_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid file orders with their file name, line number and failed rules."""
    return save_as_table(
        Warehouse.scratch(spark, "file_quarantine"),
        "file_orders_quarantine",
        filter_invalid(
            read_file_orders(spark, data_dir, keep=LINE_KEY_COLUMNS), ORDER_RULES
        ),
        comment="file orders for their senders to correct",
        quality="bronze",
    )
