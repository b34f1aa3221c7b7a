"""Shared helpers that read and prepare the recorded input tables for plans."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.model import CUSTOMER_HISTORY, ORDER, ORDER_RULES
from cupel.operators.csv_records import parse_records, filter_record_lines
from cupel.operators.history import get_current_versions
from cupel.operators.quality import flag_invalid, filter_valid
from cupel.operators.sales import SEGMENT
from cupel.sources.tables import read_input

# Default run timestamp for output rows, fixed so that plan results are reproducible.
RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# The customer feed without the comment column, for plans that need no columns after the segment.
SEGMENT_HISTORY = CUSTOMER_HISTORY.up_to(SEGMENT)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders from the table feed that pass the data quality rules."""
    return filter_valid(read_input(spark, data_dir, "orders_raw"), ORDER_RULES)


def to_validated_orders(orders: DataFrame) -> DataFrame:
    """Return valid orders in the quarantine stage's output schema without persisting that stage."""
    return flag_invalid(
        filter_valid(orders, ORDER_RULES).select(*ORDER.names), ORDER_RULES
    )


def read_file_orders(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse unvalidated orders from the recorded CSV lines without writing landing files."""
    lines = filter_record_lines(read_input(spark, data_dir, "landing_lines"), ORDER)
    return parse_records(lines, ORDER, keep)


def read_current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's key, current name and current market segment."""
    current = get_current_versions(
        read_input(spark, data_dir, "customer_feed"), SEGMENT_HISTORY
    )
    return current.select("c_custkey", "c_name", SEGMENT)
