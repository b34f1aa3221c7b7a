"""Remediation suggestions for data stewards: duplicate customers and missing categories."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import is_true
from cupel.model import ORDER_STATUSES
from cupel.operators.clusters import find_identity_clusters
from cupel.operators.impute import CategoryClassifier
from cupel.operators.sales import SEGMENT, STATUS
from cupel.session import materialize
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input

log = logging.getLogger(__name__)

# Labelled rows whose key is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys that have ever shared a phone or address, directly or transitively."""
    changes = read_input(spark, data_dir, "customer_feed")
    return find_identity_clusters(changes, "c_custkey", ["c_phone", "c_address"])


def predict_missing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a customer's market segment from country, balance and mean log order price.

    Returns predictions for customers with a null segment, and for holdout rows with their labels.
    """
    price_levels = (
        read_input(spark, data_dir, "orders_raw")
        .filter("o_totalprice > 0")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(F.avg(F.log("o_totalprice").cast("decimal(8,4)")).alias("price_level"))
    )
    snapshot = read_input(spark, data_dir, "customer_snapshot")
    attributes = snapshot.select("c_custkey", "c_nationkey", "c_acctbal", SEGMENT)
    customers = materialize(
        attributes.join(price_levels, "c_custkey", "left"), "features"
    )

    role = F.when(F.col(SEGMENT).isNull(), "missing").when(
        _is_holdout("c_custkey"), "holdout"
    )
    model = CategoryClassifier(
        customers.filter(role.isNull()),
        SEGMENT,
        ["c_acctbal", "price_level"],
        ["c_nationkey"],
    )
    predictions = model.predict(
        customers.filter(role.isNotNull()), "predicted_segment"
    ).select(
        "c_custkey",
        role.alias("row_role"),
        F.col(SEGMENT).alias("actual_segment"),
        "predicted_segment",
    )
    return _publish_predictions(
        model, "likely_segments", predictions, "actual_segment", "predicted_segment"
    )


def predict_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an order's status from its date, price and priorities.

    Returns predictions for orders with an invalid status, and for holdout rows with their labels.
    """
    orders = read_input(spark, data_dir, "orders_raw").withColumn(
        "day", F.unix_date("o_orderdate")
    )
    is_labelled = is_true(F.col(STATUS).isin(*ORDER_STATUSES))
    role = F.when(~is_labelled, "repair").when(_is_holdout("o_orderkey"), "holdout")
    model = CategoryClassifier(
        orders.filter(role.isNull()),
        STATUS,
        ["day", "o_totalprice"],
        ["o_orderpriority", "o_shippriority"],
    )
    predictions = model.predict(
        orders.filter(role.isNotNull()), "predicted_status"
    ).select(
        "o_orderkey", "o_orderdate", STATUS, role.alias("row_role"), "predicted_status"
    )
    return _publish_predictions(
        model, "likely_statuses", predictions, STATUS, "predicted_status"
    )


def _is_holdout(key: str) -> Column:
    return F.col(key) % HOLDOUT_MODULUS == 0


def _publish_predictions(
    model: CategoryClassifier,
    name: str,
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Save the predictions, then save and log their accuracy on the holdout set."""
    warehouse = Warehouse.scratch(predictions.sparkSession, name)
    saved_df = save_as_table(warehouse, name, predictions)
    accuracy = model.accuracy(
        saved_df.filter("row_role = 'holdout'"), label_col, prediction_col
    )
    report = save_as_table(warehouse, f"{name}_accuracy", accuracy).first()
    log.info("%s.%s_accuracy: %s", warehouse.namespace, name, report.asDict())
    return saved_df
