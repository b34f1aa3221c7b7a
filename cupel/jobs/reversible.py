"""A variant of the medallion job that can roll back a bad load after later loads have run."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import is_true
from cupel.jobs.medallion import MedallionJob
from cupel.operators.changes import DELETE
from cupel.operators.history import START, build_candidate_versions
from cupel.operators.joins import lookup_join, sparse_join
from cupel.operators.ranking import get_max_per_key
from cupel.operators.sizing import fits_broadcast
from cupel.session import run_concurrently, materialize
from cupel.sinks.table import Transform
from cupel.streaming.csv_files import SOURCE_FILE_COLUMN
from cupel.streaming.dimensions import DimensionTable
from cupel.streaming.update import INSERT_DATE_COLUMN, Batch

# Returns the matching rows for ``left_semi`` and the remaining rows for ``left_anti``.
RowFilter = Callable[[DataFrame, str], DataFrame]


class ReversibleJob(MedallionJob):
    """A medallion job that tracks lineage for rollback: order source files and a change journal.

    Like silver rows, changes are stamped with their update's run time. This determines which
    changes were visible to an order, so run times must increase between updates, as wall-clock
    times do.
    """

    keeps_lineage = True

    def withdraw(
        self, order_condition: Column, files: DataFrame, change_condition: Column
    ) -> None:
        """Roll back the selected input from every layer, as if it had never been ingested.

        Sources and checkpoints are unchanged. Run this after a completed update, and retry on
        failure. The operation is idempotent.

        Args:
            order_condition: Selects the rows of the order table to roll back.
            files: The ``file_name`` of each landing file to roll back.
            change_condition: Selects the customer changes to roll back.
        """
        tables = self.orders
        customers = self.customers
        spark = self.warehouse.spark
        paths = self._stored_paths(files)
        file_filter = _make_key_filter(paths)
        order_filter = _make_condition_filter(order_condition)
        union_filter = _union_filters(
            _make_condition_filter(
                order_condition & F.col(SOURCE_FILE_COLUMN).isNull()
            ),
            file_filter,
        )
        change_filter = _make_condition_filter(change_condition)
        bad, good = (
            change_filter(customers.journal.read(), how)
            for how in ("left_semi", "left_anti")
        )
        keys = materialize(bad.select("c_custkey").dropna().distinct(), "keys")

        has_many_files = not fits_broadcast(paths)
        union_tables = tables.union, tables.stage.table, tables.quarantine
        deletions = [
            *((table, order_filter, False) for table in (tables.bronze, self.dropped)),
            *((table, union_filter, has_many_files) for table in union_tables),
            (tables.files, file_filter, has_many_files),
            (customers.rejected, change_filter, False),
        ]
        run_concurrently(
            spark,
            *(
                partial(table.amend, *_make_delete_transforms(row_filter), gather)
                for table, row_filter, gather in deletions
            ),
            *(
                partial(_roll_back_changes, table, keys, bad, good)
                for table in (customers.latest, customers.history)
            ),
            partial(self._correct_silver, union_filter, keys, bad, good),
        )
        self.sales.restate_gold()
        self.declare_views()
        # Update the journal last, because a retry needs it to find the affected customers.
        customers.journal.amend(*_make_delete_transforms(change_filter), gather=False)

    def _stored_paths(self, files: DataFrame) -> DataFrame:
        """Return the ingested file paths that end in one of the given file names."""
        ingested_paths = self.orders.files.read().select(SOURCE_FILE_COLUMN).distinct()
        path = F.col(SOURCE_FILE_COLUMN)
        name = F.col("file_name")
        same_basename = F.substring_index(path, "/", -1) == F.substring_index(
            name, "/", -1
        )
        matched_paths = ingested_paths.join(
            files,
            same_basename & path.endswith(F.concat(F.lit("/"), name)),
            "left_semi",
        )
        return materialize(matched_paths, "paths")

    def _correct_silver(
        self,
        rollback_filter: RowFilter,
        keys: DataFrame,
        bad: DataFrame,
        good: DataFrame,
    ) -> None:
        """Delete rolled-back orders and rejoin those with a bad customer version as of load time.

        Other orders need no correction: the latest version visible to them is still the latest.
        """
        feed = self.customers.history.feed
        silver = self.sales.silver
        order_by = [START, *feed.tie_break]
        retained_changes = sparse_join(good, keys, ["c_custkey"], "left_semi")
        # Both sides of the join below have one row per customer and update, even for hot keys.
        versions = get_max_per_key(
            build_candidate_versions(retained_changes, feed, INSERT_DATE_COLUMN),
            ["c_custkey", INSERT_DATE_COLUMN],
            order_by,
        )
        versions = versions.withColumnRenamed(INSERT_DATE_COLUMN, "_read_at")
        version_key = [silver.customer_columns[name] for name in ("c_custkey", START)]
        bad_versions = (
            build_candidate_versions(bad, feed).select("c_custkey", START).distinct()
        )
        bad_versions = materialize(bad_versions.toDF(*version_key), "spoiled")

        def filter_by_bad_version(df: DataFrame, how: str) -> DataFrame:
            return sparse_join(df, bad_versions, version_key, how)

        def find_stale_rows(df: DataFrame) -> DataFrame:
            candidates = df.filter(
                F.col(INSERT_DATE_COLUMN) >= bad.agg(F.min(INSERT_DATE_COLUMN)).scalar()
            )
            return rollback_filter(df, "left_semi").unionByName(
                filter_by_bad_version(candidates, "left_semi")
            )

        def correct_rows(df: DataFrame) -> DataFrame:
            retained_orders = rollback_filter(df, "left_anti")
            unmatched = filter_by_bad_version(retained_orders, "left_semi").drop(
                *silver.customer_columns.values()
            )
            load_times = unmatched.selectExpr(
                "o_custkey AS c_custkey", INSERT_DATE_COLUMN
            ).distinct()
            visible_versions = load_times.join(versions, "c_custkey").filter(
                F.col("_read_at") <= F.col(INSERT_DATE_COLUMN)
            )
            as_of_versions = get_max_per_key(
                visible_versions, ["c_custkey", INSERT_DATE_COLUMN], order_by
            ).drop(DELETE)
            as_of_versions = materialize(
                as_of_versions.withColumnsRenamed(silver.customer_columns), "versions"
            )
            join_keys = {
                "o_custkey": silver.customer_columns["c_custkey"],
                INSERT_DATE_COLUMN: INSERT_DATE_COLUMN,
            }
            rejoined = lookup_join(unmatched, as_of_versions, join_keys)
            return filter_by_bad_version(retained_orders, "left_anti").unionByName(
                rejoined, allowMissingColumns=True
            )

        silver.amend(find_stale_rows, correct_rows)


def _roll_back_changes(
    table: DimensionTable, keys: DataFrame, bad: DataFrame, good: DataFrame
) -> None:
    """Delete the affected keys, or all rows after a bad truncate, and replay the good changes."""
    if bad.isEmpty():
        return
    if bad.filter(table.feed.is_truncate).isEmpty():
        delete_transforms = _make_delete_transforms(
            lambda df, how: sparse_join(df, keys, table.keys, how)
        )
        good = materialize(sparse_join(good, keys, table.keys, "left_semi"), "changes")
    else:
        delete_transforms = _make_delete_transforms(_make_condition_filter(F.lit(True)))
    table.amend(*delete_transforms, gather=False)
    table.apply(Batch(good, f"undo_{table.version}", datetime.now(UTC)))


def _make_key_filter(keys: DataFrame) -> RowFilter:
    return lambda df, how: lookup_join(df, keys, keys.columns, how)


def _make_condition_filter(condition: Column) -> RowFilter:
    return lambda df, how: df.filter(
        condition if how == "left_semi" else ~is_true(condition)
    )


def _union_filters(first: RowFilter, second: RowFilter) -> RowFilter:
    def apply_filters(df: DataFrame, how: str) -> DataFrame:
        second_result = second(first(df, "left_anti"), how)
        return (
            first(df, how).unionByName(second_result)
            if how == "left_semi"
            else second_result
        )

    return apply_filters


def _make_delete_transforms(row_filter: RowFilter) -> tuple[Transform, Transform]:
    """Return the ``amend`` arguments that delete the rows matching ``row_filter``."""
    return partial(row_filter, how="left_semi"), partial(row_filter, how="left_anti")
