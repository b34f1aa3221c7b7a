"""The bronze layer for orders: two feeds, their union and the quarantine table."""

import string
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cupel.model import ORDER, ORDER_RULES, schema_of
from cupel.operators.conform import extend_schema
from cupel.operators.quality import Rules
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.csv_files import SOURCE_FILE_COLUMN, CsvLoader
from cupel.streaming.flows import QuarantineStage, append_flow
from cupel.streaming.update import Flow


class OrderTables:
    """Declares bronze order tables lazily, so a job creates only those it needs.

    Args:
        source_schema: The order table's schema. Columns beyond the declared ones are propagated.
        keeps_lineage: Whether orders loaded from files record their source file path.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Rules = ORDER_RULES,
        source_schema: StructType = ORDER,
        keeps_lineage: bool = False,
    ):
        self._warehouse, self._rules = warehouse, rules
        self._table_order = extend_schema(ORDER, source_schema)
        lineage_fields = {SOURCE_FILE_COLUMN: StringType()} if keeps_lineage else {}
        self._file_order = schema_of(ORDER, **lineage_fields)
        self._any_order = extend_schema(self._table_order, self._file_order)

    @cached_property
    def bronze(self) -> AppendTable:
        """Orders from the table feed that pass the quality rules."""
        return self._bronze_table(
            "orders_bronze", self._table_order, "orders bronze table"
        )

    @cached_property
    def files(self) -> AppendTable:
        """Unvalidated orders from the file feed."""
        return self._bronze_table(
            "files_bronze", self._file_order, "orders loaded from landing files"
        )

    @cached_property
    def union(self) -> AppendTable:
        return self._bronze_table(
            "orders_union", self._any_order, "orders of all feeds"
        )

    @cached_property
    def stage(self) -> QuarantineStage:
        return QuarantineStage(
            self._warehouse, "orders_flagged", self._any_order, self._rules
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self._warehouse,
            "orders_quarantine",
            self.stage.table.schema,
            comment="orders that break a quality rule",
            quality="bronze",
        )

    def loader(self, landing_folder: str) -> CsvLoader:
        return CsvLoader(self._warehouse, "landing_files", landing_folder, ORDER)

    def union_flow(self, feed: AppendTable) -> Flow:
        return append_flow(f"union_of_{feed.name}", feed.stream(), self.union)

    def quarantine_flow(self) -> Flow:
        return append_flow(self.quarantine.name, self.stage.invalid, self.quarantine)

    def _bronze_table(self, name: str, schema: StructType, comment: str) -> AppendTable:
        return AppendTable(
            self._warehouse, name, schema, comment=comment, quality="bronze"
        )


def get_status_repair_exprs() -> dict[str, Column]:
    """Return repair expressions that trim spaces from the order status and uppercase it."""
    normalized = F.translate(
        F.trim("o_orderstatus"), string.ascii_lowercase, string.ascii_uppercase
    )
    return {"o_orderstatus": normalized}
