"""Catalog tables for ad hoc operations: clone, insert, add columns, update and describe."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.conform import conform_to_schema
from cupel.session import create_literal_df
from cupel.sinks.snapshot import SnapshotTable
from cupel.sinks.warehouse import NameConflictError, Warehouse
from cupel.sources.tables import stream_table


class ExistingTable:
    """A read-only wrapper around an externally managed catalog table."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self.qualified_name = warehouse.qualified(name)
        self.location: str = warehouse.catalog_entry(name).get(
            "location", self.qualified_name
        )

    def read(self) -> DataFrame:
        return self._spark.read.table(self.qualified_name)

    def stream(self) -> DataFrame:
        return stream_table(self._spark, self.qualified_name)


class EditableTable(SnapshotTable):
    """A standard Parquet catalog table that also supports SQL ``INSERT INTO``.

    The schema is read from the catalog, so added columns persist when the table is redeclared.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, **options):
        super().__init__(warehouse, name, schema, **options)
        self._current().make_folder()
        self.schema = warehouse.read(name).schema

    @classmethod
    def clone(
        cls, warehouse: Warehouse, name: str, source_df: DataFrame
    ) -> "EditableTable | ExistingTable":
        """Deep clone the source's schema and data. An existing table is returned unchanged.

        Raises:
            RuntimeError: The clone's row count does not match the source. The copy is discarded.
        """
        try:
            table = cls(warehouse, name, source_df.schema)
        except NameConflictError:
            return ExistingTable(warehouse, name)
        if table.version or table._current().names():
            return table
        with warehouse.draft_of(table._next_version("clone")) as staging_dir:
            table._write(source_df, staging_dir)
            clone_count = (
                table.spark.read.schema(table.schema).parquet(staging_dir.path).count()
            )
            if clone_count != (source_count := source_df.count()):
                raise RuntimeError(
                    f"{name} got {clone_count} rows, but its source has {source_count}"
                )
        table.publish()
        return table

    @property
    def location(self) -> str:
        """The path of the current data directory, where inserts are written."""
        return self._current().path

    @property
    def is_clone(self) -> bool:
        return self.holds("clone")

    def insert(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and casting them to the table schema."""
        conform_to_schema(df, self.schema).write.insertInto(self.qualified_name)

    def insert_values(self, rows: Iterable[Sequence[Any]]) -> None:
        """Append literal rows, matching values by position and casting them to the table schema."""
        self.insert(create_literal_df(self.spark, rows, self.schema))

    def add_columns(self, columns: StructType) -> None:
        """Add any missing ``columns`` without rewriting files. They are null for existing rows."""
        self._add_missing_columns(self.name, columns)
        self.schema = self.warehouse.read(self.name).schema

    def update(self, assignments: Mapping[str, Column], tag: str) -> None:
        """Apply column assignments to every row. The update is idempotent per ``tag``.

        This rewrites the table, so it must run before any stream reads from it.
        """
        if unknown_columns := set(assignments) - set(self.schema.names):
            raise ValueError(f"{self.name} has no column {sorted(unknown_columns)}")
        self.replace(self.read().withColumns(dict(assignments)), tag)

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.qualified_name)


def describe_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Return one metadata row per column, with the table's comment, layer tag and row count."""
    table = spark.catalog.getTable(qualified_name)
    column_metadata = [
        (
            table.name,
            column.name,
            position,
            column.dataType,
            column.isPartition,
            table.description,
        )
        for position, column in enumerate(
            spark.catalog.listColumns(qualified_name), start=1
        )
    ]
    schema = StructType.fromDDL(
        "table_name string, column_name string, column_no int, data_type string, "
        "is_partition boolean, table_comment string"
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
    return create_literal_df(spark, column_metadata, schema).withColumns(
        {
            "quality": F.lit(properties.get("quality")).cast("string"),
            "row_count": spark.read.table(qualified_name).agg(F.count("*")).scalar(),
        }
    )
