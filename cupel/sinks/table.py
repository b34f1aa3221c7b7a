"""Base class for tables with a declared schema, a storage directory and a catalog entry."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.functions.columns import cast_as, validate_name, quoted, sql_string
from cupel.operators.sizing import TABLE_CODEC
from cupel.session import create_empty_df
from cupel.sinks.warehouse import Warehouse, build_metadata_clauses
from cupel.sources.files import Location

Transform = Callable[[DataFrame], DataFrame]


class Table(ABC):
    """A Parquet table written as complete, immutable directories.

    Every write has a ``tag`` that identifies its batch. Each tag is committed at most once,
    which makes micro-batch replays idempotent.

    Args:
        comment: The table's description in the catalog.
        quality: The medallion layer, such as ``bronze``, stored as a table property.
        partition_by: The partition column.
        published: Whether the table is registered in the catalog.
        generation: Distinguishes a rebuilt table's directory from those of earlier builds.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        *,
        comment: str | None = None,
        quality: str | None = None,
        partition_by: str | None = None,
        published: bool = True,
        generation: int = 0,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = validate_name(name)
        self.schema = schema.toNullable()
        self.comment = comment
        self.quality = quality
        self.partition_by = partition_by
        self.published = published
        self.folder = (
            warehouse.root
            / "tables"
            / (f"{name}__{generation}" if generation else name)
        )
        if published:
            warehouse.claim(name)
        self.folder.make_folder()
        if published:
            self._register()

    @property
    def qualified_name(self) -> str:
        return self.warehouse.qualified(self.name)

    def publish(self) -> None:
        """Register the table in the catalog, replacing any earlier generation."""
        self.published = True
        self._register()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""

    @abstractmethod
    def _register(self) -> None:
        """Sync the catalog entry with the stored data."""

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _write(self, df: DataFrame, directory: Location) -> None:
        writer = self._declared(df).write.partitionBy(self._partition_columns)
        writer.parquet(directory.path, compression=TABLE_CODEC)

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns by name and cast them to their declared types."""
        return df.selectExpr(
            *(cast_as(quoted(field.name), field) for field in self.schema)
        )

    def _file_schema(self, directory_column: str) -> StructType:
        """Return the schema in Spark's read order: data columns, then partition columns."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        read_schema = data_schema.add(directory_column, "string")
        return (
            read_schema.add(self.schema[self.partition_by])
            if self.partition_by
            else read_schema
        )

    def _read_folders(
        self,
        directories: Sequence[Location],
        directory_column: str,
        session: SparkSession | None = None,
    ) -> DataFrame:
        if not directories:
            return create_empty_df(self.spark, self.schema)
        reader = (session or self.spark).read.schema(
            self._file_schema(directory_column)
        )
        df = reader.option("basePath", self.folder.path).parquet(
            *(d.path for d in directories)
        )
        return df.selectExpr(*map(quoted, self.schema.names))

    def _point_catalog(
        self,
        name: str,
        schema: StructType,
        directory: Location,
        partition_columns: Sequence[str] = (),
        options: str = "",
    ) -> None:
        """Create an external table over ``directory``, or repoint one that the warehouse owns."""
        table = self.warehouse.qualified(name)
        location = sql_string(directory.path)
        if self.warehouse.claim(name):
            self._add_missing_columns(name, schema)
            self.warehouse.execute(f"ALTER TABLE {table} SET LOCATION {location}")
            return
        columns = ", ".join(map(quoted, partition_columns))
        partition_clause = f"PARTITIONED BY ({columns})" if columns else ""
        metadata_clauses = build_metadata_clauses(self.comment, quality=self.quality)
        self.warehouse.execute(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet {options} "
            f"{partition_clause} {metadata_clauses} LOCATION {location}"
        )

    def _add_missing_columns(self, name: str, schema: StructType) -> None:
        existing_columns = {
            column.lower() for column in self.warehouse.read(name).columns
        }
        missing_fields = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if missing_fields:
            table = self.warehouse.qualified(name)
            columns_ddl = missing_fields.toNullable().toDDL()
            self.warehouse.execute(f"ALTER TABLE {table} ADD COLUMNS ({columns_ddl})")
