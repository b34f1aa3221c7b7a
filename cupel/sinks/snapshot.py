"""Versioned tables that can be overwritten, fully or by partition, during concurrent reads."""

import json
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import validate_name, sql_in_condition, quoted, sql_string
from cupel.session import create_empty_df
from cupel.sinks.table import Table, Transform
from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import Location

VERSION_COLUMN = "_version"
PARTITION_MANIFEST = "_partitions.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITIONS_PER_STATEMENT = 500


class SnapshotTable(Table):
    """A materialized query result. Each overwrite atomically commits a new version directory."""

    def replace(self, rows: DataFrame, tag: str) -> None:
        """Overwrite the table with ``rows``, unless ``tag`` is already committed.

        ``rows`` may be derived from the table itself.
        """
        if self.partition_by:
            raise ValueError("Use a PartitionedTable to replace partitioned contents")
        if self._is_replay(tag):
            return
        version_dir = self._next_version(tag)
        with self.warehouse.draft_of(version_dir) as staging_dir:
            self._write(rows, staging_dir)
        if self.published:
            location = sql_string(version_dir.path)
            self.warehouse.execute(
                f"ALTER TABLE {self.qualified_name} SET LOCATION {location}"
            )

    def holds(self, tag: str) -> bool:
        return bool(self.folder.find(f"{VERSION_COLUMN}=*-{validate_name(tag)}"))

    @property
    def version(self) -> int:
        """The current version number, incremented by each overwrite."""
        return int(self._current().name.partition("=")[2].partition("-")[0])

    def read(self) -> DataFrame:
        current_dir = self._current()
        if not current_dir.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(current_dir.path)

    def superseded(self) -> list[str]:
        """List directories that new readers no longer use, for the operator's retention policy."""
        return [(self.folder / version).path for version in self._versions()[:-1]]

    def _is_replay(self, tag: str) -> bool:
        """Return whether ``tag`` is already committed, and if so re-register a published table.

        The earlier attempt may have failed before updating the catalog.
        """
        is_committed = self.holds(tag)
        if is_committed and self.published:
            self._register()
        return is_committed

    def _versions(self) -> list[str]:
        return self.folder.names(f"{VERSION_COLUMN}=")

    def _current(self) -> Location:
        return self.folder.find_last(f"{VERSION_COLUMN}=*") or self._version_folder(
            0, "created"
        )

    def _next_version(self, tag: str) -> Location:
        return self._version_folder(self.version + 1, tag)

    def _version_folder(self, version: int, tag: str) -> Location:
        return self.folder / f"{VERSION_COLUMN}={version:09d}-{validate_name(tag)}"

    def _register(self) -> None:
        self._point_catalog(
            self.name, self.schema, self._current(), self._partition_columns
        )


class PartitionedTable(SnapshotTable):
    """A snapshot table that supports overwriting individual partitions.

    Each version directory contains the partitions it wrote and a manifest mapping every partition
    to the version that stores it. The catalog exposes the table as a view over those partitions,
    so an update becomes visible atomically. Partition values must not be null or empty.
    """

    def replace(self, rows: DataFrame, tag: str) -> None:
        self._commit(rows, tag, kept={})

    def replace_partitions(
        self, rows: DataFrame, tag: str, values: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``values``."""
        dropped_values = set(values)
        retained = {
            name: version
            for name, version in self._partitions().items()
            if _value(name) not in dropped_values
        }
        self._commit(rows, tag, retained)

    def amend(
        self, filter_fn: Transform, rewrite_fn: Transform, gather: bool = True
    ) -> None:
        """Apply ``rewrite_fn`` to all rows of each partition where ``filter_fn`` matches a row.

        Args:
            gather: Whether to rebalance by partition to reduce the number of output files. Not
                needed if ``rewrite_fn`` leaves nearly all rows in the task that read them.
        """
        matched_partitions = (
            filter_fn(self._stored())
            .select(F.col(self.partition_by).cast("string"))
            .distinct()
        )
        if values := [value for (value,) in matched_partitions.collect()]:
            rewritten = rewrite_fn(self._stored(values))
            if gather:
                rewritten = rewritten.hint("rebalance", self.partition_by)
            self.replace_partitions(rewritten, f"amendment_{self.version}", values)

    def partition_values(self, prefix: str = "") -> list[str]:
        return [
            value
            for value in map(_value, self._partitions())
            if value.startswith(prefix)
        ]

    def read(self) -> DataFrame:
        return (
            self._stored()
            .filter(self._shown_rows)
            .select(*map(quoted, self._shown_columns))
        )

    def superseded(self) -> list[str]:
        manifest = self._partitions()
        return [
            (self.folder / version / name).path
            for version in self._versions()
            for name in (self.folder / version).names(f"{self.partition_by}=")
            if manifest.get(name) != version
        ]

    @property
    def _shown_columns(self) -> list[str]:
        """The columns exposed to readers."""
        return self.schema.names

    @property
    def _shown_rows(self) -> str:
        """The SQL predicate that selects the rows exposed to readers."""
        return "true"

    def _stored(self, values: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including hidden rows and columns."""
        dirs_by_value = {
            _value(name): self.folder / version / name
            for name, version in self._partitions().items()
        }
        selected_values = (
            dirs_by_value
            if values is None
            else [value for value in values if value in dirs_by_value]
        )
        return self._read_folders(
            [dirs_by_value[value] for value in selected_values], VERSION_COLUMN
        )

    def _partitions(self) -> dict[str, str]:
        """Load the manifest that maps each partition directory to its version directory."""
        manifest_file = self._current() / PARTITION_MANIFEST
        return json.loads(manifest_file.read_text()) if manifest_file.exists() else {}

    def _commit(self, rows: DataFrame, tag: str, kept: Mapping[str, str]) -> None:
        if self._is_replay(tag):
            return
        version_dir = self._next_version(tag)
        previous_dirs = self._live_folders()
        with self.warehouse.draft_of(version_dir) as staging_dir:
            self._write(rows, staging_dir)
            new_partitions = dict.fromkeys(
                staging_dir.names(f"{self.partition_by}="), version_dir.name
            )
            if NULL_PARTITION in map(_value, new_partitions):
                raise ValueError(f"{self.partition_by} must not be null or empty")
            (staging_dir / PARTITION_MANIFEST).write_text(
                json.dumps({**kept, **new_partitions})
            )
        if self.published:
            self._show(listed=previous_dirs)

    def _register(self) -> None:
        partition_columns = [VERSION_COLUMN, self.partition_by]
        self._point_catalog(
            self._files_name,
            self._file_schema(VERSION_COLUMN),
            self.folder,
            partition_columns,
        )
        registered_partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.warehouse.qualified(self._files_name)}"
        )
        self._show({path for (path,) in registered_partitions.collect()})

    @property
    def _files_name(self) -> str:
        """The name of the partitioned catalog table that backs the view."""
        return f"{self.name}__files"

    def _live_folders(self) -> set[str]:
        return {f"{version}/{name}" for name, version in self._partitions().items()}

    def _show(self, listed: set[str]) -> None:
        """Sync the catalog with the active partitions, given the registered ones in ``listed``.

        The view filters out later versions and stale partitions, so replacing it is the only
        step visible to readers, and its SQL grows only with the size of the latest change.
        """
        active_dirs = self._live_folders()
        self._alter_partitions("ADD IF NOT EXISTS", " ", active_dirs - listed)
        stale_partitions = (
            "/".join(map(_value, path.split("/"))) for path in listed - active_dirs
        )
        is_stale = sql_in_condition(
            f"concat({VERSION_COLUMN}, '/', {quoted(self.partition_by)})",
            stale_partitions,
        )
        query = (
            f"SELECT {', '.join(map(quoted, self._shown_columns))} "
            f"FROM {self.warehouse.qualified(self._files_name)} "
            f"WHERE {VERSION_COLUMN} <= {sql_string(_value(self._current().name))} "
            f"AND NOT {is_stale} AND ({self._shown_rows})"
        )
        self.warehouse.create_view(
            self.name, query, comment=self.comment, quality=self.quality
        )
        self._alter_partitions("DROP IF EXISTS", ", ", listed - active_dirs)

    def _alter_partitions(
        self, action: str, separator: str, partition_dirs: set[str]
    ) -> None:
        specs = [
            f"PARTITION ({VERSION_COLUMN} = {sql_string(_value(version))}, "
            f"{quoted(self.partition_by)} = {sql_string(_value(name))})"
            for version, name in (path.split("/") for path in sorted(partition_dirs))
        ]
        backing_table = self.warehouse.qualified(self._files_name)
        for start in range(0, len(specs), PARTITIONS_PER_STATEMENT):
            chunk = separator.join(specs[start : start + PARTITIONS_PER_STATEMENT])
            self.warehouse.execute(f"ALTER TABLE {backing_table} {action} {chunk}")


def save_as_table(
    warehouse: Warehouse, name: str, rows: DataFrame, **metadata: str
) -> DataFrame:
    """Create or overwrite a snapshot table with ``rows`` and read it back."""
    table = SnapshotTable(warehouse, name, rows.schema, **metadata)
    table.replace(rows, f"refresh_{table.version + 1}")
    return table.read()


def _value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])
