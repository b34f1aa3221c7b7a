"""The root directory and catalog namespace for all of a job's data."""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import validate_name, quoted, sql_string
from cupel.session import get_scratch_root
from cupel.sources.files import Location

# Table property that marks a catalog view as owned by a warehouse. Its value is the root path.
OWNER_PROPERTY = "cupel.root"

# Spark drops the comment of a temporary view, so it is stored in the first column's metadata.
VIEW_COMMENT = "view_comment"


class NameConflictError(RuntimeError):
    """Raised when a name is in use by a table or view that the warehouse does not own."""


class Warehouse:
    """A job's tables, streaming checkpoints and event log, under one root directory.

    The directory is the source of truth. Tables are registered in the catalog when declared, so a
    new session can resume a job with or without a persistent metastore. Like a streaming
    checkpoint, the directory requires a file system with atomic renames and one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.namespace = namespace
        self._schema = ".".join(
            quoted(validate_name(part)) for part in namespace.split(".")
        )
        self._catalog_lock = threading.Lock()
        self._own_names: set[str] = set()
        self._written: set[str] = set()
        tables_location = sql_string((self.root / "tables").path)
        self.execute(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {tables_location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        root_dir = get_scratch_root(spark).new_child(prefix)
        return cls(spark, root_dir.path, root_dir.name)

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified SQL identifier of a table or view."""
        return f"{self._schema}.{quoted(validate_name(name))}"

    def execute(self, statement: str) -> None:
        """Run a catalog statement under a lock that serializes concurrent flows."""
        with self._catalog_lock:
            self.spark.sql(statement)

    def forget_files(self, name: str) -> None:
        """Invalidate this session's cached file listing for a table, so the next read rebuilds it.

        ``REFRESH TABLE`` would list the files eagerly, at a cost that grows with every append.
        """
        state = self.spark._jsparkSession.sessionState()
        schema_and_table = ".".join(self.qualified(name).split(".")[-2:])
        state.catalog().refreshTable(
            state.sqlParser().parseTableIdentifier(schema_and_table)
        )

    def claim(self, name: str) -> bool:
        """Claim a name for this warehouse and return whether it already exists in the catalog.

        The warehouse owns external tables under its root and views whose ``OWNER_PROPERTY``
        matches that root.

        Raises:
            NameConflictError: The name belongs to another owner's table or view, which is never
                repointed or replaced.
        """
        if not self.spark.catalog.tableExists(self.qualified(name)):
            self._own_names.add(name)
            return False
        if name not in self._own_names:
            entry = self.catalog_entry(name)
            root = self.root.path
            is_under_root = entry.get("location", "").startswith(f"{root}/")
            owner_matches = (
                entry.get("table_properties", {}).get(OWNER_PROPERTY) == root
            )
            if not (owner_matches or (entry["type"] == "EXTERNAL" and is_under_root)):
                raise NameConflictError(
                    f"{self.qualified(name)} exists and does not belong to {root}"
                )
            self._own_names.add(name)
        return True

    def catalog_entry(self, name: str) -> dict:
        """Return the catalog metadata of a table or view, such as its ``type`` and ``location``."""
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
        )
        entry = json.loads(metadata_df.first()[0])
        if "location" in entry:
            entry["location"] = Location(self.spark, entry["location"]).path
        return entry

    @contextmanager
    def draft_of(self, target: Location) -> Iterator[Location]:
        """Yield a staging path outside all tables and rename it to ``target`` on success."""
        with (self.root / "drafts").draft_of(target) as staging_path:
            yield staging_path
        self._written.add(target.path)

    def retire(self, location: Location) -> None:
        """Remove a superseded file or directory from its table.

        Data written by this instance is deleted. Data from an earlier run is only archived, and
        can be listed with ``retired``.
        """
        parts = location.path.split("/")
        if any(
            "/".join(parts[: end + 1]) in self._written for end in range(len(parts))
        ):
            location.discard()
        if location.exists():
            location.move_to(
                (self.root / "retired").make_folder().new_child("replaced")
            )

    def retired(self) -> list[str]:
        """List unused, archived paths from earlier runs, for the operator to delete."""
        retired_dir = self.root / "retired"
        return [(retired_dir / name).path for name in retired_dir.names()]

    def create_view(
        self,
        name: str,
        query: str,
        *,
        comment: str | None = None,
        quality: str | None = None,
    ) -> None:
        """Create a catalog view, or replace one that this warehouse owns."""
        if name not in self._own_names:
            self.claim(name)
        metadata_clauses = build_metadata_clauses(
            comment, quality=quality, **{OWNER_PROPERTY: self.root.path}
        )
        self.execute(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {metadata_clauses} AS {query}"
        )

    def session_name(self, name: str) -> str:
        """Return the temporary view name used by ``session_view``: ``<namespace>_<name>``."""
        return validate_name(f"{self.namespace.replace('.', '_')}_{name}")

    def session_view(
        self, name: str, df: DataFrame, comment: str | None = None
    ) -> DataFrame:
        """Register a batch or streaming DataFrame as a temporary view and read it back."""
        first_column = df.columns[0]
        view_name = self.session_name(name)
        annotated_column = F.col(quoted(first_column)).alias(
            first_column, metadata={VIEW_COMMENT: comment or ""}
        )
        df.select(
            annotated_column, *map(quoted, df.columns[1:])
        ).createOrReplaceTempView(view_name)
        return (self.spark.readStream if df.isStreaming else self.spark.read).table(
            view_name
        )

    def comment_of(self, name: str) -> str | None:
        """Return the catalog comment of a table, view or temporary view."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return self.spark.catalog.getTable(self.qualified(name)).description
        view_df = self.spark.sql(f"SELECT * FROM {self.session_name(name)}")
        return view_df.schema[0].metadata.get(VIEW_COMMENT) or None

    def read(self, name: str) -> DataFrame:
        """Read a published table or view through the catalog, as any other consumer would."""
        return self.spark.read.table(self.qualified(name))


def build_metadata_clauses(comment: str | None, **properties: str | None) -> str:
    """Build the DDL clauses for a comment and table properties, such as the ``quality`` layer."""
    clauses = [] if comment is None else [f"COMMENT {sql_string(comment)}"]
    pairs = [
        f"'{key}' = {sql_string(value)}" for key, value in properties.items() if value
    ]
    if pairs:
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    return " ".join(clauses)
