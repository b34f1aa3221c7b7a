"""File and directory operations on any file system that Spark is configured for."""

import atexit
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cache, cached_property

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Used for listings and small metadata files, never table rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path, self._paths_of = _hadoop_helpers(spark._jvm)
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        return self._at(self.path.rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def make_folder(self) -> "Location":
        self._fs.mkdirs(self._handle)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """List sorted child names starting with ``prefix``. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.name for entry in self._locations(self._fs.listStatus(self._handle))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def find(self, pattern: str) -> list["Location"]:
        """Return the paths under this directory that match a relative glob pattern."""
        return self._locations(self._glob(pattern))

    def find_last(self, pattern: str) -> "Location | None":
        """Return the last match in sort order, if any, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return self._at(matches[-1].getPath().toString()) if len(matches) else None

    def move_to(self, target: "Location") -> None:
        """Rename to a path that must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_child(self, prefix: str) -> "Location":
        """Return a unique path in this directory."""
        return self / f"{prefix}_{uuid.uuid4().hex[:16]}"

    def temporary_child(self, prefix: str) -> "Location":
        """Return a unique path in this directory that is deleted when the process exits."""
        child = self.new_child(prefix)
        atexit.register(child.discard)
        return child

    @contextmanager
    def draft_of(self, target: "Location") -> Iterator["Location"]:
        """Yield a staging path in this directory and rename it to ``target`` on success.

        Readers never see a partial ``target``. On failure, the staging path is deleted.
        """
        staging_path = self.new_child("draft")
        try:
            yield staging_path
            staging_path.move_to(target)
        except Exception:
            staging_path.discard()
            raise

    def discard(self) -> None:
        """Recursively delete a path created by this process, ignoring failures."""
        with suppress(Py4JError, OSError):
            self._fs.delete(self._handle, True)

    @cached_property
    def _handle(self):
        return self._hadoop_path(self.path)

    def _at(self, path: str) -> "Location":
        location = object.__new__(Location)
        location._hadoop_path, location._paths_of = self._hadoop_path, self._paths_of
        location._fs, location.path = self._fs, path
        return location

    def _glob(self, pattern: str):
        """Return the ``FileStatus`` of each matching path. Hadoop sorts them by name."""
        return self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )

    def _locations(self, statuses) -> list["Location"]:
        return [self._at(path) for path in self._paths_of(statuses)]


@cache
def _hadoop_helpers(jvm) -> tuple[Callable, Callable]:
    """Return Hadoop's ``Path`` class and a function that fetches ``FileStatus`` paths in bulk."""
    hadoop_fs = jvm.org.apache.hadoop.fs
    to_paths = hadoop_fs.FileUtil.stat2Paths
    wrap_array = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray

    def get_paths(statuses) -> list[str]:
        return (
            wrap_array(to_paths(statuses)).mkString("\0").split("\0")
            if len(statuses)
            else []
        )

    return hadoop_fs.Path, get_paths


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
