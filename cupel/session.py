"""Session configuration, shared scratch storage and helpers for creating small DataFrames."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import cast_as
from cupel.sources.files import Location

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse generated code across updates instead of recompiling it for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, avoid the overhead of a Spark job per file listing and a shell command per rename.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Directories to clean up when the innermost ``scratch_scope`` exits.
_SCOPED_FOLDERS: ContextVar[list[Location] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("cupel").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        for key, value in LOCAL_SETTINGS.items():
            spark.conf.set(key, spark.sparkContext.getConf().get(key, value))
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` applied, isolating the overrides from concurrent jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def get_scratch_root(spark: SparkSession) -> Location:
    """The scratch space that all executors share, as named in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
        checkpoint_dir = context.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage, tolerates executor loss and gives later joins size statistics.
    Files are kept until the enclosing ``scratch_scope`` exits, or until process exit without one.
    """
    return _written(df, _new_scratch_folder(df.sparkSession, label))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` and clean up any intermediate data it materialized."""
    scratch_dir = _new_scratch_folder(spark, label)
    with scratch_scope():
        return _written(step(), scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up data materialized inside a ``with`` block on exit, even if the block raises."""
    scoped_dirs: list[Location] = []
    token = _SCOPED_FOLDERS.set(scoped_dirs)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.discard()


def _new_scratch_folder(spark: SparkSession, label: str) -> Location:
    if (scoped_dirs := _SCOPED_FOLDERS.get()) is None:
        return get_scratch_root(spark).temporary_child(label)
    scratch_dir = get_scratch_root(spark).new_child(label)
    scoped_dirs.append(scratch_dir)
    return scratch_dir


def _written(df: DataFrame, output_dir: Location) -> DataFrame:
    df.write.parquet(output_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions. Blocks lost to executor failure are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all before returning or raising."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    null_columns = (cast_as("NULL", field) for field in schema)
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, casting values to ``schema`` by position."""
    structs = [
        F.struct(
            *(
                F.lit(v).cast(f.dataType).alias(f.name)
                for v, f in zip(row, schema, strict=True)
            )
        )
        for row in rows
    ]
    return (
        spark.tvf.inline(F.array(*structs))
        if structs
        else create_empty_df(spark, schema)
    )
