"""Batch and streaming reads of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cupel.functions.columns import quoted
from cupel.model import INPUT_SCHEMAS
from cupel.sources.files import Location, escape_glob

# Maximum input per micro-batch, which bounds how much a failed update has to reprocess.
BATCH_BYTES_SETTING = "spark.cupel.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that ingests every unprocessed file in size-limited micro-batches."""
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        # By default Spark skips a new file that is a week older than the newest it has seen.
        maxFileAge="36500d",
    )


def stream_table(spark: SparkSession, name: str) -> DataFrame:
    """Stream an append-only catalog table, starting with its existing rows."""
    return create_file_stream_reader(spark).table(name)


def stream_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream an append-only directory of Parquet files using the given schema."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(path)
        .select(*map(quoted, schema.names))
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet`` in place, without copying it."""
    table_location = Location(spark, data_dir) / f"{name}.parquet"
    if not table_location.exists():
        raise FileNotFoundError(table_location.path)
    # A streaming source path must be a directory or a glob, but the table may be a single file.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return stream_folder(spark, pattern, INPUT_SCHEMAS[name])
