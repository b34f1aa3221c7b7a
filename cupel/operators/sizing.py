"""Size estimates and checks that operators use to choose an execution strategy."""

from pyspark.sql import DataFrame

from cupel.session import materialize

# Minimum average number of rows per split when a key is split.
SPLIT_ROWS_SETTING = "spark.cupel.minSplitRows"
DEFAULT_SPLIT_ROWS = 4096

MIN_SIZE_RATIO = 8

# Compression codec for stored tables, and the rows a file holds relative to a same-size Snappy file.
TABLE_CODEC = "zstd"
TABLE_EXPANSION_FACTOR = 1.5


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_min_split_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's size estimate from file or cache statistics, or None if unknown."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes if size_bytes < 2**55 else None


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _fits_in_memory(df, parts=1)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether an average shuffle partition of ``df`` fits the broadcast threshold."""
    return _fits_in_memory(df, parts=get_shuffle_partitions(df))


def is_much_larger(large_df: DataFrame, small_df: DataFrame) -> bool:
    """Return whether the size ratio justifies pre-filtering ``large_df`` by ``small_df``."""
    return (estimate_size_bytes(large_df) or 0) > MIN_SIZE_RATIO * (
        estimate_size_bytes(small_df) or 0
    )


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if needed to get a reliable size estimate for join planning.

    The optimizer assumes that a filter or aggregation result is about as large as its input.
    Materializing a result that is probably small reveals its actual size, which may avoid
    shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df, "lookup")


def _fits_in_memory(df: DataFrame, parts: int) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = estimate_size_bytes(df)
    if size_bytes is None or size_bytes > threshold * parts:
        return False
    return size_bytes * TABLE_EXPANSION_FACTOR <= threshold * parts or not any(
        file.endswith(f".{TABLE_CODEC}.parquet") for file in df.inputFiles()
    )
