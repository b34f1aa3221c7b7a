"""Select the top rows per group without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the highest-ranked row per key, keeping only the key and ``order_by`` columns.

    Nulls rank lowest and strings are compared bytewise. Using ``max`` allows partial aggregation
    before the shuffle.
    """
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_winner"))
    return max_df.select(*keys, "_winner.*")


def get_top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark turns the rank filter into a window group limit within every input partition, so only
    ``n`` rows per group and partition are shuffled.

    Raises:
        ValueError: ``n`` exceeds Spark's threshold for this optimization.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"Raise {config_key} to at least {n}")
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
