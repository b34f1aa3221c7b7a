"""Cross-layer reconciliation: row counts per key and comparison of totals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_labels(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``label_col``."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def count_by_condition(
    df: DataFrame, by: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that match each named condition, per group."""
    return df.groupBy(*by).agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )


def count_rows_per_layer(
    layers: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key in each layer, with one output column named after each layer."""
    union_df = union_with_labels(
        {name: df.select(*keys) for name, df in layers.items()}, "_layer"
    )
    return count_by_condition(
        union_df, keys, {name: F.col("_layer") == name for name in layers}
    )


def align_totals(totals: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Align differently named measures by group, including null keys. Missing measures are 0."""
    union_df = union_with_labels(dict(enumerate(totals)), "_side").drop("_side")
    measures = [field for field in union_df.schema if field.name not in by]
    return union_df.groupBy(*by).agg(
        *(
            F.coalesce(F.sum(m.name), F.lit(0)).cast(m.dataType).alias(m.name)
            for m in measures
        )
    )
