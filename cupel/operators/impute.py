"""Imputation of missing categorical values from other columns, using a naive Bayes model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import quoted
from cupel.operators.joins import lookup_join
from cupel.operators.sizing import ensure_size_estimate
from cupel.session import materialize

NUMERIC_BINS = 16

# Additive smoothing: the pseudocount for every combination of feature level and label.
SMOOTHING = 0.25

# Numeric values are counted on a logarithmic grid, where a cell's width is 1/4096 of its value.
GRID_RESOLUTION = 4096


class CategoryClassifier:
    """Naive Bayes classifier that predicts a string label from binned and categorical features.

    The model is a table of exact counts per feature, level and label. It supports any number of
    labels, however rare, and does not depend on row order or partitioning. A null feature value is
    treated as a separate level.
    """

    def __init__(
        self,
        train_df: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ):
        edges = _compute_bin_edges(train_df, numeric_cols)
        features = [
            *map(F.col, categorical_cols),
            *(_bin_index(name, edges[name]) for name in numeric_cols),
        ]
        # The first feature is constant, so its counts give the number of rows per label.
        levels = (
            F.concat_ws("=", F.lit(""), feature.cast("string")) for feature in features
        )
        self._levels = F.array(F.lit(""), *levels)
        counts = materialize(
            train_df.filter(F.col(label_col).isNotNull())
            .select(
                F.col(label_col).alias("label"),
                F.posexplode(self._levels).alias("feature", "level"),
            )
            .groupBy("feature", "level", "label")
            .agg(F.count("*").alias("n")),
            "counts",
        )
        self._labels = counts.filter("feature = 0").select(
            "label", F.col("n").alias("size")
        )
        self._weights = self._fit(counts.filter("feature > 0"))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely label as ``output_col``, or null if there was no training data.

        Each distinct feature vector is scored only once.
        """
        featurized = df.withColumn("_levels", self._levels)
        distinct_vectors = featurized.select("_levels").distinct()
        feature_levels = distinct_vectors.select(
            "_levels", F.posexplode("_levels").alias("feature", "level")
        )
        predictions = (
            lookup_join(feature_levels, self._weights, ["feature", "level"], "inner")
            .groupBy("_levels", "label", "base")
            .agg((F.col("base") + F.sum("gain")).alias("score"))
            .groupBy("_levels")
            .agg(_best("score")["label"].alias(output_col))
        )
        return lookup_join(
            featurized, ensure_size_estimate(predictions), ["_levels"]
        ).drop("_levels")

    def accuracy(
        self, holdout_df: DataFrame, label_col: str, prediction_col: str
    ) -> DataFrame:
        """Compute the holdout accuracy of the predictions and of a majority-class baseline."""

        def compute_accuracy(column: str) -> Column:
            return F.avg(F.col(column).eqNullSafe(F.col(label_col)).cast("int"))

        majority_label = self._labels.agg(_best("size")["label"]).scalar()
        return holdout_df.withColumn("_commonest", majority_label).agg(
            F.count("*").alias("holdout_rows"),
            compute_accuracy(prediction_col).alias("accuracy"),
            compute_accuracy("_commonest").alias("baseline_accuracy"),
        )

    def _fit(self, counts: DataFrame) -> DataFrame:
        """Compute each label's ``base`` score, with all levels unseen, and each level's ``gain``.

        Among labels that share no level with a row, only the one with the highest base can be
        predicted. It is added under the constant feature, which avoids a cross join with all labels.
        """
        cardinalities = (
            counts.groupBy("feature").agg(F.count_distinct("level")).collect()
        )
        unseen_penalties = (
            F.log(F.col("size") / SMOOTHING + cardinality)
            for _, cardinality in cardinalities
        )
        base_scores = self._labels.select(
            "label",
            (
                _to_decimal(F.log("size")) - sum(map(_to_decimal, unseen_penalties))
            ).alias("base"),
        )
        gains = lookup_join(counts, base_scores, ["label"], "inner").select(
            "feature",
            "level",
            "label",
            "base",
            _to_decimal(F.log1p(F.col("n") / SMOOTHING)).alias("gain"),
        )
        fallback = base_scores.orderBy(F.desc("base"), "label").limit(1)
        return materialize(
            gains.union(fallback.selectExpr("0", "''", "*", "0")), "weights"
        )


def _to_decimal(score: Column) -> Column:
    """Cast a score to decimal so that sums do not depend on the order of addition."""
    return score.cast("decimal(12,9)")


def _best(metric_col: str) -> Column:
    """Aggregate to the row with the highest ``metric_col``, breaking ties by smallest label."""
    return F.min(F.struct(-F.col(metric_col), "label"))


def _grid_cell_sql(column: str) -> str:
    value_sql = f"double({quoted(column)})"
    return f"floor(signum({value_sql}) * log1p(abs({value_sql})) * {GRID_RESOLUTION})"


def _compute_bin_edges(
    train_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[int]]:
    """Return the upper edges of ``NUMERIC_BINS`` equal-frequency bins per column, as grid cells."""
    edges = {name: [] for name in numeric_cols}
    if not numeric_cols:
        return edges
    cells = train_df.select(
        *(F.expr(_grid_cell_sql(name)).alias(name) for name in numeric_cols)
    )
    counts = (
        cells.unpivot([], None, "name", "cell").dropna().groupBy("name", "cell").count()
    )
    # Each window partition holds one row per grid cell, regardless of the input size.
    window = Window.partitionBy("name")
    cumulative_counts = counts.withColumns(
        {
            "total": F.sum("count").over(window),
            "upto": F.sum("count").over(window.orderBy("cell")),
        }
    )
    is_bin_edge = (
        f"upto * {NUMERIC_BINS} div total > (upto - count) * {NUMERIC_BINS} div total"
    )
    for name, cell in (
        cumulative_counts.filter(is_bin_edge).select("name", "cell").collect()
    ):
        edges[name].append(cell)
    return edges


def _bin_index(column: str, edges: Sequence[int]) -> Column:
    """Return a value's bin index. Values outside the training range go to the first or last bin."""
    indicator_terms = (
        f" + int({_grid_cell_sql(column)} > {edge})" for edge in sorted(edges)[:-1]
    )
    return F.expr("0" + "".join(indicator_terms))
