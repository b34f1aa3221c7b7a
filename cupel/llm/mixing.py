"""Mix sources to target weights using weighted sampling without replacement.

Each source has a target word count, filled first with full epochs of its documents. For the
remainder, each document gets an exponential sampling key scaled by its quality (Efraimidis and
Spirakis, 2006), and documents are selected in key order until their running total covers it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.corpus import (
    ROW_KEY,
    evaluate_once,
    row_key,
    repartition_if_small,
    materialize_and_clean_up,
    join_decisions,
    split_words,
)
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import with_row_number

MIN_QUALITY = 1e-6


def lexical_richness(words: Column) -> Column:
    """Return a quality score up to 1 that penalizes repetition and barely depends on length."""
    return (
        F.try_divide(F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words)))
        ** 2
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = materialize_and_clean_up(docs.select("source").distinct(), "sources")
    keyed_sources = sources.withColumns(
        {"_source": _source_join_key(), "_all": F.lit(True)}
    )
    weight_index = ((F.col("_position") - 1) % len(weights)).cast("int")
    return with_row_number(keyed_sources, ["_all"], "_source", "_position").select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    quality: Callable[[Column], Column] = lexical_richness,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns each row's key, ``doc_id``, ``source``, ``size`` in words, ``quality``, ``source_size``,
    the source's ``target``, ``copies`` and the sampled word count ``taken``. Each source's total is
    within half a document of its target. Results are deterministic regardless of partitioning.

    Null is treated as a regular source. Null and empty texts have size 0, and long texts are not
    truncated. Duplicate rows share a sampling key and are selected or skipped together. Null ids
    are allowed. Other columns are ignored, and empty input returns no rows.

    Args:
        weights: One ``weight`` per ``source``. Sources without a positive weight are not sampled.
        fraction: The size of the mix, as a fraction of the total word count.
        max_epochs: Maximum copies per document. A source's shortfall is redistributed to others.
        quality: Computes a document's sampling weight from its words or any column of ``docs``.
            Null is treated as ``MIN_QUALITY``.
    """

    def compute_metrics(words: Column) -> Column:
        weight = F.greatest(quality(words).cast("double"), F.lit(MIN_QUALITY))
        return F.array(
            F.struct(F.size(words).cast("long").alias("size"), weight.alias("quality"))
        )

    doc_metrics = materialize_and_clean_up(
        repartition_if_small(docs).select(
            *row_key("source"),
            "doc_id",
            "source",
            F.inline(evaluate_once(split_words(F.col("text")), compute_metrics)),
        ),
        "sizes",
    ).withColumn("_source", _source_join_key())
    sources = _with_targets(
        _compute_source_totals(doc_metrics, weights), fraction, max_epochs
    )
    ranked = _with_running_size(lookup_join(doc_metrics, sources, ["_source"]), seed)

    epochs = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    remaining_words = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("_running") - F.col("size") / 2 < remaining_words
    return ranked.withColumn("copies", epochs + is_sampled.cast("long")).select(
        *ROW_KEY,
        *("doc_id", "source", "size", "quality", "source_size", "target", "copies"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, keeping all columns."""
    copy_counts = materialize_and_clean_up(
        plan.filter("copies > 0").select(*ROW_KEY, "copies").distinct(), "chosen"
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_decisions(docs, copy_counts, "inner", "source")
        .select("doc", copy_index)
        .select("doc.*")
    )


def _source_join_key() -> Column:
    """Build a non-null join key that preserves source order, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _compute_source_totals(doc_metrics: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_metrics.groupBy("_source").agg(
        F.sum("size").alias("source_size"),
        F.max("quality").alias("_best"),
        F.ceil(F.sqrt(F.count("*"))).alias("_slots"),
    )
    keyed_weights = weights.select(_source_join_key().alias("_source"), "weight")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return materialize_and_clean_up(
        totals.join(keyed_weights, "_source", "left").withColumn("weight", weight),
        "sources",
    )


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight * level >= limit) & (weight > 0)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (fraction * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(limit, weight * level))
        level = next_level


def _with_running_size(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_running``, the cumulative word count per source in sampling key order.

    A source with n documents is split into sqrt(n) buckets by key range. One window runs over the
    bucket totals and another within each bucket, so no task sorts much more than sqrt(n) rows.
    """
    hash_bits = F.shiftrightunsigned(F.xxhash64("_content", F.lit(seed)), 12)
    keyed = df.withColumn("_key", -F.ln((hash_bits + 0.5) / 2.0**52) / F.col("quality"))
    bucketed = keyed.withColumn(
        "_slot", F.expr("floor(_slots * (1 - exp(-_key * _best)))")
    )
    source_window = Window.partitionBy("_source").orderBy("_slot")
    bucket_window = Window.partitionBy("_source", "_slot").orderBy("_key")
    bucket_offsets = (
        bucketed.groupBy("_source", "_slot")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.sum("_words").over(source_window) - F.col("_words"))
    )
    return bucketed.join(bucket_offsets, ["_source", "_slot"]).withColumn(
        "_running", F.col("_before") + F.sum("size").over(bucket_window)
    )
