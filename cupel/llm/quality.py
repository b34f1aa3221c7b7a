"""Rule-based quality filtering at the document and host level.

If most of a host's documents are low quality, all of them are rejected. Its failure rate is first
shrunk towards a beta prior fitted to all hosts, so a host is not rejected on a very small sample.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_of, is_true
from cupel.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    evaluate_once,
    row_key,
    repartition_if_small,
    materialize_and_clean_up,
    join_decisions,
    split_words,
)
from cupel.operators.joins import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# SQL predicates over the text statistics. A document that fails a rule is rejected. One that
# only fails a warning is kept, but counts towards its host's failure rate.
RULES = {
    "long enough": "n_words >= 20",
    "few repeated passages": "100 * n_repeat_words <= 30 * n_words",
}
WARNINGS = {
    "few symbols": "10 * n_symbols <= n_words",
    "plausible word length": "word_chars BETWEEN 2 * n_words AND 15 * n_words",
}

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 5.0
MAX_PRIOR_STRENGTH = 1000.0


class BetaPrior(NamedTuple):
    mean: float
    strength: float

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    warnings: Mapping[str, str] = WARNINGS,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return each row's key, ``doc_id``, text statistics, ``base_failed`` and ``kept``.

    Also returns ``host``, its smoothed failure rate ``host_rate``, and ``host_failed``. A document
    is kept if it passes all ``rules`` and its host's rate is at most ``max_host_rate``.

    Null text has no words, and long texts are not truncated. Rows with a null host have no rate and
    are evaluated on the rules alone. Duplicate rows and null ids are counted normally. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_stats = repartition_if_small(docs).select(
        *row_key(host_col),
        "doc_id",
        F.col(host_col).alias("host"),
        F.inline(F.array(text_statistics(F.col("text")))),
    )
    checked_docs = materialize_and_clean_up(doc_stats, "statistics").withColumn(
        "base_failed", ~_passes_rules(rules)
    )
    host_stats = materialize_and_clean_up(
        checked_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("base_failed") | ~_passes_rules(warnings)).alias(
                "failures"
            ),
        ),
        "hosts",
    )
    smoothed_rate = fit_prior(host_stats).shrink(F.col("failures"), F.col("documents"))
    return (
        lookup_join(
            checked_docs,
            host_stats.select("host", smoothed_rate.alias("host_rate")),
            ["host"],
        )
        .withColumn("host_failed", is_true(F.col("host_rate") > max_host_rate))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def drop_rejected(
    docs: DataFrame, quality_results: DataFrame, host_col: str = "source"
) -> DataFrame:
    """Drop the rows of ``docs`` that ``evaluate_quality`` rejected, keeping all columns."""
    rejected_keys = materialize_and_clean_up(
        quality_results.filter("NOT kept").select(*ROW_KEY).distinct(), "rejected"
    )
    return join_decisions(docs, rejected_keys, "left_anti", host_col).select("doc.*")


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` out of ``documents`` by the method of moments.

    Sampling noise is subtracted from the variance between hosts. A lower remaining variance means
    more similar hosts and a stronger prior.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_stats.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or noise >= 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / max(correlation, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1
    return BetaPrior(mean, max(strength, MIN_PRIOR_STRENGTH))


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts that quality rules can reference.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by an 8-gram that occurs more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    return evaluate_once(split_words(text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, skipping the sort if all n-gram hashes differ."""
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), num_ngrams)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(ngram_text.alias("spelling"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, i + step)["spelling"] for step in (-1, 1)
            )
            return (ngram["spelling"] == prev_text) | (ngram["spelling"] == next_text)

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(duplicate_starts, count_non_overlapping),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _passes_rules(rules: Mapping[str, str]) -> Column:
    return all_of(map(is_true, rules.values()))
