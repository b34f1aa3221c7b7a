"""Filter, flag and report on rows using named data quality rules.

A rule set maps names to SQL predicates. Each is parsed separately, and a row passes a rule only if
the predicate is true, so a null result counts as a failure under every policy.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_of, is_true

Rules = Mapping[str, str]

QUARANTINE_FLAG_COLUMN = "_is_quarantined"
FAILED_RULES_COLUMN = "failed_rules"


def is_valid(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return is_true(all_of(map(F.expr, rules.values())))


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule, using a filter that supports predicate pushdown."""
    return df.filter(all_of(map(F.expr, rules.values())))


def filter_invalid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that ``filter_valid`` drops, with a comma-separated list of failed rules."""
    failed_rules = (
        F.when(~is_true(predicate), name) for name, predicate in rules.items()
    )
    return df.filter(~is_valid(rules)).withColumn(
        FAILED_RULES_COLUMN, F.concat_ws(",", *failed_rules)
    )


def flag_invalid(
    df: DataFrame, rules: Rules, flag_col: str = QUARANTINE_FLAG_COLUMN
) -> DataFrame:
    """Add a non-null boolean column that is true for rows that fail any rule."""
    return df.withColumn(flag_col, ~is_valid(rules))


def compute_rule_metrics(
    df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Count the outcomes of every rule per group, in one pass.

    ``unknown_records`` counts failures where the predicate was null. ``sole_failures`` counts rows
    that fail only this rule, and so would become valid if the rule were removed.
    """
    # Pre-aggregate by outcome pattern (one letter per rule), since few distinct patterns occur.
    outcome_codes = (
        F.ifnull(
            F.left(F.expr(predicate).cast("boolean").cast("string"), F.lit(1)),
            F.lit("u"),
        )
        for predicate in rules.values()
    )
    pattern = F.concat(*outcome_codes).alias("_pattern")
    pattern_counts_df = df.groupBy(*by, pattern).agg(F.count("*").alias("_rows"))
    if not by:
        # Ensure that an empty input still produces a row of zeros for every rule.
        pattern_counts_df = pattern_counts_df.union(
            df.sparkSession.sql("SELECT '', 0L")
        )

    rule_names = F.lit(list(rules)).cast("array<string>")
    outcome = F.substring("_pattern", F.col("_number") + 1, 1)
    failure_count = F.length(F.translate("_pattern", "t", ""))
    conditions = {
        "passed_records": outcome == "t",
        "failed_records": outcome != "t",
        "unknown_records": outcome == "u",
        "sole_failures": (outcome != "t") & (failure_count == 1),
    }
    return (
        pattern_counts_df.select(
            "*", F.posexplode(rule_names).alias("_number", "expectation")
        )
        .groupBy(*by, "expectation")
        .agg(
            *(
                F.sum(F.col("_rows") * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def evaluate_quality_gate(
    df: DataFrame, rules: Rules, by: Sequence[str], max_invalid_ratio: Fraction
) -> DataFrame:
    """Mark a group ``published`` if its invalid ratio is within the limit, compared exactly."""
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~is_valid(rules)).alias("invalid_rows"),
    )
    scaled_limit = F.col("total_rows") * max_invalid_ratio.numerator
    return counts_df.withColumn(
        "published",
        F.col("invalid_rows") * max_invalid_ratio.denominator <= scaled_limit,
    )
