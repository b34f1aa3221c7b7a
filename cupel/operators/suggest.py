"""Infer candidate data quality rules from a trusted baseline and evaluate them on other data."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cupel.functions.columns import quoted, sql_string
from cupel.functions.times import utc_day
from cupel.operators.quality import compute_rule_metrics
from cupel.operators.ranking import get_top_n_per_group
from cupel.session import run_concurrently, create_literal_df

# Minimum baseline pass rate for proposing a rule. Below 1 because the baseline has bad rows too.
MIN_COVERAGE = 0.95
# Values and string patterns below this frequency are treated as bad data.
MIN_SHARE = 0.01
# Ranges span quantiles RANGE_TAIL to 1 - RANGE_TAIL, padded by half their width on each side.
RANGE_TAIL = 0.01
# How far a date may precede the baseline range. No upper bound, since new loads have later dates.
BACKDATING_DAYS = 365

# A string's pattern replaces each run of these characters with one symbol and keeps all others.
PATTERN_SYMBOLS = {"a": "[a-z]+", "A": "[A-Z]+", "9": "[0-9]+"}


class CandidateRule(NamedTuple):
    """A proposed rule whose name and predicate can be added directly to a rule set."""

    column_name: str
    rule_kind: str
    predicate: str

    @property
    def name(self) -> str:
        return f"{self.column_name}: {self.rule_kind}"


def infer_rules(
    baseline_df: DataFrame, identifiers: Sequence[str] = ()
) -> list[CandidateRule]:
    """Infer rules for required columns, allowed values, ranges and string patterns.

    Runs two aggregations and collects only a few statistics per column to the driver. Nulls pass
    every rule except ``required``. ``identifiers`` keep gaining new values, so they are only
    considered for the ``required`` rule.
    """
    summary, top_values = run_concurrently(
        baseline_df.sparkSession,
        lambda: _summarize(baseline_df),
        lambda: _commonest(baseline_df, identifiers),
    )
    candidates = []
    for field in baseline_df.schema:
        column, (non_null_count, quantiles) = quoted(field.name), summary[field.name]
        if not non_null_count:
            continue
        if non_null_count >= MIN_COVERAGE * summary["_rows"]:
            candidates.append(
                CandidateRule(field.name, "required", f"{column} IS NOT NULL")
            )
        if field.name not in identifiers:
            values = _find_covering_values(
                top_values[field.name, "value"], non_null_count
            )
            patterns = _find_covering_values(
                top_values[field.name, "shape"], non_null_count
            )
            for kind, condition in _infer_value_rule(
                field, values, patterns, quantiles
            ):
                predicate = f"{column} IS NULL OR {column} {condition}"
                candidates.append(CandidateRule(field.name, kind, predicate))
    return candidates


def evaluate_candidate_rules(
    df: DataFrame,
    candidates: Sequence[CandidateRule],
    load_col: str,
    is_baseline: Column,
) -> DataFrame:
    """Evaluate each candidate rule on the baseline and non-baseline loads in one pass.

    A rule is ``recommended`` if its pass rate meets ``MIN_COVERAGE`` even in the worst
    non-baseline load.

    Args:
        is_baseline: A condition on ``load_col`` selecting the loads the rules were inferred from.
    """
    metrics_df = compute_rule_metrics(
        df, {c.name: c.predicate for c in candidates}, [load_col]
    )
    failed_count = F.col("failed_records")
    total_count = F.col("passed_records") + failed_count

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    worst_load = F.max(
        F.when(
            ~is_baseline, F.struct((failed_count / total_count).alias("rate"), load_col)
        )
    )
    results_df = metrics_df.groupBy("expectation").agg(
        sum_if(total_count, is_baseline).alias("learned_rows"),
        sum_if(failed_count, is_baseline).alias("learned_failures"),
        sum_if(total_count, ~is_baseline).alias("later_rows"),
        sum_if(failed_count, ~is_baseline).alias("later_failures"),
        worst_load[load_col].alias("worst_load"),
        worst_load["rate"].alias("worst_failure_rate"),
        F.coalesce(worst_load["rate"] <= 1 - MIN_COVERAGE, F.lit(False)).alias(
            "recommended"
        ),
    )
    schema = StructType(
        [StructField(n, StringType()) for n in ("expectation", *CandidateRule._fields)]
    )
    candidates_df = create_literal_df(
        df.sparkSession, [(c.name, *c) for c in candidates], schema
    )
    return candidates_df.join(results_df, "expectation").drop("expectation")


def _summarize(df: DataFrame) -> Row:
    """Return the row count, plus each column's non-null count and lower and upper quantiles."""

    def get_tail_quantiles(field: StructField) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            column = utc_day(column)
        elif isinstance(field.dataType, NumericType):
            column = column.try_cast(f"decimal(38,{_get_scale(field)})")
        elif not isinstance(field.dataType, DateType):
            return F.lit(None)
        return F.percentile_approx(column, [RANGE_TAIL, 1 - RANGE_TAIL])

    column_stats = (
        F.struct(F.count(f.name), get_tail_quantiles(f)).alias(f.name)
        for f in df.schema
    )
    return df.agg(F.count("*").alias("_rows"), *column_stats).first()


def _get_scale(field: StructField) -> int:
    return (
        0
        if isinstance(field.dataType, IntegralType)
        else getattr(field.dataType, "scale", 9)
    )


def _commonest(
    df: DataFrame, identifiers: Sequence[str]
) -> dict[tuple[str, str], list[tuple[str, int]]]:
    """Return each column's top values and string patterns with counts, most frequent first."""
    stack_args = []
    for field in (field for field in df.schema if field.name not in identifiers):
        if isinstance(field.dataType, StringType | IntegralType | BooleanType):
            stack_args += [
                F.lit(field.name),
                F.lit("value"),
                F.col(field.name).cast("string"),
            ]
        if isinstance(field.dataType, StringType):
            stack_args += [
                F.lit(field.name),
                F.lit("shape"),
                _text_pattern(F.col(field.name)),
            ]
    top_values = defaultdict(list)
    if stack_args:
        unpivoted_df = df.select(
            F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
                "name", "kind", "text"
            )
        )
        counts_df = (
            unpivoted_df.dropna()
            .groupBy("name", "kind", "text")
            .agg(F.count("*").alias("n"))
        )
        order_by = [F.desc("n"), "text"]
        # At most 1 / MIN_SHARE distinct values can reach the minimum frequency.
        top_df = get_top_n_per_group(
            counts_df, ["name", "kind"], order_by, round(1 / MIN_SHARE), "at"
        )
        for row in sorted(top_df.collect(), key=lambda row: row.at):
            top_values[row.name, row.kind].append((row.text, row.n))
    return top_values


def _text_pattern(text: Column) -> Column:
    for symbol, regex in PATTERN_SYMBOLS.items():
        text = F.regexp_replace(text, regex, symbol)
    return text


def _find_covering_values(
    counts: Sequence[tuple[str, int]], non_null_count: int
) -> list[str]:
    """Return the frequent values if together they reach ``MIN_COVERAGE``, else an empty list."""
    frequent = {
        value: n for value, n in counts if n > 1 and n >= MIN_SHARE * non_null_count
    }
    return (
        sorted(frequent)
        if sum(frequent.values()) >= MIN_COVERAGE * non_null_count
        else []
    )


def _infer_value_rule(
    field: StructField, values: list[str], patterns: list[str], quantiles: list | None
) -> Iterator[tuple[str, str]]:
    """Yield the kind and SQL condition of the strictest rule that fits the column, if any."""
    if values:
        is_string = isinstance(field.dataType, StringType)
        literals = map(sql_string, values) if is_string else sorted(values, key=len)
        yield "allowed_values", f"IN ({', '.join(literals)})"
    elif patterns:
        regexes = (
            "".join(PATTERN_SYMBOLS.get(c) or re.escape(c) for c in pattern)
            for pattern in patterns
        )
        yield "pattern", "RLIKE " + sql_string(f"^(?:{'|'.join(regexes)})$")
    elif quantiles and isinstance(quantiles[0], Decimal):
        low, high = quantiles
        margin = (high - low) / 2
        lower_bound = max(low - margin, Decimal(0)) if low >= 0 else low - margin
        yield "range", f"BETWEEN {lower_bound:f} AND {high + margin:f}"
    elif quantiles:
        is_date = isinstance(field.dataType, DateType)
        range_start = (
            f"DATE '{quantiles[0]}'"
            if is_date
            else f"TIMESTAMP '{quantiles[0]} 00:00:00Z'"
        )
        yield "range", f">= {range_start} - INTERVAL {BACKDATING_DAYS} DAYS"
