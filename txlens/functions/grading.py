"""Data quality error counts, conformity percentages and severity bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from txlens.functions.predicates import any_flag
from txlens.schema import QUALITY_RULES

# The quality gate's default minimum and the severity thresholds, as percentages of conforming rows.
MINIMUM_CONFORMITY = 95.0
WARNING_THRESHOLD = 95.0
CRITICAL_THRESHOLD = 90.0

ERROR_COLUMNS = (*(f"{rule.name}_errors" for rule in QUALITY_RULES), "problem_rows")


def rule_outcomes() -> dict[str, Column]:
    """Map each rule name to its flag column, followed by `any` for the OR of all flags."""
    return {**{rule.name: col(rule.flag) for rule in QUALITY_RULES}, "any": any_flag()}


def error_counts() -> list[Column]:
    """Build the `ERROR_COLUMNS` aggregates: rows failing each rule, then rows failing any rule."""
    outcomes = rule_outcomes().values()
    return [count_if(flag).alias(name) for name, flag in zip(ERROR_COLUMNS, outcomes)]


def unrounded_conformity_pct(error_column: str, total_column: str) -> Column:
    """Return the unrounded percentage of error-free rows; null if there are no rows."""
    return try_divide((col(total_column) - col(error_column)) * 100, col(total_column))


def conformity_pct(error_column: str, total_column: str) -> Column:
    """Return conformity rounded half up to two decimals. Dividing once keeps rounding ties exact."""
    return F.round(unrounded_conformity_pct(error_column, total_column), 2)


def severity_band(pct: Column) -> Column:
    """Classify a percentage as `critical`, `warning` or `ok`; null for null input."""
    return (
        when(pct < CRITICAL_THRESHOLD, "critical")
        .when(pct < WARNING_THRESHOLD, "warning")
        .when(pct.isNotNull(), "ok")
    )


def passes_quality_gate(pct: Column, min_pct: float = MINIMUM_CONFORMITY) -> Column:
    """Check that a rounded percentage is at least `min_pct`. A null percentage fails."""
    return coalesce(pct >= min_pct, lit(False))


def grade_conformity(total_column: str) -> dict[str, Column]:
    """Derive `conformity_pct` and `band` from `problem_rows` and the row count in `total_column`."""
    pct = conformity_pct("problem_rows", total_column)
    return {"conformity_pct": pct, "band": severity_band(pct)}
