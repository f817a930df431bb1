"""Quality checks defined in a rules table rather than in code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from txlens.functions.grading import conformity_pct
from txlens.operators.joins import join_on
from txlens.schema import RAW_COLUMNS
from txlens.sources.scratch import materialize

MAX_INLINE_RULES = 2_000
_RULE_KEY = ["column_name", "sentinel"]


def _mask_non_sentinel_values(
    raw: DataFrame, rules: DataFrame, max_inline: int
) -> DataFrame:
    """Replace non-null, non-sentinel values with a placeholder so rows group into few patterns.

    If there are too many rules to inline, return `raw` unchanged and leave matching to the joins.
    """
    rule_rows = rules.select(*_RULE_KEY).take(max_inline + 1)
    if len(rule_rows) > max_inline:
        return raw

    def mask(name: str) -> Column:
        sentinels = {
            value for column, value in rule_rows if column == name and value is not None
        }
        placeholder = "-"
        while placeholder in sentinels:
            placeholder += "-"
        is_null_or_sentinel = isnull(name) | col(name).isin(sorted(sentinels))
        return when(is_null_or_sentinel, col(name)).otherwise(placeholder).alias(name)

    return raw.select(*map(mask, RAW_COLUMNS))


def rule_conformity(
    raw: DataFrame, rules: DataFrame, max_inline: int = MAX_INLINE_RULES
) -> DataFrame:
    """Count the raw rows that violate each rule and, under a null `rule_id`, any rule.

    A row violates a rule when its `column_name` value equals `sentinel`; a null sentinel matches
    nulls. Rules on unknown columns get null metrics. The raw table is scanned once.
    """
    pattern_counts = (
        _mask_non_sentinel_values(raw, rules, max_inline).groupBy(*RAW_COLUMNS).count()
    )
    patterns = materialize(
        pattern_counts.withColumn("pattern", monotonically_increasing_id()), "rules"
    )
    unpivoted = patterns.unpivot(["pattern", "count"], list(RAW_COLUMNS), *_RULE_KEY)
    violations = join_on(unpivoted, rules.select(*_RULE_KEY), _RULE_KEY, "semi")

    error_rows = zeroifnull(F.sum("count")).alias("error_rows")
    is_known_column = col("column_name").isin(*RAW_COLUMNS)
    per_rule = join_on(
        rules.select("rule_id", *_RULE_KEY),
        violations.groupBy(*_RULE_KEY).agg(error_rows),
        _RULE_KEY,
        "left",
    ).withColumn("error_rows", when(is_known_column, zeroifnull("error_rows")))
    overall = violations.select("pattern", "count").distinct().agg(error_rows)
    return (
        per_rule.unionByName(overall, allowMissingColumns=True)
        .withColumn("all_rows", patterns.agg(F.sum("count")).scalar())
        .withColumn("conformity_pct", conformity_pct("error_rows", "all_rows"))
        .drop("all_rows")
    )
