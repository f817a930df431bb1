"""Distribution drift between a new load and historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, greatest, lit, log, when

from txlens.functions.numbers import is_finite
from txlens.functions.times import floor_div
from txlens.operators.quantiles import value_at, value_positions
from txlens.operators.reshape import stack_records
from txlens.schema import REGION

CATEGORIES = ["transaction_type", REGION, "purchase_pattern", "age_group", "anomaly"]
MEASURES = ["amount", "risk_score"]


def _deciles(history: DataFrame) -> dict[str, list[float]]:
    """Return the nine exact decile cut points of each measure that has finite values."""
    unpivoted = history.unpivot([], MEASURES, "name", "number").filter(
        is_finite("number")
    )
    cut_points = [
        value_at(floor_div(col("total") * decile - 1, 10)) for decile in range(1, 10)
    ]
    positions = value_positions(unpivoted, ["name"], col("number"))
    return dict(positions.groupBy("name").agg(array(*cut_points)).collect())


def _bin(name: str, cut_points: list[float]) -> Column:
    bin_index = sum(
        ((col(name) > cut_point).cast("int") for cut_point in cut_points), lit(0)
    )
    return when(is_finite(name), bin_index).cast("string").alias(name)


def _stability_index_columns(name: str) -> dict[str, Column]:
    # Each dataset's proportions sum to 1, so the totals inside the logarithm cancel out and the
    # index needs no second pass over the bins.
    matches_column = col("column_name") == name
    log_ratio = log(col("new") / col("old"))

    def mean_log_ratio(count_column: str) -> Column:
        weight = when(matches_column, col(count_column))
        return F.sum(weight * log_ratio) / F.sum(weight)

    return {
        "column_name": lit(name),
        "bins": count_if(matches_column),
        "stability_index": greatest(
            mean_log_ratio("new") - mean_log_ratio("old"), lit(0.0)
        ),
    }


def population_stability(history: DataFrame, new_load: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per category and measure; 0 means no drift.

    Each categorical value has its own bin, and measures are binned by historical deciles. Add-one
    smoothing of every non-empty bin keeps the index finite when a bin occurs in only one dataset.
    """
    cut_points = _deciles(history)
    binned = [*CATEGORIES, *(_bin(name, cut_points.get(name, [])) for name in MEASURES)]
    baseline = history.select(lit(False).alias("is_new"), *binned)
    current = new_load.select(lit(True).alias("is_new"), *binned)
    unpivoted = baseline.union(current).unpivot(
        "is_new", CATEGORIES + MEASURES, "column_name", "bin"
    )
    bin_counts = unpivoted.groupBy("column_name", "bin").agg(
        (count_if(~col("is_new")) + 1).alias("old"),
        (count_if("is_new") + 1).alias("new"),
    )
    return bin_counts.agg(
        stack_records(map(_stability_index_columns, CATEGORIES + MEASURES))
    )
