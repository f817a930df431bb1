"""Daily regional risk snapshots, maintained incrementally by adding and retracting scores.

The root holds three tables, each partitioned by load day: `changes`, the Silver changelog of
inserts and retractions; `tallies`, the deltas per region; and `gold`, the published snapshots.
`changes` is also partitioned by event day, so a refresh reads only the partitions of the incoming
keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log10,
    unix_date,
    when,
    zeroifnull,
)

from txlens.functions.numbers import is_finite, rounded_mean, score_total
from txlens.functions.predicates import has_regional_score
from txlens.functions.times import date_from_epoch_day, utc_day
from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key
from txlens.operators.reshape import stack_records
from txlens.plans.silver import deduplicate, survivor_order, type_and_flag
from txlens.schema import DUPLICATE_KEY, REGION, TYPED_SCHEMA
from txlens.sources import files
from txlens.sources.keyed import day_partition
from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import overwrite_partitions

_ORDINARY_SCORE_LIMIT = 1e9


def _with_event_day(df: DataFrame) -> DataFrame:
    return df.withColumn("event_day", day_partition("timestamp"))


def _read_prior_records(
    incoming: DataFrame, path: str, first_day: int, event_days: list[int]
) -> DataFrame:
    """Return the latest record loaded before `first_day` for each incoming key."""
    schema = _with_event_day(incoming).withColumn("sign", lit(1)).schema
    changes = incoming.sparkSession.read.schema(schema).parquet(path)
    pruned = changes.filter(col("event_day").isin(event_days)).drop("event_day")
    prior_inserts = pruned.filter(
        (col("sign") == 1) & (unix_date("load_day") < first_day)
    )
    matched = join_on(
        prior_inserts, incoming.select(*DUPLICATE_KEY), DUPLICATE_KEY, "semi"
    )
    return first_per_key(matched, DUPLICATE_KEY, [desc("load_day")]).drop("sign")


def _changes(versions: DataFrame) -> DataFrame:
    """Emit an insert for each version that outranks earlier ones, and a retraction if superseded."""
    # A key has at most one version per load day, so the number of days bounds the window size.
    window = Window.partitionBy(*DUPLICATE_KEY).orderBy(*survivor_order(), "load_day")
    superseded_on = F.min("load_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change_records = stack_records(
        {"sign": lit(sign), "load_day": col(day_col)}
        for sign, day_col in ((1, "load_day"), (-1, "beaten_on"))
    )
    return (
        versions.withColumn("beaten_on", superseded_on)
        .filter(isnull("beaten_on") | (col("beaten_on") > col("load_day")))
        .select(*TYPED_SCHEMA.names, change_records)
    )


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate signed row counts and score sums per load day and region.

    To make retractions exact, scores are summed as decimal multiples of a `unit`: 1 for ordinary
    scores, a power of ten for very large ones, and the score itself for null, NaN and infinities.
    Retracting such a score leaves no residual in the total.
    """
    score = col("risk_score")
    magnitude = F.abs("risk_score")
    unit = (
        when(magnitude < _ORDINARY_SCORE_LIMIT, 1.0)
        .when(is_finite("risk_score"), F.pow(10.0, floor(log10(magnitude))))
        .otherwise(score)
    )
    signed_units = when(is_finite("risk_score"), score / unit).otherwise(1.0) * col(
        "sign"
    )
    return (
        changes.filter(has_regional_score())
        .groupBy("load_day", REGION, unit.alias("unit"))
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(signed_units.cast("decimal(28,15)")).alias("units"),
        )
    )


def _build_daily_snapshots(deltas: DataFrame, load_days: list[int]) -> DataFrame:
    """Build a regional snapshot for each of `load_days` from all deltas through that day."""
    snapshot_days = F.filter(
        lit(load_days).cast("array<int>"), lambda day: day >= unix_date("load_day")
    )
    running_totals = (
        deltas.withColumn("day", explode(snapshot_days))
        .groupBy("day", REGION, "unit")
        .agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"))
        .filter(col("rows") > 0)
    )
    scored_count = F.sum(when(isnotnull("unit"), col("rows")))
    mean = rounded_mean(
        score_total(col("units").cast("double") * col("unit")), scored_count
    )
    return running_totals.groupBy(
        date_from_epoch_day("day").alias("load_day"), REGION
    ).agg(zeroifnull(scored_count).alias("scored_rows"), mean.alias("avg_risk_score"))


def refresh_regional_risk(messages: DataFrame, root: str) -> DataFrame:
    """Write a Gold snapshot for each load day in `messages` and return all stored snapshots.

    `messages` must contain every message for one or more consecutive load days (the UTC dates of
    `received_at`). Days are applied in order, and any day can be safely reprocessed.
    """
    scratch = ScratchTables(messages.sparkSession, "regional")
    typed = type_and_flag(
        messages.withColumn("load_day", utc_day("received_at")), ["load_day"]
    )
    versions = incoming = scratch.save(deduplicate(typed, [*DUPLICATE_KEY, "load_day"]))
    day_aggs = collect_set(unix_date("load_day")), collect_set(
        day_partition("timestamp")
    )
    load_days, event_days = incoming.agg(*day_aggs).first()

    changes_path = files.join_path(root, "changes")
    if load_days and files.exists(messages.sparkSession, changes_path):
        versions = incoming.unionByName(
            _read_prior_records(incoming, changes_path, min(load_days), event_days)
        )
    in_load_days = unix_date("load_day").isin(load_days)

    def write_partitions(
        df: DataFrame, name: str, *subpartition_cols: str
    ) -> DataFrame:
        path = files.join_path(root, name)
        return overwrite_partitions(
            df.filter(in_load_days), path, "load_day", *subpartition_cols
        )

    changes = write_partitions(
        _with_event_day(_changes(versions)), "changes", "event_day"
    )
    scratch.release(incoming)
    deltas = write_partitions(_aggregate_deltas(changes), "tallies")
    gold = _build_daily_snapshots(deltas, load_days)
    return write_partitions(gold, "gold").select(gold.columns)
