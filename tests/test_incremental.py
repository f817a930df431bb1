"""Tests for merges, backfills and daily refreshes."""

import math

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    raise_error,
    sequence,
    sha2,
)

from tests.executions import executions
from tests.support import (
    START_EPOCH,
    assert_matches_definition,
    assert_same_table,
    timestamp_at,
    get_file_mtimes,
    make_feed_df,
    make_payment,
    make_raw_df,
    run_sql,
    make_silver_df,
    collect_tuples,
    values,
)
from txlens.definitions import sql_definition
from txlens.incremental import backfill, merge, queries, regional, sale_versions
from txlens.incremental.recall import SilverWithLineage
from txlens.incremental.retention import Retention
from txlens.incremental.star import StarSchema
from txlens.plans.intake import clean_per_delivery
from txlens.schema import RECEIVER, SENDER
from txlens.sources.keyed import KeyedTable
from txlens.sources.tables import read_dataset

DAY = 86_400
SQL_DEFINED_QUERIES = [
    queries.silver_merge,
    queries.silver_day_backfill,
    queries.regional_risk_incremental,
    queries.latest_sale_versions,
    queries.feed_lateness,
    queries.silver_retention,
    queries.star_schema_load,
]


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, spread, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    path = str(tmp_path)
    feed_df = read_dataset(spark, awkward_dir, "transaction_feed")
    merge.import_history(read_dataset(spark, awkward_dir, "silver_history"), path)
    first_run_df = merge.merge_messages(feed_df, path)
    assert set(values(first_run_df, "merge_action")) == {"inserted", "updated", "kept"}
    second_run_df = merge.merge_messages(feed_df, path)
    assert_same_table(
        second_run_df, first_run_df.withColumn("merge_action", lit("kept"))
    )


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    path = str(tmp_path)
    merge.import_history(
        make_silver_df(spark, {}, {}, {"timestamp": timestamp_at(1)}), path
    )
    fraud_report_df = make_raw_df(spark, {"transaction_type": "scam"})
    failing_df = fraud_report_df.repartition(2).withColumn(
        "anomaly", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        merge.merge_messages(failing_df, path)
    assert values(merge.merged_silver(spark, path).read(), "transaction_type") == [
        "sale",
        "sale",
    ]
    merged_df = merge.merge_messages(fraud_report_df, path)
    actions = sorted(collect_tuples(merged_df, "transaction_type", "merge_action"))
    assert actions == [("sale", "kept"), ("scam", "updated")]


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    timestamps = [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(DAY),
        timestamp_at(DAY),
        None,
    ]
    backfill.write_partitioned_by_day(
        make_silver_df(spark, *({"timestamp": t} for t in timestamps)), str(tmp_path)
    )
    epochs = [START_EPOCH, START_EPOCH + 5, START_EPOCH + 9 * DAY, "none"]
    late_df = make_raw_df(
        spark, *({"timestamp": str(e), "transaction_type": "scam"} for e in epochs)
    )

    def get_unaffected_partition_mtimes():
        mtimes = get_file_mtimes(tmp_path).items()
        return {
            file: t
            for file, t in mtimes
            if "event_day=" in file and "2025-03-06" not in file
        }

    mtimes_before = get_unaffected_partition_mtimes()
    report_df = (
        backfill.backfill_days(late_df, str(tmp_path))
        .orderBy("event_day")
        .drop("event_day")
    )
    assert collect_tuples(report_df) == [
        (0, False, 1, 1, 0),
        (2, True, 2, 2, 2),
        (0, False, 2, 2, 0),
    ]
    first_run_snapshot = spark.read.parquet(str(tmp_path)).toArrow()
    backfill.backfill_days(late_df, str(tmp_path))
    assert_same_table(spark.read.parquet(str(tmp_path)), first_run_snapshot)
    assert (
        len(mtimes_before) == 2 and get_unaffected_partition_mtimes() == mtimes_before
    )


def test_incremental_refresh_with_replayed_days_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    feed_df = read_dataset(spark, awkward_dir, "transaction_feed")
    for start, end in [(-99, 0), (0, 1), (1, 99), (-1, 0), (1, 2)]:
        in_period = (col("received_at") >= timestamp_at(start * DAY)) & (
            col("received_at") < timestamp_at(end * DAY)
        )
        versions_df = regional.refresh_regional_risk(
            feed_df.filter(in_period), str(tmp_path)
        )
    assert_same_table(
        versions_df, run_sql(sql_definition("regional_risk_incremental"), awkward_dir)
    )


def test_retracted_nan_and_huge_scores_do_not_affect_average(spark, tmp_path):
    def make_message(day, sender, score, transaction_type="sale"):
        fields = {
            "sending_address": sender,
            "risk_score": score,
            "transaction_type": transaction_type,
        }
        return {"received_at": timestamp_at(day * DAY), **fields}

    feed_df = make_feed_df(
        spark,
        make_message(0, "a", "0.1"),
        make_message(0, "b", "NaN"),
        make_message(0, "c", "3e300"),
        make_message(1, "b", "0.2", "scam"),
        make_message(2, "c", "0.6", "scam"),
    )
    versions_df = regional.refresh_regional_risk(feed_df, str(tmp_path)).orderBy(
        "load_day"
    )
    first_avg, second_avg, third_avg = values(versions_df, "avg_risk_score")
    assert math.isnan(first_avg)
    assert (second_avg, third_avg) == (pytest.approx(1e300), 0.3)


def make_sales_df(spark, *rows):
    return make_silver_df(
        spark, *(make_payment("payer", "shop", *row, "sale") for row in rows)
    )


def test_late_sale_splits_validity_period_and_writes_only_changed_rows(spark, tmp_path):
    sale_versions.merge_sales(
        make_sales_df(spark, (0, 1.0), (10, 1.0), (30 * DAY, 3.0)), str(tmp_path)
    )
    sale_versions.merge_sales(
        make_sales_df(spark, (20, 2.0), (30 * DAY, 0.5)), str(tmp_path)
    )
    merged_df = sale_versions.stored_versions(spark, str(tmp_path))
    assert sorted(collect_tuples(merged_df.drop("receiving_address"))) == [
        (timestamp_at(0), timestamp_at(10), 1.0, False),
        (timestamp_at(10), timestamp_at(20), 1.0, False),
        (timestamp_at(20), timestamp_at(30 * DAY), 2.0, False),
        (timestamp_at(30 * DAY), None, 3.0, True),
    ]
    last_commit_df = spark.read.parquet(str(max(tmp_path.iterdir())))
    assert last_commit_df.filter("valid_to is not null").count() == 2


def test_rows_read_for_new_and_late_sales_do_not_scale_with_history(spark, tmp_path):
    def measure_rows_read(history_days: int) -> int:
        path = str(tmp_path / str(history_days))
        offsets = [day * DAY for day in range(history_days)]
        incoming_offsets = [-900 * DAY, DAY + 5, 900 * DAY]
        sale_versions.merge_sales(
            make_sales_df(spark, *((offset, 1.0) for offset in offsets)), path
        )
        with executions(spark) as metrics:
            sale_versions.merge_sales(
                make_sales_df(spark, *((offset, 2.0) for offset in incoming_offsets)),
                path,
            )
        start_times = [
            timestamp_at(offset) for offset in sorted(offsets + incoming_offsets)
        ]
        periods = collect_tuples(
            sale_versions.stored_versions(spark, path), "valid_from", "valid_to"
        )
        assert sorted(periods) == list(zip(start_times, [*start_times[1:], None]))
        return metrics.rows_read

    assert measure_rows_read(50) <= 1.2 * measure_rows_read(5)


def test_successive_recalls_restore_superseded_rows(spark, tmp_path):
    def load_deliveries(*rows):
        records = (
            {"message_id": delivery_id, **overrides} for delivery_id, overrides in rows
        )
        raw_df = make_feed_df(spark, *records).withColumnRenamed(
            "message_id", "delivery_id"
        )
        table.load(clean_per_delivery(raw_df))

    def recall_deliveries(*ids):
        changes_df = table.recall(
            spark.range(9).filter(col("id").isin(*ids)).toDF("delivery_id")
        )
        return sorted(row[3:] for row in collect_tuples(changes_df))

    table = SilverWithLineage(spark, str(tmp_path))
    load_deliveries((4, {}), (3, {}), (5, {"timestamp": "7"}))
    load_deliveries(
        (2, {}), (6, {"transaction_type": "scam"}), (6, {"timestamp": None})
    )
    assert recall_deliveries(2, 6) == [
        (6, "deleted", None, None, None),
        (6, "restored", 3, "sale", 12.5),
    ]
    assert recall_deliveries(2, 3, 6) == [(3, "restored", 4, "sale", 12.5)]
    assert sorted(values(table.silver.read(), "delivery_id")) == [4, 5]


def test_archiving_to_cold_table_recovers_from_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_live_commit(table, version, df, original_commit=KeyedTable.commit):
        if table is retention.live:
            raise RuntimeError("crash made up for the test")
        original_commit(table, version, df)

    history_df = read_dataset(spark, awkward_dir, "silver_history")
    empty_watchlist_df = read_dataset(spark, awkward_dir, "address_watchlist").limit(0)
    retention = Retention.under(spark, str(tmp_path))
    retention.start_from(history_df)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(KeyedTable, "commit", fail_live_commit)
        retention.expire(empty_watchlist_df, timestamp_at(DAY))
    assert_same_table(retention.live.read().drop("row_id"), history_df)
    retention.expire(empty_watchlist_df, timestamp_at(DAY))
    assert_same_table(
        retention.live.read().union(retention.cold.read()).drop("row_id"), history_df
    )
    assert 0 < retention.cold.read().count() < history_df.count()


def test_facts_reference_correct_dimension_keys_and_load_is_idempotent(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    star.load(
        make_silver_df(spark, make_payment("m", None), make_payment("m", None)), 1
    )
    mtimes_before = get_file_mtimes(tmp_path)
    star.load(make_silver_df(spark, make_payment("a", "m")), 2)
    star.load(make_silver_df(spark, make_payment("other", "rows")), 1)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert set(collect_tuples(star.read("addresses"))) == {
        (None, 0, 0),
        ("m", 1, 1),
        ("a", 2, 2),
    }
    facts = sorted(
        collect_tuples(
            star.read("facts"), "load", "sender_key", "receiver_key", "amount"
        )
    )
    assert facts == [(1, 1, 0, 12.5), (1, 1, 0, 12.5), (2, 2, 1, 12.5)]


def test_fact_shuffle_excludes_address_strings(spark, spread, tmp_path):
    # The synthetic addresses are long and too random to compress.
    def make_address(seed):
        return concat(*(sha2(concat(seed, lit(salt)), 512) for salt in "abcdefgh"))

    df = make_silver_df(spark, {}).withColumn(
        "n", explode(sequence(lit(1), lit(5_000)))
    )
    address_columns = {
        SENDER: make_address(col("n") % 100),
        RECEIVER: make_address(col("n") % 99),
    }
    star = StarSchema(spark, str(tmp_path))
    with executions(spark) as metrics:
        star.load(df.withColumns(address_columns).drop("n"), 1)
    assert star.read("facts").count() == 5_000 and metrics.bytes_shuffled < 200 * 5_000


def test_addresses_keep_distinct_keys_on_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("txlens.incremental.star._fingerprint", length)
    star = StarSchema(spark, str(tmp_path))
    star.load(make_silver_df(spark, make_payment("a", "b"), make_payment("a", None)), 1)
    usage = collect_tuples(
        star.address_usage(), "address", "sent_facts", "received_facts"
    )
    assert set(usage) == {("a", 2, 0), ("b", 0, 1), (None, 0, 1)}
