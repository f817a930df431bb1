"""The streaming jobs: in one batch, in many, and across failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import split
from tests.executions import executions
from tests.plain_deliveries import read_delivered_rows, read_deliveries
from tests.support import (
    START_EPOCH,
    assert_matches_definition,
    assert_same_table,
    timestamp_at,
    make_feed_df,
    run_sql,
    collect_tuples,
    values,
)
from txlens.definitions import sql_definition
from txlens.schema import DELIVERY_SCHEMA, FEED_SCHEMA, TYPED_SCHEMA
from txlens.sources.keyed import KeyedTable
from txlens.streaming import queries
from txlens.streaming.ingest import ArchiveIngest
from txlens.streaming.outflows import FraudOutflows
from txlens.streaming.runner import read_stream
from txlens.streaming.sessions import SenderSessions
from txlens.streaming.silver import SilverUpsert, TopReceivers
from txlens.streaming.windows import QualityWindows, RegionalRiskWindows

DAY = 86_400
FEED_JOBS = {
    queries.stream_silver_upsert: SilverUpsert,
    queries.stream_top_receivers: TopReceivers,
    queries.stream_quality_windows: QualityWindows,
    queries.stream_regional_risk: RegionalRiskWindows,
    queries.stream_sender_sessions: SenderSessions,
    queries.stream_fraud_outflows: FraudOutflows,
}


def read_typed_deliveries(data_dir):
    typed = run_sql(sql_definition("typed_rows"), raw=read_delivered_rows(data_dir))
    return typed.select(["delivery_id", "landed_at", *TYPED_SCHEMA.names])


def process_available_data(job, folder, schema):
    query = job.start(read_stream(job.spark, str(folder), schema, files_per_batch=1))
    query.awaitTermination()
    return query


def make_message(number, seconds, **cells):
    return {"message_id": number, "timestamp": str(START_EPOCH + seconds), **cells}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Land messages as one file and restart the job on them."""

    def land(job, *messages):
        name = f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(make_feed_df(spark, *messages).toArrow(), inbox / name)
        return process_available_data(job, inbox, FEED_SCHEMA)

    return land


@pytest.mark.parametrize("query", FEED_JOBS)
def test_query_matches_its_definition(spark, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


def test_ingested_rows_match_a_plain_reading(spark, any_dir):
    assert_same_table(
        queries.stream_archive_ingest(spark, any_dir), read_typed_deliveries(any_dir)
    )


@pytest.mark.parametrize("query", FEED_JOBS)
def test_batches_restarts_and_a_crash_change_nothing(
    spark, awkward_dir, tmp_path, inbox, monkeypatch, query
):
    def restart():
        job = FEED_JOBS[query](spark, str(tmp_path / "job"))
        process_available_data(job, inbox, FEED_SCHEMA)
        return job

    def commit_then_crash(table, number, rows, commit=KeyedTable.commit):
        commit(table, number, rows)
        if not table.path.endswith(survived):
            raise RuntimeError("crash made up for the test")

    survived = ("seen", "silver") if query is queries.stream_top_receivers else "seen"
    first, *later = split(pq.read_table(f"{awkward_dir}/transaction_feed.parquet"), 3)
    pq.write_table(first, inbox / "first.parquet")
    restart()
    for number, part in enumerate(later):
        pq.write_table(part, inbox / f"later-{number}.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(KeyedTable, "commit", commit_then_crash)
        restart()
    assert_same_table(
        restart().result(), run_sql(sql_definition(query.__name__), awkward_dir)
    )


def test_each_delivery_is_ingested_once_across_a_replayed_batch(
    spark, awkward_dir, tmp_path, inbox
):
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    landed = pq.read_table(f"{awkward_dir}/bronze_deliveries.parquet")
    for number, part in enumerate(split(landed, 2)):
        pq.write_table(part, inbox / f"{number}.parquet")
        process_available_data(job, inbox, DELIVERY_SCHEMA)
    # Without its entry in the commit log, the last batch looks as if it had crashed at the end.
    for entry in ("1", ".1.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / entry).unlink()
    process_available_data(job, inbox, DELIVERY_SCHEMA)

    assert_same_table(job.result(), read_typed_deliveries(awkward_dir))
    verdicts = [
        (r.delivery["delivery_id"], r.status) for r in read_deliveries(awkward_dir)
    ]
    unusable = [verdict for verdict in verdicts if verdict[1] != "ok"]
    assert (
        sorted(collect_tuples(job.quarantined(), "delivery_id", "status")) == unusable
    )


def test_a_receiver_falls_back_and_then_disappears_as_its_sales_are_reported(
    spark, tmp_path
):
    job = TopReceivers(spark, str(tmp_path))

    def gold():
        return collect_tuples(spark.read.parquet(job.gold_path), "amount", "top_rank")

    job.apply(
        make_feed_df(
            spark, make_message(1, 0, amount="5"), make_message(2, 9, amount="8")
        ),
        0,
    )
    assert gold() == [(8.0, 1)]
    job.apply(make_feed_df(spark, make_message(3, 9, transaction_type="scam")), 1)
    assert gold() == [(5.0, 1)]
    job.apply(make_feed_df(spark, make_message(4, 0, transaction_type="phishing")), 2)
    assert gold() == collect_tuples(job.result()) == []


def test_an_alert_is_withdrawn_when_its_hour_recovers(spark, tmp_path, deliver):
    job = QualityWindows(spark, str(tmp_path))
    bad = make_message(0, 0, amount="none")
    deliver(job, bad, make_message(1, 0))
    assert collect_tuples(job.alerts.read(), "window_start", "band") == [
        (timestamp_at(0), "critical")
    ]
    deliver(job, bad, *(make_message(number, 0) for number in range(1, 20)))
    assert values(job.result(), "conformity_pct") == [95.0]
    assert collect_tuples(job.alerts.read()) == []


def test_weeks_late_a_copy_counts_once_and_a_new_message_still_counts(
    spark, tmp_path, deliver
):
    job = RegionalRiskWindows(spark, str(tmp_path))
    deliver(
        job, make_message(1, 0), make_message(2, 0, received_at=timestamp_at(30 * DAY))
    )
    query = deliver(job, make_message(1, 0), make_message(3, 0, risk_score="0"))
    assert query.lastProgress.stateOperators == []
    assert collect_tuples(job.result(), "messages", "avg_risk_score") == [(3, 27.5)] * 4


@pytest.mark.parametrize("kind", [SenderSessions, TopReceivers, FraudOutflows])
def test_a_small_batch_reads_no_more_from_ten_times_the_history(spark, tmp_path, kind):
    def rows_read(days: int) -> int:
        job = kind(spark, str(tmp_path / str(days)))
        others = [{"receiving_address": name, "amount": "99"} for name in "abc"]
        daily = [
            {},
            *others,
            {"transaction_type": "transfer", "sending_address": "shop"},
        ]
        past = [(-2 * day * DAY, cells) for day in range(days) for cells in daily]
        job.apply(
            make_feed_df(
                spark, *(make_message(n, t, **c) for n, (t, c) in enumerate(past))
            ),
            0,
        )
        report = make_message(
            -1, 0, transaction_type="scam", received_at=timestamp_at(DAY)
        )
        with executions(spark) as ran:
            job.apply(make_feed_df(spark, report), 1)
        return ran.rows_read

    assert rows_read(20) <= 1.2 * rows_read(2)


def test_a_session_continues_over_midnight_and_over_a_whole_day(spark, tmp_path):
    job = SenderSessions(spark, str(tmp_path))
    times = [*range(-1, DAY + 1_800, 1_800), 2 * DAY - 1, 2 * DAY + 1_800]
    job.apply(make_feed_df(spark, *(make_message(time, time) for time in times)), 0)
    sessions = sorted(collect_tuples(job.result(), "first_time", "messages"))
    assert sessions == [
        (timestamp_at(-1), 50),
        (timestamp_at(2 * DAY - 1), 1),
        (timestamp_at(2 * DAY + 1_800), 1),
    ]


def test_a_late_message_joins_two_sessions(spark, tmp_path, deliver):
    job = SenderSessions(spark, str(tmp_path))
    deliver(job, make_message(1, 0), make_message(2, 3_600), make_message(3, 5_401))
    deliver(job, make_message(4, 1_800))
    sessions = sorted(
        collect_tuples(job.result(), "first_time", "last_time", "messages")
    )
    assert sessions == [
        (timestamp_at(0), timestamp_at(3_600), 3),
        (timestamp_at(5_401), timestamp_at(5_401), 1),
    ]


def test_outflows_count_whichever_side_arrives_first(spark, tmp_path, deliver):
    def transfer(seconds):
        return make_message(
            seconds, seconds, transaction_type="transfer", sending_address="shop"
        )

    job = FraudOutflows(spark, str(tmp_path))
    deliver(job, transfer(3_599), transfer(7_199), transfer(7_200))
    deliver(job, make_message(1, 3_599, transaction_type="scam"))
    assert collect_tuples(job.result()) == [
        (1, "shop", timestamp_at(3_599), 1, 12.5, timestamp_at(7_199))
    ]
    deliver(job, transfer(3_600))
    assert collect_tuples(job.result()) == [
        (1, "shop", timestamp_at(3_599), 2, 25.0, timestamp_at(3_600))
    ]
