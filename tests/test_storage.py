"""Tests for keyed tables, scratch tables and session configuration."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds, when
from pyspark.sql.types import StructType

from tests.executions import executions
from tests.support import get_file_mtimes, session_settings, collect_tuples, values
from txlens.session import ObjectStore
from txlens.sources.keyed import DELETED_COLUMN, KeyedTable, day_partition
from txlens.sources.scratch import ScratchTables, get_shared_dir


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("key int, value int")
    return KeyedTable(spark, str(tmp_path), schema, ["key"], lit(0))


def make_changes_df(spark, new_values: dict):
    """Build a DataFrame of upserts and deletes. A value of None marks the key for deletion."""
    df = spark.createDataFrame(list(new_values.items()), "key int, value int").coalesce(
        1
    )
    return df.withColumn(DELETED_COLUMN, isnull("value"))


def test_new_table_is_empty(table):
    assert (table.next_commit(), collect_tuples(table.read()), table.superseded()) == (
        0,
        [],
        [],
    )


def test_random_commits_match_dict_model_and_are_compacted(spark, table):
    rng, expected = random.Random(5), {}
    for commit_id in range(18):
        keys = rng.sample([None, *range(8)], 3)
        batch = {key: rng.choice([None, commit_id, commit_id]) for key in keys}
        changes_df = make_changes_df(spark, batch)
        table.commit(commit_id, changes_df)
        previous_values = {key: expected[key] for key in keys if key in expected}
        assert (
            dict(collect_tuples(table.lookup(changes_df, ["key"], before=commit_id)))
            == previous_values
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
    assert sorted(collect_tuples(table.read()), key=repr) == sorted(
        expected.items(), key=repr
    )

    active_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 8
    assert len(table.superseded()) >= 15
    assert active_dirs.isdisjoint(Path(path).name for path in table.superseded())


def test_commit_is_idempotent_and_rejects_stale_commits(spark, table):
    table.commit(0, make_changes_df(spark, {1: 10}))
    table.commit(1, make_changes_df(spark, {1: 11}))
    mtimes_before = get_file_mtimes(table.path)
    table.commit(1, make_changes_df(spark, {1: 99}))
    assert collect_tuples(table.committed(1)) == [(1, 11)]
    with pytest.raises(ValueError, match="already past"):
        table.commit(0, make_changes_df(spark, {1: 99}))
    assert get_file_mtimes(table.path) == mtimes_before


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, table):
    table.commit(0, make_changes_df(spark, {1: 10}))
    table.commit(1, make_changes_df(spark, {1: 11, 2: 20}))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert collect_tuples(table.read()) == [(1, 10)]
    table.commit(table.next_commit(), make_changes_df(spark, {1: 12}))
    assert collect_tuples(table.read()) == [(1, 12)]


def test_lookup_by_timestamp_returns_all_matches(spark, tmp_path):
    time_col = when(
        col("id") > 0, timestamp_seconds(col("id") * col("id") * 17 - 10**6)
    )
    df = spark.range(300).withColumn("time", time_col)
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], day_partition("time"))
    table.commit(0, df)
    matched_df = table.lookup(df.filter("id % 7 = 0"), ["id", "time"])
    assert sorted(values(matched_df, "id")) == list(range(0, 300, 7))


def test_single_day_batch_reads_and_compacts_only_its_partition(spark, tmp_path):
    df = spark.range(3_000).withColumn(
        "time", timestamp_seconds(col("id") % 30 * 86_400)
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], day_partition("time"))
    table.commit(0, df)
    batch_df = df.filter("id = 7")
    with executions(spark) as stats:
        assert values(table.lookup(batch_df, ["id"]), "id") == [7]
    assert stats.metric("Scan parquet", "number of files read") == [1]
    assert stats.metric("Scan parquet", "number of output rows") == [100]

    mtimes_before = get_file_mtimes(tmp_path)
    for commit_id in range(1, 9):
        table.commit(commit_id, batch_df)
    assert [folder.name for folder in tmp_path.glob("*-snapshot/_part=*")] == [
        "_part=7"
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert f"{tmp_path}/0000000000-changes/_part=7" in table.superseded()
    assert table.read().count() == 3_000


def test_upsert_replaces_matching_rows_and_preserves_other_partitions(spark, tmp_path):
    time_col = when(col("id") > 0, timestamp_seconds(col("id") * 20_000))
    df = spark.range(40).withColumns({"time": time_col, "changed": lit(False)})
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], day_partition("time"))
    table.commit(0, df)
    table.commit(1, df.filter("id % 13 = 0").withColumn("changed", lit(True)))
    assert sorted(collect_tuples(table.read(), "id", "changed")) == [
        (n, n % 13 == 0) for n in range(40)
    ]


def test_scratch_tables_use_shared_dir_and_release_only_their_own_files(
    spark, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "foreign"))
    external_df = spark.read.parquet(str(tmp_path / "foreign"))
    mtimes_before = get_file_mtimes(tmp_path)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            scratch = ScratchTables(spark, "test")
    scratch_df = scratch.save(spark.range(3))
    assert all(str(tmp_path) in file for file in scratch_df.inputFiles())
    scratch.release(scratch_df, external_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_object_store_builds_s3a_settings_and_omits_secret_from_repr():
    # Dummy endpoints and credentials for testing.
    store = ObjectStore("http://store.invalid:9000", "made-up-user", "made-up-secret")
    assert store.spark_settings() == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-user",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    assert "made-up-secret" not in repr(store)
    settings_without_keys = ObjectStore("https://store.invalid").spark_settings()
    assert settings_without_keys["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert "spark.hadoop.fs.s3a.access.key" not in settings_without_keys


def test_object_store_attach_updates_hadoop_conf_of_running_session(spark):
    # Dummy endpoint for testing.
    ObjectStore("https://store.invalid").attach(spark)
    writer_hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    assert writer_hadoop_conf.get("fs.s3a.endpoint") == "https://store.invalid"
