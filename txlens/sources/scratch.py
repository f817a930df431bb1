"""Working tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor and has a known size, on which Spark decides
whether it may be broadcast. Results are lazy and may still read these tables, so the last ones of
a job stay behind; give the shared folder an expiry policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txlens.session import session_settings
from txlens.sources import files
from txlens.sources.tables import SMALL_ROW_GROUP_OPTIONS

# A write's shuffle files are never reused, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to the warehouse in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return files.join_path(spark.conf.get("spark.sql.warehouse.dir"), "txlens-scratch")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join_path(get_shared_dir(spark), f"txlens-{label}-{uuid.uuid4().hex}")


class ScratchTables:
    """Manages a job's scratch tables. An instance only deletes tables that it wrote.

    `dense` enables zstd compression: slower to write, but about half the size for address-heavy data.
    """

    def __init__(self, spark: SparkSession, label: str, dense: bool = False):
        self._spark = spark
        self._codec = "zstd" if dense else None
        self._folder = new_scratch_path(spark, label)
        self._paths: dict[DataFrame, str] = {}

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads it back."""
        path = files.join_path(self._folder, uuid.uuid4().hex)
        with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
                path, compression=self._codec
            )
        saved_df = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[saved_df] = path
        return saved_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `save`, ignoring any other DataFrame."""
        for table in tables:
            if table in self._paths:
                fs, path = files.hadoop_path(self._spark, self._paths.pop(table))
                fs.delete(path, True)

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Save the next state of an iteration, then release the previous one."""
        saved_df = self.save(rows)
        self.release(previous_df)
        return saved_df

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """Union saved tables with the same schema in a single scan to keep the query plan small."""
        paths = [self._paths[table] for table in tables]
        return self._spark.read.schema(tables[0].schema).parquet(*paths)


def materialize(rows: DataFrame, label: str, dense: bool = False) -> DataFrame:
    """Save `rows` as a scratch table so that repeated reads do not recompute them."""
    return ScratchTables(rows.sparkSession, label, dense).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
