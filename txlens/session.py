"""Spark session setup. Jobs accept any session; this module builds one with suitable defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above 2,000 partitions Spark reports average block sizes, which would hide skewed join keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every expression makes iterative jobs slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store for `s3a://` and `s3://` URIs. Requires hadoop-aws on the classpath.

    Without keys, S3A uses its default credential chain (environment variables, instance roles).
    """

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def spark_settings(self) -> dict[str, str]:
        """Return this store's Spark settings. TLS is enabled unless the endpoint uses `http://`."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        s3a_settings = {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }
        return {
            **s3a_settings,
            "spark.hadoop.fs.s3.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        }

    def attach(self, spark: SparkSession) -> None:
        """Configure a running session to use this store. Call before accessing its buckets."""
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name, value in self.spark_settings().items():
            hadoop_conf.set(name.removeprefix("spark.hadoop."), value)


def build_session(
    app_name: str = "txlens",
    store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master and resource settings are left to `spark-submit`."""
    merged_settings = {
        **DEFAULT_SETTINGS,
        **(store.spark_settings() if store else {}),
        **(settings or {}),
    }
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if store:
        store.attach(spark)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
