"""Capture plans and metrics for all Spark executions in a block, including writes and streams.

Both are parsed from a temporary event log that covers only that block.
"""

import json
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def _walk_plan(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)


class ExecutionTracker:
    def __init__(self):
        self._plans: dict[int, dict] = {}
        self._totals = Counter()
        self.rows_read = self.rows_shuffled = self.bytes_shuffled = 0

    def add(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self._plans[event["executionId"]] = event["sparkPlanInfo"]
        self._totals.update(dict(event.get("accumUpdates", [])))
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            for update in event["Task Info"]["Accumulables"]:
                if update.get("Metadata") == "sql":
                    self._totals[update["ID"]] += int(update["Update"])

    def steps_like(self, names: Iterable[str]) -> list[dict]:
        """Return the nodes, across all final plans, whose name contains any of `names`."""
        nodes = (node for plan in self._plans.values() for node in _walk_plan(plan))
        return [
            node for node in nodes if any(name in node["nodeName"] for name in names)
        ]

    def metric(self, node_name: str, metric_name: str) -> list[int]:
        """Return the `metric_name` total for each plan node whose name contains `node_name`."""
        metrics = (
            metric
            for node in self.steps_like([node_name])
            for metric in node["metrics"]
        )
        return [
            self._totals[m["accumulatorId"]]
            for m in metrics
            if m["name"] == metric_name
        ]


@contextmanager
def executions(spark: SparkSession) -> Iterator[ExecutionTracker]:
    """Record Spark executions in a `with` block. The tracker is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    tracker = ExecutionTracker()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tracker
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir) / "events", encoding="utf-8") as event_log:
            for line in event_log:
                tracker.add(json.loads(line))
