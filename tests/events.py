"""Capture Spark metrics and query plans for a block of code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Aggregated task metrics and the final physical plan of each SQL execution."""

    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    plans: dict[int, dict] = field(default_factory=dict, repr=False)

    def operators(self) -> Iterator[dict]:
        stack = list(self.plans.values())
        while stack:
            node = stack.pop()
            stack += node["children"]
            yield node

    def add(self, event: dict) -> None:
        self.jobs += event["Event"] == "SparkListenerJobStart"
        if "sparkPlanInfo" in event:
            self.plans[event["executionId"]] = event["sparkPlanInfo"]
        if task_metrics := event.get("Task Metrics"):
            self.rows_read += task_metrics["Input Metrics"]["Records Read"]
            self.rows_written += task_metrics["Output Metrics"]["Records Written"]
            self.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


@contextmanager
def recorded_work(spark: SparkSession, log_dir: Path) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. ``log_dir`` must be empty."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    metrics = ExecutionMetrics()
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as log_file:
        for line in log_file:
            metrics.add(json.loads(line))
