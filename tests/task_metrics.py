"""Collect per-task shuffle and memory metrics from a Spark event log scoped to the job under test."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    rows_shuffled: int
    bytes_shuffled: int
    memory: int


def _parse_task_metrics(metrics):
    shuffle_write = metrics["Shuffle Write Metrics"]
    return Task(
        shuffle_write["Shuffle Records Written"],
        shuffle_write["Shuffle Bytes Written"],
        metrics["Peak Execution Memory"],
    )


@contextmanager
def capture_task_metrics(spark):
    """Yield a list that is populated on exit with a :class:`Task` for each Spark task run inside the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        tasks.extend(
            _parse_task_metrics(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        )
