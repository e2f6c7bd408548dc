"""Helpers for collecting Spark task metrics and injecting failures."""

import json
import os
import tempfile
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def measured(spark, folder):
    """Yield a Counter of task metrics, populated from the event log when the block exits.

    `read`, `shuffled` and `wrote` are row counts summed over all tasks. `largest` is the maximum
    number of shuffle records read by a single task.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    folder = Path(tempfile.mkdtemp(dir=folder))
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as lines:
        end_events = [
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line[:40]
        ]
    for task in filter(None, (event.get("Task Metrics") for event in end_events)):
        metrics["read"] += task["Input Metrics"]["Records Read"]
        metrics["shuffled"] += task["Shuffle Write Metrics"]["Shuffle Records Written"]
        metrics["wrote"] += task["Output Metrics"]["Records Written"]
        metrics["largest"] = max(
            metrics["largest"], task["Shuffle Read Metrics"]["Total Records Read"]
        )


def files(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).glob("p_*/*.parquet")
    }


@contextmanager
def unreadable(paths):
    """Temporarily zero-fill files so that readers fail, preserving file size and mtime."""
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}

    def overwrite_files(transform):
        for path, (content, mtime_ns) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(mtime_ns, mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        overwrite_files(lambda content: content)


@contextmanager
def stopped_at(failing_write):
    """Interrupt the block just before its n-th write to a stored table, and assert it raises."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def write_or_interrupt(writer, path):
        if "/work-" not in path and next(write_counter) == failing_write:
            raise KeyboardInterrupt
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "parquet", write_or_interrupt)
        yield
