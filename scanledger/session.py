"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from scanledger.storage import resolve_hadoop_path

JOB_SETTINGS = {
    # Split skewed join partitions even if it adds a shuffle, and at lower thresholds than the
    # defaults: rows that share a key compress well, so byte size understates the row count.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streaming state grows with the number of studies, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query overhead: a refresh or a stream plans and compiles hundreds of stages.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("scanledger")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required job settings to a session without overriding existing values."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle this package's functions by value so executors do not need it installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_size_setting_bytes(spark: SparkSession, key: str, default: str) -> int:
    """Return the value of a size setting, such as `32m`, in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key, default))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` (total file size for a stored table)."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="scanledger-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is preserved, so lost partitions can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` for reuse as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_work_table(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet, for iterative jobs and join inputs that may be small.

    A checkpoint inherits the size estimate of its plan, which repeated self-joins inflate until
    planning stalls. A table read back from storage has accurate size statistics.
    """
    return _write_and_reread(rows, new_temp_path(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `write_work_table` for large results used only within the block.

    Tables are written to a new temporary directory, which is deleted on exit.
    """
    temp_dir = new_temp_path(spark)
    file_system, path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield lambda rows: _write_and_reread(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        file_system.delete(path, True)


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
