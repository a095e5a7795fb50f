"""Spark session settings and shared-storage helpers.

The library never creates hidden state on the local machine: every table it
writes goes below a folder the caller passes in, or below the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster points at
shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for every date or hour derived from epoch
# milliseconds, adaptive execution for skew and partition coalescing, and the
# RocksDB state store that the stateful streaming operators require.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to a live session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "vintage",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs that write intermediate tables
    must not fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output folder "
            "or configure a shared checkpoint folder for the session")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path for one run of a job.

    Each run gets its own folder, so reruns never collide with or delete an
    earlier run's output.
    """
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime setting for the duration of a block (e.g. while starting a query)."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


# State partitions of a new stateful stream. The checkpoint keeps the number for
# the life of the query, so it is set for the load to come, not for the cluster
# that happens to run when the query starts.
STATE_PARTITIONS = 16


@contextmanager
def stream_start_settings(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> Iterator[None]:
    """Settings to hold while starting a stateful stream with ``partitions`` state partitions."""
    configure(spark)
    with session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield
