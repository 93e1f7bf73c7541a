"""Spark session set-up and the shared folder the jobs write their tables to.

All jobs work in UTC instants. Time buckets, dates and market sessions are computed
with epoch arithmetic, so results do not depend on the session time zone; the zone is
still pinned to UTC so that displayed timestamps read as UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC, adaptive execution with skew handling, input splits small enough that a
#: task sorts its rows in memory, and microsecond Parquet timestamps so that min/max statistics allow
#: row-group skipping. Trade ids hardly repeat, so tables are packed with zstd, which shortens them where snappy can't.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tickline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    For a local session without ``spark.checkpoint.dir`` a fresh scratch folder is
    chosen; on a cluster the folder must be configured to a shared file system.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (safe to call on any session)."""
    for key, value in SESSION_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting on a running session stays as it is
            pass


#: Adaptive execution merges small shuffle partitions but never splits one, so it starts from this setting.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def initial_partitions(spark: SparkSession) -> int:
    """Shuffle partitions before adaptive execution merges the small ones."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def sized_shuffles(spark: SparkSession, input_bytes: int, bytes_per_partition: int = 16 << 20) -> Iterator[None]:
    """Within the block, shuffles have partitions for an input of this size, so that each sorts in memory.

    There are never fewer than the session has anyway.
    """
    before = spark.conf.get(INITIAL_PARTITIONS, None)
    spark.conf.set(INITIAL_PARTITIONS, str(max(initial_partitions(spark), -(-input_bytes // bytes_per_partition))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(INITIAL_PARTITIONS)
        else:
            spark.conf.set(INITIAL_PARTITIONS, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized tables, checkpoints and stream state.

    Read from the session (``spark.checkpoint.dir``, or the SparkContext's checkpoint
    directory). Only a local session may fall back to a new scratch folder, and then the
    folder is also registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    base = tempfile.mkdtemp(prefix="tickline-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tickline/{name}/{uuid.uuid4().hex}"
