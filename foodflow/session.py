"""Spark session settings and the shared working folder.

The settings favour a large cluster: adaptive execution re-plans joins and
shuffle partition counts at run time and splits skewed join partitions, so a
receiver or listing that holds a large share of all claims does not end up in
one task. Jobs that must cut lineage or publish tables write under the folder
named by ``spark.checkpoint.dir``, which the cluster shares between executors.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; the cluster may add its own on top.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized to about this many bytes after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of the same size, so a task reads about what it later shuffles.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (running counts, per-listing state) kept in RocksDB on local
    # disk with checkpointed changelogs, so it is not bounded by executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions but does not split large
    ones outside skewed joins, so the starting count has to be large enough
    for the biggest shuffle: about one partition per ``target_bytes`` of input.
    """
    return max(8, -(-input_bytes // target_bytes))


def build_session(
    master: str | None = None,
    app_name: str = "foodflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``input_bytes`` (the size of the largest table to be read) sets the initial
    shuffle partition count when ``shuffle_partitions`` is not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and published tables.

    Taken from ``spark.checkpoint.dir``; a job that needs it fails when it is
    not configured rather than falling back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder reserved for this library."""
    return posixpath.join(shared_dir(spark), "foodflow", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder (for one run's scratch data)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
