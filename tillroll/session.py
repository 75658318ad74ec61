"""Spark session settings and shared storage locations.

The jobs never pick a machine-local folder themselves.  Anything they persist
(mart tables, landed files, stream checkpoints, lineage cuts) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``, or under
``tillroll.warehouse.dir`` when a deployment sets one.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, AQE re-planning with skew-join
# splitting, and a broadcast threshold that is a checked size, not a hint.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # Files are listed by a few tasks, not by one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# For folders of many small files: a task takes as many as make a split, where Spark
# by default counts 4 MB for opening each, and few tasks list the folders.
SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism":
        RECOMMENDED_CONF["spark.sql.sources.parallelPartitionDiscovery.parallelism"],
}


# For tables that are sorted as they are read: a task holds all rows of its split at once,
# and these take up many times the room they have in a Parquet file.
SORTED_READ_CONF = {"spark.sql.files.maxPartitionBytes": str(32 * 1024 * 1024)}


def many_small_files(spark: SparkSession):
    """Reads that start in this block are planned for many small files."""
    return settings(spark, SMALL_FILES_CONF)


def sorted_read(spark: SparkSession):
    """Reads that start in this block are split so that a task can sort its part in memory."""
    return settings(spark, SORTED_READ_CONF)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]):
    """Hold session settings for a block, then put the usual ones back."""
    usual = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)


def sizing_conf(input_bytes: int, total_cores: int,
                target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a job reading ``input_bytes`` on ``total_cores``.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (never fewer than two waves of the cluster's cores), and input splits are
    the same size, so a task's data fits in executor memory at any scale.
    AQE still coalesces small partitions and splits skewed ones at run time.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(by_size, 2 * total_cores, 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; a deployment must set it.  Raises when
    it is missing, so that no job silently falls back to a local disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: tillroll needs a shared folder "
            "for checkpoints and written tables")
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs publish."""
    value = spark.conf.get("tillroll.warehouse.dir", None)
    if value:
        return value.rstrip("/")
    return shared_dir(spark) + "/tillroll-warehouse"


# Scratch folders made with fresh_path, per thread and in creation order, so
# runs on concurrent threads never release each other's folders.
_SCRATCH = threading.local()


def _scratch() -> list[str]:
    if not hasattr(_SCRATCH, "paths"):
        _SCRATCH.paths = []
    return _SCRATCH.paths


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder, for one run's output."""
    path = f"{shared_dir(spark)}/tillroll-runs/{name}-{uuid.uuid4().hex[:12]}"
    _scratch().append(path)
    return path


def scratch_mark() -> int:
    """A marker for :func:`release_scratch`: scratch folders made after it."""
    return len(_scratch())


def release_scratch(spark: SparkSession, mark: int) -> None:
    """Delete the scratch folders this thread made since ``mark``.

    Only folders created by :func:`fresh_path` in this thread are removed,
    once nothing reads them any more (their results are published).
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    paths = _scratch()
    while len(paths) > mark:
        path = paths.pop()
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


def cut_lineage(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared folder and return it re-read.

    Cuts the lineage: later stages, and any recomputation after an executor
    loss, read the written table instead of re-running the plan.  Never a
    node-local checkpoint.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
