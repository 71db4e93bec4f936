"""Session settings the jobs rely on.

All timestamps are handled in UTC, so every job pins ``spark.sql.session.timeZone``.
The library never creates a session on a cluster; :func:`local_session` exists for tests,
benchmarks and notebooks.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job expects. AQE re-plans joins (broadcasting a side only when its
#: measured size is under the threshold, sort-merge otherwise) and splits skewed partitions.
#: Before anything is measured, Spark takes a table's size from its files. Rows of these tables
#: are several times larger in memory, and a broadcast one is held by the driver, so file sizes
#: are multiplied: at most about a million narrow rows are broadcast.
#: Shuffles begin with many partitions, and small ones are joined up to 16 MB, so that a task's
#: memory doesn't grow with the tables, however few shuffle partitions the session has.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(16 * 1024 * 1024),
    "spark.sql.sources.fileCompressionFactor": "8.0",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to an existing session (runtime-settable keys only)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, set once per session.

    On a cluster this is ``spark.checkpoint.dir``, which the cluster names. Only a local
    master, whose executors share the machine's disk, gets a scratch folder when it is unset.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="marquee-ckpt-")
    context.setCheckpointDir(path)
    return context.getCheckpointDir()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session for tests and benchmarks, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
