"""Writers for job outputs.

Jobs write under a run folder inside the session's checkpoint folder (the shared folder
the cluster names in ``spark.checkpoint.dir``). Every run gets a fresh folder, so a job
never deletes or overwrites what another run wrote. Writers that must replace data in a
caller's table (fact partitions) only ever replace the partitions they rebuild.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import checkpoint_dir
from marquee.sources.tables import added_path, table_path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "marquee-runs", job, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write a typed Parquet table; by default refuse to write over an existing one."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str],
                     within: list[str] | None = None) -> str:
    """Write ``df`` into a partitioned table, replacing only the partitions present in ``df``.

    This is dynamic partition overwrite: a rerun over the same input rewrites the same
    partitions with the same rows, and partitions the run did not rebuild stay untouched.
    Rows are clustered by the partition columns first, so each partition is written by one
    task as one file instead of one small file per task. When one partition can be large,
    ``within`` names columns that range-split it across tasks (a few files per partition).
    """
    clustered = df.repartitionByRange(*partition_by, *within) if within else df.repartition(*partition_by)
    (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def export_json(df: DataFrame, path: str) -> str:
    """One JSON document per row, nested arrays kept, null fields written as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def write_change_set(changes, folder: str) -> dict[str, str]:
    """Write the outcomes, new tables and appended rows of a :class:`ChangeSet`.

    ``folder`` is a new folder. Jobs can read on from it when it is named before the folder
    that the change set was made from (see :func:`marquee.sources.tables.table_paths`).
    """
    paths = {"outcomes": write_table(changes.outcomes, table_path(folder, "outcomes"))}
    for name, df in changes.tables.items():
        paths[name] = write_table(df, table_path(folder, name))
    for name, df in changes.appends.items():
        paths[name + "_added"] = write_table(df, added_path(folder, name))
    return paths
