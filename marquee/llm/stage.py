"""Steps shared by the corpus operators: workers that can import this package, and stored results.

A result that several later steps read is written once to the session's shared folder and
read back. That cuts its lineage: an executor lost later costs a reread, not a recomputation.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import marquee
from marquee.session import checkpoint_dir
from marquee.sources.sinks import run_folder, write_table

#: Arrow batches to Python workers stay under this size, however long the texts are.
BATCH_BYTES = 16 << 20

_ARCHIVE = "marquee-workers.zip"


def prepare(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package, and bound the Arrow batches that they get.

    The package travels as a small archive through ``addPyFile``, once per session, so jobs
    also work where the workers' own path lacks it.
    """
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    if _ARCHIVE not in spark.sparkContext._python_includes:
        top = os.path.dirname(marquee.__file__)
        path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="marquee-")), _ARCHIVE)
        with zipfile.ZipFile(path, "w") as archive:
            for folder, _, names in os.walk(top):
                for name in sorted(names):
                    if name.endswith(".py"):
                        source = os.path.join(folder, name)
                        archive.write(source, os.path.relpath(source, os.path.dirname(top)))
        spark.sparkContext.addPyFile(path)
    return spark


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and return it as read from there."""
    return df.sparkSession.read.parquet(write_table(df, run_folder(df.sparkSession, job)))


def small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` rows.

    The table is counted first. A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without(docs: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``; rows without doc_id stay."""
    return docs.join(small(stored(ids.select("doc_id").distinct(), job)), "doc_id", "left_anti").select(docs.columns)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table ``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
