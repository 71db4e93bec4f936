"""Epoch-partitioned folder sink shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch under ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append") \
            .partitionBy("epoch").parquet(path)

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The live table: for each key, the row written by the latest micro-batch."""
    rows = spark.read.parquet(path)
    value_cols = [c for c in rows.columns if c not in keys and c != "epoch"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in value_cols])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source`` with a declared schema.

    ``source`` is a folder of Parquet files (new files are picked up as they land). A
    single local file is streamed as the one file of its folder matching its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)
