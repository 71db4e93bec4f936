"""Ingest jobs: raw files to typed tables.

Files are read with the declared schema after their own schema is checked, so a file with
a missing column or a different type is refused instead of silently read as nulls. The
two at-least-once logs drop redelivered copies by key. Appends are idempotent: rows whose
key the target already holds are not added again.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import REDELIVERED_KEYS, SCHEMAS, table_path


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def _shape(dtype: T.DataType):
    if isinstance(dtype, T.StructType):
        return tuple(sorted((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    return dtype.simpleString()


def _names(fields, prefix: str = "") -> set[str]:
    """Names of columns and of the fields of struct columns."""
    found = set()
    for f in fields:
        found.add(prefix + f.name)
        if isinstance(f.dataType, T.StructType):
            found |= _names(f.dataType.fields, f"{prefix}{f.name}.")
    return found


def files_lacking(spark: SparkSession, path: str, names: set[str]) -> DataFrame:
    """``(path, lacking)``: Parquet files under ``path`` without some of these columns or struct fields.

    Tasks read the files' footers, so the number of files doesn't matter to the driver.
    """
    wanted = sorted(names)

    def footers(batches):
        from urllib.parse import unquote, urlsplit

        import pyarrow as pa
        import pyarrow.fs
        import pyarrow.parquet as pq

        def held(fields, prefix=""):
            for f in fields:
                yield prefix + f.name
                if pa.types.is_struct(f.type):
                    yield from held([f.type.field(k) for k in range(f.type.num_fields)], f"{prefix}{f.name}.")

        for batch in batches:
            paths = batch.column(0).to_pylist()
            lacking = []
            for uri in paths:
                if uri.startswith("file:"):
                    store, name = pyarrow.fs.LocalFileSystem(), unquote(urlsplit(uri).path)
                else:
                    store, name = pyarrow.fs.FileSystem.from_uri(uri)
                have = set(held(pq.read_schema(name, filesystem=store)))
                lacking.append([column for column in wanted if column not in have])
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(lacking, pa.list_(pa.string()))], ["path", "lacking"])

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(footers, "path string, lacking array<string>").where("size(lacking) > 0")


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Refuse a table if any of its files differs from the declared schema.

    Spark merges the schemas of all footers, which shows columns of other types and columns that
    aren't declared. Columns that only some files lack are looked for file by file.
    """
    declared = SCHEMAS[name]
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: files in {path} differ in their columns' types") from error
    got = {f.name: _shape(f.dataType) for f in found.fields}
    want = {f.name: _shape(f.dataType) for f in declared.fields}
    if got != want:
        diff = sorted(set(got.items()) ^ set(want.items()), key=str)
        raise SchemaMismatch(f"{name}: {path} does not match the declared schema: {diff}")
    bad = files_lacking(spark, path, _names(declared.fields)).first()
    if bad:
        raise SchemaMismatch(f"{name}: {bad.path} lacks {', '.join(bad.lacking)}")


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    check_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str,
                  names: list[str] | None = None) -> DataFrame:
    """Write every table typed into ``out_dir/<name>`` and report rows read and written.

    Returns one row per table: rows_read, duplicates_dropped, rows_written; rows_written
    is counted on the written table.
    """
    reports = []
    for name in names or list(SCHEMAS):
        raw = read_checked(spark, data_dir, name)
        key = REDELIVERED_KEYS.get(name)
        clean = raw.dropDuplicates([key]) if key else raw
        target = os.path.join(out_dir, name)
        clean.write.mode("errorifexists").parquet(target)
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_written"))
        reports.append(read.crossJoin(written).select(
            F.lit(name).alias("table_name"), "rows_read",
            (F.col("rows_read") - F.col("rows_written")).alias("duplicates_dropped"),
            "rows_written",
        ))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


HISTORY_REQUIRED = ["ticket_id", "ticket_number", "action_timestamp"]


def clean_checkin_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): one row per history_id; rows missing a required field set aside."""
    bad = F.lit(False)
    for c in HISTORY_REQUIRED:
        bad = bad | F.col(c).isNull()
    dedup = raw.dropDuplicates(["history_id"])
    return dedup.where(~bad), dedup.where(bad)


def ingest_checkin_history(spark: SparkSession, data_dir: str, target: str, quarantine: str) -> DataFrame:
    """Append new scan-log rows to ``target`` (partitioned by scan date); rerun-safe.

    Rows whose history_id is already in ``target`` are skipped, so ingesting the same files
    twice adds nothing. Returns the rows this run added.
    """
    raw = read_checked(spark, data_dir, "checkin_history")
    clean, bad = clean_checkin_history(raw)
    have = _existing_keys(spark, target)
    if have is not None:
        clean = clean.join(have, "history_id", "left_anti")
    seen = _existing_keys(spark, quarantine)
    if seen is not None:
        bad = bad.join(seen, "history_id", "left_anti")
    # Fix this run's rows before appending: re-reading them afterwards would see them as old.
    clean = clean.checkpoint()
    # One date's rows go to few tasks, so that each date gets few files; adaptive execution splits busy dates.
    dated = clean.withColumn("action_date", F.to_date("action_timestamp")).hint("rebalance", F.col("action_date"))
    dated.write.mode("append").partitionBy("action_date").parquet(target)
    bad.write.mode("append").parquet(quarantine)
    return clean


def _existing_keys(spark: SparkSession, path: str) -> DataFrame | None:
    """history_ids already stored at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path).select("history_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
