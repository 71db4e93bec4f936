"""From raw documents to token ids: the stages that turn a text corpus into training data.

Every stage works on all documents that the one before kept. Its result is written as Parquet
and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import default_ranks, encode
from marquee.llm.decontamination import CONTAMINATED, find_benchmark
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.quality_rules import keep_good
from marquee.llm.repeated_lines import drop_repeated_lines
from marquee.llm.stage import documents, small, stored, without


def reject_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take long lines that five documents or more hold out of all but one of them."""
    rows = drop_repeated_lines(docs).select("row.*")
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in rows.columns else rows


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs, and one of fully equal rows."""
    left = without(docs, near_duplicates(docs).where("not kept"), "near-duplicates")
    repeated = stored(left.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "near-duplicates")
    if repeated.isEmpty():
        return left
    return left.join(small(repeated), "doc_id", "left_anti").unionByName(
        left.join(small(repeated), "doc_id", "left_semi").dropDuplicates()).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, found.where(CONTAMINATED), "decontamination")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the byte offset where each token ends.

    The ids are decoded again, and an error is raised where that doesn't give back the text.
    """
    return encode(docs, default_ranks(), check=True)


STAGES = [
    ("quality rules", reject_poor_text),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
