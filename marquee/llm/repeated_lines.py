"""Remove lines that many documents share, with DataFrame functions only.

Normalised lines are exploded and hashed, documents are counted per hash, and a document is
put together again from the lines that stay, in their order. Counting combines before the
shuffle, so a line that a third of all documents hold is one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stage import documents, small, stored

WHITE = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Take lines of ``min_chars`` characters or more that ``min_docs`` documents hold out of all but one.

    Lines are compared without white space at both ends and with A-Z in lower case. The
    document with the largest doc_id keeps its copies. Returns (row, n_lines, n_dropped):
    ``row`` is the input row with its new text, so no column name can clash. Null text counts
    as one empty line and stays null. Rows that repeat a doc_id count as one document, and each
    loses its own lines; a row without doc_id counts for nothing and keeps its lines.
    """
    key = F.btrim(F.col("line"), F.lit(WHITE))
    own = F.xxhash64("text").alias("own")  # tells rows of one doc_id apart
    lines = (docs.select("doc_id", own, F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .select("doc_id", "own", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
             .withColumn("key", F.translate("key", string.ascii_uppercase, string.ascii_lowercase))
             .select("doc_id", "own", "pos", F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2")))
    lines = stored(lines, "repeated-lines")
    shared = (lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs).drop("n"))
    shared = small(stored(shared, "repeated-lines"))
    dropped = (lines.join(shared, ["h1", "h2"]).where("doc_id != keeper")
               .groupBy("doc_id", "own").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    dropped = stored(dropped, "repeated-lines")
    size = dropped.agg(F.coalesce(F.sum(F.size("dropped") + 3), F.lit(0))).first()[0]
    dropped = F.broadcast(dropped) if size <= 4_000_000 else dropped

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), own)
    rows = rows.join(dropped.withColumnRenamed("doc_id", "id"), ["id", "own"], "left")
    text = F.col("row.text")
    left = F.array_join(_without(_lines(text), F.col("dropped")), "\n")
    return rows.select(
        F.col("row").withField("text", F.when(F.col("dropped").isNull(), text).otherwise(left)).alias("row"),
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """The array ``lines`` without the positions in the sorted array ``dropped``, in linear time."""
    begins = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a)))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them went, and a digest of what stays."""
    kept = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))


#: The rows of :func:`line_report`.
LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT k.*, s.keeper IS NOT NULL AND s.keeper <> k.doc_id AS gone FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count_if(gone)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
