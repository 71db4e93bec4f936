"""Surrogate keys for new rows that clash with no stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import surrogate_key


def with_free_ids(rows: DataFrame, id_col: str, natural_key: list[str], taken: DataFrame) -> DataFrame:
    """Fill ``id_col`` with ids derived from the natural key, none of them in ``taken`` or given twice.

    ``rows`` must be distinct in ``natural_key``. An id is the first 15 hex digits of ``md5`` of
    the key. Where another row holds that id, the next one is derived from the key and the
    number of attempts, so a clash never costs a row and a rerun derives the same ids.
    """
    waiting = rows.withColumn(id_col, F.lit(None).cast("long")).checkpoint()
    given, attempt = waiting.limit(0), 0
    while not waiting.isEmpty():  # clashes are rare, so a second round is, too
        keyed = waiting.withColumn(id_col, surrogate_key(*natural_key, *([F.lit(attempt)] if attempt else [])))
        wanted = keyed.groupBy(id_col).agg(F.min(F.struct(*natural_key)).alias("_holder"))
        # The few new ids are looked up in the stored ones, which are not shuffled for it.
        held = taken.select(id_col).unionByName(given.select(id_col)).join(wanted.select(id_col), id_col, "left_semi")
        free = wanted.join(held.distinct(), id_col, "left_anti")
        keyed = (keyed.join(free, id_col, "left")
                 .withColumn("_wins", F.col("_holder").isNotNull() & F.struct(*natural_key).eqNullSafe(F.col("_holder")))
                 .checkpoint())
        given = given.unionByName(keyed.where("_wins").select(given.columns))
        waiting, attempt = keyed.where("not _wins").select(given.columns), attempt + 1
    return given
