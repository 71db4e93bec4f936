"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.stage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it can reach.

    Returns (node, component) with one row per node that has a link. Each round replaces
    the links of a node by links to the smallest node next to it: first for larger
    neighbours, then for smaller ones. Rounds roughly halve path lengths and end when nothing
    changes. Minima combine before the shuffle, so a node with very many links is no hot key;
    joins back to them are plain equi-joins, which adaptive execution can split.
    """
    edges = stored(_oriented(links), "components")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _oriented(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
        edges = stored(_oriented(smaller), "components")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops or nulls."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
