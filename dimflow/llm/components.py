"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node (``node``) can reach.

    ``links`` has two long columns, ``a`` and ``b``; nodes without a link to
    another are not returned. Alternates two steps: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Components
    turn into stars around their smallest node in a number of steps that grows
    with the logarithm of their size. Links are only grouped by partial
    minima and joined, so no task ever holds all links of a node, and none
    reaches the driver.
    """
    edges = stored(_ordered(links.select("a", "b")), "links")
    mark = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(smallest, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _ordered(larger)
        smallest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        smaller = larger.join(smallest, F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                              F.struct(F.col("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        edges = stored(_ordered(smaller), "links")
        last, mark = mark, _fingerprint(edges)
        if mark == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first; links of a node to itself are dropped."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a <> b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
