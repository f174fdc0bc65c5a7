"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import written


def connected_components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """The smallest node reachable from each node: ``node`` and ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Distances shrink by a constant factor each time, so chains of n nodes take
    about log n steps.  Per node only the minimum is aggregated, before the
    shuffle, and the joins are on the node, where Spark splits hot keys.  Each
    step is written to the shared folder.  Rows with a null end are ignored.
    """
    links = written(_tidy(edges.select(F.col(source).alias("u"), F.col(target).alias("v"))))
    state = None
    while True:
        links, before = written(_small_star(_large_star(links))), state
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    # Every link now leads from a node straight to its component's smallest node.
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``u`` to the smaller ``v``."""
    return links.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
