"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node that has a link.

    ``links`` holds columns ``a`` and ``b``. Each round points every node at the
    smallest of its neighbours (first over larger, then over smaller ones) until
    all links lead straight to the smallest node of their component. Minima are
    combined before the shuffle and stored before they are joined back, so Spark can
    split the links of one very common node among tasks; every round is a written table, so a lost executor
    repeats one round at most. Links with a null end are ignored.
    """
    spark = links.sparkSession
    edges = written(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("least", "node"))
        stars = _point(both, F.col("least") > F.col("node"), own=True)
        edges = written(spark, _point(stars, None, own=False).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return (edges.select("node", F.col("least").alias("component"))
            .union(edges.select("least", "least").distinct()))


def _point(edges: DataFrame, which, own: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (and, with ``own``, of the node)."""
    smallest = edges.groupBy("node").agg(F.min("least").alias("root"))
    if own:
        smallest = smallest.select("node", F.least("node", "root").alias("root"))
    smallest = written(edges.sparkSession, smallest, "smallest-neighbours")
    joined = edges.join(smallest, "node")
    if which is not None:
        return joined.where(which).select(F.col("least").alias("node"), F.col("root").alias("least"))
    return (joined.where("least <> root").select(F.col("least").alias("node"), F.col("root").alias("least"))
            .union(smallest.select("node", F.col("root").alias("least"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first())
