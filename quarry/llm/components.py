"""Connected components of a graph given as links between ids, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _to_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's smallest neighbour (or itself), and the edges with the first end's smallest."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return least, edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (columns ``a``, ``b``); the component is its smallest id.

    Large-star and small-star steps in turn: neighbours are tied to the smallest
    node that they can see until every component is a star around its smallest
    id, which takes a number of steps that grows with the logarithm of the graph.
    Smallest neighbours are pre-aggregated, so a node with very many links does not
    gather them in one task.  Links of an id to itself and null ids are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = links.distinct().checkpoint(), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, seen = _to_smallest(both)
        large = seen.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least, seen = _to_smallest(large)
        small = (seen.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
        stars = small.distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
