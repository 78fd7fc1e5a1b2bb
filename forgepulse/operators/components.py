"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.session import shared_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node of ``edges``: (node, component), the component's smallest node.

    Alternates two steps until the edges no longer change: every node hands its
    larger neighbours to the smallest node it knows, then its smaller ones.
    Each pair of steps shortens chains by a factor, so a path of n nodes needs
    about log n rounds.  A node's neighbours are never gathered: the steps are
    a minimum per node and a join with it, which partial aggregation and
    skew-join splitting keep even when one node has a third of all edges.

    Edges with a null end and loops are no links; a node that only has a loop
    is its own component.  An empty table gives no rows.
    """
    shared_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    loops = pairs.where("a = b").select(F.col("a").alias("node"))
    links = (
        pairs.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    mark = _fingerprint(links)
    while True:
        links = _smaller_to_minimum(_larger_to_minimum(links)).checkpoint()
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select("node", F.col("node").alias("component"))
    return members.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _larger_to_minimum(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = (
        links.select(F.col("a").alias("n"), F.col("b").alias("m"))
        .union(links.select(F.col("b").alias("n"), F.col("b").alias("m")))
        .groupBy("n")
        .agg(F.min("m").alias("m"))
    )
    return links.join(lowest, links["b"] == lowest["n"]).select("a", F.col("m").alias("b")).distinct()


def _smaller_to_minimum(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    joined = links.join(lowest, links["a"] == lowest["n"])
    return joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal edge sets; differs otherwise but for a hash collision."""
    row = links.agg(
        F.count("*"),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        F.sum(F.xxhash64("b", "a", F.lit(1)).cast("decimal(38,0)")),
    ).first()
    return tuple(row)
