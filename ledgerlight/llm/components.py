"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlight.llm.scratch import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns a, b).

    Returns node, label; smallest nodes themselves are not listed.  Each turn
    links larger neighbours, then smaller ones, to the smallest neighbour,
    until every node points straight at its component's smallest node.  The
    edges never leave the executors.
    """
    fingerprint = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    seen = edges.agg(fingerprint).first()[0]
    while seen is not None:
        edges = written(_star(_star(edges, large=True), large=False), "edges")
        now = edges.agg(fingerprint).first()[0]
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
