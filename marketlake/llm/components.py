"""Connected components of a large graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def _star(edges: DataFrame) -> DataFrame:
    """Join every neighbour of a node to the node's smallest neighbour, where that is smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return edges.join(least, "u").select("u", "v", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has columns ``u`` and ``v``. Rounds alternate between joining larger
    and smaller neighbours to the smallest one, until every node points at the
    smallest of its component. The number of edges never grows and each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    pair = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    edges = stored(edges.filter("u != v").select(*pair).distinct(), "component_edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = _star(larger)
        joined = smaller.select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u != v")
        edges = stored(joined.union(smaller.select("u", F.col("least").alias("v"))).distinct(), "component_edges")
