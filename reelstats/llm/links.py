"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import Workspace


def components(links: DataFrame, workspace: Workspace, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternating star contraction: each node first hangs its larger neighbours
    on the smallest one, then its smaller neighbours too.  Every round is two
    aggregations with map-side combine and two joins, so a node with very many
    links is never gathered anywhere; its result is written, which cuts the
    lineage.  Rounds grow with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = workspace.write(edges, f"{name}-0")
    before = None
    for step in range(1, 100):
        seen = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 40)))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = workspace.write(moved.union(least).distinct(), f"{name}-{step}")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v"), F.col("v")).distinct())
