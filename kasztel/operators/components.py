"""Connected components of a graph held as DataFrames.

Edges are turned into stars by two alternating steps. In the large-star step
every node links its larger neighbours to its smallest one; in the small-star
step it links its smaller neighbours, and itself, to the smallest. Both keep
components together, and long chains shrink by a factor each time, so a few
rounds suffice whatever the order of the ids. When nothing changes, every node
is linked to the smallest node of its component.

Each round joins edges with one row for each node, so a node with many
neighbours can be split across tasks. Rounds are checkpointed to the shared
folder; a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasztel.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    others = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_stars(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every linked node except the smallest of each
    component, which is the ``component`` of the others."""
    shared_dir(edges.sparkSession)
    stars = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where ``component`` is the smallest node id in its
    component. ``edges`` are undirected; edges to unknown nodes are ignored.
    """
    known = nodes.select(F.col(node).alias("_n")).distinct()
    links = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    links = links.join(known, links["u"] == known["_n"], "left_semi").join(known, links["v"] == known["_n"], "left_semi")
    stars = component_stars(links, "u", "v")
    return known.join(stars, known["_n"] == stars["node"], "left").select(
        F.col("_n").alias(node), F.coalesce("component", "_n").alias("component"))
