"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kopascore.llm.texts import Scratch


def _star(scratch: Scratch, links: DataFrame, larger: bool) -> DataFrame:
    """Reattach neighbours to the smallest node that each node sees.

    ``links`` holds (node, near) with near < node.  With ``larger`` the larger
    neighbours of every node move, otherwise the smaller ones and the node.
    The minima are written first, so that adaptive execution can split the
    join at a node with very many links.
    """
    around = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near"))) if larger else links
    lowest = scratch.write(around.groupBy("node").agg(F.min("near").alias("low")))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    if larger:
        moved = around.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
    else:
        moved = links.join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        moved = moved.unionByName(lowest.select("node", F.col("low").alias("near")))
    return moved.where("near < node").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``component`` is the smallest node reachable.  Alternates reattaching
    larger and smaller neighbours until every node hangs directly on its
    smallest one, which takes about log(longest path) passes.  Nodes without a
    link, and the smallest node of each component, have no row.
    """
    scratch = Scratch(links.sparkSession, "components")
    now = scratch.write(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("near < node").distinct()
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.withColumnRenamed("near", "component")
        seen, before = mark, now
        halfway = scratch.write(_star(scratch, now, larger=True))
        now = scratch.write(_star(scratch, halfway, larger=False))
        scratch.remove(before)
        scratch.remove(halfway)
