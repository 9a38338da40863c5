"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps: every step reattaches the
neighbours of a node to the smallest node it knows, so a chain of any length
folds up in a number of rounds that grows with the logarithm of its length.
Each round is a few joins and aggregations of plain edge tables and is written
to the shared folder, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.session import saved


def _attach(edges: DataFrame, condition) -> DataFrame:
    """Edges from every ``v`` that meets ``condition`` to the smallest node next to its ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m")).filter(condition)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter, and rows with a null end are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    pairs = edges.select(a.alias("a"), b.alias("b")).filter("a is not null and b is not null")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Every edge points from its larger to its smaller end.
    now = pairs.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = saved(now.distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach(both, "v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _attach(large, "true").select(
            F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e")
        )
        now = saved(
            small.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).filter("u <> v").distinct(),
            "components",
        )
    return nodes.join(now, nodes["node"] == now["u"], "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
