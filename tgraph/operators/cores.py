"""Dense cores of a simple graph: for each edge, the highest level of mutually supporting triangles.

A set of edges has level k if each of them lies in k - 2 triangles of the set. Edges start from what their triangles
allow at most. In each round an edge falls to the highest level for which enough of its triangles have
two other sides of that level. All edges are treated at once, and the levels settle in far fewer rounds than
taking off one edge after the other would need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tgraph.operators import static_graph as SG
from tgraph.operators import triangles as tri
from tgraph.session import discard, materialize

SIDES = (("a", "b"), ("a", "c"), ("b", "c"))


def lowered(triangles: DataFrame, levels: DataFrame) -> DataFrame:
    """``a, b, level`` of every edge of ``levels`` after one round."""
    for x, y in SIDES:
        triangles = triangles.join(levels.select(F.col("a").alias(x), F.col("b").alias(y), F.col("level").alias(x + y)), [x, y])
    # a triangle supports each of its sides up to the lowest level of the three
    lowest = F.least(*(x + y for x, y in SIDES))
    sides = triangles.select(F.explode(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in SIDES))).alias("side"), lowest.alias("held"))
    counts = sides.groupBy("side.a", "side.b", "held").count()
    from_top = Window.partitionBy("a", "b").orderBy(F.col("held").desc())
    enough = F.least(F.col("held") - 2, F.sum("count").over(from_top)) + 2
    return counts.withColumn("level", enough).groupBy("a", "b").agg(F.max("level").alias("level"))


def core_levels(edges: DataFrame) -> DataFrame:
    """``a, b, level`` of every edge of a simple graph (``a < b``); edges in no triangle have level 2."""
    triangles = materialize(SG.triangles_of(edges), "triangles")
    levels = materialize(tri.edge_support(triangles).select("a", "b", (F.col("support") + 2).alias("level")), "levels")
    total, before = levels.agg(F.sum("level")).first()[0], None
    while total != before:
        lower = materialize(lowered(triangles, levels), "levels")
        discard(levels)
        levels, before = lower, total
        total = levels.agg(F.sum("level")).first()[0]
    discard(triangles)
    return levels.union(edges.select("a", "b", F.lit(2).cast("long"))).groupBy("a", "b").agg(F.max("level").alias("level"))
