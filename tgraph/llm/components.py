"""Connected components of links between 64-bit ids, by repeated contraction.

In each round every node joins the neighbour (or itself) with the smallest hash, links are
rewritten to those representatives, and links inside one representative vanish. A new hash each
round keeps chains from shrinking one node at a time, so the links fall by a constant factor per
round. Only joins and aggregates run; nothing is gathered on the driver but the number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long, never null).

    Two nodes have the same root when a chain of links joins them; the root is one of them.
    Repeated links and links from a node to itself change nothing; no links give no rows.
    """
    links = materialize(links.where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("h"), F.col(c).alias("id"))
        both = links.union(links.select("b", "a"))
        joined = (both.groupBy("a").agg(F.min(order("b")).alias("near"))
                  .select(F.col("a").alias("node"), F.least("near", F.struct(F.xxhash64("a", F.lit(len(steps))).alias("h"), F.col("a").alias("id")))["id"].alias("root")))
        step = materialize(joined, "contraction")
        steps.append(step)
        ends = [step.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        links = materialize(links.join(ends[0], "a").join(ends[1], "b").where("a_root <> b_root")
                            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
