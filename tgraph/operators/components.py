"""Connected components of an undirected graph, by repeated contraction.

In each round every node joins the neighbour (or itself) with the smallest hash, links are rewritten to
those representatives, and links inside one representative vanish. A new hash each round keeps chains
from shrinking one node at a time, so the links fall by a constant factor per round. Only joins and
aggregates run, with the links of hubs spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.operators import skew
from tgraph.session import discard, materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long, never null).

    Two nodes have the same root when a chain of links joins them; the root is one of them. Repeated
    links change nothing; nodes linked only to themselves, and no links, give no rows.
    """
    links = materialize(links.where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(steps))
        order = lambda c: F.struct(F.xxhash64(c, turn).alias("hash"), F.col(c).alias("id"))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(order("b")).alias("near"), F.count("*").alias("degree"))
        step = materialize(nearest.select(F.col("a").alias("node"), F.least("near", order("a"))["id"].alias("root"), "degree"), "contraction")
        steps.append(step)
        hubs = materialize(skew.hubs(step, "node"), "hubs")
        ends = links
        for end in ("a", "b"):
            ends = skew.lookup(ends, end, step.select("node", F.col("root").alias(f"{end}_root")), "node", hub_ids=hubs)
        left = ends.where("a_root <> b_root").select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
        smaller = materialize(left.distinct(), "links")
        discard(links, hubs)
        links = smaller
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop().select("node", "root")
    while steps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
