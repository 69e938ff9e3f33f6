"""Earliest arrival in the temporal graph: when something that starts at one vertex reaches the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.operators import skew
from tgraph.operators import temporal as T
from tgraph.operators import triangles as tri
from tgraph.session import discard, materialize
from tgraph.sources import temporal as src


def busiest_vertex(df: DataFrame) -> int | None:
    """The vertex with most distinct neighbours, whenever they are linked; ties go to the smaller id."""
    top = tri.degrees(T.static_pairs(df)).orderBy(F.col("degree").desc(), "vertex").first()
    return top and top["vertex"]


def spread_times(df: DataFrame, lo: int, hi: int, source: int | None = None) -> DataFrame:
    """``vertex, reached_at`` of every vertex that is reached within [lo, hi] from ``source``, by default the busiest vertex.

    A reached vertex passes it on at any later time at which a row of the pair is valid, without delay. In each
    round only vertices that were reached earlier than known so far pass it on, so the rounds are at most the links of the longest
    path. Without edges or with ``lo > hi`` nothing is reached."""
    spark = df.sparkSession
    source = busiest_vertex(df) if source is None else source
    start = [] if source is None or lo > hi else [(source, lo)]
    reached = newest = materialize(spark.createDataFrame(start, "vertex long, reached_at long"), "reached")
    spans = src.merge_intervals(T.clipped_rows(df, lo, hi))
    ways = materialize(spans.select("a", "b", "t_start", "t_end").union(spans.select("b", "a", "t_start", "t_end")), "ways")
    hubs = materialize(skew.hubs(ways.groupBy("a").count(), "a", "count"), "hubs")
    while not newest.isEmpty():
        passed = skew.lookup(ways, "a", newest, "vertex", hub_ids=hubs).where("t_end >= reached_at")
        arrivals = passed.groupBy(F.col("b").alias("vertex")).agg(F.min(F.greatest("t_start", "reached_at")).alias("at"))
        earlier = materialize(arrivals.join(reached, "vertex", "left").where("reached_at is null or at < reached_at")
                              .select("vertex", F.col("at").alias("reached_at")), "newest")
        known = materialize(reached.union(earlier).groupBy("vertex").agg(F.min("reached_at").alias("reached_at")), "reached")
        discard(reached, newest)
        reached, newest = known, earlier
    discard(ways, hubs)
    return reached
