"""Judge a partition by links that were not known when it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.operators import skew
from tgraph.operators import triangles as tri
from tgraph.session import materialize


def holdout_report(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``c_id, members, inside, across, newcomers`` of every community of ``labels`` (``vertex, c_id``).

    ``pairs`` (``a, b``, each once) are the new links: ``inside`` join two members, ``across`` a member and a vertex of
    another community, and ``newcomers`` are the linked vertices without a label."""
    hubs = materialize(skew.hubs(tri.degrees(pairs)), "hubs")
    for end in ("a", "b"):
        pairs = skew.lookup(pairs, end, labels.select("vertex", F.col("c_id").alias(f"c_{end}")), "vertex", "left", hubs)
    end = lambda own, other: F.struct(F.col(f"c_{own}").alias("c_id"), F.col(f"c_{other}").alias("other_c"), F.col(other).alias("other"))
    ends = materialize(pairs.select(F.inline(F.array(end("a", "b"), end("b", "a")))).where("c_id is not null"), "ends")
    counts = {
        "members": labels.groupBy("c_id").agg(F.count("*").alias("members")),
        "inside": ends.where("other_c = c_id").groupBy("c_id").agg(F.expr("count(*) div 2").alias("inside")),  # met from both ends
        "across": ends.where("other_c <> c_id").groupBy("c_id").agg(F.count("*").alias("across")),
        "newcomers": ends.where("other_c is null").select("c_id", "other").distinct().groupBy("c_id").agg(F.count("*").alias("newcomers")),
    }
    rows = counts["members"]
    for name in ("inside", "across", "newcomers"):
        rows = rows.unionByName(counts[name], allowMissingColumns=True)
    return rows.groupBy("c_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
