"""Joins of vertex attributes onto edge-like tables whose keys are heavily skewed.

In real graphs one hub may be an endpoint of a large share of all edges. A shuffle join on
the vertex id would send all of the hub's rows to one task. ``lookup`` spreads the rows of known
hubs over as many tasks as their number asks for: each hub row gets a deterministic salt from a
hash of its other columns, and the one attribute row of the hub is replicated once per salt. Rows
of ordinary vertices keep salt 0 and join as usual. A hub has at least one row in ``HUB_SHARE`` of
all, so there are never more hubs than that and broadcasting their list is always safe.

Adaptive execution's skew-join splitting (enabled by ``tgraph.session``) covers the remaining
cases, such as skew that only appears after a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HUB_SHARE = 10000
#: A task joins so many narrow rows in about a second; below that, spreading a hub costs more than it saves.
DEFAULT_MIN_HUB_DEGREE = 500_000


def hubs(degrees: DataFrame, vertex: str = "vertex", degree: str = "degree",
         min_degree: int = DEFAULT_MIN_HUB_DEGREE) -> DataFrame:
    """``_hub, _salts``: every vertex with at least ``min_degree`` rows and one in ``HUB_SHARE`` of
    all rows, and the number of tasks to spread it over. A routing table, never a filter."""
    total = degrees.agg(F.sum(degree).alias("_total"))
    rows = F.col(degree)
    found = degrees.join(F.broadcast(total), (rows >= F.lit(int(min_degree))) & (rows * HUB_SHARE >= F.col("_total")))
    return found.select(F.col(vertex).alias("_hub"), (F.ceil(rows / int(min_degree)) + 1).cast("int").alias("_salts"))


def known_hubs(degrees: DataFrame, vertex: str = "vertex", degree: str = "degree",
               min_degree: int = DEFAULT_MIN_HUB_DEGREE) -> DataFrame | None:
    """:func:`hubs`, found once and kept as a list of at most ``HUB_SHARE`` rows; None where no vertex is a
    hub, so that each later :func:`lookup` is a plain join."""
    largest = degrees.agg(F.max(degree)).collect()[0][0]
    if largest is None or largest < min_degree:
        return None
    found = hubs(degrees, vertex, degree, min_degree).collect()
    return degrees.sparkSession.createDataFrame(found, "_hub long, _salts int") if found else None


def lookup(df: DataFrame, key: str, table: DataFrame, table_key: str, how: str = "inner",
           hub_ids: DataFrame | None = None) -> DataFrame:
    """``df`` joined with ``table`` on ``df[key] == table[table_key]``; ``table`` must hold at
    most one row per key. ``how`` is inner, left, left_semi or left_anti. With ``hub_ids``
    (from :func:`hubs`) the rows of hub keys are salted over several tasks."""
    if hub_ids is None:
        t = table.withColumnRenamed(table_key, "_lk")
        out = df.join(t, df[key] == t["_lk"], how)
        return out if how in ("left_semi", "left_anti") else out.drop("_lk")
    cols = df.columns
    hot = F.broadcast(hub_ids.select("_hub", "_salts"))
    others = [F.col(c) for c in cols if c != key] or [F.col(key)]
    left = df.join(hot, df[key] == hot["_hub"], "left").drop("_hub")
    left = left.withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(*others), F.col("_salts")), F.lit(0)).cast("int")).drop("_salts")
    right = table.withColumnRenamed(table_key, "_lk")
    right = right.join(hot, right["_lk"] == hot["_hub"], "left").drop("_hub")
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))).drop("_salts")
    cond = (left[key] == right["_lk"]) & (left["_salt"] == right["_salt"])
    out = left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return out.drop("_salt")
    return out.drop(left["_salt"]).drop(right["_salt"]).drop("_lk")
