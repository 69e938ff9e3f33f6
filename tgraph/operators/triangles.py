"""Triangle enumeration with two equi-joins over degree-oriented edges.

Every edge is directed from its lower-ranked to its higher-ranked end, rank being
(degree, id). A triangle {u, x, y} with rank u < x < y is then found exactly once: as the
wedge of the two out-edges u->x and u->y (a self equi-join on u), closed by the edge x->y
(an equi-join on the pair). Orienting by degree bounds every out-degree by sqrt(2m), so the
hub of a skewed graph, which has the highest rank, never fans out; the wedge count is
O(m^1.5) instead of the sum of squared degrees.

Edges may carry closed intervals ``s, e``. In the *joint* mode the wedge join already keeps
only wedges whose two intervals overlap (in one dimension intervals that meet pairwise meet
jointly), and the closing join keeps triangles whose three intervals share a time unit. An
optional group key (for example a window id) enumerates many edge sets in one pass.

Triangles come out as ``a < b < c`` by id; payload columns of the three sides are mapped to
``ab_*``, ``ac_*`` and ``bc_*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.operators import skew


def degrees(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Degree of every vertex of a list of distinct undirected pairs (partial aggregation
    combines a hub's rows on the map side)."""
    ends = pairs.select(F.col(a).alias("vertex")).union(pairs.select(F.col(b).alias("vertex")))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def orient(rows: DataFrame, deg: DataFrame, hub_ids: DataFrame | None = None,
           a: str = "a", b: str = "b") -> DataFrame:
    """Direct each row from the lower-ranked to the higher-ranked end by (degree, id).

    Adds ``u`` (lower), ``w`` (higher) and ``w_deg``; keeps all other columns but a and b.
    """
    da = deg.select(F.col("vertex").alias("_va"), F.col("degree").alias("_da"))
    db = deg.select(F.col("vertex").alias("_vb"), F.col("degree").alias("_db"))
    r = skew.lookup(rows, a, da, "_va", hub_ids=hub_ids)
    r = skew.lookup(r, b, db, "_vb", hub_ids=hub_ids)
    a_low = (F.col("_da") < F.col("_db")) | ((F.col("_da") == F.col("_db")) & (F.col(a) < F.col(b)))
    keep = [c for c in rows.columns if c not in (a, b)]
    return r.select(
        F.when(a_low, F.col(a)).otherwise(F.col(b)).alias("u"),
        F.when(a_low, F.col(b)).otherwise(F.col(a)).alias("w"),
        F.when(a_low, F.col("_db")).otherwise(F.col("_da")).alias("w_deg"),
        *keep,
    )


def prepare(rows: DataFrame, hub_ids: DataFrame | None = None, use_hubs: bool = True,
            min_hub_degree: int = skew.DEFAULT_MIN_HUB_DEGREE) -> DataFrame:
    """Orient rows (a, b, payload...) by the degrees of their own distinct pairs."""
    deg = degrees(rows.select("a", "b").distinct())
    if hub_ids is None and use_hubs:
        hub_ids = skew.hubs(deg, min_degree=min_hub_degree)
    return orient(rows, deg, hub_ids)


def _sorted_ids(u, x, y):
    a = F.least(u, x, y)
    c = F.greatest(u, x, y)
    b = F.when((u != a) & (u != c), u).when((x != a) & (x != c), x).otherwise(y)
    return a, b, c


def enumerate_triangles(oriented: DataFrame, payload: tuple[str, ...] = (), joint: bool = False,
                        group: tuple[str, ...] = (), s: str = "s", e: str = "e") -> DataFrame:
    """All triangles of the oriented edges, one row per combination of payload rows.

    ``oriented`` has columns u, w, w_deg, the ``group`` keys and the ``payload`` columns.
    With ``joint`` the payload must contain the interval columns ``s`` and ``e`` and only
    combinations whose three intervals share a time unit are kept; the output then also holds
    ``joint_s`` and ``joint_e``, the common part.
    """
    group = list(group)
    payload = list(payload)
    e1 = oriented.select(*group, "u", F.col("w").alias("x"), F.col("w_deg").alias("xd"),
                         *[F.col(p).alias(f"p1_{p}") for p in payload])
    e2 = oriented.select(*group, "u", F.col("w").alias("y"), F.col("w_deg").alias("yd"),
                         *[F.col(p).alias(f"p2_{p}") for p in payload])
    cond = [e1[g] == e2[g] for g in group] + [e1["u"] == e2["u"]]
    wedge_cond = (e1["xd"] < e2["yd"]) | ((e1["xd"] == e2["yd"]) & (e1["x"] < e2["y"]))
    if joint:
        wedge_cond = wedge_cond & (F.greatest(e1[f"p1_{s}"], e2[f"p2_{s}"]) <= F.least(e1[f"p1_{e}"], e2[f"p2_{e}"]))
    wedges = e1.join(e2, cond, "inner").where(wedge_cond).select(
        *[e1[g] for g in group], e1["u"], "x", "y", *[f"p1_{p}" for p in payload], *[f"p2_{p}" for p in payload]
    )
    e3 = oriented.select(*[F.col(g).alias(f"g3_{g}") for g in group], F.col("u").alias("x3"),
                         F.col("w").alias("y3"), *[F.col(p).alias(f"p3_{p}") for p in payload])
    cond3 = [wedges[g] == e3[f"g3_{g}"] for g in group] + [wedges["x"] == e3["x3"], wedges["y"] == e3["y3"]]
    closed = wedges.join(e3, cond3, "inner")
    if joint:
        js = F.greatest(F.col(f"p1_{s}"), F.col(f"p2_{s}"), F.col(f"p3_{s}"))
        je = F.least(F.col(f"p1_{e}"), F.col(f"p2_{e}"), F.col(f"p3_{e}"))
        closed = closed.where(js <= je)
    u, x, y = F.col("u"), F.col("x"), F.col("y")
    a, b, c = _sorted_ids(u, x, y)
    out = closed.select(*group, a.alias("a"), b.alias("b"), c.alias("c"), "u", "x", "y",
                        *[f"p{i}_{p}" for i in (1, 2, 3) for p in payload])
    # sides of the oriented triangle: (u,x) carries p1, (u,y) p2, (x,y) p3
    A, B, C = F.col("a"), F.col("b"), F.col("c")
    sides = []
    for name, missing in (("ab", C), ("ac", B), ("bc", A)):
        for p in payload:
            v = (F.when(missing == F.col("y"), F.col(f"p1_{p}"))
                 .when(missing == F.col("x"), F.col(f"p2_{p}"))
                 .otherwise(F.col(f"p3_{p}")))
            sides.append(v.alias(f"{name}_{p}"))
    extra = []
    if joint:
        extra = [
            F.greatest(F.col(f"p1_{s}"), F.col(f"p2_{s}"), F.col(f"p3_{s}")).alias("joint_s"),
            F.least(F.col(f"p1_{e}"), F.col(f"p2_{e}"), F.col(f"p3_{e}")).alias("joint_e"),
        ]
    return out.select(*group, "a", "b", "c", *sides, *extra)


def distinct_triangles(tri: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    return tri.select(*group, "a", "b", "c").distinct()


def per_vertex_counts(tri: DataFrame, vertices: DataFrame, group: tuple[str, ...] = (),
                      name: str = "triangles") -> DataFrame:
    """Triangles through every vertex of ``vertices`` (column ``vertex``), 0 included.

    One union and one aggregation instead of an outer join, so a hub's many triangles are
    combined map-side and never meet a skewed join.
    """
    group = list(group)
    ones = tri.select(*group, F.explode(F.array("a", "b", "c")).alias("vertex"), F.lit(1).alias("_n"))
    zeros = vertices.select(*group, "vertex", F.lit(0).alias("_n"))
    return ones.unionByName(zeros).groupBy(*group, "vertex").agg(F.sum("_n").cast("bigint").alias(name))


def edge_support(tri: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Triangles on each edge (common neighbours of its ends); with ``edges`` (a, b), every
    edge is listed and edges in no triangle get 0."""
    sides = tri.select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b")),
        F.struct(F.col("a").alias("a"), F.col("c").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("c").alias("b")),
    )).alias("_e")).select("_e.a", "_e.b", F.lit(1).alias("_n"))
    if edges is not None:
        sides = sides.unionByName(edges.select("a", "b", F.lit(0).alias("_n")))
    return sides.groupBy("a", "b").agg(F.sum("_n").cast("bigint").alias("support"))
