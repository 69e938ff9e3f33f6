"""Measures of the static graph used by community detection.

``G`` is the simple undirected graph (pairs a < b). Its triangles are enumerated once; from
them follow, without further joins over G, the per-vertex triangle counts ``t``, the support
of each edge, and the *pruned* graph ``G'`` of edges that close a triangle (exactly the
triangle sides). ``vt`` is the degree in ``G'`` and ``cc = 2t / (vt (vt - 1))``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.functions import wcc as wf
from tgraph.operators import skew
from tgraph.operators import triangles as tri
from tgraph.session import materialize
from tgraph.sources.static import graph_vertices


@dataclass
class PreparedGraph:
    """DataFrames derived once from a simple graph and reused by every community step."""

    edges: DataFrame        # a, b
    vertices: DataFrame     # vertex
    triangles: DataFrame    # a, b, c
    pruned: DataFrame       # a, b (edges of G')
    vdata: DataFrame        # vertex, t, vt, cc (vertices of G')
    hub_ids: DataFrame | None  # high-degree vertices of G' for salted joins, if there are any
    n_vertices: int         # V of G
    global_cc: float        # sum cc / V

    @cached_property
    def adjacency(self) -> DataFrame:
        """vertex, t, neighbors in G': one row per vertex, as compact as the edges and free of hubs to join on."""
        found = neighbors(self.pruned).select("vertex", "neighbors").join(self.vdata.select("vertex", "t"), "vertex")
        return materialize(found.select("vertex", "t", "neighbors"), "graph")

    @cached_property
    def corners(self) -> DataFrame:
        """vertex, sides: the triangles whose smallest vertex this is, each as its opposite side (b, c). Those of a
        hub are in several rows."""
        rows, part = self.triangles, F.lit(0)
        if self.hub_ids is not None:
            rows = rows.join(F.broadcast(self.hub_ids), F.col("a") == F.col("_hub"), "left")
            part = F.coalesce(F.pmod(F.xxhash64("b", "c"), F.col("_salts")), part)
        sides = rows.groupBy(F.col("a").alias("vertex"), part.alias("part")).agg(F.collect_list(F.struct("b", "c")).alias("sides"))
        return materialize(sides.select("vertex", "sides"), "graph")

    @cached_property
    def fans(self) -> DataFrame:
        """a, b, tops: the third vertices of the triangles (a < b < c) over each pair, a compact form of the triangles."""
        return materialize(self.triangles.groupBy("a", "b").agg(F.collect_list("c").alias("tops")), "graph")


def triangles_of(edges: DataFrame, **opts) -> DataFrame:
    return tri.enumerate_triangles(tri.prepare(edges, **opts))


def triangles_of_stored(edges: DataFrame, min_hub_degree: int = skew.DEFAULT_MIN_HUB_DEGREE) -> DataFrame:
    """:func:`triangles_of` for a simple graph that is stored: its degrees are counted once, before the edges are joined."""
    degree = materialize(tri.degrees(edges), "degrees")
    return tri.enumerate_triangles(tri.orient(edges, degree, skew.known_hubs(degree, min_degree=min_hub_degree)))


def triangles_per_vertex(edges: DataFrame, triangles: DataFrame | None = None, **opts) -> DataFrame:
    t = triangles if triangles is not None else triangles_of(edges, **opts)
    return tri.per_vertex_counts(t, graph_vertices(edges))


def neighbors(edges: DataFrame) -> DataFrame:
    """Distinct neighbours of each vertex, sorted, with the degree."""
    both = edges.select(F.col("a").alias("vertex"), F.col("b").alias("n")).unionByName(
        edges.select(F.col("b").alias("vertex"), F.col("a").alias("n")))
    return both.groupBy("vertex").agg(F.sort_array(F.collect_list("n")).alias("neighbors")).select(
        "vertex", "neighbors", F.size("neighbors").cast("bigint").alias("degree"))


def mirrored(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge: (vertex, other)."""
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("vertex"), F.col("a").alias("other")))


def degree_of(edges: DataFrame, name: str = "degree") -> DataFrame:
    return mirrored(edges).groupBy("vertex").agg(F.count(F.lit(1)).alias(name))


def support(edges: DataFrame, triangles: DataFrame | None = None, **opts) -> DataFrame:
    t = triangles if triangles is not None else triangles_of(edges, **opts)
    return tri.edge_support(t, edges)


def pruned_edges(triangles: DataFrame) -> DataFrame:
    """Edges of G that close at least one triangle: the distinct triangle sides."""
    return tri.edge_support(triangles).select("a", "b")


def vertex_degrees(edges: DataFrame, pruned: DataFrame) -> DataFrame:
    """degree in G and pruned_degree in G' (0 if none), one union + one aggregate."""
    full = mirrored(edges).select("vertex", F.lit(1).alias("d"), F.lit(0).alias("p"))
    pr = mirrored(pruned).select("vertex", F.lit(0).alias("d"), F.lit(1).alias("p"))
    return full.unionByName(pr).groupBy("vertex").agg(
        F.sum("d").cast("bigint").alias("degree"), F.sum("p").cast("bigint").alias("pruned_degree"))


def vertex_clustering(triangles: DataFrame, pruned: DataFrame) -> DataFrame:
    """(vertex, t, vt, cc) for every vertex of G'. Every vertex of G' lies in a triangle and
    every triangle survives pruning, so t and vt both come from the triangle list."""
    tv = triangles.select(F.explode(F.array("a", "b", "c")).alias("vertex"), F.lit(1).alias("t"), F.lit(0).alias("vt"))
    dv = mirrored(pruned).select("vertex", F.lit(0).alias("t"), F.lit(1).alias("vt"))
    agg = tv.unionByName(dv).groupBy("vertex").agg(
        F.sum("t").cast("bigint").alias("t"), F.sum("vt").cast("bigint").alias("vt"))
    return agg.select("vertex", "t", "vt", wf.clustering("t", "vt").alias("cc"))


def global_clustering_row(vdata: DataFrame, vertices: DataFrame) -> DataFrame:
    """One row: V, |G'| vertices and sum cc / V, as a plan (no driver round trip)."""
    v = vertices.agg(F.count(F.lit(1)).alias("vertices"))
    p = vdata.agg(F.count(F.lit(1)).alias("pruned_vertices"), F.sum("cc").alias("_s"))
    both = v.select("vertices", F.lit(None).cast("bigint").alias("pruned_vertices"), F.lit(None).cast("double").alias("_s"))
    both = both.unionByName(p.select(F.lit(None).cast("bigint").alias("vertices"), "pruned_vertices", "_s"))
    out = both.agg(F.max("vertices").alias("vertices"), F.max("pruned_vertices").alias("pruned_vertices"),
                   F.max("_s").alias("_s"))
    return out.select("vertices", "pruned_vertices",
                      wf.ieee_div(F.coalesce(F.col("_s"), F.lit(0.0)), F.col("vertices")).alias("global_cc"))


def prepare_graph(edges: DataFrame, checkpoint: bool = True, **opts) -> PreparedGraph:
    """Enumerate triangles once and derive G', t, vt, cc; materialise them as Parquet in the
    checkpoint folder so iterative steps start from short lineages."""
    def keep(df: DataFrame) -> DataFrame:
        return materialize(df, "graph") if checkpoint else df.cache()

    edges = keep(edges)
    triangles = keep(triangles_of_stored(edges, **opts))
    pruned = keep(pruned_edges(triangles))
    vdata = keep(vertex_clustering(triangles, pruned))
    vertices = graph_vertices(edges)
    n_vertices = vertices.count()
    sum_cc = vdata.agg(F.sum("cc")).collect()[0][0] or 0.0
    hub_ids = skew.known_hubs(vdata, degree="vt", min_degree=opts.get("min_hub_degree", skew.DEFAULT_MIN_HUB_DEGREE))
    gcc = sum_cc / n_vertices if n_vertices else 0.0
    return PreparedGraph(edges, vertices, triangles, pruned, vdata, hub_ids, n_vertices, gcc)


def induced_subgraph(edges: DataFrame, vertex_set: DataFrame) -> DataFrame:
    """Edges with both ends in ``vertex_set`` (column ``vertex``): two semi-joins."""
    vs = vertex_set.select(F.col("vertex").alias("_v")).distinct()
    return edges.join(vs, edges["a"] == vs["_v"], "left_semi").join(vs, edges["b"] == vs["_v"], "left_semi")


def ego_network(edges: DataFrame, centre: int) -> DataFrame:
    """The centre and its neighbours, and the edges among them (a < b)."""
    c = F.lit(int(centre))
    nb = edges.where((F.col("a") == c) | (F.col("b") == c)).select(
        F.when(F.col("a") == c, F.col("b")).otherwise(F.col("a")).alias("vertex"))
    verts = nb.unionByName(edges.sparkSession.range(1).select(c.cast("bigint").alias("vertex")))
    return induced_subgraph(edges, verts)
