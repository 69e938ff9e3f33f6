"""Jobs over the static graph ``graph_edges`` (and ``vertex_titles``): cleaning, sampling,
triangles, degrees, clustering, ego networks.

``*_SQL`` constants restate results in plain SQL for an independent check in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.operators import cores
from tgraph.operators import static_graph as SG
from tgraph.plans.io import table
from tgraph.sources import static as S

DEFAULT_EGO_CENTRE = 4242


def static_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.canonical_static_edges(table(spark, data_dir, "graph_edges"))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.title_lookup(table(spark, data_dir, "vertex_titles"))


G_SQL = """SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""
TRI_SQL = f"""SELECT x.a, x.b, y.b AS c FROM ({G_SQL}) x JOIN ({G_SQL}) y ON x.a = y.a AND x.b < y.b
              JOIN ({G_SQL}) z ON z.a = x.b AND z.b = y.b"""
PRUNED_SQL = f"""SELECT a, b FROM ({TRI_SQL}) UNION SELECT a, c FROM ({TRI_SQL}) UNION SELECT b, c FROM ({TRI_SQL})"""
VDATA_SQL = f"""
SELECT vertex, CAST(sum(t) AS BIGINT) AS t, CAST(sum(vt) AS BIGINT) AS vt,
       CASE WHEN sum(vt) < 2 THEN 0.0 ELSE 2.0 * sum(t) / (sum(vt) * (sum(vt) - 1.0)) END AS cc
FROM (SELECT a AS vertex, 1 AS t, 0 AS vt FROM ({TRI_SQL}) UNION ALL SELECT b, 1, 0 FROM ({TRI_SQL})
      UNION ALL SELECT c, 1, 0 FROM ({TRI_SQL})
      UNION ALL SELECT a, 0, 1 FROM ({PRUNED_SQL}) UNION ALL SELECT b, 0, 1 FROM ({PRUNED_SQL}))
GROUP BY vertex"""


def canonical_static_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_edges(spark, data_dir)


CANONICAL_STATIC_EDGES_SQL = G_SQL


def sample_first_edges(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    return S.sample_first_edges(static_edges(spark, data_dir), n)


SAMPLE_FIRST_EDGES_SQL = f"SELECT a, b FROM ({G_SQL}) ORDER BY a, b LIMIT 10000"


def static_graph_triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.triangles_per_vertex(static_edges(spark, data_dir))


STATIC_GRAPH_TRIANGLES_PER_VERTEX_SQL = f"""
SELECT vertex, CAST(sum(n) AS BIGINT) AS triangles FROM (
  SELECT a AS vertex, 0 AS n FROM ({G_SQL}) UNION ALL SELECT b, 0 FROM ({G_SQL})
  UNION ALL SELECT a, 1 FROM ({TRI_SQL}) UNION ALL SELECT b, 1 FROM ({TRI_SQL}) UNION ALL SELECT c, 1 FROM ({TRI_SQL}))
GROUP BY vertex"""


def vertex_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.neighbors(static_edges(spark, data_dir))


VERTEX_NEIGHBORS_SQL = f"""
SELECT vertex, list_sort(list(n)) AS neighbors, count(*) AS degree
FROM (SELECT a AS vertex, b AS n FROM ({G_SQL}) UNION ALL SELECT b, a FROM ({G_SQL})) GROUP BY vertex"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.support(static_edges(spark, data_dir))


EDGE_SUPPORT_SQL = f"""
SELECT a, b, CAST(sum(n) AS BIGINT) AS support FROM (
  SELECT a, b, 0 AS n FROM ({G_SQL}) UNION ALL SELECT a, b, 1 FROM ({TRI_SQL})
  UNION ALL SELECT a, c, 1 FROM ({TRI_SQL}) UNION ALL SELECT b, c, 1 FROM ({TRI_SQL}))
GROUP BY a, b"""


def triangle_closing_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.pruned_edges(SG.triangles_of(static_edges(spark, data_dir)))


TRIANGLE_CLOSING_SUBGRAPH_SQL = PRUNED_SQL


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    e = static_edges(spark, data_dir)
    return SG.vertex_degrees(e, SG.pruned_edges(SG.triangles_of(e)))


VERTEX_DEGREES_SQL = f"""
SELECT vertex, CAST(sum(d) AS BIGINT) AS degree, CAST(sum(p) AS BIGINT) AS pruned_degree FROM (
  SELECT a AS vertex, 1 AS d, 0 AS p FROM ({G_SQL}) UNION ALL SELECT b, 1, 0 FROM ({G_SQL})
  UNION ALL SELECT a, 0, 1 FROM ({PRUNED_SQL}) UNION ALL SELECT b, 0, 1 FROM ({PRUNED_SQL}))
GROUP BY vertex"""


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    tri = SG.triangles_of(static_edges(spark, data_dir))
    return SG.vertex_clustering(tri, SG.pruned_edges(tri))


VERTEX_CLUSTERING_SQL = VDATA_SQL


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    e = static_edges(spark, data_dir)
    tri = SG.triangles_of(e)
    return SG.global_clustering_row(SG.vertex_clustering(tri, SG.pruned_edges(tri)), S.graph_vertices(e))


GLOBAL_CLUSTERING_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT a FROM ({G_SQL}) UNION SELECT b FROM ({G_SQL}))) AS vertices,
       (SELECT count(*) FROM ({VDATA_SQL})) AS pruned_vertices,
       coalesce((SELECT sum(cc) FROM ({VDATA_SQL})), 0.0)
         / (SELECT count(*) FROM (SELECT a FROM ({G_SQL}) UNION SELECT b FROM ({G_SQL}))) AS global_cc"""


def ego_network_edges(spark: SparkSession, data_dir: str, centre: int = DEFAULT_EGO_CENTRE) -> DataFrame:
    """Induced subgraph on a vertex and its neighbours, with both ends' titles."""
    e = SG.ego_network(static_edges(spark, data_dir), centre)
    t = titles(spark, data_dir)
    ta = t.select(F.col("id").alias("_ta"), F.col("title").alias("a_title"))
    tb = t.select(F.col("id").alias("_tb"), F.col("title").alias("b_title"))
    out = e.join(ta, e["a"] == ta["_ta"], "left").join(tb, e["b"] == tb["_tb"], "left")
    return out.select("a", "b", "a_title", "b_title")


EGO_NETWORK_EDGES_SQL = f"""
WITH g AS ({G_SQL}),
s AS (SELECT {DEFAULT_EGO_CENTRE} AS v UNION SELECT b FROM g WHERE a = {DEFAULT_EGO_CENTRE}
      UNION SELECT a FROM g WHERE b = {DEFAULT_EGO_CENTRE}),
t AS (SELECT id, min(title) AS title FROM vertex_titles GROUP BY id)
SELECT g.a, g.b, ta.title AS a_title, tb.title AS b_title
FROM g JOIN s sa ON g.a = sa.v JOIN s sb ON g.b = sb.v
LEFT JOIN t ta ON ta.id = g.a LEFT JOIN t tb ON tb.id = g.b"""


def dense_core_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each edge, the densest core of mutually supporting triangles that it belongs to."""
    return cores.core_levels(static_edges(spark, data_dir))
