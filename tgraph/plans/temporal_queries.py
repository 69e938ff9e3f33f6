"""Jobs over the temporal edge table ``interval_edges`` (and ``query_windows``).

Each job takes a session and the folder holding the tables, plus its parameters, and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over the tables
registered under their names; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.operators import temporal as T
from tgraph.plans.io import output_dir, table, write_table
from tgraph.sources import temporal as S
from tgraph.sources.static import canonical_static_edges

LO, HI = T.REFERENCE_WINDOW
P = T.REFERENCE_THRESHOLD


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_interval_edges(spark, f"{data_dir.rstrip('/')}/interval_edges.parquet")


# ----------------------------------------------------------------- loading and cleaning

def load_interval_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated load: usable rows unchanged (repeats kept) written as a table, the rest written
    to a quarantine table with the first failing reason. Returns the usable table."""
    usable, quarantine = S.load_interval_edges(_edges(spark, data_dir))
    out = output_dir(spark, out_dir, "interval-edges")
    write_table(usable, f"{out}/usable")
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/usable")


LOAD_INTERVAL_EDGES_SQL = """
SELECT src, dst, t_start, t_end FROM interval_edges
WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst AND t_start <= t_end
"""


def canonical_interval_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.canonical_interval_edges(_edges(spark, data_dir))


CANONICAL_INTERVAL_EDGES_SQL = """
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, t_start, t_end FROM interval_edges
WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst
"""


def hull_interval_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hull_interval_edges(_edges(spark, data_dir))


HULL_INTERVAL_EDGES_SQL = """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(t_start) AS t_start, max(t_end) AS t_end,
       count(*) AS n_rows
FROM interval_edges
WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst
GROUP BY 1, 2
"""


def interval_edge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per defect check with its count. The table is dealt by pairs, grouped into distinct
    rows, these into pairs, and every check is a sum over the groups."""
    df = S.by_pair(_edges(spark, data_dir).select("*", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")))
    both = F.col("t_start").isNotNull() & F.col("t_end").isNotNull()
    outside = (F.col("t_start") < 1) | (F.col("t_start") > 100000) | (F.col("t_end") < 1) | (F.col("t_end") > 100000)
    checks = {
        "rows": F.lit(True),
        "null_dst": F.col("dst").isNull(),
        "null_interval": ~both,
        "self_loop": F.col("src") == F.col("dst"),
        "reversed_interval": both & (F.col("t_start") > F.col("t_end")),
        "out_of_range": both & outside,
        "pair_rows": F.col("src") != F.col("dst"),
    }
    distinct = df.groupBy("a", "b", "src", "dst", "t_start", "t_end").agg(F.count(F.lit(1)).alias("n"))
    pairs = distinct.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("distinct_rows"), *[F.sum(F.when(hit, F.col("n")).otherwise(0)).alias(c) for c, hit in checks.items()])
    names = ["rows", "null_dst", "null_interval", "self_loop", "reversed_interval", "out_of_range",
             "exact_repeat", "parallel_pair"]
    one = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names[:6]],
                    F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).alias("exact_repeat"),
                    F.count_if(F.col("pair_rows") > 1).alias("parallel_pair"))
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n")) for n in names]))
    return one.select(stacked.alias("_r")).select("_r.check", "_r.n")


INTERVAL_EDGE_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT count(*) AS rows_,
         count(*) FILTER (WHERE dst IS NULL) AS null_dst,
         count(*) FILTER (WHERE t_start IS NULL OR t_end IS NULL) AS null_interval,
         count(*) FILTER (WHERE dst IS NOT NULL AND src = dst) AS self_loop,
         count(*) FILTER (WHERE t_start IS NOT NULL AND t_end IS NOT NULL AND t_start > t_end) AS reversed_interval,
         count(*) FILTER (WHERE t_start IS NOT NULL AND t_end IS NOT NULL
                          AND (t_start < 1 OR t_start > 100000 OR t_end < 1 OR t_end > 100000)) AS out_of_range
  FROM interval_edges),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT src, dst, t_start, t_end FROM interval_edges)),
p AS (SELECT count(*) AS n FROM (SELECT least(src, dst), greatest(src, dst) FROM interval_edges
      WHERE dst IS NOT NULL AND src <> dst GROUP BY 1, 2 HAVING count(*) > 1))
SELECT 'rows' AS "check", rows_ AS n FROM s
UNION ALL SELECT 'null_dst', null_dst FROM s
UNION ALL SELECT 'null_interval', null_interval FROM s
UNION ALL SELECT 'self_loop', self_loop FROM s
UNION ALL SELECT 'reversed_interval', reversed_interval FROM s
UNION ALL SELECT 'out_of_range', out_of_range FROM s
UNION ALL SELECT 'exact_repeat', (SELECT rows_ FROM s) - (SELECT n FROM d)
UNION ALL SELECT 'parallel_pair', n FROM p
"""


def graph_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct undirected edges, vertices and self loops of both graphs."""
    def summary(df: DataFrame, name: str) -> DataFrame:
        raw = df.agg(F.count(F.lit(1)).alias("raw_rows"),
                     F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"))
        pairs = canonical_static_edges(df)
        edges = pairs.agg(F.count(F.lit(1)).alias("edges"))
        verts = T.vertices_of(pairs).agg(F.count(F.lit(1)).alias("vertices"))
        one = T._one_row(raw.select("raw_rows"), edges, verts, raw.select("self_loops"))
        return one.select(F.lit(name).alias("graph"), "raw_rows", "edges", "vertices", "self_loops")

    static = table(spark, data_dir, "graph_edges").select("src", "dst")
    return summary(_edges(spark, data_dir).select("src", "dst"), "temporal").unionByName(summary(static, "static"))


GRAPH_SIZE_SUMMARY_SQL = """
WITH raw AS (
  SELECT 'temporal' AS graph, src, dst FROM interval_edges
  UNION ALL SELECT 'static', src, dst FROM graph_edges),
p AS (SELECT DISTINCT graph, least(src, dst) AS a, greatest(src, dst) AS b FROM raw
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
v AS (SELECT graph, count(*) AS vertices FROM (SELECT graph, a FROM p UNION SELECT graph, b FROM p) GROUP BY graph),
e AS (SELECT graph, count(*) AS edges FROM p GROUP BY graph),
r AS (SELECT graph, count(*) AS raw_rows, count(*) FILTER (WHERE src = dst) AS self_loops FROM raw GROUP BY graph)
SELECT r.graph, r.raw_rows, coalesce(e.edges, 0) AS edges, coalesce(v.vertices, 0) AS vertices, r.self_loops
FROM r LEFT JOIN e USING (graph) LEFT JOIN v USING (graph)
"""


# ----------------------------------------------------------------- windows and edges

def window_overlap_edges(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI) -> DataFrame:
    return T.window_overlap_edges(_edges(spark, data_dir), lo, hi)


WINDOW_OVERLAP_EDGES_SQL = f"""
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, t_start, t_end FROM interval_edges
WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst
  AND t_start <= t_end AND t_start <= {HI} AND t_end >= {LO}
"""


def window_clipped_edges(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI) -> DataFrame:
    return T.window_clipped_edges(_edges(spark, data_dir), lo, hi)


WINDOW_CLIPPED_EDGES_SQL = f"""
SELECT a, b, t_start, t_end, greatest(t_start, {LO}) AS clip_start, least(t_end, {HI}) AS clip_end,
       least(t_end, {HI}) - greatest(t_start, {LO}) + 1 AS clip_len,
       100.0 * (least(t_end, {HI}) - greatest(t_start, {LO}) + 1) / ({HI} - {LO} + 1) AS coverage_pct
FROM ({WINDOW_OVERLAP_EDGES_SQL})
"""


def coverage_threshold_edges(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI,
                             threshold_pct: float = P) -> DataFrame:
    return T.coverage_threshold_edges(_edges(spark, data_dir), lo, hi, threshold_pct)


COVERAGE_THRESHOLD_EDGES_SQL = f"""
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b,
       greatest(t_start, {LO}) AS clip_start, least(t_end, {HI}) AS clip_end
FROM interval_edges
WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst
  AND greatest(t_start, {LO}) <= least(t_end, {HI})
  AND 100.0 * (least(t_end, {HI}) - greatest(t_start, {LO}) + 1) / ({HI} - {LO} + 1) >= {P}
"""


def window_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = table(spark, data_dir, "query_windows")
    return T.window_edge_counts(_edges(spark, data_dir), windows)


WINDOW_EDGE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, t_start, t_end FROM interval_edges
           WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst),
m AS (SELECT w.window_id, e.a, e.b,
             w.threshold_pct IS NULL
             OR 100.0 * (least(e.t_end, w.hi) - greatest(e.t_start, w.lo) + 1) / (w.hi - w.lo + 1) >= w.threshold_pct AS kept
      FROM query_windows w JOIN e ON w.lo <= w.hi AND e.t_start <= e.t_end AND e.t_start <= w.hi AND e.t_end >= w.lo)
SELECT w.window_id,
       (SELECT count(*) FROM m WHERE m.window_id = w.window_id) AS overlapping,
       (SELECT count(*) FROM m WHERE m.window_id = w.window_id AND kept) AS kept,
       (SELECT count(*) FROM (SELECT DISTINCT a, b FROM m WHERE m.window_id = w.window_id AND kept)) AS distinct_pairs_kept
FROM query_windows w
"""


def neighbor_interval_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.neighbor_interval_map(_edges(spark, data_dir))


NEIGHBOR_INTERVAL_MAP_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, t_start, t_end FROM interval_edges
           WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst),
m AS (SELECT a AS vertex, b AS neighbor, t_start, t_end FROM e UNION SELECT b, a, t_start, t_end FROM e)
SELECT vertex, neighbor, t_start, t_end, count(DISTINCT neighbor) OVER (PARTITION BY vertex) AS n_neighbors FROM m
"""


def interval_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.interval_length_profile(_edges(spark, data_dir))


INTERVAL_LENGTH_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, t_start, t_end FROM interval_edges
           WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst AND t_start <= t_end),
m AS (SELECT a AS vertex, t_start, t_end FROM e UNION ALL SELECT b, t_start, t_end FROM e)
SELECT vertex, count(*) AS edges, min(t_end - t_start + 1) AS min_len, max(t_end - t_start + 1) AS max_len,
       avg(t_end - t_start + 1) AS mean_len, min(t_start) AS first_start, max(t_end) AS last_end
FROM m GROUP BY vertex
"""


# ----------------------------------------------------------------- triangles

_PAIRS = """SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM interval_edges
            WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""
_VALID = """SELECT least(src, dst) AS a, greatest(src, dst) AS b, t_start AS s, t_end AS e FROM interval_edges
            WHERE dst IS NOT NULL AND src <> dst AND t_start IS NOT NULL AND t_end IS NOT NULL AND t_start <= t_end"""
_CLIPPED = f"""SELECT a, b, greatest(s, {LO}) AS s, least(e, {HI}) AS e FROM ({_VALID}) WHERE s <= {HI} AND e >= {LO}"""
_KEPT = f"""SELECT a, b, s, e FROM ({_CLIPPED}) WHERE 100.0 * (e - s + 1) / ({HI} - {LO} + 1) >= {P}"""


def _static_tri_sql(pairs: str) -> str:
    return f"""WITH p AS ({pairs})
SELECT x.a, x.b, y.b AS c FROM p x JOIN p y ON x.a = y.a AND x.b < y.b JOIN p z ON z.a = x.b AND z.b = y.b"""


def _joint_tri_sql(rows: str) -> str:
    return f"""WITH r AS ({rows})
SELECT DISTINCT x.a, x.b, y.b AS c FROM r x JOIN r y ON x.a = y.a AND x.b < y.b JOIN r z ON z.a = x.b AND z.b = y.b
WHERE greatest(x.s, y.s, z.s) <= least(x.e, y.e, z.e)"""


def _per_vertex_sql(tri: str, verts: str) -> str:
    return f"""WITH t AS ({tri}), v AS ({verts})
SELECT vertex, CAST(sum(n) AS BIGINT) AS triangles FROM (
  SELECT vertex, 0 AS n FROM v UNION ALL SELECT a, 1 FROM t UNION ALL SELECT b, 1 FROM t UNION ALL SELECT c, 1 FROM t)
GROUP BY vertex"""


def _vertices_sql(rows: str) -> str:
    return f"SELECT a AS vertex FROM ({rows}) UNION SELECT b FROM ({rows})"


def static_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.count_of(T.static_triangles(_edges(spark, data_dir)))


STATIC_TRIANGLE_COUNT_SQL = f"SELECT count(*) AS triangles FROM ({_static_tri_sql(_PAIRS)})"


def static_triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.static_triangles_per_vertex(_edges(spark, data_dir))


STATIC_TRIANGLES_PER_VERTEX_SQL = _per_vertex_sql(_static_tri_sql(_PAIRS), _vertices_sql(_PAIRS))


def joint_interval_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.count_of(T.joint_triangles(_edges(spark, data_dir)))


JOINT_INTERVAL_TRIANGLE_COUNT_SQL = f"SELECT count(*) AS triangles FROM ({_joint_tri_sql(_VALID)})"


def joint_interval_triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.joint_triangles_per_vertex(_edges(spark, data_dir))


JOINT_INTERVAL_TRIANGLES_PER_VERTEX_SQL = _per_vertex_sql(_joint_tri_sql(_VALID), _vertices_sql(_VALID))


def window_triangle_count(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI) -> DataFrame:
    return T.count_of(T.window_triangles(_edges(spark, data_dir), lo, hi))


WINDOW_TRIANGLE_COUNT_SQL = f"SELECT count(*) AS triangles FROM ({_joint_tri_sql(_CLIPPED)})"


def window_triangles_per_vertex(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI) -> DataFrame:
    return T.window_triangles_per_vertex(_edges(spark, data_dir), lo, hi)


WINDOW_TRIANGLES_PER_VERTEX_SQL = _per_vertex_sql(_joint_tri_sql(_CLIPPED), _vertices_sql(_CLIPPED))


def filtered_window_triangle_count(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI) -> DataFrame:
    return T.filtered_window_job(_edges(spark, data_dir), lo, hi)


_OVERLAP = f"""SELECT a, b, s, e FROM ({_VALID}) WHERE s <= {HI} AND e >= {LO}"""
FILTERED_WINDOW_TRIANGLE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT a, b, s, e FROM ({_OVERLAP}))) AS kept_edges,
       (SELECT count(*) FROM ({_static_tri_sql(f"SELECT DISTINCT a, b FROM ({_OVERLAP})")})) AS total_triangles,
       (SELECT count(*) FROM ({_joint_tri_sql(_CLIPPED)})) AS formed_triangles
"""


def filtered_static_triangle_count(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI) -> DataFrame:
    return T.filtered_static_triangle_count(_edges(spark, data_dir), lo, hi)


FILTERED_STATIC_TRIANGLE_COUNT_SQL = (
    f"SELECT count(*) AS triangles FROM ({_static_tri_sql(f'SELECT DISTINCT a, b FROM ({_OVERLAP})')})")


def threshold_window_triangle_count(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI,
                                    threshold_pct: float = P) -> DataFrame:
    return T.threshold_window_job(_edges(spark, data_dir), lo, hi, threshold_pct)


THRESHOLD_WINDOW_TRIANGLE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT a, b, s, e FROM ({_KEPT}))) AS kept_edges,
       (SELECT count(*) FROM ({_static_tri_sql(f"SELECT DISTINCT a, b FROM ({_KEPT})")})) AS total_triangles,
       (SELECT count(*) FROM ({_joint_tri_sql(_KEPT)})) AS formed_triangles
"""


def threshold_window_triangles_per_vertex(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI,
                                          threshold_pct: float = P) -> DataFrame:
    return T.threshold_triangles_per_vertex(_edges(spark, data_dir), lo, hi, threshold_pct)


THRESHOLD_WINDOW_TRIANGLES_PER_VERTEX_SQL = _per_vertex_sql(_joint_tri_sql(_KEPT), _vertices_sql(_KEPT))


def top_window_triangle_vertices(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI,
                                 k: int = 20) -> DataFrame:
    return T.top_window_triangle_vertices(_edges(spark, data_dir), lo, hi, k)


TOP_WINDOW_TRIANGLE_VERTICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY triangles DESC, vertex) AS INTEGER) AS rank, vertex, triangles
FROM ({WINDOW_TRIANGLES_PER_VERTEX_SQL}) WHERE triangles > 0
ORDER BY triangles DESC, vertex LIMIT 20
"""


def list_interval_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.list_interval_triangles(_edges(spark, data_dir))


LIST_INTERVAL_TRIANGLES_SQL = """
WITH h AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(t_start) AS s, max(t_end) AS e
           FROM interval_edges
           WHERE dst IS NOT NULL AND t_start IS NOT NULL AND t_end IS NOT NULL AND src <> dst GROUP BY 1, 2),
t AS (SELECT x.a, x.b, y.b AS c, x.s AS ab_start, x.e AS ab_end, y.s AS ac_start, y.e AS ac_end,
             z.s AS bc_start, z.e AS bc_end
      FROM h x JOIN h y ON x.a = y.a AND x.b < y.b JOIN h z ON z.a = x.b AND z.b = y.b)
SELECT *, CASE WHEN greatest(ab_start, ac_start, bc_start) <= least(ab_end, ac_end, bc_end)
               THEN greatest(ab_start, ac_start, bc_start) END AS joint_start,
          CASE WHEN greatest(ab_start, ac_start, bc_start) <= least(ab_end, ac_end, bc_end)
               THEN least(ab_end, ac_end, bc_end) END AS joint_end
FROM t
"""


def triangle_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = table(spark, data_dir, "query_windows")
    return T.triangle_variant_comparison(_edges(spark, data_dir), windows)


TRIANGLE_VARIANT_COMPARISON_SQL = f"""
WITH r AS ({_VALID}),
c AS (SELECT w.window_id, r.a, r.b, greatest(r.s, w.lo) AS s, least(r.e, w.hi) AS e,
             w.threshold_pct IS NULL
             OR 100.0 * (least(r.e, w.hi) - greatest(r.s, w.lo) + 1) / (w.hi - w.lo + 1) >= w.threshold_pct AS kept
      FROM query_windows w JOIN r ON w.lo <= w.hi AND r.s <= w.hi AND r.e >= w.lo),
wt AS (SELECT DISTINCT x.window_id, x.a, x.b, y.b AS c FROM c x
       JOIN c y ON x.window_id = y.window_id AND x.a = y.a AND x.b < y.b
       JOIN c z ON z.window_id = x.window_id AND z.a = x.b AND z.b = y.b
       WHERE greatest(x.s, y.s, z.s) <= least(x.e, y.e, z.e)),
tt AS (SELECT DISTINCT x.window_id, x.a, x.b, y.b AS c FROM (SELECT * FROM c WHERE kept) x
       JOIN (SELECT * FROM c WHERE kept) y ON x.window_id = y.window_id AND x.a = y.a AND x.b < y.b
       JOIN (SELECT * FROM c WHERE kept) z ON z.window_id = x.window_id AND z.a = x.b AND z.b = y.b
       WHERE greatest(x.s, y.s, z.s) <= least(x.e, y.e, z.e))
SELECT w.window_id,
       ({STATIC_TRIANGLE_COUNT_SQL}) AS static,
       ({JOINT_INTERVAL_TRIANGLE_COUNT_SQL}) AS joint,
       (SELECT count(*) FROM wt WHERE wt.window_id = w.window_id) AS windowed,
       (SELECT count(*) FROM tt WHERE tt.window_id = w.window_id) AS thresholded
FROM query_windows w
"""


def edge_change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges added, removed and live at each time at which the temporal graph changes."""
    return T.edge_change_timeline(_edges(spark, data_dir))


EDGE_CHANGE_TIMELINE_SQL = f"""
WITH r AS (SELECT DISTINCT a, b, s, e FROM ({_VALID})),
starts AS (SELECT DISTINCT a, b, s AS t FROM r x WHERE NOT EXISTS
  (SELECT 1 FROM r y WHERE y.a = x.a AND y.b = x.b AND y.s <= x.s - 1 AND y.e >= x.s - 1)),
ends AS (SELECT DISTINCT a, b, e AS t FROM r x WHERE NOT EXISTS
  (SELECT 1 FROM r y WHERE y.a = x.a AND y.b = x.b AND y.s <= x.e + 1 AND y.e >= x.e + 1)),
n AS (SELECT t, sum(added) AS added, sum(removed) AS removed FROM (
  SELECT t, 1 AS added, 0 AS removed FROM starts UNION ALL SELECT t, 0, 1 FROM ends) GROUP BY t)
SELECT t, CAST(added AS BIGINT) AS added, CAST(removed AS BIGINT) AS removed,
       CAST(sum(added - removed) OVER (ORDER BY t) + removed AS BIGINT) AS live FROM n"""


def window_triangle_histogram(spark: SparkSession, data_dir: str, lo: int = LO, hi: int = HI, width: int = 1000) -> DataFrame:
    """When, within a window, triangles are valid and when they form."""
    return T.window_triangle_histogram(_edges(spark, data_dir), lo, hi, width)


WINDOW_TRIANGLE_HISTOGRAM_SQL = f"""
WITH r AS ({_CLIPPED}),
j AS (SELECT x.a, x.b, y.b AS c, greatest(x.s, y.s, z.s) AS s, least(x.e, y.e, z.e) AS e
      FROM r x JOIN r y ON x.a = y.a AND x.b < y.b JOIN r z ON z.a = x.b AND z.b = y.b
      WHERE greatest(x.s, y.s, z.s) <= least(x.e, y.e, z.e)),
f AS (SELECT a, b, c, min(s) AS s FROM j GROUP BY a, b, c),
w AS (SELECT range AS lo, least(range + 999, {HI}) AS hi FROM range({LO}, {HI} + 1, 1000))
SELECT lo AS bucket_start, hi AS bucket_end,
       (SELECT count(*) FROM (SELECT DISTINCT a, b, c FROM j WHERE j.s <= w.hi AND j.e >= w.lo)) AS valid,
       (SELECT count(*) FROM f WHERE f.s BETWEEN w.lo AND w.hi) AS formed
FROM w"""
