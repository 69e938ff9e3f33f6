"""Community detection jobs over the static graph ``graph_edges``.

Steps that score a *given* partition use, by default, the fixed labelling c(v) = v mod 50 of
the pruned graph, so each formula can be checked on its own. The whole-pipeline jobs seed by
:func:`tgraph.operators.community.initial_partition` and refine by WCC.

``*_SQL`` constants restate fixed-partition results in plain SQL for a DuckDB check.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.operators import community as C
from tgraph.operators import skew
from tgraph.operators import static_graph as SG
from tgraph.plans.io import output_dir, write_table
from tgraph.plans.static_queries import G_SQL, PRUNED_SQL, TRI_SQL, VDATA_SQL, static_edges, titles
from tgraph.session import materialize

FIXED_MODULUS = 50


def prepared(spark: SparkSession, data_dir: str) -> SG.PreparedGraph:
    return SG.prepare_graph(static_edges(spark, data_dir))


def fixed_labels(g: SG.PreparedGraph, modulus: int = FIXED_MODULUS) -> DataFrame:
    """The reference labelling c(v) = v mod ``modulus`` of the pruned graph's vertices."""
    return g.vdata.select("vertex", F.pmod(F.col("vertex"), F.lit(int(modulus))).cast("bigint").alias("c_id"))


def _state(spark, data_dir, modulus=FIXED_MODULUS):
    g = prepared(spark, data_dir)
    labels = fixed_labels(g, modulus)
    return g, labels, C.partition_state(g, labels)


# ---------------------------------------------------------------- fixed-partition steps

def community_stats(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g, labels, st = _state(spark, data_dir, modulus)
    return st.stats


LAB_SQL = f"SELECT vertex, vertex % 50 AS c_id FROM ({VDATA_SQL})"
LEDGES_SQL = f"""SELECT p.a, p.b, la.c_id AS ca, lb.c_id AS cb FROM ({PRUNED_SQL}) p
                 JOIN ({LAB_SQL}) la ON la.vertex = p.a JOIN ({LAB_SQL}) lb ON lb.vertex = p.b"""
STATS_SQL = f"""
SELECT c_id, CAST(sum(r) AS BIGINT) AS r, CAST(sum(a) AS BIGINT) AS a, CAST(sum(b) AS BIGINT) AS b,
       2.0 * sum(a) / (sum(r) * sum(r)) AS d
FROM (SELECT c_id, 1 AS r, 0 AS a, 0 AS b FROM ({LAB_SQL})
      UNION ALL SELECT ca, 0, CASE WHEN ca = cb THEN 1 ELSE 0 END, CASE WHEN ca = cb THEN 0 ELSE 1 END FROM ({LEDGES_SQL})
      UNION ALL SELECT cb, 0, 0, 1 FROM ({LEDGES_SQL}) WHERE ca <> cb)
GROUP BY c_id"""
COMMUNITY_STATS_SQL = STATS_SQL


def vertex_community_degrees(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g, labels, st = _state(spark, data_dir, modulus)
    return st.vcd


VCD_SQL = f"""
SELECT vertex, c_id, count(*) AS edges, bool_or(own_c = c_id) AS own
FROM (SELECT a AS vertex, ca AS own_c, cb AS c_id FROM ({LEDGES_SQL}) UNION ALL SELECT b, cb, ca FROM ({LEDGES_SQL}))
GROUP BY vertex, c_id"""
VERTEX_COMMUNITY_DEGREES_SQL = VCD_SQL


def community_neighbor_counts(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g, labels, st = _state(spark, data_dir, modulus)
    return C.neighbor_counts(g, labels, st.ledges)


NEIGHBOR_COUNTS_SQL = f"""
SELECT v.vertex, v.vt, CAST(coalesce(sum(CASE WHEN m.own THEN m.edges END), 0) AS BIGINT) AS vt_in
FROM ({VDATA_SQL}) v LEFT JOIN ({VCD_SQL}) m ON m.vertex = v.vertex GROUP BY v.vertex, v.vt"""
COMMUNITY_NEIGHBOR_COUNTS_SQL = NEIGHBOR_COUNTS_SQL


def community_triangles_per_vertex(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g = prepared(spark, data_dir)
    return C.community_triangles(g, fixed_labels(g, modulus))


TIN_SQL = f"""
SELECT v.vertex, v.t, CAST(coalesce(x.t_in, 0) AS BIGINT) AS t_in FROM ({VDATA_SQL}) v LEFT JOIN (
  SELECT vertex, count(*) AS t_in FROM (
    SELECT t.a, t.b, t.c FROM ({TRI_SQL}) t WHERE t.a % 50 = t.b % 50 AND t.b % 50 = t.c % 50) u,
    LATERAL (SELECT unnest([u.a, u.b, u.c]) AS vertex) GROUP BY vertex) x ON x.vertex = v.vertex"""
COMMUNITY_TRIANGLES_PER_VERTEX_SQL = TIN_SQL


def local_wcc(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g, labels, st = _state(spark, data_dir, modulus)
    return C.local_wcc(g, labels, st).select("vertex", "c_id", "wcc")


LOCAL_WCC_SQL = f"""
SELECT t.vertex, t.vertex % 50 AS c_id,
       CASE WHEN t.t = 0 THEN 0.0 ELSE (t.t_in * n.vt) / (t.t * (s.r - 1.0 + n.vt - n.vt_in)) END AS wcc
FROM ({TIN_SQL}) t JOIN ({NEIGHBOR_COUNTS_SQL}) n ON n.vertex = t.vertex
JOIN ({STATS_SQL}) s ON s.c_id = t.vertex % 50"""
_V_SQL = f"(SELECT count(*) FROM (SELECT a FROM ({G_SQL}) UNION SELECT b FROM ({G_SQL})))"


def global_wcc(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g = prepared(spark, data_dir)
    return C.global_wcc_row(g, fixed_labels(g, modulus))


GLOBAL_WCC_SQL = f"""
SELECT {_V_SQL} AS vertices, count(DISTINCT c_id) AS communities, coalesce(sum(wcc), 0.0) / {_V_SQL} AS wcc
FROM ({LOCAL_WCC_SQL})"""


def insertion_gain(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g, labels, st = _state(spark, data_dir, modulus)
    return C.insertion_gains(g, C.neighbour_communities(g, st)).where(~F.col("own")).select(
        "vertex", "c_id", F.col("edges").alias("d_in"), (F.col("vt") - F.col("edges")).alias("d_out"), "gain")


_W_SQL = f"(coalesce((SELECT sum(cc) FROM ({VDATA_SQL})), 0.0) / {_V_SQL})"


def _gain_sql(r: str, a: str, b: str, din: str, dout: str) -> str:
    """The insertion gain formula as a SQL expression over the given column expressions."""
    d = f"(2.0 * ({a}) / (({r}) * ({r})))"
    q = f"((({b}) - ({din})) / ({r}))"
    big = f"((({r}) - 1.0) * (({r}) - 2.0) * pow({d}, 3))"
    w = "w_"
    t1 = (f"(((({r}) - 1.0) * {d} + 1.0 + {q}) * (({din}) - 1.0) * {d} / ((({r}) + {q}) * ({big} + (({din}) - 1.0) * {d}"
          f" + {q} * ({q} - 1.0) * {d} * {w} + {q} * ({q} - 1.0) * {w} + ({dout}) * {w})))")
    t2 = (f"(-({big} * ((({r}) - 1.0) * {d} + {q}) / (({big} + {q} * ({q} - 1.0) * {w} + {q} * (({r}) - 1.0) * {d} * {w})"
          f" * (({r}) + {q}) * (({r}) - 1.0 + {q}))))")
    t3 = (f"(({din}) * (({din}) - 1.0) * {d} * (({din}) + ({dout})) / ((({din}) * (({din}) - 1.0) * {d}"
          f" + ({dout}) * (({dout}) - 1.0) * {w} + ({dout}) * ({din}) * {w}) * (({r}) + ({dout}))))")
    return f"((({din}) * {t1} + (({r}) - ({din})) * {t2} + {t3}) / v_)"


INSERTION_GAIN_SQL = f"""
SELECT m.vertex, m.c_id, m.edges AS d_in, v.vt - m.edges AS d_out,
       {_gain_sql("CAST(s.r AS DOUBLE)", "CAST(s.a AS DOUBLE)", "CAST(s.b AS DOUBLE)", "CAST(m.edges AS DOUBLE)", "CAST(v.vt - m.edges AS DOUBLE)")} AS gain
FROM ({VCD_SQL}) m JOIN ({VDATA_SQL}) v ON v.vertex = m.vertex JOIN ({STATS_SQL}) s ON s.c_id = m.c_id,
     (SELECT {_W_SQL} AS w_, CAST({_V_SQL} AS DOUBLE) AS v_) k
WHERE NOT m.own"""


def removal_gain(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    g, labels, st = _state(spark, data_dir, modulus)
    terms = C.removal_gains(g, C.vertex_terms(g, st))
    return terms.select("vertex", "d_in", "d_out", F.col("wcc_r").alias("gain"))


REMOVAL_GAIN_SQL = f"""
SELECT n.vertex, n.vt_in AS d_in, n.vt - n.vt_in AS d_out,
       CASE WHEN s.r = 1 THEN 0.0 ELSE -{_gain_sql("(s.r - 1.0)", "(s.a - n.vt_in * 1.0)", "(s.b + n.vt_in - (n.vt - n.vt_in) * 1.0)", "CAST(n.vt_in AS DOUBLE)", "CAST(n.vt - n.vt_in AS DOUBLE)")} END AS gain
FROM ({NEIGHBOR_COUNTS_SQL}) n JOIN ({STATS_SQL}) s ON s.c_id = n.vertex % 50,
     (SELECT {_W_SQL} AS w_, CAST({_V_SQL} AS DOUBLE) AS v_) k"""


def best_movement(spark: SparkSession, data_dir: str, modulus: int = FIXED_MODULUS) -> DataFrame:
    """One move step from the fixed partition: new label, move kind and the deciding gains."""
    g, labels, st = _state(spark, data_dir, modulus)
    return C.best_movement(g, labels, st)


# ---------------------------------------------------------------- seeding and refinement

def rank_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    tri = SG.triangles_of(static_edges(spark, data_dir))
    return C.rank_vertices(SG.vertex_clustering(tri, SG.pruned_edges(tri)), k)


RANK_VERTICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cc DESC, vt DESC, vertex DESC) AS INTEGER) AS rank, vertex, cc, vt
FROM ({VDATA_SQL}) ORDER BY cc DESC, vt DESC, vertex DESC LIMIT 100"""


def initial_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.initial_partition(prepared(spark, data_dir))


def _seeded(spark, data_dir):
    g = prepared(spark, data_dir)
    return g, C.initial_partition(g)


def community_insertion_stats(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Size and edges of each community next to a vertex, as they would stand if the vertex joined it. ``labels``
    (``vertex, c_id``) default to the seeded partition."""
    g = prepared(spark, data_dir)
    return C.insertion_stats(g, C.partition_state(g, C.initial_partition(g) if labels is None else labels))


def initial_partition_wcc(spark: SparkSession, data_dir: str) -> DataFrame:
    g, labels = _seeded(spark, data_dir)
    st = C.partition_state(g, labels)
    wcc = C.local_wcc(g, labels, st).agg(F.sum("wcc").alias("_s"))
    sizes = st.stats.agg(F.count(F.lit(1)).alias("communities"), F.max("r").alias("largest"))
    from tgraph.operators.temporal import _one_row
    one = _one_row(sizes.select("communities"), sizes.select("largest"), wcc)
    return one.select("communities", "largest",
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(float(g.n_vertices))).alias("wcc"))


def refine_partition(spark: SparkSession, data_dir: str, max_retries: int = 5, threshold: float = 0.01) -> DataFrame:
    """Refine the seeded partition; returns vertex, initial label and final label."""
    g, labels = _seeded(spark, data_dir)
    res = C.refine(g, labels, max_retries=max_retries, threshold=threshold)
    init = labels.select("vertex", F.col("c_id").alias("initial_c_id"))
    return init.join(res.labels, "vertex")


def _detect(spark, data_dir, max_retries=5, threshold=0.01):
    g, labels = _seeded(spark, data_dir)
    return g, C.refine(g, labels, max_retries=max_retries, threshold=threshold)


def detect_communities(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_retries: int = 5, threshold: float = 0.01) -> DataFrame:
    """Whole job: load, prune, seed, refine; the vertex-to-community table is written."""
    g, res = _detect(spark, data_dir, max_retries, threshold)
    out = output_dir(spark, out_dir, "communities")
    write_table(res.labels.select("vertex", "c_id"), f"{out}/communities")
    return spark.read.parquet(f"{out}/communities")


def communities_with_singletons(spark: SparkSession, data_dir: str, max_retries: int = 5,
                                threshold: float = 0.01) -> DataFrame:
    """Every vertex of the graph with its community and that community's r, a, b; vertices in no
    triangle are singletons (r = 1, a = b = 0 in the pruned graph)."""
    g, res = _detect(spark, data_dir, max_retries, threshold)
    allv = C.with_singletons(g.vertices, res.labels)
    st = C.partition_state(g, res.labels)
    stats = st.stats.select(F.col("c_id").alias("_sc"), "r", "a", "b")
    out = skew.lookup(allv, "c_id", stats, "_sc", how="left")
    return out.select("vertex", "c_id", F.coalesce("r", F.lit(1)).cast("bigint").alias("r"),
                      F.coalesce("a", F.lit(0)).cast("bigint").alias("a"),
                      F.coalesce("b", F.lit(0)).cast("bigint").alias("b"))


def community_run_summary(spark: SparkSession, data_dir: str, max_retries: int = 5,
                          threshold: float = 0.01) -> DataFrame:
    """One row per refinement round (round 0 = the seeded partition) with moves and WCC, and
    the run parameters and graph sizes on every row."""
    g, res = _detect(spark, data_dir, max_retries, threshold)
    rows = [{"round": 0, "removed": 0, "transferred": 0, "stayed": 0, "wcc": res.initial_wcc, "accepted": True,
             "retries_left": max_retries}] + res.rounds
    pruned_vertices = g.vdata.count()
    data = [(int(r["round"]), int(r["removed"]), int(r["transferred"]), int(r["stayed"]), float(r["wcc"]),
             bool(r["accepted"]), int(r["retries_left"]), int(max_retries), float(threshold), int(g.n_vertices),
             int(pruned_vertices), float(g.global_cc)) for r in rows]
    schema = ("round int, removed bigint, transferred bigint, stayed bigint, wcc double, accepted boolean, "
              "retries_left int, max_retries int, threshold double, vertices bigint, pruned_vertices bigint, "
              "global_cc double")
    return spark.createDataFrame(data, schema)


def community_round_moves(spark: SparkSession, data_dir: str, max_retries: int = 5, threshold: float = 0.01) -> DataFrame:
    """Every vertex whose community changed, per refinement round; ``kept`` is false for the moves of
    a last round that did not raise the global WCC."""
    _, res = _detect(spark, data_dir, max_retries, threshold)
    rounds = [moved.where("old_c <> c_id").select(
        F.lit(r["round"]).alias("round"), "vertex", F.col("old_c").alias("old_c_id"), F.col("c_id").alias("new_c_id"),
        F.lit(r["accepted"]).alias("kept")) for r, moved in zip(res.rounds, res.moves)]
    return functools.reduce(DataFrame.unionByName, rounds)


# ---------------------------------------------------------------- reports on the seeded partition

def _all_labels(spark, data_dir):
    g, labels = _seeded(spark, data_dir)
    return g, labels, C.with_singletons(g.vertices, labels)


def labelled_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    g, labels, allv = _all_labels(spark, data_dir)
    t = titles(spark, data_dir)
    tv = t.select(F.col("id").alias("_tv"), "title")
    tc = t.select(F.col("id").alias("_tc"), F.col("title").alias("centre_title"))
    out = allv.join(tv, allv["vertex"] == tv["_tv"], "left")
    out = skew.lookup(out, "c_id", tc, "_tc", how="left")
    return out.select("vertex", "c_id", "title", "centre_title")


def community_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    g, labels, allv = _all_labels(spark, data_dir)
    sizes = allv.groupBy("c_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("communities")).select(
        "size", "communities", (F.col("size") * F.col("communities")).alias("vertices"))


def top_communities_by_size(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    g, labels = _seeded(spark, data_dir)
    st = C.partition_state(g, labels)
    order = [F.col("r").desc(), F.col("c_id")]
    top = st.stats.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "c_id", "r", "a", "b")


def community_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of each community, sorted; also writes the membership report, one text line per
    community in c_id order (``c_id<TAB>size<TAB>m1,m2,...``)."""
    g, labels = _seeded(spark, data_dir)
    members = labels.groupBy("c_id").agg(F.sort_array(F.collect_list("vertex")).alias("members")).select(
        "c_id", F.size("members").cast("bigint").alias("size"), "members")
    out = output_dir(spark, out_dir, "membership")
    line = F.concat_ws("\t", F.col("c_id").cast("string"), F.col("size").cast("string"),
                       F.array_join(F.col("members").cast("array<string>"), ","))
    members.orderBy("c_id").select(line.alias("value")).write.mode("overwrite").text(f"{out}/report")
    return members


def _top3(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("c_id").agg(F.count(F.lit(1)).alias("r"))
    order = [F.col("r").desc(), F.col("c_id")]
    top = sizes.orderBy(*order).limit(3)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "c_id", "r")


def top_community_centre_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    g, labels = _seeded(spark, data_dir)
    top = _top3(labels)
    nb = SG.mirrored(g.edges)
    centre_nb = nb.join(F.broadcast(top), nb["vertex"] == top["c_id"]).select(
        "rank", F.col("vertex").alias("centre"), F.col("other").alias("neighbor"))
    lab = labels.select(F.col("vertex").alias("_n"), F.col("c_id").alias("neighbor_c_id"))
    return centre_nb.join(lab, centre_nb["neighbor"] == lab["_n"], "left").select(
        "rank", "centre", "neighbor", "neighbor_c_id")


def community_subgraph_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled vertex and edge lists of the three largest communities; writes, per community,
    ``<id>/vertices`` (``Id;Label``) and ``<id>/edges`` (``Source;Target``), one file in each."""
    g, labels = _seeded(spark, data_dir)
    largest = _top3(labels).select("c_id")
    top = F.broadcast(largest)
    members = labels.join(top, "c_id")
    t = titles(spark, data_dir).select(F.col("id").alias("_t"), "title")
    verts = members.join(t, members["vertex"] == t["_t"], "left").select(
        "c_id", F.lit("vertex").alias("kind"), F.col("vertex").alias("id"), F.col("title").alias("label"),
        F.lit(None).cast("bigint").alias("source"), F.lit(None).cast("bigint").alias("target"))
    ma = members.select(F.col("vertex").alias("_ma"), F.col("c_id").alias("ca"))
    mb = members.select(F.col("vertex").alias("_mb"), F.col("c_id").alias("cb"))
    e = g.edges.join(ma, g.edges["a"] == ma["_ma"]).join(mb, g.edges["b"] == mb["_mb"]).where(F.col("ca") == F.col("cb"))
    edges = e.select(F.col("ca").alias("c_id"), F.lit("edge").alias("kind"), F.lit(None).cast("bigint").alias("id"),
                     F.lit(None).cast("string").alias("label"), F.col("a").alias("source"), F.col("b").alias("target"))
    out = output_dir(spark, out_dir, "community-export")
    # labels are written as they are, so blanks at their ends stay
    opts = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    result = materialize(verts.unionByName(edges), "community-rows")
    for (c_id,) in largest.collect():
        own = result.where(F.col("c_id") == c_id)
        own.where("kind = 'vertex'").select(F.col("id").alias("Id"), F.col("label").alias("Label")).coalesce(1).write.mode(
            "overwrite").options(**opts).csv(f"{out}/{c_id}/vertices")
        own.where("kind = 'edge'").select(F.col("source").alias("Source"), F.col("target").alias("Target")).coalesce(1).write.mode(
            "overwrite").options(**opts).csv(f"{out}/{c_id}/edges")
    return result
