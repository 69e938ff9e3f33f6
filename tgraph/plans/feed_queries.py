"""Jobs that combine the static graph with later edges: id-range splits, the edge feed, the
merged graph, and the streaming jobs that keep triangle data and communities current.

``*_SQL`` constants restate fixed results in plain SQL for a DuckDB check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.operators import community as C
from tgraph.operators import static_graph as SG
from tgraph.operators.holdout import holdout_report
from tgraph.plans.io import output_dir, table, write_table
from tgraph.plans.static_queries import static_edges
from tgraph.session import materialize
from tgraph.sources.static import canonical_static_edges, graph_vertices
from tgraph.streaming import communities as comm
from tgraph.streaming import feed_stream as FS
from tgraph.streaming import growth
from tgraph.streaming import incremental as inc

G_SQL = """SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""
F_SQL = """SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edge_feed
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""


def _split_point(pairs: DataFrame, ratio: float) -> tuple[int, int]:
    """(m, split): the largest vertex id and floor(m * ratio), one scalar aggregate."""
    m = pairs.agg(F.max("b")).collect()[0][0]
    m = 0 if m is None else int(m)
    return m, int(math.floor(m * float(ratio)))


def bulk_stream_split(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    pairs = static_edges(spark, data_dir)
    m, split = _split_point(pairs, ratio)
    return pairs.select("a", "b", F.when(F.col("b") < F.lit(split), "bulk").otherwise("stream").alias("side"))


BULK_STREAM_SPLIT_SQL = f"""
WITH p AS ({G_SQL}), s AS (SELECT CAST(floor(max(b) * 0.8) AS BIGINT) AS split FROM p)
SELECT a, b, CASE WHEN b < split THEN 'bulk' ELSE 'stream' END AS side FROM p, s"""


def micro_batch_assignment(spark: SparkSession, data_dir: str, ratio: float = 0.8, n: int = 10) -> DataFrame:
    pairs = static_edges(spark, data_dir)
    m, split = _split_point(pairs, ratio)
    size = (m - split) // int(n)
    stream = pairs.where(F.col("b") >= F.lit(split))
    if size <= 0:
        batch = F.lit(int(n))
    else:
        batch = F.least(F.lit(int(n)), F.lit(1) + F.floor((F.col("b") - F.lit(split)) / F.lit(size)).cast("int"))
    return stream.select("a", "b", batch.cast("int").alias("batch"))


MICRO_BATCH_ASSIGNMENT_SQL = f"""
WITH p AS ({G_SQL}), s AS (SELECT max(b) AS m, CAST(floor(max(b) * 0.8) AS BIGINT) AS split FROM p),
z AS (SELECT m, split, CAST(floor((m - split) / 10) AS BIGINT) AS size FROM s)
SELECT a, b, CAST(CASE WHEN size = 0 THEN 10 ELSE least(10, 1 + floor((b - split) / size)) END AS INTEGER) AS batch
FROM p, z WHERE b >= split"""


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "edge_feed")


def feed_vertex_status(spark: SparkSession, data_dir: str) -> DataFrame:
    known = graph_vertices(static_edges(spark, data_dir))
    pairs = canonical_static_edges(_feed(spark, data_dir).select("src", "dst"))
    per = SG.mirrored(pairs).groupBy("vertex").agg(F.count(F.lit(1)).alias("feed_edges"))
    flagged = per.join(known.withColumn("_known", F.lit(True)), "vertex", "left")
    return flagged.select("vertex", F.when(F.col("_known"), "border").otherwise("new").alias("status"), "feed_edges")


FEED_VERTEX_STATUS_SQL = f"""
WITH k AS (SELECT a AS v FROM ({G_SQL}) UNION SELECT b FROM ({G_SQL})),
f AS ({F_SQL}),
m AS (SELECT a AS vertex FROM f UNION ALL SELECT b FROM f)
SELECT vertex, CASE WHEN vertex IN (SELECT v FROM k) THEN 'border' ELSE 'new' END AS status, count(*) AS feed_edges
FROM m GROUP BY vertex"""


def merged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return static_edges(spark, data_dir).unionByName(
        canonical_static_edges(_feed(spark, data_dir).select("src", "dst"))).distinct()


def merged_graph_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Simple merged edge list with its origin and the pair's first event time; written."""
    bulk = static_edges(spark, data_dir).select("a", "b", F.lit(1).alias("_bulk"),
                                               F.lit(None).cast("timestamp").alias("_ev"))
    f = _feed(spark, data_dir).where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                                     & (F.col("src") != F.col("dst")))
    feed = f.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                    F.lit(0).alias("_bulk"), F.col("event_time").alias("_ev"))
    merged = bulk.unionByName(feed).groupBy("a", "b").agg(F.max("_bulk").alias("_bulk"), F.min("_ev").alias("first_event"))
    result = merged.select("a", "b", F.when(F.col("_bulk") == 1, "bulk").otherwise("feed").alias("origin"), "first_event")
    out = output_dir(spark, out_dir, "merged-edges")
    write_table(result, f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


MERGED_GRAPH_EDGES_SQL = f"""
WITH f AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(event_time) AS first_event FROM edge_feed
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
g AS ({G_SQL})
SELECT coalesce(g.a, f.a) AS a, coalesce(g.b, f.b) AS b, CASE WHEN g.a IS NOT NULL THEN 'bulk' ELSE 'feed' END AS origin,
       f.first_event
FROM g FULL OUTER JOIN f ON g.a = f.a AND g.b = f.b"""


def merged_graph_wcc(spark: SparkSession, data_dir: str) -> DataFrame:
    g = SG.prepare_graph(merged_edges(spark, data_dir))
    labels = C.initial_partition(g)
    wcc = C.global_wcc_value(g, labels)
    communities = labels.select("c_id").distinct().count()
    return spark.createDataFrame([(g.n_vertices, g.global_cc, communities, wcc)],
                                 "vertices bigint, global_cc double, communities bigint, wcc double")


def community_holdout_report(spark: SparkSession, data_dir: str, max_retries: int = 5, threshold: float = 0.01) -> DataFrame:
    """Judge the communities of the static graph by the links that the feed brought later."""
    g = SG.prepare_graph(static_edges(spark, data_dir))
    found = C.refine(g, C.initial_partition(g), max_retries=max_retries, threshold=threshold)
    labels = materialize(C.with_singletons(g.vertices, found.labels), "labels")
    later = canonical_static_edges(_feed(spark, data_dir).select("src", "dst"))
    return holdout_report(labels, later.join(g.edges, ["a", "b"], "left_anti"))


# ---------------------------------------------------------------- streaming jobs

FEED_BATCHES = 2


def _run(spark, data_dir, state_dir, communities=False, compare_full=False, rounds=6, batches=FEED_BATCHES):
    root = output_dir(spark, state_dir, "feed-state")
    last = FS.run_feed_by_arrival(spark, _feed(spark, data_dir), static_edges(spark, data_dir), root, batches,
                                  communities=communities, rounds=rounds, compare_full=compare_full)
    return root, last


def incremental_vertex_triangles(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed over the static graph; per-vertex triangles and pruned degree after it."""
    root, last = _run(spark, data_dir, state_dir)
    return inc.read_state(spark, root, last).counts.select("vertex", "t", "vt")


_M_SQL = f"SELECT a, b FROM ({G_SQL}) UNION SELECT a, b FROM ({F_SQL})"
_MT_SQL = f"""SELECT x.a, x.b, y.b AS c FROM ({_M_SQL}) x JOIN ({_M_SQL}) y ON x.a = y.a AND x.b < y.b
              JOIN ({_M_SQL}) z ON z.a = x.b AND z.b = y.b"""
_MP_SQL = f"SELECT a, b FROM ({_MT_SQL}) UNION SELECT a, c FROM ({_MT_SQL}) UNION SELECT b, c FROM ({_MT_SQL})"
INCREMENTAL_VERTEX_TRIANGLES_SQL = f"""
SELECT vertex, CAST(sum(t) AS BIGINT) AS t, CAST(sum(vt) AS BIGINT) AS vt FROM (
  SELECT a AS vertex, 0 AS t, 0 AS vt FROM ({_M_SQL}) UNION ALL SELECT b, 0, 0 FROM ({_M_SQL})
  UNION ALL SELECT a, 1, 0 FROM ({_MT_SQL}) UNION ALL SELECT b, 1, 0 FROM ({_MT_SQL}) UNION ALL SELECT c, 1, 0 FROM ({_MT_SQL})
  UNION ALL SELECT a, 0, 1 FROM ({_MP_SQL}) UNION ALL SELECT b, 0, 1 FROM ({_MP_SQL}))
GROUP BY vertex"""


def streaming_community_detection(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                  rounds: int = 6) -> DataFrame:
    """Bootstrap communities on the static graph, update them per feed micro-batch; final
    vertex-to-community table of the merged graph."""
    root, last = _run(spark, data_dir, state_dir, communities=True, rounds=rounds)
    from tgraph.streaming.communities import labels_path
    return spark.read.parquet(labels_path(root, last)).select("vertex", "c_id")


def community_state_carry_over(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Final carried state of every vertex: label and triangle data; vertices in no triangle
    are their own community with t = vt = 0."""
    root, last = _run(spark, data_dir, state_dir, communities=True)
    from tgraph.streaming.communities import labels_path
    labels = spark.read.parquet(labels_path(root, last))
    counts = inc.read_state(spark, root, last).counts
    out = counts.join(labels, "vertex", "left")
    return out.select("vertex", F.coalesce("c_id", "vertex").alias("c_id"), "t", "vt",
                      (F.col("vt") > 0).alias("in_triangle"))


def incremental_initial_partition(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Labels right after re-seeding the vertices touched by the last batch (before its move
    rounds), with a flag for the vertices that were re-seeded."""
    root, last = _run(spark, data_dir, state_dir, communities=True)
    if last < 0:
        return spark.createDataFrame([], "vertex bigint, c_id bigint, reseeded boolean")
    return spark.read.parquet(f"{root}/seeded/batch={last}").select("vertex", "c_id", "reseeded")


def incremental_refinement(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           rounds: int = 6) -> DataFrame:
    """Moves of every fixed refinement round of every batch."""
    root, last = _run(spark, data_dir, state_dir, communities=True, rounds=rounds)
    rows = []
    for info in FS.batch_log(spark, root):
        if info.get("batch", -1) < 0:
            continue
        for r in info.get("rounds", []):
            rows.append((int(info["batch"]), int(r["round"]), int(r["removed"]), int(r["transferred"]), int(r["stayed"])))
    return spark.createDataFrame(rows, "batch bigint, round int, removed bigint, transferred bigint, stayed bigint")


def incremental_drift_report(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per batch: global WCC of the incremental labels beside a detection from scratch."""
    root, last = _run(spark, data_dir, state_dir, communities=True, compare_full=True)
    rows = [(int(i["batch"]), int(i.get("new_edges", 0)), int(i.get("vertices", 0)), float(i["wcc"]),
             float(i["full_wcc"])) for i in FS.batch_log(spark, root) if i.get("batch", -1) >= 0]
    return spark.createDataFrame(rows, "batch bigint, new_edges bigint, vertices bigint, incremental_wcc double, "
                                       "full_wcc double").withColumn("drift", F.col("full_wcc") - F.col("incremental_wcc"))


def feed_growth_by_day(spark: SparkSession, data_dir: str, state_dir: str | None = None, batches: int = 3) -> DataFrame:
    """Stream the feed over the static graph; what each day added, and all triangles and the clustering at its end."""
    root = output_dir(spark, state_dir, "feed-state")
    last = FS.run_feed_by_arrival(spark, _feed(spark, data_dir), static_edges(spark, data_dir), root, batches, after_batch=growth.log_batch)
    return growth.growth_by_day(spark, root, last)


def community_changes_by_week(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed week by week; the known vertices that changed their community in each week."""
    root = output_dir(spark, state_dir, "feed-state")
    last = FS.run_feed_by_arrival(spark, _feed(spark, data_dir), static_edges(spark, data_dir), root, None,
                                  communities=True, after_batch=comm.log_label_changes)
    changes = spark.read.schema("week date, vertex long, old_c_id long, new_c_id long, batch long").parquet(f"{root}/label-changes")
    return changes.where(F.col("batch") <= last).drop("batch")


def feed_late_arrivals(spark: SparkSession, data_dir: str, delay_s: int = 600) -> DataFrame:
    """Per hour of event time: feed rows, those that come later than a watermark of ``delay_s``
    seconds allows, and the smallest delay that would let all of them in.

    A row is behind by the newest event time that arrived before it. That maximum is taken within
    each minute of arrival and over the minutes before, so no task orders the whole feed."""
    feed = table(spark, data_dir, "edge_feed").dropDuplicates(["msg_id"])
    rows = feed.groupBy(F.unix_micros("arrived_at").alias("arrived"), F.unix_micros("event_time").alias("event")).count()
    rows = rows.withColumn("minute", F.expr("arrived div 60000000"))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("minute").agg(F.max("event").alias("newest")).select("minute", F.max("newest").over(before).alias("earlier"))
    inside = Window.partitionBy("minute").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("earlier", "sofar", "event")
    behind = rows.withColumn("sofar", F.max("event").over(inside)).join(minutes, "minute").withColumn("behind", newest - F.col("event"))
    return behind.groupBy(F.timestamp_seconds(F.floor(F.col("event") / 3_600_000_000) * 3600).alias("hour")).agg(
        F.sum("count").alias("feed_rows"),
        F.sum(F.when(F.col("behind") > delay_s * 1_000_000, F.col("count")).otherwise(0)).alias("late_rows"),
        (F.max("behind") / 1e6).alias("max_behind_s"))


FEED_LATE_ARRIVALS_SQL = """
WITH f AS (SELECT DISTINCT ON (msg_id) epoch_us(event_time) AS event, epoch_us(arrived_at) AS arrived FROM edge_feed),
b AS (SELECT *, greatest(0, coalesce(max(event) OVER (ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event, 0)) AS behind FROM f)
SELECT make_timestamp(event - event % 3600000000) AS hour, count(*) AS feed_rows, count(*) FILTER (behind > 600000000) AS late_rows,
       max(behind) / 1e6 AS max_behind_s
FROM b GROUP BY 1"""
