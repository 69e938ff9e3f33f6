"""Temporal triangle counting: static, joint-interval, windowed and thresholded variants.

A row of the temporal graph is valid at integer time t when t_start <= t <= t_end. A triangle
counts in the *joint* sense when some time t has a valid row on each of its three pairs (any
combination of parallel rows). *Windowed* restricts t to a query window [lo, hi];
*thresholded* further uses only rows whose clip to the window covers at least p percent of it.

Every variant is the same plan: filter and clip the rows (pushed into the scan), merge each
pair's intervals into disjoint runs, orient by degree, and run the two-join enumeration of
:mod:`tgraph.operators.triangles` with the interval test inside both joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tgraph.functions import intervals as iv
from tgraph.operators import skew
from tgraph.operators import triangles as tri
from tgraph.sources import temporal as src

REFERENCE_WINDOW = (50001, 60000)
REFERENCE_THRESHOLD = 40.0
#: Windows and edges meet in so many stretches of the time that the windows span.
STRETCHES = 32


# ---------------------------------------------------------------- edge sets

def static_pairs(df: DataFrame) -> DataFrame:
    """Distinct unordered pairs of rows with both ends and no self loop; time ignored."""
    return src.undirected_rows(df).select("a", "b").distinct()


def window_rows(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Valid rows meeting [lo, hi], unclipped (the filter reaches the Parquet scan)."""
    return src.undirected_rows(df.where(iv.meets("t_start", "t_end", lo, hi)))


def clipped_rows(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Valid rows meeting [lo, hi], clipped to it: columns a, b, t_start, t_end (the clip)."""
    rows = window_rows(df, lo, hi)
    return rows.select("a", "b", iv.clip_start("t_start", lo).alias("t_start"),
                       iv.clip_end("t_end", hi).alias("t_end"))


def threshold_rows(df: DataFrame, lo: int, hi: int, threshold_pct: float | None) -> DataFrame:
    """Rows whose clip to [lo, hi] is non-empty and covers >= threshold_pct percent, clipped."""
    pre = df.where(F.col("t_start").isNotNull() & F.col("t_end").isNotNull()
                   & (F.col("t_start") <= F.lit(hi)) & (F.col("t_end") >= F.lit(lo)))
    rows = src.undirected_rows(pre).where(iv.passes_threshold("t_start", "t_end", lo, hi, threshold_pct))
    return rows.select("a", "b", iv.clip_start("t_start", lo).alias("t_start"),
                       iv.clip_end("t_end", hi).alias("t_end"))


def _rename_interval(rows: DataFrame) -> DataFrame:
    return rows.select("a", "b", F.col("t_start").alias("s"), F.col("t_end").alias("e"),
                       *[c for c in rows.columns if c not in ("a", "b", "t_start", "t_end")])


# ---------------------------------------------------------------- triangles

def static_triangles(df: DataFrame, **orient_opts) -> DataFrame:
    """Distinct (a, b, c) of the temporal graph ignoring time."""
    pairs = static_pairs(df)
    return tri.enumerate_triangles(tri.prepare(pairs, **orient_opts))


def joint_triangles_of(rows: DataFrame, group: tuple[str, ...] = (), **orient_opts) -> DataFrame:
    """Distinct triangles (per group) whose pairs have rows sharing a time unit.

    ``rows``: a, b, t_start, t_end (+ group keys); invalid intervals are ignored.
    """
    merged = src.merge_intervals(rows, keys=(*group, "a", "b"))
    oriented = tri.prepare(_rename_interval(merged), **orient_opts)
    found = tri.enumerate_triangles(oriented, payload=("s", "e"), joint=True, group=group)
    return tri.distinct_triangles(found, group=group)


def joint_triangles(df: DataFrame, **orient_opts) -> DataFrame:
    return joint_triangles_of(src.undirected_rows(df), **orient_opts)


def window_triangles(df: DataFrame, lo: int, hi: int, **orient_opts) -> DataFrame:
    return joint_triangles_of(clipped_rows(df, lo, hi), **orient_opts)


def threshold_triangles(df: DataFrame, lo: int, hi: int, threshold_pct: float | None,
                        **orient_opts) -> DataFrame:
    return joint_triangles_of(threshold_rows(df, lo, hi, threshold_pct), **orient_opts)


def count_of(triangles: DataFrame, name: str = "triangles") -> DataFrame:
    return triangles.agg(F.count(F.lit(1)).alias(name))


def vertices_of(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("a").alias("vertex")).union(rows.select(F.col("b").alias("vertex"))).distinct()


def static_triangles_per_vertex(df: DataFrame, **opts) -> DataFrame:
    return tri.per_vertex_counts(static_triangles(df, **opts), vertices_of(static_pairs(df)))


def joint_triangles_per_vertex(df: DataFrame, **opts) -> DataFrame:
    verts = vertices_of(src.valid_interval_rows(df))
    return tri.per_vertex_counts(joint_triangles(df, **opts), verts)


def window_triangles_per_vertex(df: DataFrame, lo: int, hi: int, **opts) -> DataFrame:
    verts = vertices_of(window_rows(df, lo, hi))
    return tri.per_vertex_counts(window_triangles(df, lo, hi, **opts), verts)


def threshold_triangles_per_vertex(df: DataFrame, lo: int, hi: int, threshold_pct: float | None,
                                   **opts) -> DataFrame:
    rows = threshold_rows(df, lo, hi, threshold_pct)
    return tri.per_vertex_counts(joint_triangles_of(rows, **opts), vertices_of(rows))


def top_window_triangle_vertices(df: DataFrame, lo: int, hi: int, k: int = 20, **opts) -> DataFrame:
    """The k vertices in most windowed triangles (ties: smaller id); zeros never listed."""
    found = window_triangles(df, lo, hi, **opts)
    counts = found.select(F.explode(F.array("a", "b", "c")).alias("vertex")).groupBy("vertex").agg(
        F.count(F.lit(1)).alias("triangles"))
    top = counts.orderBy(F.col("triangles").desc(), F.col("vertex")).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(F.col("triangles").desc(), F.col("vertex"))).alias("rank"),
                      "vertex", "triangles")


def filtered_window_job(df: DataFrame, lo: int, hi: int, **opts) -> DataFrame:
    """Filter-first job: kept edges, triangles of the kept pairs (time ignored) and those
    jointly valid inside the window, as one row."""
    kept = window_rows(df, lo, hi)
    kept_edges = kept.distinct().agg(F.count(F.lit(1)).alias("kept_edges"))
    total = count_of(tri.enumerate_triangles(tri.prepare(kept.select("a", "b").distinct(), **opts)), "total_triangles")
    formed = count_of(window_triangles(df, lo, hi, **opts), "formed_triangles")
    return _one_row(kept_edges, total, formed)


def threshold_window_job(df: DataFrame, lo: int, hi: int, threshold_pct: float | None, **opts) -> DataFrame:
    """Threshold job: kept clipped edges, triangles of kept pairs, and jointly valid ones."""
    kept = threshold_rows(df, lo, hi, threshold_pct)
    kept_edges = kept.distinct().agg(F.count(F.lit(1)).alias("kept_edges"))
    total = count_of(tri.enumerate_triangles(tri.prepare(kept.select("a", "b").distinct(), **opts)), "total_triangles")
    formed = count_of(joint_triangles_of(kept, **opts), "formed_triangles")
    return _one_row(kept_edges, total, formed)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row without a join: each global aggregate
    yields exactly one row, so a union tagged by position and one more aggregate suffice."""
    names = [f.columns[0] for f in frames]
    parts = [f.select(*[(F.col(n) if n == mine else F.lit(None).cast("bigint")).alias(n) for n in names])
             for mine, f in zip(names, frames)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.max(n).alias(n) for n in names])


def filtered_static_triangle_count(df: DataFrame, lo: int, hi: int, **opts) -> DataFrame:
    pairs = window_rows(df, lo, hi).select("a", "b").distinct()
    return count_of(tri.enumerate_triangles(tri.prepare(pairs, **opts)))


def list_interval_triangles(df: DataFrame, **opts) -> DataFrame:
    """Every triangle of the hull graph (one interval per pair: least start, greatest end)
    with its three side intervals and their common part (null when empty)."""
    hull = src.hull_interval_edges(df).select("a", "b", F.col("t_start").alias("s"), F.col("t_end").alias("e"))
    found = tri.enumerate_triangles(tri.prepare(hull, **opts), payload=("s", "e"))
    js = F.greatest("ab_s", "ac_s", "bc_s")
    je = F.least("ab_e", "ac_e", "bc_e")
    ok = js <= je
    return found.select(
        "a", "b", "c",
        F.col("ab_s").alias("ab_start"), F.col("ab_e").alias("ab_end"),
        F.col("ac_s").alias("ac_start"), F.col("ac_e").alias("ac_end"),
        F.col("bc_s").alias("bc_start"), F.col("bc_e").alias("bc_end"),
        F.when(ok, js).alias("joint_start"), F.when(ok, je).alias("joint_end"),
    )


def edge_change_timeline(df: DataFrame) -> DataFrame:
    """Pairs that appear, disappear and are live at each time at which a pair does either.

    Times are summed up in blocks, whose totals are few, so no task orders all of them."""
    spans = src.merge_intervals(src.by_pair(src.undirected_rows(df)))
    one, none = F.lit(1), F.lit(0)
    ends = F.array(F.struct(F.col("t_start").alias("t"), one.alias("added"), none.alias("removed")),
                   F.struct(F.col("t_end").alias("t"), none.alias("added"), one.alias("removed")))
    times = spans.select(F.inline(ends)).groupBy("t").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    times = times.select("*", (F.col("added") - F.col("removed")).alias("net"), F.shiftright("t", 12).alias("block"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = times.groupBy("block").agg(F.sum("net").alias("net")).select(
        "block", F.coalesce(F.sum("net").over(before), none).alias("earlier"))
    inside = Window.partitionBy("block").orderBy("t")
    return times.withColumn("sofar", F.sum("net").over(inside)).join(blocks, "block").select(
        "t", "added", "removed", (F.col("earlier") + F.col("sofar") + F.col("removed")).alias("live"))


def window_triangle_histogram(df: DataFrame, lo: int, hi: int, width: int, **opts) -> DataFrame:
    """Per stretch of ``width`` time units of [lo, hi]: triangles jointly valid in it, and those whose
    first joint time in the window lies there. Stretches without triangles are listed with 0."""
    merged = src.merge_intervals(clipped_rows(df, lo, hi))
    found = tri.enumerate_triangles(tri.prepare(_rename_interval(merged), **opts), payload=("s", "e"), joint=True)
    bucket = lambda t: F.floor((F.col(t) - lo) / width)
    runs = found.select("a", "b", "c", F.explode(F.sequence(bucket("joint_s"), bucket("joint_e"))).alias("bucket"))
    each = runs.groupBy("a", "b", "c").agg(F.collect_set("bucket").alias("buckets"))
    counts = each.select(F.explode("buckets").alias("bucket"), F.array_min("buckets").alias("first")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("valid"), F.count_if(F.col("bucket") == F.col("first")).alias("formed"))
    start = F.col("id") * width + lo
    buckets = df.sparkSession.range(max(0, -(-(hi - lo + 1) // width)))
    return buckets.join(counts, buckets["id"] == counts["bucket"], "left").select(
        start.alias("bucket_start"), F.least(start + width - 1, F.lit(hi)).cast("bigint").alias("bucket_end"),
        F.coalesce("valid", F.lit(0)).alias("valid"), F.coalesce("formed", F.lit(0)).alias("formed"))


# ---------------------------------------------------------------- many windows

def _meeting(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """``rows`` (with ``t_start, t_end``) beside ``window_id, lo, hi, p`` of each window that they meet.

    The time that the windows span is cut into equal stretches, and rows are joined with windows
    on a common stretch: the first one that both touch, so that each pair meets once."""
    w = windows.where("lo <= hi").select(F.col("window_id").cast("bigint").alias("window_id"), "lo", "hi", F.col("threshold_pct").alias("p"))
    first, last = w.agg(F.min("lo"), F.max("hi")).collect()[0]
    first, last = first or 0, last or 0
    width = (last - first) // STRETCHES + 1
    stretch = lambda t: F.floor((t - F.lit(first)) / F.lit(width)).cast("int")
    start = stretch(F.greatest("t_start", F.lit(first)))
    wide = w.select("*", stretch(F.col("lo")).alias("_w0"), F.explode(F.sequence(stretch(F.col("lo")), stretch(F.col("hi")))).alias("_s"))
    near = rows.where(iv.meets("t_start", "t_end", first, last)).select(
        "*", start.alias("_r0"), F.explode(F.sequence(start, stretch(F.least("t_end", F.lit(last))))).alias("_s"))
    both = near.join(wide, "_s").where((F.col("_s") == F.greatest("_r0", "_w0")) & iv.meets("t_start", "t_end", F.col("lo"), F.col("hi")))
    return both.drop("_s", "_r0", "_w0")


def tag_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per (row, window it meets): adds window_id, clip t_start/t_end, coverage flag
    ``kept`` (passes the window's threshold; null threshold keeps all)."""
    lo, hi, p = F.col("lo"), F.col("hi"), F.col("p")
    cov = iv.coverage_pct("t_start", "t_end", lo, hi)
    return _meeting(rows, windows).select(
        "window_id", "a", "b",
        iv.clip_start("t_start", lo).alias("t_start"), iv.clip_end("t_end", hi).alias("t_end"),
        F.col("t_start").alias("raw_start"), F.col("t_end").alias("raw_end"),
        (p.isNull() | (cov >= p)).alias("kept"),
    )


def _for_each_window(windows: DataFrame, one: DataFrame) -> DataFrame:
    """``window_id`` of every window beside the single row of ``one``."""
    return windows.select("window_id", F.lit(1).alias("_one")).join(F.broadcast(one.withColumn("_one", F.lit(1))), "_one").drop("_one")


def joint_runs(df: DataFrame, **opts) -> DataFrame:
    """``a, b, c, t_start, t_end, before``: every stretch of time in which a triangle is jointly valid, and
    the end of its stretch before that (null for its first one)."""
    merged = src.merge_intervals(src.undirected_rows(df))
    found = tri.enumerate_triangles(tri.prepare(_rename_interval(merged), **opts), payload=("s", "e"), joint=True)
    earlier = F.lag("joint_e").over(Window.partitionBy("a", "b", "c").orderBy("joint_s"))
    return found.select("a", "b", "c", F.col("joint_s").alias("t_start"), F.col("joint_e").alias("t_end"), earlier.alias("before"))


def triangle_variant_comparison(df: DataFrame, windows: DataFrame, **opts) -> DataFrame:
    """Static, joint, windowed and thresholded counts for every window, in one plan.

    Triangles are enumerated once for all windows: a triangle counts in a window at the first of its
    stretches that meets the window. Only thresholds above 0, which drop edges, need triangles of their own."""
    static_n = count_of(static_triangles(df, **opts), "n")
    runs = joint_runs(df, **opts)
    joint_n = runs.agg(F.count_if(F.col("before").isNull()).alias("n"))
    first = _meeting(runs, windows).where("before is null or before < lo")
    win_n = first.groupBy("window_id", (F.col("p") > 0).alias("drops")).agg(F.count("*").alias("n"))
    same = F.when(F.col("drops"), F.array(F.lit("windowed"))).otherwise(F.array(F.lit("windowed"), F.lit("thresholded")))
    thr = tag_windows(src.undirected_rows(df), windows.where("threshold_pct > 0")).where("kept")
    thr_n = joint_triangles_of(thr.select("window_id", "a", "b", "t_start", "t_end"), group=("window_id",), **opts).groupBy(
        "window_id").agg(F.count(F.lit(1)).alias("n"))
    long = (
        _for_each_window(windows, static_n).select("window_id", F.lit("static").alias("v"), "n")
        .unionByName(_for_each_window(windows, joint_n).select("window_id", F.lit("joint").alias("v"), "n"))
        .unionByName(win_n.select("window_id", F.explode(same).alias("v"), "n"))
        .unionByName(thr_n.select("window_id", F.lit("thresholded").alias("v"), "n"))
    )
    return long.groupBy("window_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("v") == v, F.col("n"))), F.lit(0)).cast("bigint").alias(v)
        for v in ("static", "joint", "windowed", "thresholded")
    ])


def window_edge_counts(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window: distinct edges meeting it, those passing its threshold, and distinct
    pairs among the latter."""
    edges = src.by_pair(src.undirected_rows(df)).where("t_start is not null and t_end is not null").distinct()
    pairs = tag_windows(edges, windows).groupBy("window_id", "a", "b").agg(
        F.count(F.lit(1)).alias("overlapping"), F.count_if("kept").alias("kept"))
    pairs = pairs.select("window_id", "overlapping", "kept", (F.col("kept") > 0).cast("bigint").alias("distinct_pairs_kept"))
    zero = F.lit(0).cast("bigint")
    return pairs.union(windows.select("window_id", zero, zero, zero)).groupBy("window_id").agg(
        *[F.sum(c).alias(c) for c in ("overlapping", "kept", "distinct_pairs_kept")])


# ---------------------------------------------------------------- edge listings

def window_overlap_edges(df: DataFrame, lo: int, hi: int) -> DataFrame:
    return window_rows(df, lo, hi).distinct()


def window_clipped_edges(df: DataFrame, lo: int, hi: int) -> DataFrame:
    e = window_rows(df, lo, hi).distinct()
    cs, ce = iv.clip_start("t_start", lo), iv.clip_end("t_end", hi)
    return e.select("a", "b", "t_start", "t_end", cs.alias("clip_start"), ce.alias("clip_end"),
                    iv.length(cs, ce).alias("clip_len"), iv.coverage_pct("t_start", "t_end", lo, hi).alias("coverage_pct"))


def coverage_threshold_edges(df: DataFrame, lo: int, hi: int, threshold_pct: float) -> DataFrame:
    return threshold_rows(df, lo, hi, threshold_pct).select(
        "a", "b", F.col("t_start").alias("clip_start"), F.col("t_end").alias("clip_end")).distinct()


def neighbor_interval_map(df: DataFrame) -> DataFrame:
    """(vertex, neighbor, t_start, t_end) for both directions of every distinct row, with the
    vertex's distinct neighbour count. The count is an aggregate joined back on the vertex;
    a window function over the vertex would put a hub's rows into one task."""
    e = src.canonical_interval_edges(df)
    both = e.select(F.col("a").alias("vertex"), F.col("b").alias("neighbor"), "t_start", "t_end").unionByName(
        e.select(F.col("b").alias("vertex"), F.col("a").alias("neighbor"), "t_start", "t_end"))
    n = both.select("vertex", "neighbor").distinct().groupBy("vertex").agg(F.count(F.lit(1)).alias("n_neighbors"))
    return skew.lookup(both, "vertex", n.withColumnRenamed("vertex", "_v"), "_v",
                       hub_ids=skew.hubs(n, degree="n_neighbors"))


def interval_length_profile(df: DataFrame) -> DataFrame:
    e = src.canonical_interval_edges(df).where(F.col("t_start") <= F.col("t_end"))
    e = e.withColumn("len", iv.length("t_start", "t_end"))
    both = e.select(F.col("a").alias("vertex"), "len", "t_start", "t_end").unionByName(
        e.select(F.col("b").alias("vertex"), "len", "t_start", "t_end"))
    return both.groupBy("vertex").agg(
        F.count(F.lit(1)).alias("edges"), F.min("len").alias("min_len"), F.max("len").alias("max_len"),
        F.avg("len").alias("mean_len"), F.min("t_start").alias("first_start"), F.max("t_end").alias("last_end"))
