"""Community detection by weighted community clustering (WCC) on DataFrames.

Pipeline: prune the graph to triangle-closing edges, seed communities by a greedy maximal
independent set in rank order (``initial_partition``), then improve them by rounds of
simultaneous vertex moves (``refine``) scored by global WCC.

Every round is a handful of joins and aggregates. A round brings the neighbour lists of each community
together; reports on given labels join them onto edges and triangles with salted lookups, so
hubs do not overload a task; only one scalar per round (the global WCC) reaches the driver,
and every round's labels are cut from their lineage with a reliable checkpoint.
"""

from __future__ import annotations

import logging
import time
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tgraph.functions import wcc as wf
from tgraph.operators import skew
from tgraph.operators.static_graph import PreparedGraph
from tgraph.session import discard, materialize

log = logging.getLogger(__name__)

REMOVE_MARGIN = 0.00001
#: So many edges among undecided vertices fit into one task with room to spare (some 100 MB).
LAST_EDGES = 500_000
#: What is kept of the moves of a round.
MOVED = ("vertex", "old_c", "c_id", "move")


def _rank_struct(prefix: str = ""):
    return F.struct(F.col(f"{prefix}cc").alias("cc"), F.col(f"{prefix}vt").alias("vt"), F.col(f"{prefix}vertex").alias("id"))


def rank_vertices(vdata: DataFrame, k: int = 100) -> DataFrame:
    """First k vertices by (cc, vt, id), best first, with rank 1..k."""
    order = [F.col("cc").desc(), F.col("vt").desc(), F.col("vertex").desc()]
    top = vdata.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "vertex", "cc", "vt")


def _attach(df: DataFrame, key: str, table: DataFrame, table_key: str, g: PreparedGraph, how: str = "inner"):
    return skew.lookup(df, key, table, table_key, how=how, hub_ids=g.hub_ids)


def _ckpt(df: DataFrame, checkpoint: bool = True) -> DataFrame:
    return materialize(df, "wcc") if checkpoint else df.cache()


# ------------------------------------------------------------------ seeding

def rank_oriented_edges(g: PreparedGraph) -> DataFrame:
    """Pruned edges directed from lower to higher rank: lo, hi, and the rank of hi."""
    va = g.vdata.select(F.col("vertex").alias("_va"), F.col("cc").alias("cc_a"), F.col("vt").alias("vt_a"))
    vb = g.vdata.select(F.col("vertex").alias("_vb"), F.col("cc").alias("cc_b"), F.col("vt").alias("vt_b"))
    e = _attach(g.pruned, "a", va, "_va", g)
    e = _attach(e, "b", vb, "_vb", g)
    ra = F.struct(F.col("cc_a").alias("cc"), F.col("vt_a").alias("vt"), F.col("a").alias("id"))
    rb = F.struct(F.col("cc_b").alias("cc"), F.col("vt_b").alias("vt"), F.col("b").alias("id"))
    b_high = rb > ra
    return e.select(
        F.when(b_high, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(b_high, F.col("b")).otherwise(F.col("a")).alias("hi"),
        F.when(b_high, rb).otherwise(ra).alias("hi_rank"),
    )


def initial_partition(g: PreparedGraph, oriented: DataFrame | None = None, fixed: DataFrame | None = None,
                      checkpoint: bool = True, last_edges: int = LAST_EDGES) -> DataFrame:
    """Labels c(v) solving: c(v) = v when no higher-ranked neighbour u has c(u) = u, else the
    highest-ranked such u. Unique; computed by peeling.

    Each round, undecided vertices with no undecided higher-ranked neighbour become centres
    and their lower neighbours become members; the edge set shrinks to edges among undecided
    vertices. As soon as no more than ``last_edges`` are left, one task settles all remaining
    ranks at once, so long chains of ranks do not cost a round each. Members finally take their
    best centre neighbour.

    ``fixed`` (vertex, c_id), optional: vertices whose labels are given and stay; a fixed
    vertex counts as a centre when c_id = vertex. Only the other vertices are decided.
    """
    d = oriented if oriented is not None else rank_oriented_edges(g)
    d = _ckpt(d.select("lo", "hi", "hi_rank"), checkpoint)
    undecided, live = g.vdata.select("vertex"), d.select("lo", "hi")
    fixed_centres = g.vdata.limit(0).select("vertex")
    if fixed is not None:
        fixed = fixed.select("vertex", "c_id")
        fixed_centres = fixed.where(F.col("c_id") == F.col("vertex")).select("vertex")
        # undecided vertices below a fixed centre are members from the start
        members = _below(live, fixed_centres, g)
        undecided = undecided.join(fixed.select("vertex"), "vertex", "left_anti").join(members, "vertex", "left_anti")
        undecided = _ckpt(undecided, checkpoint)
        live = _ckpt(_among(live, undecided, g), checkpoint)
    centres = []
    while live.count() > last_edges:
        log.info("seeding round %d", len(centres) + 1)
        found = undecided.join(live.select(F.col("lo").alias("vertex")).distinct(), "vertex", "left_anti")
        centres.append(_ckpt(found, checkpoint))
        left = undecided.join(centres[-1], "vertex", "left_anti").join(_below(live, centres[-1], g), "vertex", "left_anti")
        left = _ckpt(left, checkpoint)
        fewer = _ckpt(_among(live, left, g), checkpoint)
        discard(undecided, live)
        undecided, live = left, fewer
    last_members = live.coalesce(1).mapInPandas(_settle, "vertex long")
    centres.append(_ckpt(undecided.join(last_members, "vertex", "left_anti"), checkpoint))
    centre = reduce(DataFrame.unionByName, centres)
    # members join their highest-ranked centre neighbour (always ranked above them)
    cand = _attach(d, "hi", centre.unionByName(fixed_centres).withColumnRenamed("vertex", "_c"), "_c", g, "left_semi")
    if fixed is not None:
        cand = _attach(cand, "lo", fixed.select(F.col("vertex").alias("_f")), "_f", g, "left_anti")
    best = cand.groupBy("lo").agg(F.max("hi_rank").alias("best")).select(F.col("lo").alias("vertex"), F.col("best.id").alias("c_id"))
    labels = centre.select("vertex", F.col("vertex").alias("c_id")).unionByName(best)
    if fixed is not None:
        labels = labels.unionByName(fixed.join(g.vdata.select("vertex"), "vertex", "left_semi"))
    labels = _ckpt(labels, checkpoint)
    if checkpoint:
        discard(d, undecided, live, *centres)
    return labels


def _below(edges: DataFrame, centres: DataFrame, g: PreparedGraph) -> DataFrame:
    """The lower ends of edges whose higher end is one of ``centres``."""
    found = _attach(edges, "hi", centres.withColumnRenamed("vertex", "_c"), "_c", g, "left_semi")
    return found.select(F.col("lo").alias("vertex")).distinct()


def _among(edges: DataFrame, vertices: DataFrame, g: PreparedGraph) -> DataFrame:
    ends = vertices.withColumnRenamed("vertex", "_u")
    return _attach(_attach(edges, "lo", ends, "_u", g, "left_semi"), "hi", ends, "_u", g, "left_semi")


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The members among the vertices of all edges (lo, hi): those with a centre above them. Vertices
    are decided from the top, each one once all vertices above it are."""
    below, waiting = defaultdict(list), Counter()
    for batch in batches:
        for lo, hi in zip(batch["lo"].tolist(), batch["hi"].tolist()):
            below[hi].append(lo)
            waiting[lo] += 1
    ready = [v for v in below if v not in waiting]
    members = set()
    while ready:
        v = ready.pop()
        lower = below.get(v, ())
        if v not in members:
            members.update(lower)
        for u in lower:
            waiting[u] -= 1
            if not waiting[u]:
                ready.append(u)
    yield pd.DataFrame({"vertex": pd.Series(sorted(members), dtype="int64")})


# ------------------------------------------------------------------ statistics

def labelled_edges(g: PreparedGraph, labels: DataFrame) -> DataFrame:
    la = labels.select(F.col("vertex").alias("_la"), F.col("c_id").alias("ca"))
    lb = labels.select(F.col("vertex").alias("_lb"), F.col("c_id").alias("cb"))
    e = _attach(g.pruned, "a", la, "_la", g)
    return _attach(e, "b", lb, "_lb", g)


def community_stats(labels: DataFrame, ledges: DataFrame) -> DataFrame:
    """c_id, r, a, b, d: members, internal edges, boundary edges (counted on each side)."""
    r = labels.select("c_id", F.lit(1).alias("r"), F.lit(0).alias("a"), F.lit(0).alias("b"))
    inside = F.col("ca") == F.col("cb")
    sides = F.when(inside, F.array("ca")).otherwise(F.array("ca", "cb"))
    e = ledges.select(F.explode(sides).alias("c_id"), F.lit(0).alias("r"), inside.cast("int").alias("a"), (~inside).cast("int").alias("b"))
    s = r.unionByName(e).groupBy("c_id").agg(
        F.sum("r").cast("bigint").alias("r"), F.sum("a").cast("bigint").alias("a"), F.sum("b").cast("bigint").alias("b"))
    return s.where(F.col("r") > 0).select("c_id", "r", "a", "b", wf.density("r", "a").alias("d"))


def vertex_community_degrees(labels: DataFrame, ledges: DataFrame) -> DataFrame:
    """vertex, c_id, edges (neighbours labelled c_id), own (c_id is the vertex's label)."""
    both = ledges.select(F.col("a").alias("vertex"), F.col("ca").alias("own_c"), F.col("cb").alias("c_id")).unionByName(
        ledges.select(F.col("b").alias("vertex"), F.col("cb").alias("own_c"), F.col("ca").alias("c_id")))
    return both.groupBy("vertex", "c_id").agg(
        F.count(F.lit(1)).alias("edges"), F.first(F.col("own_c") == F.col("c_id")).alias("own"))


def neighbor_counts(g: PreparedGraph, labels: DataFrame, ledges: DataFrame) -> DataFrame:
    """vertex, vt, vt_in (G' neighbours with the same label)."""
    inside = ledges.where(F.col("ca") == F.col("cb"))
    ins = inside.select(F.explode(F.array("a", "b")).alias("vertex"), F.lit(1).alias("vt_in"))
    zero = g.vdata.select("vertex", F.lit(0).alias("vt_in"))
    agg = ins.unionByName(zero).groupBy("vertex").agg(F.sum("vt_in").cast("bigint").alias("vt_in"))
    return g.vdata.select("vertex", "vt").join(agg, "vertex")


def inner_edges(ledges: DataFrame) -> DataFrame:
    """a, b, c_id: the edges with both ends in one community."""
    return ledges.where("ca = cb").select("a", "b", F.col("ca").alias("c_id"))


def inner_triangles(g: PreparedGraph, inner: DataFrame) -> DataFrame:
    """a, b, c of the triangles inside communities. Two inner edges that meet are in the same community, so two
    sides decide, and triangles without the first are dropped a whole fan at a time."""
    fans = g.fans.join(inner.select("a", "b"), ["a", "b"], "left_semi").select("a", "b", F.explode("tops").alias("c"))
    return fans.join(inner.select("a", F.col("b").alias("c")), ["a", "c"], "left_semi").select("a", "b", "c")


def community_triangles(g: PreparedGraph, labels: DataFrame) -> DataFrame:
    """vertex, t, t_in: triangles through the vertex with all three ends in its community."""
    inside = inner_triangles(g, inner_edges(labelled_edges(g, labels)))
    ins = inside.select(F.explode(F.array("a", "b", "c")).alias("vertex"), F.lit(1).alias("t_in"))
    zero = g.vdata.select("vertex", F.lit(0).alias("t_in"))
    agg = ins.unionByName(zero).groupBy("vertex").agg(F.sum("t_in").cast("bigint").alias("t_in"))
    return g.vdata.select("vertex", "t").join(agg, "vertex")


@dataclass
class PartitionState:
    """A labelling, with communities of any size, and what its reports need to know about it."""

    graph: PreparedGraph
    labels: DataFrame          # vertex, c_id
    inner: DataFrame           # a, b, c_id: edges inside communities
    stats: DataFrame           # c_id, r, a, b, d
    community_hubs: DataFrame | None  # communities with the most edge rows, if any stand out

    @property
    def ledges(self) -> DataFrame:
        """a, b, ca, cb."""
        return labelled_edges(self.graph, self.labels)

    @cached_property
    def vcd(self) -> DataFrame:
        """vertex, c_id, edges, own."""
        return vertex_community_degrees(self.labels, self.ledges)


def partition_state(g: PreparedGraph, labels: DataFrame, checkpoint: bool = True) -> PartitionState:
    """Derive and materialise the products of a labelling. Reliable checkpoints (not ``persist``) give
    each round short plans: the next round's plans start from the written files instead of the
    whole lineage, and a lost executor costs a re-read, not a recomputation of every round."""
    inner = _ckpt(inner_edges(labelled_edges(g, labels)), checkpoint)
    # an inner edge takes two of its community's edge ends, a boundary edge one
    ends = labels.select("vertex", "c_id").join(g.vdata.select("vertex", "vt"), "vertex", "left")
    ends = ends.select("c_id", F.lit(1).alias("r"), F.lit(0).alias("a"), F.coalesce("vt", F.lit(0)).alias("vt"))
    sums = ends.union(inner.select("c_id", F.lit(0), F.lit(1), F.lit(0))).groupBy("c_id").agg(*(F.sum(c).alias(c) for c in ("r", "a", "vt")))
    stats = sums.select("c_id", "r", "a", (F.col("vt") - 2 * F.col("a")).alias("b"), wf.density("r", "a").alias("d"))
    stats = _ckpt(stats, checkpoint)
    return PartitionState(g, labels, inner, stats, _community_hubs(stats))


def _community_hubs(stats: DataFrame) -> DataFrame | None:
    vol = stats.select(F.col("c_id").alias("vertex"), (F.col("r") + 2 * F.col("a") + F.col("b")).alias("degree"))
    return skew.known_hubs(vol)


def _by_community(df: DataFrame, key: str, st: PartitionState, cols: dict, how: str = "inner") -> DataFrame:
    """Attach community stats columns (renamed per ``cols``) by community id."""
    table = st.stats.select(F.col("c_id").alias("_sc"), *[F.col(k).alias(v) for k, v in cols.items()])
    return skew.lookup(df, key, table, "_sc", how=how, hub_ids=st.community_hubs)


def local_wcc(g: PreparedGraph, labels: DataFrame, st: PartitionState | None = None) -> DataFrame:
    """vertex, c_id, wcc (and the terms t, vt, t_in, vt_in, r)."""
    st = st if st is not None else partition_state(g, labels)
    none = F.lit(None).cast("long")
    parts = labels.select("vertex", "c_id", none.alias("t"), none.alias("vt"), F.lit(0).alias("t_in"), F.lit(0).alias("vt_in"))
    parts = parts.union(g.vdata.select("vertex", none, "t", "vt", F.lit(0), F.lit(0)))
    for rows, ends, t_in, vt_in in ((inner_triangles(g, st.inner), "abc", 1, 0), (st.inner, "ab", 0, 1)):
        parts = parts.union(rows.select(F.explode(F.array(*ends)), none, none, none, F.lit(t_in), F.lit(vt_in)))
    per = parts.groupBy("vertex").agg(
        *[F.max(c).alias(c) for c in ("c_id", "t", "vt")], *[F.sum(c).alias(c) for c in ("t_in", "vt_in")])
    per = per.where("c_id IS NOT NULL AND vt IS NOT NULL")
    per = _by_community(per, "c_id", st, {"r": "r"})
    return per.select("vertex", "c_id", "t", "vt", "t_in", "vt_in", "r",
                      wf.local_wcc("t", "vt", "t_in", "vt_in", "r").alias("wcc"))


def global_wcc_value(g: PreparedGraph, labels: DataFrame, st: PartitionState | None = None) -> float:
    s = local_wcc(g, labels, st).agg(F.sum("wcc")).collect()[0][0] or 0.0
    return s / g.n_vertices if g.n_vertices else 0.0


def global_wcc_row(g: PreparedGraph, labels: DataFrame) -> DataFrame:
    lw = local_wcc(g, labels)
    return lw.agg(F.countDistinct("c_id").alias("communities"), F.sum("wcc").alias("_s")).select(
        F.lit(g.n_vertices).cast("bigint").alias("vertices"), "communities",
        (F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(float(g.n_vertices))).alias("wcc"))


# ------------------------------------------------------------------ movement

def neighbour_communities(g: PreparedGraph, st: PartitionState) -> DataFrame:
    """The communities at each vertex, its own included: ``vertex, c_id, edges`` (neighbours in it), ``own``, the
    community's ``r, a, b``, and on each row the vertex's ``vt, d_in, d_out`` and ``own_r, own_a, own_b``.

    Every vertex sends its community, with the statistics, to its neighbours and to itself. So the edges are
    shuffled once, and all that follows needs only the rows of one vertex."""
    told = _by_community(st.labels.select("vertex", "c_id"), "c_id", st, {"r": "r", "a": "a", "b": "b"})
    told = told.join(g.adjacency, "vertex").selectExpr(
        "posexplode(concat(array(vertex), neighbors)) AS (place, vertex)", "c_id", "r", "a", "b")
    told = told.selectExpr("vertex", "c_id", "r", "a", "b", "place = 0 AS own")
    at = told.repartition("vertex").groupBy("vertex", "c_id").agg(
        F.expr("count_if(NOT own) AS edges"), F.max("own").alias("own"), F.max("r").alias("r"), F.max("a").alias("a"), F.max("b").alias("b"))
    every = "OVER (PARTITION BY vertex)"
    mine = [f"max(CASE WHEN own THEN {c} END) {every} AS {name}" for c, name in (("edges", "d_in"), ("r", "own_r"), ("a", "own_a"), ("b", "own_b"))]
    return at.selectExpr("*", f"sum(edges) {every} AS vt", *mine).selectExpr("*", "vt - d_in AS d_out")


def vertex_terms(g: PreparedGraph, st: PartitionState) -> DataFrame:
    """Per vertex: own label, vt, d_in / d_out to its own community, own community stats."""
    return neighbour_communities(g, st).where("own").select("vertex", "c_id", "vt", "d_in", "own_r", "own_a", "own_b", "d_out")


def removal_gains(g: PreparedGraph, terms: DataFrame) -> DataFrame:
    w, v = F.lit(float(g.global_cc)), F.lit(float(g.n_vertices))
    return wf.with_removal_gain(terms, "own_r", "own_a", "own_b", "d_in", "d_out", w, v, out="wcc_r")


def insertion_gains(g: PreparedGraph, at: DataFrame) -> DataFrame:
    """``at`` (as :func:`neighbour_communities`) with ``gain``, that of joining the community; null where the vertex is in it."""
    w, v = F.lit(float(g.global_cc)), F.lit(float(g.n_vertices))
    at = wf.with_insertion_gain(at, "r", "a", "b", "edges", F.col("vt") - F.col("edges"), w, v, out="gain")
    return at.withColumn("gain", F.when(~F.col("own"), F.col("gain")))


def insertion_stats(g: PreparedGraph, st: PartitionState) -> DataFrame:
    """vertex, c_id (of a neighbour, not its own) and the community's r, a, b, d as they would
    stand if this vertex alone joined it."""
    cand = st.vcd.where(~F.col("own")).select("vertex", "c_id", "edges")
    cand = skew.lookup(cand, "vertex", g.vdata.select("vertex", "vt"), "vertex", hub_ids=g.hub_ids)
    cand = _by_community(cand, "c_id", st, {"r": "old_r", "a": "old_a", "b": "old_b"})
    # edges between the vertex and the community turn from boundary into inner edges
    grown = cand.select("vertex", "c_id", (F.col("old_r") + 1).alias("r"), (F.col("old_a") + F.col("edges")).alias("a"),
                        (F.col("old_b") + F.col("vt") - 2 * F.col("edges")).alias("b"))
    return grown.withColumn("d", wf.density("r", "a"))


def community_rows(g: PreparedGraph, labels: DataFrame, scored: bool = False) -> DataFrame:
    """The communities that decide the move of each vertex of G': its own and the neighbouring ones with more than one
    member. ``vertex, c_id, edges`` (neighbours in it), ``own``, the community's ``r, a, b``, and on the row of its own
    community the vertex's ``vt`` and, with ``scored``, its ``wcc``.

    Every vertex takes the list of its neighbours to its community. There the members, the edges and the triangles
    inside are found together, and all edges from a vertex into the community become one row before they travel on.
    So this suits the small communities of a detection: all lists of one community meet in one task."""
    labels = labels.select("vertex", "c_id")
    lists = labels.join(g.adjacency, "vertex").repartition("c_id")
    rows = lists.selectExpr("c_id", "t", "size(neighbors) AS vt", "posexplode(concat(array(vertex), neighbors)) AS (place, vertex)")
    rows = rows.selectExpr("c_id", "vertex", "int(place > 0) AS edges", "int(place = 0) AS own",
                           "if(place = 0, t, 0L) AS t", "if(place = 0, vt, 0) AS vt", "0 AS t_in")
    if scored:
        inside = _triangles_inside(g, labels).selectExpr("c_id", "explode(array(a, b, c)) AS vertex")
        rows = rows.union(inside.selectExpr("c_id", "vertex", "0", "0", "0L", "0", "1"))
    rows = rows.groupBy("c_id", "vertex").agg(*(F.sum(c).alias(c) for c in ("edges", "own", "t", "vt", "t_in")))
    every = "OVER (PARTITION BY c_id)"
    rows = rows.selectExpr("vertex", "c_id", "edges", "own > 0 AS own", "t", "vt", "t_in", f"sum(own) {every} AS r",
                           f"sum(own * edges) {every} div 2 AS a", f"sum((1 - own) * edges) {every} AS b")
    wcc = [F.when(F.col("own"), wf.local_wcc("t", "vt", "t_in", "edges", "r")).alias("wcc")] if scored else []
    return rows.where("own OR r > 1").select("vertex", "c_id", "edges", "own", "r", "a", "b", "vt", *wcc)


def _triangles_inside(g: PreparedGraph, labels: DataFrame) -> DataFrame:
    """``c_id, a, b, c`` of the triangles inside communities. Triangles go to the community of their first vertex, where
    the members (rows without ``c``) tell which of the other two belong to it."""
    sides = skew.lookup(g.corners, "vertex", labels, "vertex", hub_ids=g.hub_ids).repartition("c_id")
    found = labels.repartition("c_id").selectExpr("c_id", "vertex AS a", "vertex AS b", "CAST(NULL AS BIGINT) AS c")
    found = found.union(sides.selectExpr("c_id", "vertex AS a", "inline(sides) AS (b, c)"))
    for end in ("b", "coalesce(c, a)"):
        found = found.selectExpr("c_id", "a", "b", "c", f"max(c IS NULL) OVER (PARTITION BY c_id, {end}) AS inside").where("inside")
    return found.where("c IS NOT NULL").select("c_id", "a", "b", "c")


def best_movement(g: PreparedGraph, labels: DataFrame, st: PartitionState | None = None) -> DataFrame:
    """One simultaneous move step on fixed stats, as :func:`moves` gives it, for communities of any size."""
    return moves(g, neighbour_communities(g, st if st is not None else partition_state(g, labels)))


def moves(g: PreparedGraph, at: DataFrame) -> DataFrame:
    """The move of every vertex, from the communities ``at`` it (as :func:`community_rows`). Columns: vertex, old_c,
    c_id (new label), move (REMOVE / TRANSFER / STAY), wcc_r, wcc_t, best_c.

    Transfer gain to C = removal gain + insertion gain into C, over neighbouring communities
    C other than its own with more than one member. REMOVE when wcc_r - wcc_t > 1e-5 and
    wcc_r > 0; else TRANSFER to the best candidate when wcc_t > 0; else STAY. NaN gains never
    win; ties go to the smaller community id.
    """
    every = "OVER (PARTITION BY vertex)"
    at = at.selectExpr("vertex", "c_id", "edges", "own", "r", "a", "b", f"max(vt) {every} - edges AS others")
    # to leave a community is to undo joining it as it stands without the vertex
    joined = [F.expr(f"{c} - if(own, {less}, 0)") for c, less in (("r", "1"), ("a", "edges"), ("b", "others - edges"))]
    at = wf.with_insertion_gain(at, *joined, "edges", "others", F.lit(float(g.global_cc)), F.lit(float(g.n_vertices)))
    at = at.selectExpr("*", f"max(CASE WHEN own THEN if(r = 1, 0D, -gain) END) {every} AS wcc_r")
    # an ordering by value puts NaN above all numbers
    positive = "({0} > 0 AND NOT isnan({0}))".format
    at = at.selectExpr("vertex", "c_id", "own", "r", "wcc_r", "wcc_r + gain AS wcc_t")
    dec = at.groupBy("vertex").agg(
        F.expr("max(CASE WHEN own THEN c_id END) AS old_c"), F.max("wcc_r").alias("wcc_r"),
        F.expr(f"max(CASE WHEN NOT own AND r > 1 AND {positive('wcc_t')} THEN struct(wcc_t, -c_id AS neg_c) END) AS best"))
    dec = dec.selectExpr("vertex", "old_c", "wcc_r", "coalesce(best.wcc_t, 0D) AS wcc_t", "-best.neg_c AS best_c")
    ahead = f"wcc_r - wcc_t > {REMOVE_MARGIN:.5f}D AND NOT isnan(wcc_r - wcc_t) AND {positive('wcc_r')}"
    dec = dec.selectExpr("*", f"CASE WHEN {ahead} THEN 'REMOVE' WHEN {positive('wcc_t')} THEN 'TRANSFER' ELSE 'STAY' END AS move")
    new_c = "CASE move WHEN 'REMOVE' THEN vertex WHEN 'TRANSFER' THEN best_c ELSE old_c END AS c_id"
    return dec.selectExpr("vertex", "old_c", new_c, "move", "wcc_r", "wcc_t", "best_c")


# ------------------------------------------------------------------ refinement

@dataclass
class RefineResult:
    labels: DataFrame
    wcc: float
    initial_wcc: float
    rounds: list = field(default_factory=list)
    moves: list[DataFrame] = field(default_factory=list)  # per round, the columns MOVED of its moves


def _move_counts(moved: DataFrame) -> dict:
    return {r["move"]: r["n"] for r in moved.groupBy("move").agg(F.count(F.lit(1)).alias("n")).collect()}


def refine(g: PreparedGraph, labels: DataFrame, max_retries: int = 5, threshold: float = 0.01,
           checkpoint: bool = True) -> RefineResult:
    """Rounds of simultaneous moves. A round is kept only when global WCC rises; a rise of
    more than ``threshold`` (relative) restores the retries. Stops at the first round that
    does not improve, or when the retries are used up (always runs at least one round)."""
    with _lists_held(g) as held:
        return _refine(held, labels, max_retries, threshold, checkpoint)


def _refine(g: PreparedGraph, labels: DataFrame, max_retries: int, threshold: float, checkpoint: bool) -> RefineResult:
    best = _ckpt(labels.select("vertex", "c_id"), checkpoint)
    at, best_wcc = _scored(g, best, checkpoint)
    initial = best_wcc
    retries = max_retries
    rounds, taken = [], []
    n = 0
    while True:
        n += 1
        began = time.monotonic()
        moved = _ckpt(moves(g, at).select(*MOVED), checkpoint)
        discard(at)
        taken.append(moved)
        counts = _move_counts(moved)
        cand = moved.select("vertex", "c_id")
        at, new_wcc = _scored(g, cand, checkpoint)
        retries -= 1
        accepted = new_wcc > best_wcc
        rounds.append({"round": n, "removed": counts.get("REMOVE", 0), "transferred": counts.get("TRANSFER", 0),
                       "stayed": counts.get("STAY", 0), "wcc": new_wcc, "accepted": accepted,
                       "retries_left": retries, "seconds": time.monotonic() - began})
        log.info("refinement round %d: %s", n, rounds[-1])
        if not accepted:
            break
        if best_wcc == 0 or new_wcc / best_wcc - 1 > threshold:
            retries = max_retries
            rounds[-1]["retries_left"] = retries
        best, best_wcc = cand, new_wcc
        if retries <= 0:
            break
    discard(at)
    return RefineResult(best, best_wcc, initial, rounds, taken)


@contextmanager
def _lists_held(g: PreparedGraph) -> Iterator[PreparedGraph]:
    """The graph with its lists held by vertex on the executors, so that each round sends only the labels to them."""
    held, parts = replace(g), int(g.vdata.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held.adjacency, held.corners = (lists.repartition(parts, "vertex").persist() for lists in (g.adjacency, g.corners))
    try:
        held.adjacency.count(), held.corners.count()  # how they are dealt is known to later plans once they are there
        yield held
    finally:
        held.adjacency.unpersist()
        held.corners.unpersist()


def _scored(g: PreparedGraph, labels: DataFrame, checkpoint: bool = True) -> tuple[DataFrame, float]:
    """The :func:`community_rows` of a labelling, materialised, and its global WCC."""
    at = _ckpt(community_rows(g, labels, scored=True), checkpoint)
    total = at.agg(F.sum("wcc")).collect()[0][0] or 0.0
    return at, total / g.n_vertices if g.n_vertices else 0.0


def fixed_rounds(g: PreparedGraph, labels: DataFrame, rounds: int = 6, checkpoint: bool = True) -> tuple[DataFrame, list]:
    """``rounds`` simultaneous move steps, each taken without a WCC test."""
    cur = _ckpt(labels.select("vertex", "c_id"), checkpoint)
    steps = []
    for _ in range(rounds):
        steps.append(_ckpt(moves(g, community_rows(g, cur)).select(*MOVED), checkpoint))
        cur = steps[-1].select("vertex", "c_id")
    if not steps:
        return cur, []
    taken = reduce(DataFrame.unionByName, [m.select(F.lit(i).alias("round"), "move") for i, m in enumerate(steps, 1)])
    counts = {(r["round"], r["move"]): r["count"] for r in taken.groupBy("round", "move").count().collect()}
    return cur, [{"round": i, **{name: counts.get((i, move), 0) for name, move in
                                 (("removed", "REMOVE"), ("transferred", "TRANSFER"), ("stayed", "STAY"))}} for i in range(1, rounds + 1)]


def with_singletons(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Every vertex of the graph; those outside the pruned graph are their own community."""
    return vertices.join(labels, "vertex", "left").select("vertex", F.coalesce("c_id", "vertex").alias("c_id"))
