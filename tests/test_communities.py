"""Move rounds, refinement, re-seeding, the arriving feed and the export, on small graphs."""

import csv
import datetime
import glob

import pytest

import brute
from test_wcc import random_graph
from tgraph.functions import wcc as wf
from tgraph.operators import community as C
from tgraph.operators import skew
from tgraph.operators import static_graph as SG
from tgraph.plans import community_queries as cq


def groups_graph():
    """Three cliques in a ring, one of them with a tail of triangles: moves are accepted here."""
    edges = set()
    for base, size in ((0, 6), (10, 5), (20, 4)):
        edges |= {(base + i, base + j) for i in range(size) for j in range(i + 1, size)}
    edges |= {(5, 10), (5, 11), (14, 20), (14, 21), (0, 23), (1, 23), (30, 0), (30, 1), (31, 30), (31, 1)}
    return edges


def labels_of(df):
    rows = df.select("vertex", "c_id").collect()
    found = {r["vertex"]: r["c_id"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("edges", [groups_graph(), random_graph(9)], ids=["groups", "random"])
def test_one_move_step_equals_the_model(spark, edges):
    g = SG.prepare_graph(spark.createDataFrame(sorted(edges), "a bigint, b bigint"))
    model = brute.prepared(edges)
    labels = C.initial_partition(g)
    new, moves = brute.movement(model, brute.initial_partition(model))
    moved = C.best_movement(g, labels)
    assert labels_of(moved) == new
    assert {r["move"]: r["count"] for r in moved.groupBy("move").count().collect()} == {k: n for k, n in moves.items() if n}


def test_a_fixed_move_round_takes_few_jobs(spark):
    g = SG.prepare_graph(spark.createDataFrame(sorted(groups_graph()), "a bigint, b bigint"))
    labels = C.initial_partition(g)
    jobs = {}
    for rounds in (1, 3):
        spark.sparkContext.setJobGroup(f"move-rounds-{rounds}", "count the jobs of move rounds")
        assert len(C.fixed_rounds(g, labels, rounds)[1]) == rounds
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"move-rounds-{rounds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[3] - jobs[1] <= 2 * 12


def test_a_move_round_shuffles_its_rows_few_times(spark):
    """Each further shuffle is a job of its own and sends all edges once more."""
    g = SG.prepare_graph(spark.createDataFrame(sorted(groups_graph()), "a bigint, b bigint"))
    labels = C.initial_partition(g)
    C.fixed_rounds(g, labels, 1)
    jobs = {}
    for rounds in (1, 3):
        spark.sparkContext.setJobGroup(f"short-rounds-{rounds}", "count the jobs of move rounds")
        C.fixed_rounds(g, labels, rounds)
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"short-rounds-{rounds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[3] - jobs[1] <= 2 * 6


@pytest.mark.parametrize("min_hub_degree", [4, 500_000])
def test_rounds_equal_single_move_steps_and_plain_scores(spark, min_hub_degree):
    g = SG.prepare_graph(spark.createDataFrame(sorted(groups_graph() | random_graph(9)), "a bigint, b bigint"), min_hub_degree=min_hub_degree)
    seeded = labels = C.initial_partition(g)
    found = C.refine(g, seeded)
    assert found.initial_wcc == pytest.approx(C.global_wcc_value(g, seeded), rel=1e-12)
    for info, moved in zip(found.rounds, found.moves):
        step = C.best_movement(g, labels)
        assert sorted(map(tuple, moved.collect())) == sorted(map(tuple, step.select(*C.MOVED).collect()))
        labels = moved.select("vertex", "c_id")
        assert info["wcc"] == pytest.approx(C.global_wcc_value(g, labels), rel=1e-12)
    assert labels_of(C.fixed_rounds(g, seeded, len(found.rounds))[0]) == labels_of(labels)


@pytest.mark.parametrize("last_edges", [0, 30, C.LAST_EDGES])
def test_long_rank_chain_is_seeded_completely(spark, last_edges):
    edges = {(i, j) for i in range(40) for j in (i + 1, i + 2)}
    g = SG.prepare_graph(spark.createDataFrame(sorted(edges), "a bigint, b bigint"))
    assert labels_of(C.initial_partition(g, last_edges=last_edges)) == brute.initial_partition(brute.prepared(edges))


def test_local_wcc_with_hubs_equals_the_plain_join(spark):
    g = SG.prepare_graph(spark.createDataFrame(sorted(groups_graph()), "a bigint, b bigint"), min_hub_degree=4)
    assert g.hub_ids is not None
    labels = C.initial_partition(g)
    spread = sorted(map(tuple, C.local_wcc(g, labels).collect()))
    g.hub_ids = None
    assert spread == sorted(map(tuple, C.local_wcc(g, labels).collect()))


def test_vertices_that_one_task_can_join_are_no_hubs(spark):
    """Spreading them would add joins to every round."""
    degrees = spark.createDataFrame([(1, 6000), (2, 3)], "vertex bigint, degree bigint")
    assert skew.known_hubs(degrees) is None


def test_partition_state_has_the_statistics_of_all_labelled_edges(spark):
    g = SG.prepare_graph(spark.createDataFrame(sorted(groups_graph()), "a bigint, b bigint"))
    labels = g.vdata.selectExpr("vertex", "vertex % 3 AS c_id")
    state = C.partition_state(g, labels)
    assert state.inner.columns == ["a", "b", "c_id"]
    found, expected = (sorted(map(tuple, s.collect())) for s in (state.stats, C.community_stats(labels, C.labelled_edges(g, labels))))
    assert found == expected
    c = labels_of(labels)
    inside = {tuple(t) for t in g.triangles.collect() if len({c[v] for v in t}) == 1}
    assert inside == {tuple(t) for t in C.inner_triangles(g, state.inner).collect()}


def test_reseeding_keeps_fixed_labels_and_every_vertex_once(spark):
    edges = groups_graph()
    g = SG.prepare_graph(spark.createDataFrame(sorted(edges), "a bigint, b bigint"))
    model = brute.prepared(edges)
    whole = brute.initial_partition(model)
    fixed = {v: c for v, c in whole.items() if v not in (23, 30, 31, 14)}
    seeded = labels_of(C.initial_partition(g, fixed=spark.createDataFrame(list(fixed.items()), "vertex bigint, c_id bigint")))
    assert set(seeded) == set(whole)
    assert {v: seeded[v] for v in fixed} == fixed
    adjacent = brute.adjacency(model["pruned"])
    rank = lambda v: (model["cc"][v], model["vt"][v], v)
    for v in set(whole) - set(fixed):
        above = [u for u in adjacent[v] if rank(u) > rank(v) and seeded[u] == u]
        assert seeded[v] == (max(above, key=rank) if above else v)


def test_gains_with_zero_divisors_are_nan(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0, 0.0, 0.0)], "r double, a double, b double, i double, o double")
    from pyspark.sql import functions as F
    gain = wf.with_insertion_gain(df, "r", "a", "b", "i", "o", F.lit(0.3), F.lit(9.0)).select(F.isnan("gain"), F.isnull("gain"))
    assert tuple(gain.collect()[0]) == (True, False)


def test_hubs_are_spread_without_changing_the_join(spark):
    rows = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (3, 0)], "k bigint, x bigint")
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    hubs = skew.hubs(rows.groupBy("k").count(), vertex="k", degree="count", min_degree=50)
    assert [tuple(r) for r in hubs.collect()] == [(1, 5)]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain, spread = (skew.lookup(rows, "k", table, "id", how=how, hub_ids=h) for h in (None, hubs))
        assert sorted(map(str, plain.collect())) == sorted(map(str, spread.collect()))


def test_export_writes_one_folder_per_community_with_labels_unchanged(spark, tmp_path):
    edges = groups_graph()
    # made-up titles with everything that a separated file could spoil
    titles = {0: " a b ", 1: 'say "x"; y', 2: "two\nlines", 10: "plain"}
    spark.createDataFrame(sorted(edges), "src bigint, dst bigint").write.parquet(f"{tmp_path}/graph_edges.parquet")
    spark.createDataFrame(list(titles.items()), "id bigint, title string").write.parquet(f"{tmp_path}/vertex_titles.parquet")
    rows = cq.community_subgraph_export(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    for c_id in {r["c_id"] for r in rows}:
        read = {}
        for kind in ("vertices", "edges"):
            (file,) = glob.glob(f"{tmp_path}/out/{c_id}/{kind}/part-*")
            with open(file, encoding="utf-8", newline="") as f:
                read[kind] = list(csv.reader(f, delimiter=";"))
        assert read["vertices"][0] == ["Id", "Label"] and read["edges"][0] == ["Source", "Target"]
        own = [r for r in rows if r["c_id"] == c_id]
        assert sorted(read["vertices"][1:]) == sorted([str(r["id"]), r["label"] or ""] for r in own if r["kind"] == "vertex")
        assert sorted(read["edges"][1:]) == sorted([str(r["source"]), str(r["target"])] for r in own if r["kind"] == "edge")
