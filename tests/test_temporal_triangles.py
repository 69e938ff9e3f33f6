"""Temporal triangle counts against a plain-Python enumeration on small random graphs.

The graphs are made up for the test and carry the defects real edge lists have: null ends
and times, self loops, both orientations, repeated rows, reversed and out-of-domain intervals.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

import brute
from tgraph.operators import temporal as T
from tgraph.plans import temporal_queries as tq
from tgraph.sources import temporal as S

SCHEMA = "src bigint, dst bigint, t_start bigint, t_end bigint"


def random_rows(seed, n_vertices=14, n_rows=90):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        a, b = rnd.randrange(n_vertices), rnd.randrange(n_vertices)
        s = rnd.randrange(-5, 120)
        e = s + rnd.randrange(-10, 60)
        rows.append((a, b, s, e))
    rows += [(1, 1, 5, 9), (2, None, 1, 4), (3, 4, None, 8), (4, 3, 7, None)]
    rows += rows[:5]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_joint_window_threshold(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in T.joint_triangles(df).select("a", "b", "c").collect()}
    assert got == brute.temporal_triangle_counts(rows)
    for lo, hi in [(20, 70), (50, 50), (90, 10)]:
        got = {tuple(r) for r in T.window_triangles(df, lo, hi).select("a", "b", "c").collect()}
        assert got == brute.temporal_triangle_counts(rows, window=(lo, hi))
    got = {tuple(r) for r in T.threshold_triangles(df, 20, 70, 40.0).select("a", "b", "c").collect()}
    assert got == brute.temporal_triangle_counts(rows, window=(20, 70), threshold=40.0)


def test_static_triangles(spark):
    rows = random_rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in T.static_triangles(df).select("a", "b", "c").collect()}
    want = brute.triangles(brute.simple_graph([(r[0], r[1]) for r in rows]))
    assert got == want


def test_per_vertex_counts_sum_to_three_per_triangle(spark):
    rows = random_rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    total = T.count_of(T.joint_triangles(df)).collect()[0][0]
    per = T.joint_triangles_per_vertex(df).agg(F.sum("triangles")).collect()[0][0]
    assert per == 3 * total


def test_many_windows_count_each_triangle_once(spark):
    # short intervals, so that triangles come and go several times within a window
    rnd = random.Random(5)
    rows = random_rows(5, 8) + [(a, b, s, s + rnd.randrange(6)) for a in range(6) for b in range(a) for s in range(0, 120, 9)]
    windows = [(1, 0, 130, None), (2, 20, 70, 0.0), (3, 20, 70, 40.0), (4, 50, 50, 100.0), (5, 90, 10, None), (6, 500, 600, None), (7, 12, 31, 10.0)]
    found = T.triangle_variant_comparison(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(windows, "window_id bigint, lo bigint, hi bigint, threshold_pct double"))
    static = len(brute.triangles(brute.simple_graph([(r[0], r[1]) for r in rows])))
    count = lambda **how: len(brute.temporal_triangle_counts(rows, **how))
    want = [(i, static, count(), count(window=(lo, hi)), count(window=(lo, hi), threshold=p)) for i, lo, hi, p in windows]
    assert sorted(map(tuple, found.collect())) == want


def _tasks_by_pair(df):
    """The numbers of tasks over which the plan deals rows by pair."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(a#\d+L?, b#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)}


@pytest.fixture
def many_rows(spark, tmp_path, monkeypatch):
    """A folder of tables with 1,000 temporal edges, of which a task takes some 50."""
    monkeypatch.setattr(S, "ROWS_PER_TASK", 50)
    spark.range(1000).selectExpr("id AS src", "id + 1 AS dst", "id AS t_start", "id + 5 AS t_end").write.parquet(f"{tmp_path}/interval_edges.parquet")
    spark.createDataFrame([(1, 0, 9, 50.0)], "window_id long, lo long, hi long, threshold_pct double").write.parquet(f"{tmp_path}/query_windows.parquet")
    return str(tmp_path)


def test_edge_change_timeline_takes_more_tasks_for_more_rows(spark, many_rows):
    changes = tq.edge_change_timeline(spark, many_rows)
    assert _tasks_by_pair(changes) == {21}
    assert changes.selectExpr("sum(added)", "sum(removed)", "max(live)").first()[:] == (1000, 1000, 6)


def test_interval_edge_quality_report_takes_more_tasks_for_more_rows(spark, many_rows):
    report = tq.interval_edge_quality_report(spark, many_rows)
    assert _tasks_by_pair(report) == {21}
    assert dict(map(tuple, report.collect()))["rows"] == 1000


def test_window_edge_counts_takes_more_tasks_for_more_rows(spark, many_rows):
    counts = tq.window_edge_counts(spark, many_rows)
    assert _tasks_by_pair(counts) == {21}
    # the edges that begin at times 0 to 5 cover half of the window or more
    assert counts.collect() == [(1, 10, 6, 6)]
