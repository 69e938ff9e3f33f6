"""Registered jobs against their SQL restatements, run by DuckDB over the same Parquet files,
on the smallest scale and on the copy of the tables with nulls and repeated keys."""

import math
import os

import duckdb
import pytest

from tgraph.plans import community_queries as cq
from tgraph.plans import feed_queries as fq
from tgraph.plans import static_queries as sq
from tgraph.plans import temporal_queries as tq

TABLES = ["interval_edges", "edge_lines", "graph_edges", "edge_feed", "vertex_titles", "query_windows"]
CASES = [
    (tq.window_triangle_count, tq.WINDOW_TRIANGLE_COUNT_SQL),
    (tq.threshold_window_triangle_count, tq.THRESHOLD_WINDOW_TRIANGLE_COUNT_SQL),
    (tq.canonical_interval_edges, tq.CANONICAL_INTERVAL_EDGES_SQL),
    (tq.window_edge_counts, tq.WINDOW_EDGE_COUNTS_SQL),
    (tq.interval_edge_quality_report, tq.INTERVAL_EDGE_QUALITY_REPORT_SQL),
    (tq.triangle_variant_comparison, tq.TRIANGLE_VARIANT_COMPARISON_SQL),
    (cq.removal_gain, cq.REMOVAL_GAIN_SQL),
    (sq.vertex_clustering, sq.VERTEX_CLUSTERING_SQL),
    (sq.edge_support, sq.EDGE_SUPPORT_SQL),
    (cq.insertion_gain, cq.INSERTION_GAIN_SQL),
    (tq.edge_change_timeline, tq.EDGE_CHANGE_TIMELINE_SQL),
    (tq.window_triangle_histogram, tq.WINDOW_TRIANGLE_HISTOGRAM_SQL),
    (fq.feed_late_arrivals, fq.FEED_LATE_ARRIVALS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    df = job(spark, data_dir)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    rel = con.sql(sql)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert df.columns == rel.columns
    assert got == want
