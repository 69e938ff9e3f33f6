"""WCC formulas and community seeding against the plain-Python model."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

import brute
from tgraph.functions import wcc as wf
from tgraph.operators import community as C
from tgraph.operators import static_graph as SG


def _same(x, y):
    return (math.isnan(x) and math.isnan(y)) or x == y or abs(x - y) <= 1e-12 * max(1.0, abs(x), abs(y))


def test_insertion_gain_matches_model_including_zero_divisors():
    rnd = random.Random(3)
    cases = [(1.0, 0.0, 0.0, 0.0, 0.0), (2.0, 1.0, 0.0, 1.0, 0.0), (1.0, 0.0, 1.0, 1.0, 1.0)]
    cases += [(float(rnd.randint(1, 9)), float(rnd.randint(0, 20)), float(rnd.randint(0, 20)),
               float(rnd.randint(0, 6)), float(rnd.randint(0, 6))) for _ in range(200)]
    for r, a, b, din, dout in cases:
        got = float(wf.insertion_gain_values(np.float64(r), np.float64(a), np.float64(b), np.float64(din),
                                             np.float64(dout), np.float64(0.3), np.float64(50.0)))
        want = brute.insertion_gain(r, a, b, din, dout, 0.3, 50.0)
        assert _same(got, want), (r, a, b, din, dout, got, want)


def random_graph(seed, n=30, m=110):
    rnd = random.Random(seed)
    return brute.simple_graph([(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)])


def test_seeding_and_global_wcc(spark):
    edges = random_graph(5)
    df = spark.createDataFrame(sorted(edges), "a bigint, b bigint")
    g = SG.prepare_graph(df)
    model = brute.prepared(edges)
    labels = C.initial_partition(g)
    got = {r["vertex"]: r["c_id"] for r in labels.collect()}
    assert got == brute.initial_partition(model)
    assert _same(C.global_wcc_value(g, labels), brute.global_wcc(model, got))
    vd = {r["vertex"]: (r["t"], r["vt"]) for r in g.vdata.collect()}
    assert vd == {v: (model["t"][v], model["vt"][v]) for v in model["vt"]}
    assert g.pruned.agg(F.count(F.lit(1))).collect()[0][0] == len(model["pruned"])
