"""Closure of windows, spread, dense cores, insertion previews and the holdout report on small random graphs,
against plain-Python models that follow each definition word by word."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

import brute
from tgraph.operators import community as C
from tgraph.operators import static_graph as SG
from tgraph.operators.cores import core_levels
from tgraph.operators.holdout import holdout_report
from tgraph.operators.spread import spread_times

INTERVAL_EDGES = "src long, dst long, t_start long, t_end long"


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    found = []
    for _ in range(220):
        start = random.randint(4080, 4130)  # around a multiple of 4096, where running sums pass from one block to the next
        found.append((random.randint(1, 16), random.randint(1, 16), start, start + random.randint(-2, 9)))
    return found + [(1, None, 4080, 4130), (None, 2, 4080, 4130), (1, 2, None, 4130), (1, 2, 4090, None), (1, 2, 4100, 4103), (2, 1, 4102, 4110), (-7, -9, 1, 2)]


@pytest.fixture(scope="module")
def pairs():
    random.seed(6)
    dense = [(random.randint(1, 12), random.randint(1, 12)) for _ in range(70)]
    loose = [(random.randint(1, 40), random.randint(1, 40)) for _ in range(60)]
    return sorted(brute.simple_graph(dense + loose + list(combinations(range(50, 56), 2)) + [(55, 60), (60, 61)]))


def at_time(rows, t):
    return brute.simple_graph([r[:2] for r in rows if None not in r and r[2] <= t <= r[3]])


@pytest.mark.parametrize("lo,hi,source", [(4085, 4100, None), (4085, 4125, 3), (4090, 4090, 1), (4100, 4090, 1)])
def test_spread_times(spark, rows, lo, hi, source):
    start = source
    if source is None:
        adjacent = brute.adjacency(brute.simple_graph([r[:2] for r in rows]))
        start = min(adjacent, key=lambda v: (-len(adjacent[v]), v))
    wanted = {start: lo} if lo <= hi else {}
    for t in range(lo, hi + 1):
        adjacent, todo = brute.adjacency(at_time(rows, t)), [*wanted]
        while todo:
            new = adjacent[todo.pop()] - wanted.keys()
            wanted |= dict.fromkeys(new, t)
            todo += new
    found = spread_times(spark.createDataFrame(rows, INTERVAL_EDGES), lo, hi, source).collect()
    assert {r["vertex"]: r["reached_at"] for r in found} == wanted and len(found) == len(wanted)


def test_spread_in_an_empty_graph(spark):
    assert spread_times(spark.createDataFrame([], INTERVAL_EDGES), 1, 10).count() == 0


def test_dense_core_levels(spark, pairs):
    wanted, left, level = {}, set(pairs), 2
    while left:
        thin = True
        while thin:  # take off what has too few triangles for the next level
            adjacent = brute.adjacency(left)
            thin = {(a, b) for a, b in left if len(adjacent[a] & adjacent[b]) < level - 1}
            wanted |= dict.fromkeys(thin, level)
            left -= thin
        level += 1
    found = core_levels(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {(r["a"], r["b"]): r["level"] for r in found} == wanted and len(found) == len(pairs)
    assert wanted[50, 51] == 6 and wanted[60, 61] == 2
    assert core_levels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_insertion_stats(spark, pairs):
    model = brute.prepared(pairs)
    labels = {v: v % 4 for v in model["vt"]}
    adjacent, wanted = brute.adjacency(model["pruned"]), {}
    for v in labels:
        for c in {labels[u] for u in adjacent[v]} - {labels[v]}:
            r, a, b = brute.stats(model, labels | {v: c})[c]
            wanted[v, c] = (r, a, b, 2 * a / r ** 2)
    g = SG.prepare_graph(spark.createDataFrame(pairs, "a long, b long"))
    state = C.partition_state(g, spark.createDataFrame(list(labels.items()), "vertex long, c_id long"))
    found = C.insertion_stats(g, state)
    assert found.columns == ["vertex", "c_id", "r", "a", "b", "d"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == wanted


def test_holdout_report(spark):
    labels = {v: v // 5 for v in range(30)} | {99: 99}
    random.seed(8)
    later = brute.simple_graph([(random.randint(0, 40), random.randint(0, 40)) for _ in range(80)])
    members, inside, across, new = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(set)
    for c in labels.values():
        members[c] += 1
    for a, b in later:
        if a in labels and b in labels:
            if labels[a] == labels[b]:
                inside[labels[a]] += 1
            else:
                across[labels[a]] += 1
                across[labels[b]] += 1
        for known, other in ((a, b), (b, a)):
            if known in labels and other not in labels:
                new[labels[known]].add(other)
    found = holdout_report(spark.createDataFrame(list(labels.items()), "vertex long, c_id long"), spark.createDataFrame(sorted(later), "a long, b long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted((c, members[c], inside[c], across[c], len(new[c])) for c in members)
