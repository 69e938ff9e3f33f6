"""Snapshots of a small random temporal graph against a plain-Python model of each step."""

import random
from collections import Counter

import pytest

import brute
from tgraph.operators import history
from tgraph.operators.components import components

STEPS = history.TimeSteps(first=1, width=10, count=4)


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    found = []
    for group in range(6):  # groups that come and go, and now and then a link between them
        for _ in range(60):
            a, b = (random.randint(group * 8, group * 8 + 9) for _ in range(2))
            start = random.randint(-5, 45)
            found.append((a, b, start, start + random.randint(-2, 12)))
    found += [(70, 71, 1, 40), (71, 70, 5, 6), (None, 3, 1, 40), (3, None, 1, 40), (3, 9, None, 40), (3, 9, 1, None), (3, 99, 41, 50), (-4, -9, 11, 11)]
    return found


def snapshots(rows):
    for start in range(1, 41, 10):
        valid = [r for r in rows if None not in r and r[2] <= r[3] and r[2] <= start + 9 and r[3] >= start]
        yield start, brute.simple_graph([r[:2] for r in valid])


def frame(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, t_start long, t_end long")


def test_components_and_their_wcc(spark, rows):
    wanted = {}
    for start, edges in snapshots(rows):
        g = brute.prepared(edges)
        labels = brute.initial_partition(g)
        wcc = brute.local_wcc(g, labels)
        adjacent, left = brute.adjacency(edges), {v for e in edges for v in e}
        while left:
            found, todo = set(), [min(left)]
            while todo:
                v = todo.pop()
                if v not in found:
                    found.add(v)
                    todo += adjacent[v]
            left -= found
            wanted[start, min(found)] = (len(found), sum(a in found for a, _ in edges), len({labels[v] for v in found if v in labels}),
                                         pytest.approx(sum(wcc.get(v, 0) for v in found) / g["V"]))
    result = history.component_wcc(frame(spark, rows), STEPS)
    assert {(r[0], r[1]): tuple(r)[2:] for r in result.collect()} == wanted
    assert len(wanted) > 8 and result.columns == ["step_start", "component", "vertices", "edges", "communities", "wcc"]
    assert history.component_wcc(frame(spark, rows[:0]), STEPS).count() == 0


def test_flow_between_steps(spark, rows):
    labels = {start: brute.initial_partition(brute.prepared(edges)) for start, edges in snapshots(rows)}
    wanted = Counter()
    for start in (1, 11, 21):
        now, later = labels[start], labels[start + 10]
        wanted.update((start, now.get(v), later.get(v)) for v in {*now, *later})
    found = history.community_flow(frame(spark, rows), STEPS).collect()
    assert {tuple(r)[:3]: r["members"] for r in found} == wanted and len(found) == len(wanted)


def test_components_of_a_chain_a_hub_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (3, 2), (90, 90)]
    groups = {}
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        groups.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, groups.values())) == [[*range(41)], [*range(1000, 1050)]]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
