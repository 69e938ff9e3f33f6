"""Spelling variants against edit distances between all pairs of made-up words."""

import itertools
import random

from tgraph.llm.spelling_variants import near_pairs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_scan_finds_the_pairs_that_are_one_edit_apart():
    random.seed(4)
    words = sorted({"".join(random.choices("abé", k=random.randint(1, 7))) for _ in range(400)})
    wanted = [(i, j) for i, j in itertools.combinations(range(len(words)), 2) if one_edit(words[i], words[j])]
    assert list(near_pairs(words)) == wanted and len(wanted) > 500


def test_forms_roots_and_counts(spark):
    random.seed(5)
    counts = {"".join(random.choices("abcé", k=random.randint(4, 8))): 2 ** random.randint(1, 7) for _ in range(500)}
    text = [" ".join([w] * n) for w, n in counts.items()]
    docs = spark.createDataFrame([(t.replace("a", "A"), "x") for t in text] + [(None, "x"), ("", "x"), ("12, 3!", "x")], "text string, word string")
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}
    wanted = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        wanted.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    rows = spelling_variants(docs)
    assert {tuple(r) for r in rows.collect()} == wanted and len(form) > 20
    assert spelling_variants(docs.limit(0)).count() == 0
