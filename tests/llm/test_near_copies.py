"""Near copies against a comparison of all pairs, on made-up texts with large groups of copies."""

import numpy as np
import pytest

from tgraph.llm import near_copies

SCHEMA = "doc_id long, text string, component_id string, bands int"


def texts():
    random = np.random.default_rng(8)
    word = lambda: f"w{random.integers(0, 10 ** 6)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    found = ["", None, " \t\n", "One two", "one  TWO", "one two three", "a a a a a a", "a a a a a a a a", "É one two three four five"]
    for _ in range(30):  # near copies of one text, some just beyond the limit
        copy = list(base)
        for at in random.choice(120, random.integers(0, 6), replace=False):
            copy[at] = word()
        found.append(" ".join(copy))
    found += [" ".join(passage + [word() for _ in range(n)]) for n in range(1, 25)]  # one passage in many texts
    return found + found[-3:]


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c < "\x7f" else c for c in text or "").split()
        sets.append({" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(d for (d, _), h in zip(rows, group) if h == g) for g in group}
    return sorted((d, len(s), first[g], d == first[g]) for (d, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("bucket,block", [(64, 200_000), (4, 200_000), (2, 1500)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(near_copies, "BUCKET", bucket)  # small limits make large buckets of several blocks
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rows = [(100 - i, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA)
    assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect())) == brute_force(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", "", 0), (5, "a b c d e f", "", 0), (None, "a b c d e f", "", 0), (None, "x y", "", 0)], SCHEMA)
    rows = near_copies.near_copy_groups(docs).collect()
    assert sorted(map(repr, map(tuple, rows))) == ["(5, 2, 5, True)", "(5, 2, 5, True)", "(None, 1, None, False)", "(None, 2, 5, False)"]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity_and_combine():
    random = np.random.default_rng(1)
    shared, *own = (random.integers(0, 2 ** 63, 3000).astype(np.uint64) for _ in range(3))
    sets = [np.concatenate([shared[:n], other[:3000 - n]]) for n in (1000, 2400) for other in own]
    ranks = near_copies.signatures(sets)
    for i, n in ((0, 1000), (2, 2400)):
        assert abs((ranks[i] == ranks[i + 1]).mean() - n / (6000 - n)) < 0.15
    halves = near_copies.signatures([sets[0][:1500], sets[0][1500:]])
    assert (halves.min(axis=0) == ranks[0]).all()
    assert np.isinf(near_copies.signatures([np.empty(0, np.uint64)])).all()
