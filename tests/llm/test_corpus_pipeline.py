"""Stages of the corpus pipeline on small made-up rows with repeated and missing ids."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def prose(seed):
    return " ".join(f"w{w}" for w in np.random.default_rng(seed).integers(0, 5000, 200))


@pytest.mark.parametrize("from_files", [True, False])
def test_one_row_of_each_group_stays(spark, tmp_path, from_files):
    a, b, c, d, e = map(prose, range(5))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (5, d), (5, e), (5, e), (4, e)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    if from_files:
        docs.repartition(3).write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["text"], r["doc_id"]) for r in kept.collect()), key=str) == sorted([(a, 1), (b, None), (c, None), (d, 5), (e, 4)], key=str)


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    random = np.random.default_rng(3)
    words = "the of and that with from have this were which their would about".split()
    good = [(i, " ".join(random.choice(words, 30)), "en") for i in range(150)]
    noise = ["".join(map(chr, random.integers(33, 126, 200))) for _ in range(3)]
    docs = spark.createDataFrame(good + [(7, noise[0], "en"), (None, noise[1], "en"), (None, good[0][1], "en"), (900, noise[2], "en")], SCHEMA)
    spark.createDataFrame([(i, 1, 0) for i in range(20, 150)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [tuple(r) for r in corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted(good + [(None, good[0][1], "en")], key=str)
