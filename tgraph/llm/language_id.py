"""Language identification by nearest centroid.

A text becomes a vector of hashed byte trigrams of its lower-cased letters, weighted by damped
term frequency and inverse document frequency and scaled to length one. Each language keeps
several centroids, found by clustering vectors of a bounded sample of labelled texts; a text gets
the language of the centroid with the largest cosine.

A text is rejected when that cosine lies below what nearly all texts of that language reach that
have about as many different trigrams and were kept out of the clustering: it is then in none of the
languages, or not in a language at all. Different trigrams are counted, not all, because a text that
repeats one word is as hard to tell as that word alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.llm.tables import table
from tgraph.session import materialize

#: About so many labelled texts of each language are learnt from, half of them by clustering and half
#: to measure what cosines are usual; all others are only classified.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 4
BINS = 1 << 12
ROUNDS = 8
#: This share of labelled texts may be odd (wrongly labelled, or hardly prose): a centroid must stand
#: for more than that.
ODD = 0.02
#: A text is rejected below ``SLACK`` times this quantile of the cosines of known texts of its size.
LOW_QUANTILE = 0.05
SLACK = 0.8
#: Sizes with fewer known texts than this get their limit from the next size that has enough.
ENOUGH = 10
SIZES = 14
UNKNOWN = "und"

#: Bytes as the vectors see them: letters in lower case, other ASCII characters as a space.
FOLDED = np.array([b | 32 if chr(b).isalpha() or b >= 128 else 32 for b in range(128)] + [*range(128, 256)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """Square roots of the counts of hashed byte trigrams, runs of spaces taken as one."""
    data = FOLDED[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data = data[keep]
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - 12)
    return np.sqrt(np.bincount(grams, minlength=BINS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def size_class(counts: np.ndarray) -> np.ndarray:
    """Texts of 1, 2-3, 4-7, 8-15... different trigrams; 0 for none."""
    return np.ceil(np.log2(1 + (counts > 0).sum(axis=-1))).astype(int)


def cluster(rows: np.ndarray, k: int = CENTROIDS) -> np.ndarray:
    """Unit centroids of unit rows by spherical k-means, begun from rows far from each other but not
    from the few farthest. Centroids of no more than an ``ODD`` share of the rows are left out."""
    chosen = [unit(rows.mean(axis=0))]
    nearest = rows @ chosen[0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(rows[np.argsort(nearest, kind="stable")[int(ODD * len(rows))]])
        nearest = np.maximum(nearest, rows @ chosen[-1])
    centroids = np.array(chosen)
    for _ in range(ROUNDS):
        owner = np.argmax(rows @ centroids.T, axis=1)
        centroids = np.array([unit(rows[owner == i].mean(axis=0)) if (owner == i).any() else c for i, c in enumerate(centroids)])
    owned = np.bincount(np.argmax(rows @ centroids.T, axis=1), minlength=len(centroids))
    return centroids[owned > ODD * len(rows)]


def lowest_cosines(cosines: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The lowest cosine to accept for each size class, from those of known texts.

    A text with half as many trigrams reaches at least 1/sqrt(2) of the cosine, so sizes without
    enough texts take so much of the next larger one's limit, or else the next smaller one's. Without
    any known text all are accepted.
    """
    floors = np.zeros(SIZES)
    held = np.bincount(sizes, minlength=SIZES)
    measured = np.flatnonzero(held >= max(1, min(ENOUGH, held.max())))
    for size in range(SIZES) if len(measured) else ():
        source = measured[min(np.searchsorted(measured, size), len(measured) - 1)]
        usual = np.quantile(cosines[sizes == source], LOW_QUANTILE)
        floors[size] = SLACK * usual * 2 ** (-max(0, source - size) / 2)
    return floors


@dataclass
class LanguageModel:
    """Centroids with their languages, the trigram weights, and for each centroid the lowest cosine
    to accept by size class."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is rejected, for each text."""
        if not texts or not self.languages:
            return [(UNKNOWN, 0.0, True) for _ in texts]
        counts = np.array([trigram_counts(t) for t in texts])
        cosines = unit(counts * self.weights) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        scores = cosines[np.arange(len(texts)), best].clip(0, 1)
        refused = scores < self.floors[best, size_class(counts)]
        return [(self.languages[i], float(s), bool(r)) if any(map(str.isalpha, t)) else (UNKNOWN, 0.0, True)
                for t, i, s, r in zip(texts, best, scores, refused)]


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``text, lang`` of about ``per_language`` different texts of each language, chosen by the
    hash of the text, so that copies fill no more than one place."""
    known = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("h"))
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(per_language) / F.approx_count_distinct("h")).alias("share"))
    limits = {r["lang"]: int(r["share"] * 2 ** 62) for r in share.collect()}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map()
    below = F.shiftrightunsigned("h", 2) < limit[F.col("lang")] if limits else F.lit(False)
    return known.where(below).dropDuplicates(["lang", "h"]).select("text", "lang")


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, k: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    Every language is clustered in a task of its own. The driver receives document frequencies,
    centroids and lowest cosines: a few fixed-length rows for each language. A language with a single
    text has none to measure by and accepts all texts nearest to it.
    """
    sample = materialize(labelled_sample(docs, per_language), "language-sample")

    def frequencies(group: pa.Table) -> pa.Table:
        seen = sum((trigram_counts(t) > 0).astype(np.float64) for t in group["text"].to_pylist())
        return pa.table({"n": [group.num_rows], "seen": [seen]})

    counted = sample.groupBy("lang").applyInArrow(frequencies, "n long, seen array<double>").collect()
    total = sum(r["n"] for r in counted)
    weights = np.log((1 + total) / (1 + sum((np.array(r["seen"]) for r in counted), np.zeros(BINS)))).astype(np.float32)

    def centroids(group: pa.Table) -> pa.Table:
        texts = sorted(group["text"].to_pylist(), key=lambda t: (zlib.crc32(t.encode("utf-8", "replace")), t))
        counts = np.array([trigram_counts(t) for t in texts])
        rows = unit(counts * weights)
        found = cluster(rows[::2], k)
        floors = lowest_cosines((rows[1::2] @ found.T).max(axis=1), size_class(counts[1::2]))
        return pa.table({"lang": [group["lang"][0].as_py()] * len(found), "centroid": list(found.astype(np.float64)),
                         "floors": [floors] * len(found)})

    rows = sorted(sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid array<double>, floors array<double>").collect())
    return LanguageModel([r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32).reshape(-1, BINS),
                         weights, np.array([r["floors"] for r in rows]).reshape(-1, SIZES))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document, and ``lang_pred, score, rejected`` (which replace
    columns of those names), from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0 and rejected; equal texts get
    equal results.
    """
    own = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    kept = [c for c in keep if c not in own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = list(zip(*model.predict([t or "" for t in part.column("text").to_pylist()])))
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *map(pa.array, found, own.values())], [*kept, *own])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.select(*kept).dtypes)
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, f"{schema}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from a model that never saw a fifth of them, the
    held-out rows, so that its accuracy can be read off the result."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
