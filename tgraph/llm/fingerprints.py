"""SimHash fingerprints of documents, their likeness, and search within a Hamming radius.

Every distinct term of a text, a pair of neighbouring words, is hashed to 256 bits. Each bit votes
for one or zero with the term's weight, and the fingerprint holds the winners. Two fingerprints
agree in about ``1 - angle / 180`` of their bits, where the angle is that of the weighted term
vectors: half for unrelated texts, all for equal ones.

Near fingerprints are found over permuted block tables. The bits are cut into one block more than
the radius, and table *i* brings block *i* to the front: fingerprints within the radius differ in
fewer places than there are blocks, so they share the front block of at least one table.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.llm.tables import id_and_text, table
from tgraph.session import materialize

BITS = 256
RADIUS = 7
#: Odd multipliers that derive independent 64-bit hashes of a term from one.
LANES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Weight of a term that occurs once; weights are whole numbers, whose sums are exact in any order.
ONCE = 16


@functools.lru_cache(maxsize=8)
def power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, which turn running sums over a
    text into a hash of each word that doesn't depend on where the word stands."""
    base = int(LANES[0])
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(length - 1, b, np.uint64)]) for b in (base, pow(base, -1, 2 ** 64)))


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct pairs of neighbouring words, and their weights: one plus the
    logarithm of the count, so that a repeated line does not outvote the rest."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(data > 32))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    powers, inverse = power_tables(1 << len(data).bit_length())
    sums = np.cumsum(powers[:len(data)] * data)
    hashed = (sums[ends - 1] - sums[starts - 1]) * inverse[starts]
    hashed = (hashed ^ hashed >> np.uint64(31)) * LANES[2]
    if len(hashed) > 1:
        hashed = (hashed[:-1] ^ hashed[:-1] >> np.uint64(29)) * LANES[0] + hashed[1:]
    terms, counts = np.unique(hashed, return_counts=True)
    return terms, np.rint(ONCE * (1 + np.log(counts))).astype(np.int64)


def fingerprint(text: str) -> np.ndarray:
    """The 256 bits as 32 bytes; all zero for a text without words."""
    terms, weights = weighted_terms(text)
    hashes = (terms[:, None] ^ terms[:, None] >> np.uint64(32)) * LANES
    hashes ^= hashes >> np.uint64(29)
    hashes *= LANES[1]
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255):  # so many ones fit into a byte
        votes += np.unpackbits(hashes[start:start + 255].view(np.uint8), axis=1).sum(axis=0, dtype=np.uint8)
    repeated = weights > ONCE
    votes = votes * ONCE + (weights[repeated] - ONCE) @ np.unpackbits(hashes[repeated].view(np.uint8), axis=1)
    return np.packbits(votes * 2 > weights.sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal bits."""
    return 1 - int(np.bitwise_count(a ^ b).sum()) / BITS


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (64 hex digits) of every document; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py()).tobytes().hex() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint string")


def near_fingerprints(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints within ``radius`` bits: ``fingerprint, near, distance``
    with ``fingerprint < near``, each pair once.

    Works on distinct fingerprints, so copies make no pairs; join the result back to ``marked`` for
    documents. Null fingerprints take no part. ``radius + 1`` must divide the 64 hex digits.
    """
    width = BITS // 4 // (radius + 1)
    words = [F.conv(F.substring("fingerprint", i, 8), 16, 10).cast("long").alias(f"w{i}") for i in range(1, 65, 8)]
    blocks = F.array(*(F.substring("fingerprint", i, width) for i in range(1, 65, width)))
    tables = marked.where("fingerprint is not null").select("fingerprint").distinct().select(
        "fingerprint", F.array(*words).alias("words"), blocks.alias("blocks"), F.posexplode(blocks).alias("table", "front"))
    a, b = tables.alias("a"), tables.alias("b")
    distance = functools.reduce(operator.add, (F.bit_count(F.col("a.words")[i].bitwiseXOR(F.col("b.words")[i])) for i in range(8)))
    first_shared = F.array_position(F.zip_with("a.blocks", "b.blocks", lambda x, y: x == y), True) - 1
    return (a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.front") == F.col("b.front"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (distance <= radius))
            .where(first_shared == F.col("a.table"))
            .select("a.fingerprint", F.col("b.fingerprint").alias("near"), distance.alias("distance")))


EDITED = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edit(text: str, mark: np.ndarray, after: str, after_mark: np.ndarray) -> dict:
    """Fingerprint ``text`` with its second half replaced by the beginning of ``after``."""
    cut = len(text) // 2
    edited = text[:len(text) - cut] + after[:cut]
    edited_mark = fingerprint(edited)
    return {"n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": mark.tobytes().hex(), "edited_fingerprint": edited_mark.tobytes().hex(),
            "near_edited": likeness(mark, edited_mark), "near_next": likeness(mark, after_mark)}


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each document beside itself with its second half replaced
    by the start of the next document (by ``doc_id``; the first follows the last).

    Documents are range-partitioned, so neighbours meet inside a task; only the outermost documents
    of each partition are paired afterwards. Null and empty texts have the fingerprint zero, rows
    with equal ``doc_id`` follow each other by text, and an empty table gives no rows.
    """
    schema = f"doc_id long, {EDITED}, part int, first_text string, last_text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                now = doc_id, text.as_py(), fingerprint(text.as_py())
                if held:
                    rows.append({"doc_id": held[0]} | compare_with_edit(*held[1:], *now[1:]))
                first, held = first or now, now
            yield pa.RecordBatch.from_pylist(rows, pa_schema)
        if held:
            yield pa.RecordBatch.from_pylist([{"doc_id": held[0], "part": part, "first_text": first[1], "last_text": held[1]}], pa_schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    pa_schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    found = materialize(id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                        .mapInArrow(run, schema), "edits")
    inner, ends = found.where("part is null"), found.where("part is not null")
    parts = sorted(r["part"] for r in ends.select("part").collect())
    if not parts:
        return inner.drop("part", "first_text", "last_text")
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")

    def run_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": r["doc_id"]} | compare_with_edit(r["last_text"], fingerprint(r["last_text"]), r["after"], fingerprint(r["after"]))
                    for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(pa_schema)[:7]))

    joined = (ends.select("doc_id", "last_text", "part").join(follows, "part")
              .join(ends.select(F.col("part").alias("next"), F.col("first_text").alias("after")), "next"))
    return inner.drop("part", "first_text", "last_text").union(
        joined.select("doc_id", "last_text", "after").mapInArrow(run_ends, f"doc_id long, {EDITED}"))


def document_fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the whole document table and measure how each fingerprint reacts to an edit."""
    return edit_sensitivity(table(spark, folder, "documents"))
