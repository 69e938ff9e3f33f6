"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of its word
shingles. Fingerprints that differ in at most ``radius`` bits are linked, and linked documents
form groups.

Links are found without comparing all pairs. Every bit position gets a nonzero code of
``radius + 1`` bits, and table *v* hides the positions whose code has an even overlap with *v*.
At most ``radius`` codes never span the whole code space, so some *v* overlaps evenly with all
positions in which two near fingerprints differ: they agree on everything that table compares.
No near pair is missed, whatever the bits.

A table's bucket with more than ``BUCKET`` different fingerprints is dealt out again by the same
rule over the positions that it has not compared yet. That halves them each time, and after three
times at most 7 are free, so a bucket cannot hold more than 128 fingerprints: no bucket ever needs
a cap. Inside a bucket only as many links as join it together are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.llm.components import components
from tgraph.llm.tables import id_and_text, table
from tgraph.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BUCKET = 512

BITS = 64
#: For each value of a byte, its eight bits from the highest.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACES = np.arange(0, 8 * 256, 256)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of all words if there are fewer."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    joined, stops, hashed = b" ".join(found), ends[min(words, len(found)) - 1:].tolist(), xxhash.xxh64_intdigest
    return np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))


def majority_bits(hashes: np.ndarray) -> int:
    """The fingerprint with a 1 where over half of the hashes have one; 0 for no hashes. Byte
    values are counted first, so the cost per hash is 8 counts and not 64."""
    values = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + BYTE_PLACES
    counts = np.bincount(values.ravel(), minlength=8 * 256).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ BYTE_BITS * 2 > len(hashes)).ravel()).tobytes(), "big", signed=True)


def document_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint long`` (the 64 bits as a signed number). Null and empty texts have
    fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(shingle_hashes(t.as_py(), words)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks of compared positions, one per table, over the positions set in ``free``."""
    tables = 2 ** (radius + 1) - 1
    codes = {i: k % tables + 1 for k, i in enumerate(i for i in range(BITS) if free >> i & 1)}
    return [sum(1 << i for i, code in codes.items() if (code & v).bit_count() % 2) for v in range(1, tables + 1)]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def link_runs(starts: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near values within each run of a sorted array. ``starts`` has the start
    of each run and, at the end, the length of the array."""
    sizes = np.diff(starts)
    left = np.repeat(starts[1:], sizes) - np.arange(len(values))
    label = np.arange(len(values))
    at, step, pairs = np.flatnonzero(left > 1), 1, []
    while len(at):
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= radius]
        pairs.append(np.stack([near, near + step]))
        step += 1
        at = at[left[at] > step]
    a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            break
    joined = np.flatnonzero(label != np.arange(len(values)))
    return label[joined], joined


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits of each other, directly or
    by a chain of such steps. ``fingerprints`` has distinct, non-null longs in ``fingerprint``."""
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = []
    free_sets = [(0, 2 ** BITS - 1)]
    while free_sets:
        masks = {signed(done): [signed(done | m) for m in covering_masks(free, radius)] for done, free in free_sets}
        chosen = F.lit(None).cast("array<long>")
        for done, each in masks.items():
            chosen = F.when(F.col("mask") == done, F.array(*map(F.lit, each))).otherwise(chosen)
        dealt = (rows.select("fingerprint", F.explode(chosen).alias("mask"))
                 .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
                 .repartition("mask", "key").sortWithinPartitions("mask", "key"))
        out = materialize(dealt.mapInArrow(_bucket_links(radius), "a long, b long, mask long"), "bucket-links")
        found.append(out.where("mask is null").select("a", "b"))
        rows = out.where("mask is not null").select(F.col("a").alias("fingerprint"), "mask")
        free_sets = [(m := r["mask"] % 2 ** BITS, 2 ** BITS - 1 - m) for r in rows.select("mask").distinct().collect()]
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _bucket_links(radius: int):
    """Reads fingerprints sorted by bucket and gives the links of each bucket, or, with its mask,
    every fingerprint of a bucket that is too large to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, large = np.empty((3, 0), np.int64), None
        for batch in batches:
            new = np.stack([batch[c].to_numpy() for c in ("mask", "key", "fingerprint")])
            if large is not None:
                same = int(np.argmin(np.r_[(new[:2] == large[:, None]).all(axis=0), False]))
                yield _rows(new[2, :same], None, new[0, :same])
                new, large = new[:, same:], large if same == new.shape[1] else None
            rest = np.concatenate([rest, new], axis=1)
            if not rest.shape[1]:
                continue
            starts = np.r_[0, np.flatnonzero((np.diff(rest[:2]) != 0).any(axis=0)) + 1]
            last = int(starts[-1])
            if rest.shape[1] - last > BUCKET:
                large = rest[:2, -1].copy()
                yield from _compare(rest, np.r_[starts, rest.shape[1]], radius)
                rest = rest[:, :0]
            else:
                yield from _compare(rest[:, :last], starts, radius)
                rest = rest[:, last:]
        yield from _compare(rest, np.array([0, rest.shape[1]]), radius)

    return run


def _compare(rows: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    big = np.repeat(np.diff(starts) > BUCKET, np.diff(starts))
    yield _rows(rows[2, big], None, rows[0, big])
    sizes = np.diff(starts)
    a, b = link_runs(np.r_[0, np.cumsum(sizes[sizes <= BUCKET])], rows[2, ~big], radius)
    yield _rows(rows[2, ~big][a], rows[2, ~big][b], None)


def _rows(a: np.ndarray, b: np.ndarray | None, mask: np.ndarray | None) -> pa.RecordBatch:
    columns = [pa.nulls(len(a), pa.int64()) if c is None else pa.array(c) for c in (a, b, mask)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "mask"])


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links. Copies share one
    fingerprint and count as one node, so a group of copies costs no more than a single document.
    Null, empty and blank texts have fingerprint zero and are linked by it like any others; an
    empty table gives no rows.
    """
    marked = materialize(document_fingerprints(docs, words), "fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = components(near_links(classes, radius)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates of the whole document table."""
    return near_duplicate_groups(table(spark, folder, "documents"))
