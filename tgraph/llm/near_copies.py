"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with SuperMinHash.

A SuperMinHash signature gives each shingle one random order of all places and the ranks 0, 1, 2, ...
along it. A place keeps the smallest rank (plus a random fraction) that any shingle has there. As the
ranks of a shingle are all different, places repeat less of the same chance than in independent
permutations, and no shingle need go on once every place holds a rank below its next one.

Two documents share a place with a probability equal to their similarity. Places are banded by four:
of 32 bands, two documents of similarity 0.85 share none but once in 10^10 pairs. Documents with equal
sets are one node, so copies cost no more than one document. Then links are looked for in two steps.

1. Every node is compared with one other, the first one of a bucket it lies in. This joins large groups
   of near copies at the cost of one comparison each. Nodes of large buckets that hold several groups
   take more turns, in other orders, as long as most comparisons find a link.
2. Buckets whose nodes all lie in one group by now can add nothing. In the others, nodes of different
   groups are compared: pair by pair in small buckets; in those of more than ``BUCKET`` nodes, which frequent
   passages fill, block by block. There a matrix product counts the shingles that each two nodes share,
   and only as many links as join a group leave the task. No bucket is capped.

Each link is confirmed on the full sets, and linked nodes form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.llm.components import components
from tgraph.llm.near_duplicates import shingle_hashes
from tgraph.llm.tables import small_side, table, with_row_key
from tgraph.operators import skew
from tgraph.session import discard, materialize

SHINGLE_WORDS = 5
#: Smallest similarity of a link, in percent.
SIMILARITY = 85
BANDS = 32
BAND_PLACES = 4
PLACES = BANDS * BAND_PLACES
BUCKET = 64
#: Nodes of a large bucket are compared in blocks of so many shingles; each node counts as ``NODE`` more.
BLOCK_SHINGLES = 200_000
NODE = 100
#: Two documents at the limit share 17 bands on average, and fewer than this once in 10^9 pairs.
SHARED_BANDS = 2
#: So many shingles are ranked at a time.
BLOCK = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def super_minhash(shingles: np.ndarray, owners: np.ndarray, documents: int, places: int = PLACES) -> np.ndarray:
    """Signatures, one row per document, of the shingles that each owns (``owners`` has their rows).

    Signatures of parts of a document give that of the whole by their minimum, place by place.
    """
    ranks = np.full((documents, places), np.inf)
    orders = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.uint32), (len(shingles), 1))
    active = np.arange(len(shingles))
    for step in range(places):
        drawn = mix(shingles[active] + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        other = step + (drawn >> np.uint64(40)).astype(np.int64) % (places - step)
        place = orders[active, other]
        orders[active, other] = orders[active, step]
        fraction = (drawn & np.uint64((1 << 40) - 1)).astype(np.float64) / (1 << 40)
        np.minimum.at(ranks.reshape(-1), owners[active] * places + place, step + fraction)
        active = active[(ranks.max(axis=1) >= step + 1)[owners[active]]]
        if not len(active):
            break
    return ranks


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set of hashes; infinite for an empty one. Works through ``BLOCK`` hashes at a time."""
    found = np.full((len(sets), PLACES), np.inf)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    for at in range(0, len(shingles), BLOCK):
        part = owners[at:at + BLOCK]
        first = part[0]
        rows = slice(first, part[-1] + 1)
        found[rows] = np.minimum(found[rows], super_minhash(shingles[at:at + BLOCK], part - first, part[-1] + 1 - first))
    return found


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """One number per band of each signature, also different between bands."""
    parts = ranks.view(np.uint64).reshape(len(ranks), BANDS, BAND_PLACES)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_PLACES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) ^ parts[:, :, i])
    return keys.view(np.int64)


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(text or "", SHINGLE_WORDS))


def sketches(rows: DataFrame) -> DataFrame:
    """``row_key, doc_id, n_shingles, digest, bands`` of every row; equal sets have equal digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingle_set(t.as_py()) for t in batch["text"]]
                keys = band_keys(signatures(sets))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"], batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), bands],
                    ["row_key", "doc_id", "n_shingles", "digest", "bands"])

    return rows.select("row_key", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "row_key long, doc_id long, n_shingles long, digest binary, bands array<long>")


def texts_of(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """``row_key, text`` of the rows whose key is in ``keys``."""
    wanted = materialize(keys.distinct(), "keys")
    return materialize(rows.select("row_key", "text").join(small_side(wanted), "row_key", "left_semi"), "texts")


def confirmed(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of row keys whose full sets are similar enough. A row that is part of very many
    pairs is spread over as many tasks as they ask for."""
    pairs = materialize(pairs, "pairs")
    texts = texts_of(pairs.select(F.col("a").alias("row_key")).union(pairs.select("b")), rows)
    hubs = materialize(skew.hubs(pairs.groupBy("b").count(), "b", "count", 1000), "hubs")
    joined = pairs.join(texts.withColumnsRenamed({"row_key": "a", "text": "text_a"}), "a")
    joined = skew.lookup(joined, "b", texts.withColumnRenamed("text", "text_b"), "row_key", hub_ids=hubs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                if b != last:
                    last, other = b, shingle_set(text_b.as_py())
                one = shingle_set(text_a.as_py())
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= SIMILARITY * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = materialize(joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "confirmed")
    discard(texts, pairs, hubs)
    return found


def unsettled(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, n_shingles, key, root, members`` of the buckets that hold more than one group."""
    rows = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_keys = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
    return rows.join(open_keys.where("low < high").select("key", "members"), "key")


def first_of_buckets(rows: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a, b``: each node with the first node of one of its buckets that is of another group. The order
    of nodes is another one each ``turn``."""
    order = F.xxhash64("node", F.lit(turn))
    first = rows.groupBy("key").agg(F.min(F.struct(order.alias("order"), F.col("node").alias("b"), F.col("root").alias("b_root"))).alias("first"))
    return (rows.join(first, "key").where(F.col("root") != F.col("first.b_root"))
            .groupBy(F.col("node").alias("a")).agg(F.min("first")["b"].alias("b")))


def pairs_between_groups(rows: DataFrame, shared: int = 1) -> DataFrame:
    """Pairs ``a, b`` of nodes that share ``shared`` buckets, lie in different groups, and are near enough in size."""
    one, other = (rows.select("key", F.col("node").alias(c), F.col("root").alias(f"{c}_root"), F.col("n_shingles").alias(f"{c}_n")) for c in "ab")
    fits = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * SIMILARITY
    pairs = one.join(other, "key").where((F.col("a") < F.col("b")) & (F.col("a_root") != F.col("b_root")) & fits)
    return pairs.groupBy("a", "b").count().where(F.col("count") >= shared).select("a", "b")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[codes] > 1
    owners, codes = owners[shared], (np.cumsum(uses > 1) - 1)[codes[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((uses > 1).sum()), 4096):
        part = (codes >= first) & (codes < first + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[owners[part], codes[part] - first] = 1
        common += has @ has.T
    return common


def block_links(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all similar nodes of each bucket. ``texts`` has the text of each ``row_key``."""
    by_size = Window.partitionBy("key").orderBy("n_shingles", "node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block = F.floor(F.sum(F.col("n_shingles") + NODE).over(by_size) / BLOCK_SHINGLES).cast("int")
    placed = rows.select("key", "node", "n_shingles", block.alias("block"))
    last = placed.groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    dealt = (placed.join(last, "key").select("*", other).where((F.col("last") == 0) | (F.col("block") != F.col("other")))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("node").alias("row_key")))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["row_key"].to_numpy()
        sets = [shingle_set(t.as_py()) for t in table["text"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        common = common_shingles(sets)
        found = [np.empty((2, 0), np.int64)]
        for i in range(len(sets)):
            near = np.flatnonzero((100 + SIMILARITY) * common[i, :i].astype(np.float64) >= SIMILARITY * (sizes[i] + sizes[:i]))
            found.append(np.stack([np.full(len(near), i), near]))
        first, joined = chains(*np.concatenate(found, axis=1), len(sets))
        return pa.table({"a": nodes[first], "b": nodes[joined]})

    links = dealt.join(texts, "row_key").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")
    return materialize(links.distinct(), "block-links")


def chains(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the first place of each group to its others; links ``a, b`` between ``size`` places make the groups."""
    label = np.arange(size)
    while len(a):
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            break
    joined = np.flatnonzero(label != np.arange(size))
    return label[joined], joined


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    ``n_shingles`` counts the different runs of five words (of all words, if there are fewer), and
    ``component_id`` is the smallest ``doc_id`` that can be reached over links; its document is ``kept``.
    Null, empty and blank texts have no shingles and are linked with nothing. Repeated rows are in one
    group; rows without a ``doc_id`` count in groups but never name one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = with_row_key(docs.select("doc_id", "text"))
    marked = materialize(sketches(rows), "sketches")
    classes = materialize(marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row_key").alias("node"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    buckets = classes.select("node", "n_shingles", F.explode("bands").alias("key"))
    nothing = spark.range(0)
    links, roots = nothing.select(F.col("id").alias("a"), F.col("id").alias("b")), nothing.select(F.col("id").alias("node"), F.col("id").alias("root"))
    left = materialize(unsettled(buckets, roots), "unsettled")
    texts = texts_of(left.select(F.col("node").alias("row_key")), rows)  # no other text is needed from here on
    turn, worth_it = 0, True
    while worth_it:
        crowded = left.where(F.col("members") > BUCKET) if turn else left
        proposals = materialize(first_of_buckets(crowded, turn), "proposals")
        found = confirmed(proposals, texts)
        worth_it = 2 * found.count() > proposals.count()
        links, turn = links.union(found), turn + 1
        roots = materialize(components(links), "roots")
        discard(left, proposals)
        left = materialize(unsettled(buckets, roots), "unsettled")

    links = links.union(confirmed(pairs_between_groups(left.where(F.col("members") <= BUCKET), SHARED_BANDS), texts))
    large = left.where(F.col("members") > BUCKET)
    if not large.isEmpty():
        links = links.union(block_links(large, texts_of(large.select(F.col("node").alias("row_key")), texts)))

    named = classes.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("digest", "component_id")
    alone = marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = marked.where("n_shingles > 0").select("doc_id", "n_shingles", "digest").join(named, "digest").drop("digest")
    return grouped.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies of the whole document table."""
    return near_copy_groups(table(spark, folder, "documents"))
