"""Approximate nearest neighbours over a sharded, robust-pruned directed graph.

Vectors are dealt into shards of bounded size. In each shard every vector gets a few outgoing
edges: a greedy search from the middle of the shard proposes the vectors it meets, and pruning
keeps a near one only if it isn't much nearer to a neighbour already kept. That leaves short and
long edges in all directions, along which a beam search reaches the nearest vectors in few steps.

Equal vectors are one node that carries the smallest ids of its copies; more copies than are asked
for can never be among the nearest, so a vector that fills a third of the table costs one node.
Queries come in blocks, and each pair of block and shard is searched in a task of its own.

Graphs are built and searched on vectors relative to the middle of their shard, so single precision tells
near vectors apart wherever they lie. The distances returned are those of the vectors as given, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.llm.tables import table
from tgraph.session import materialize

NEIGHBOURS = 10
SHARD_VECTORS = 4000
#: Every shard is sent once to each block of so many queries, which are then searched ``SEARCHED`` at a time.
BLOCK_QUERIES = 20_000
SEARCHED = 2000
DEGREE = 32
BUILD_BEAM = 48
BEAM = 160
#: Nodes of the beam whose edges are followed in one step.
EXPANDED = 4
#: An edge is dropped if the kept neighbour is this many times nearer to its end than the node is.
RELAXED = 1.2
BUILD_BATCH = 500


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Indices of the nearest vectors found for each query, nearest first, padded by -1. All
    queries take their steps together."""
    b = len(queries)
    row = np.arange(b)[:, None]
    norms = np.square(vectors).sum(axis=1)
    seen = np.zeros((b, len(vectors) + 1), bool)
    seen[:, [start, -1]] = True
    found = np.full((b, beam), -1)
    far = np.full((b, beam), np.inf, np.float32)
    done = np.ones((b, beam), bool)
    found[:, 0], far[:, 0], done[:, 0] = start, norms[start] - 2 * queries @ vectors[start], False
    while not done.all():
        picks = np.argsort(done, axis=1, kind="stable")[:, :EXPANDED]
        ends = np.where(done[row, picks][:, :, None], -1, edges[found[row, picks]]).reshape(b, -1)
        done[row, picks] = True
        ends.sort(axis=1)
        ends[:, 1:][ends[:, 1:] == ends[:, :-1]] = -1
        ends[seen[row, ends]] = -1
        seen[row, ends] = True
        of, at = np.nonzero(ends >= 0)
        new = ends[of, at]
        new_far = np.full(ends.shape, np.inf, np.float32)
        new_far[of, at] = norms[new] - 2 * np.einsum("ij,ij->i", vectors[new], queries[of])
        found, far, done = np.hstack([found, ends]), np.hstack([far, new_far]), np.hstack([done, ends < 0])
        best = np.argsort(far, axis=1)[:, :beam]
        found, far, done = found[row, best], far[row, best], done[row, best]
    return found


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` edges for each node, chosen from its options (b, c; -1 for none)."""
    row = np.arange(len(nodes))
    options = np.sort(options, axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    options[options == nodes[:, None]] = -1
    ends = vectors[options] - vectors[nodes][:, None]
    far = np.square(ends).sum(axis=2)
    between = far[:, :, None] + far[:, None] - 2 * (ends @ ends.transpose(0, 2, 1))
    far[options < 0] = np.inf
    kept = np.full((len(nodes), DEGREE), -1)
    for slot in range(DEGREE):
        pick = np.argmin(far, axis=1)
        alive = np.isfinite(far[row, pick])
        if not alive.any():
            break
        kept[alive, slot] = options[row, pick][alive]
        far[RELAXED ** 2 * between[row, pick] <= far] = np.inf
        far[row, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (n, DEGREE; -1 for none) and the start node of a search. Vectors join the graph in
    batches that at most double it, each found from the start over the edges made so far."""
    n = len(vectors)
    start = int(np.argmin(np.square(vectors - vectors.mean(axis=0)).sum(axis=1)))
    order = np.random.default_rng(0).permutation(n)
    order = np.r_[start, order[order != start]]
    edges = np.full((n, DEGREE), -1)
    at = 1
    while at < n:
        nodes = order[at:at + min(at, BUILD_BATCH)]
        at += len(nodes)
        met = beam_search(vectors, edges, start, vectors[nodes], BUILD_BEAM)
        edges[nodes] = robust_prune(vectors, nodes, met)
        ends, sources = edges[nodes].ravel(), np.repeat(nodes, DEGREE)
        by_end = np.argsort(ends, kind="stable")[(ends < 0).sum():]
        targets, first, counts = np.unique(ends[by_end], return_index=True, return_counts=True)
        turn = np.arange(len(by_end)) - np.repeat(first, counts)
        back = np.full((len(targets), counts.max(initial=0)), -1)
        back[np.repeat(np.arange(len(targets)), counts), turn] = sources[by_end]
        joined = -np.sort(-np.hstack([edges[targets], back]), axis=1)
        edges[targets] = joined[:, :DEGREE]
        sizes = (joined >= 0).sum(axis=1)
        full = np.argsort(sizes)[(sizes <= DEGREE).sum():]
        for some in (full[i:i + 128] for i in range(0, len(full), 128)):  # of similar width
            edges[targets[some]] = robust_prune(vectors, targets[some], joined[some, :sizes[some[-1]]])
    return edges, start


def centred(vectors: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return (vectors - middle).astype(np.float32)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector array<float>`` of the rows that can be compared: not null, not zero, and
    without null or non-finite components."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<float>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def build_index(points: DataFrame, copies: int) -> DataFrame:
    """The graphs of all shards: ``size, shard, start, node, vector, ids, edges``. ``points`` comes
    from ``usable_vectors``; of equal vectors the ``copies`` smallest ids are kept, and repeated rows count once."""
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = materialize(points.withColumn("place", place).where(F.col("place") <= copies)
                           .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = distinct.count() // SHARD_VECTORS + 1
    schema = "size int, shard long, start int, node int, vector array<float>, ids array<long>, edges array<int>"

    def link(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        vectors = np.stack(group["vector"].to_numpy())
        edges, start = build_graph(centred(vectors, vectors.mean(axis=0, dtype=np.float64)))
        size, shard = (k.as_py() for k in key)
        n = len(vectors)
        return pa.table({"size": pa.array([size] * n, pa.int32()), "shard": pa.array([shard] * n, pa.int64()), "start": pa.array([start] * n, pa.int32()),
                         "node": pa.array(range(n), pa.int32()), "vector": group["vector"], "ids": group["ids"],
                         "edges": pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))})

    dealt = distinct.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return materialize(dealt.groupBy("size", "shard").applyInArrow(link, schema), "graph")


def search(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for each query but itself, by
    Euclidean distance in double precision, ties by the smaller id. Repeated rows count once, on both sides;
    rows that share an id but not a vector are compared as different vectors. Without vectors or queries there are no rows."""
    queries = queries.distinct()
    blocks = queries.count() // BLOCK_QUERIES + 1
    # the aliases tell the two sides of the cogroup apart, which both stem from the index
    shards = index.select(F.col("size").alias("size"), F.col("shard").alias("shard")).distinct()
    asked = (queries.select("vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .join(shards, "size"))
    searched = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def nearest(nodes: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if nodes.num_rows and block.num_rows:
            nodes = nodes.sort_by("node")
            vectors, edges = (np.stack(nodes[c].to_numpy()) for c in ("vector", "edges"))
            ids, own_ids = nodes["ids"].to_pylist(), block["vec_id"].to_pylist()
            queries = np.stack(block["vector"].to_numpy())
            middle = vectors.mean(axis=0, dtype=np.float64)
            near, asked_for = centred(vectors, middle), centred(queries, middle)
            met = np.concatenate([beam_search(near, edges, nodes["start"][0].as_py(), asked_for[at:at + SEARCHED], BEAM)
                                  for at in range(0, len(queries), SEARCHED)])
            for own, query, hits in zip(own_ids, queries.astype(np.float64), met):
                hits = hits[hits >= 0][:2 * k]
                scores = np.sqrt(np.square(vectors[hits].astype(np.float64) - query).sum(axis=1)).tolist()
                pairs = sorted((s, i) for s, hit in zip(scores, hits.tolist()) for i in ids[hit] if i != own)
                found += [(own, i, s) for s, i in pairs[:k]]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    keys = ("size", "shard", "block")
    hits = searched.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(nearest, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one, searched among all."""
    points = usable_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return search(build_index(points, NEIGHBOURS + 1), points.where("vec_id % 100 = 0"))
