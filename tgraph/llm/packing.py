"""Packing of tokenised documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: documents are only counted by length, lengths are
placed longest first, each into the open packs with the most free room, and packs that look alike
are kept as one group with a count. The outcome is a short list of placements ("the documents of
length 700 with ranks 1200 to 1900 start at offset 3000 of sequences 88 to 788"), which is joined
back to the documents by their rank within their length. The histogram has at most as many rows
as a sequence has tokens, and a group is revisited only after its room has at least halved, so the
placements stay below ``36 * size`` rows (with ``size`` 4096: 150,000) however large the corpus is.

Documents longer than a sequence are cut into full sequences and a remainder. Only when the last
pack of all would stay mostly empty does padding show, which matters in tiny corpora alone.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.llm.bpe import share_file, shared_codec, vocabulary_path
from tgraph.llm.tables import id_and_text, table
from tgraph.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Pieces are ranked in blocks of about this many rows.
RANKED_ROWS = 50_000


def token_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, path: str | None = None) -> DataFrame:
    """The ids of every document and ``end_id`` after them, in pieces of at most ``size`` ids:
    ``doc_id, start, length, ids_crc32, doc_tokens``. An empty text is the end id alone."""
    name = share_file(docs.sparkSession, vocabulary_path(path))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(name)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), codec.encode_all(batch["text"].to_pylist())):
                ids.append(end_id)
                data = memoryview(np.asarray(ids, dtype="<u4")).cast("B")
                for start in range(0, len(ids), size):
                    stop = min(start + size, len(ids))
                    rows.append((doc_id, start, stop - start, zlib.crc32(data[4 * start:4 * stop]), len(ids)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
        codec.forget()

    return id_and_text(docs).mapInArrow(run, schema)


def place_lengths(histogram: dict[int, int], size: int) -> np.ndarray:
    """Placements for a length histogram, one row each: length, first rank, documents per pack,
    first sequence id, first offset; sorted by length and first rank.

    A group of packs is (free room, first sequence id, number of packs); the heap gives the group
    with the most room, which is the shortest pack. A pack takes as many documents of the current
    length as it holds before the next pack is begun.
    """
    packs: list[tuple[int, int, int]] = []
    rows, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                free, first, count = heapq.heappop(packs)
                free = -free
            else:
                free, first, count = size, sequences, -(-left // (size // length))
                sequences += count
            fits = free // length
            full = min(count, left // fits)
            each, used = (fits, full) if full else (left, 1)
            rows.append((length, rank, each, first, size - free))
            rank += each * used
            left -= each * used
            if free > each * length:
                heapq.heappush(packs, (each * length - free, first, used))
            if count > used:
                heapq.heappush(packs, (-free, first + used, count - used))
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, counted from 0 among the pieces of equal length. Each length is ranked in
    blocks and shifted by the sizes of the blocks before, so a common length is no single task."""
    blocks = max(1, pieces.count() // RANKED_ROWS)
    keyed = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = keyed.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("length", "block").orderBy("doc_id", "start")
    return (keyed.withColumn("place", F.row_number().over(inside) - 1).join(shifts, ["length", "block"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("block", "place", "shift"))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``. Sequences
    are numbered from 0 and filled from offset 0 without gaps; equal rows are placed each."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placements = place_lengths(histogram, size)
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = placements[:, 0] << 44 | placements[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            row = placements[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            pack, place = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(row[:, 3] + pack), pa.array(row[:, 4] + place * length)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in [*pieces.dtypes, ("sequence_id", "long"), ("offset", "long")])
    return ranked_by_length(pieces).select(*columns, "rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, path: str | None = None) -> DataFrame:
    """Tokenise documents and pack them; one row per piece with its place.

    Null and empty texts are packed as the end id alone, repeated rows each, and an empty table
    gives no rows. Other columns of ``docs`` are not read.
    """
    return pack_pieces(materialize(token_pieces(docs, size, end_id, path), "pieces"), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole document table into training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))
