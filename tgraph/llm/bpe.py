"""Byte-pair encoding and decoding with a public vocabulary file, on whole texts.

A word is encoded over a contiguous row of its parts and, beside it, the merge rank of every
adjacent pair. The smallest rank is found by a scan, the boundary there is deleted and the two
neighbouring ranks are looked up again, until no pair can be merged. Words are short, so this beats
any priority queue, and thousands of words take each step together as rows of one array. Only words
longer than ``SHORT_WORD`` symbols use a heap.

Each distinct word is encoded once until ``CACHED_WORDS`` are known; then they are forgotten, which
bounds memory and changes no result.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tgraph.llm.tables import id_and_text, release_memory, table

VOCABULARY = "word_bpe_49k.json"
SHORT_WORD = 64
CACHED_WORDS = 200_000
#: Words that are encoded together.
ROWS = 4096
#: Texts of these characters are in normal form C, and Python's letter classes are the vocabulary's.
NOT_LATIN = re.compile(r"[^\t\n\r -~\xa0-\xac\xae-\u024f]")
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|[^\w\s]+(?:_+[^\w\s]*)*|_+(?:[^\w\s]+_*)*")


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: Latin-1's
    own where it is visible, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(free)) for b in range(256)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary with word-end marks and lower-casing.

    ``encode`` gives the ids as ``array('I')``; ``decode`` joins the tokens' texts by a space.
    Special tokens that occur in a text keep their own id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols() | {ord("\n"): "\n"}  # which separates words while they are translated
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: t for t, i in {**self.ids, **self.special}.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        rules = Tokenizer.from_file(path)
        self.normalize, self.split_words = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.pairs, self.pair_ranks, self.merged = self._pair_table()
        self.inner, self.last = (np.array([self.ids.get(chr(c) + end, -1) for c in range(0x200)]) for end in ("", self.end))
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words seen so far."""
        self.encoded: dict[str, bytes] = {}

    def _pair_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of ids that can be merged, ascending, with their ranks; and the merged id by rank."""
        pairs = np.array([self.ids[a] << 16 | self.ids[b] for a, b in self.ranks] + [1 << 40])
        order = np.argsort(pairs)
        return pairs[order], order, np.array([self.ids[a + b] for a, b in self.ranks])

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, a printable character for each byte. Other
        scripts than Latin are classed by the tokenizers library, as its Unicode tables count."""
        if NOT_LATIN.search(text):
            return [w for w, _ in self.split_words(self.normalize(text))]
        found = LATIN_WORDS.findall(text.lower())
        if text.isascii() or not found:
            return found
        return "\n".join(found).encode().decode("latin-1").translate(self.symbols).split("\n")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; the number of merges where there is none."""
        pair = left << 16 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.merged))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, of 1 to ``SHORT_WORD`` symbols, as unsigned 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(sizes.max() + 1)
        inside = columns < sizes[:, None]
        parts = np.full(inside.shape, -1)
        symbols = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        parts[inside] = self.inner[symbols]
        row, never = np.arange(len(words)), len(self.merged)
        parts[row, sizes - 1] = self.last[symbols[np.cumsum(sizes) - 1]]
        ranks = np.full(inside.shape, never)
        ranks[:, :-1][inside[:, 1:]] = self._rank(parts[:, :-1][inside[:, 1:]], parts[:, 1:][inside[:, 1:]])
        while True:
            at = ranks[row].argmin(axis=1)
            open_ = ranks[row, at] < never
            row, at = row[open_], at[open_]
            if not len(row):
                break
            new = self.merged[ranks[row, at]]
            after = np.minimum(columns + (columns > at[:, None]), columns[-1])
            parts[row] = np.take_along_axis(parts[row], after, axis=1)
            ranks[row] = np.take_along_axis(ranks[row], np.minimum(columns + (columns >= at[:, None]), columns[-1]), axis=1)
            parts[row, at] = new
            right, left = parts[row, at + 1], parts[row, at - 1]
            ranks[row, at] = np.where(right < 0, never, self._rank(new, right))
            ranks[row[at > 0], at[at > 0] - 1] = self._rank(left, new)[at > 0]
        used = parts >= 0
        data, ends = parts[used].astype("<u4").tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_long(self, word: str) -> bytes:
        """The same merges in the same order, the next one taken from a heap."""
        text = word + self.end
        bounds = [*range(len(word)), len(text)]
        after = dict(zip(bounds, bounds[1:]))
        before = {b: a for a, b in after.items()}
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            b = after[a]
            if b in after and (rank := self.ranks.get((text[a:b], text[b:after[b]]))) is not None:
                heapq.heappush(heap, (rank, a, b, after[b]))

        for a in bounds[:-1]:
            offer(a)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after.get(a) != b or after.get(b) != c:
                continue
            del after[b]
            after[a], before[c] = c, a
            offer(a)
            if a in before:
                offer(before[a])
        return array("I", [self.ids[text[a:after[a]]] for a in bounds[:-1] if a in after]).tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.encoded) > CACHED_WORDS:
            self.forget()
        new = sorted(words.difference(self.encoded), key=len)
        short = bisect.bisect_right(new, SHORT_WORD, key=len)
        for some in (new[i:min(i + ROWS, short)] for i in range(0, short, ROWS)):
            self.encoded.update(zip(some, self.encode_words(some)))
        self.encoded.update((w, self._encode_long(w)) for w in new[short:])

    def encode_all(self, texts: Sequence[str]) -> Iterator[array]:
        """The ids of each text. The new words of a few hundred texts are encoded together."""
        for at in range(0, len(texts), 400):
            split = [[part if part in self.special else self.words(part)
                      for part in (self.split_special.split(t) if "<|" in t else [t])] for t in texts[at:at + 400]]
            self._learn({w for parts in split for part in parts if isinstance(part, list) for w in part})
            for parts in split:
                yield array("I", b"".join(b"".join(map(self.encoded.__getitem__, p)) if isinstance(p, list)
                                          else array("I", [self.special[p]]).tobytes() for p in parts))

    def encode(self, text: str) -> array:
        return next(self.encode_all([text]))

    def decode(self, ids: array) -> str:
        return " ".join(map(self.texts.__getitem__, ids))


_codec = functools.lru_cache(maxsize=2)(BytePairCodec)


def share_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to open it by there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shared_codec(name: str) -> BytePairCodec:
    """The codec of a file sent by ``share_file``, one per Python worker."""
    return _codec(SparkFiles.get(name))


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids array<int>, decoded string`` of every text.

    Null and empty texts give no ids and an empty string; repeated rows are encoded each.
    """
    name = share_file(docs.sparkSession, vocabulary_path(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(name)
        for batch in batches:
            ids = list(codec.encode_all(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])
        codec.forget()
        release_memory()

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Number of ids of every text, and SHA-256 digests of its ids and of the text decoded from
    them. The digests are taken beside the encoder, so ids never travel to the JVM."""
    name = share_file(docs.sparkSession, vocabulary_path(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(name)
        digits = [str(i) for i in range(max(codec.texts) + 1)]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids in codec.encode_all(batch["text"].to_pylist()):
                counts.append(len(ids))
                ids_sha.append(digest(" ".join(map(digits.__getitem__, ids))))
                text_sha.append(digest(codec.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        codec.forget()
        release_memory()

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's encoding, to compare tokenisations between releases."""
    return encoding_digests(table(spark, folder, "documents"))
