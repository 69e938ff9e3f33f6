"""Groups of spelling variants in the vocabulary of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A word's *form*
is its most frequent near word, if that is at least twice as frequent; following forms from word to
word leads to its *root*.

Near words have their first half or their last half in common, so words are dealt into lists by
either (the last half read backwards), once as the shorter and once as the longer word of a pair.
Each sorted list is scanned for the near words of each of its words. The scan keeps the band of the edit
matrix that can still lead to one edit, a row for each letter. Of the next word only the rows after
the prefix that it shares with the last one are worked out, and when a prefix already needs more than
one edit, all words that begin with it are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tgraph.session import discard, materialize

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as the word.
FORM_RATIO = 2
#: A task counts words until it holds so many different ones.
HELD_WORDS = 500_000
WORD = re.compile("[a-zÀ-ÿ]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: words of letters up to U+00FF with A-Z in lower case, long and frequent enough to be compared.
    A task adds up what it has read before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= MIN_LETTERS]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    words = texts.select(F.translate("text", UPPER, UPPER.lower()).alias("text")).mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def shared_prefix(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places ``i < j`` in a sorted list of different words that are one edit apart.

    A row of the edit matrix holds the edits between the first ``d`` letters of word ``j`` and the first
    ``d - 1``, ``d`` and ``d + 1`` letters of word ``i``.
    """
    shared = [0, *map(shared_prefix, words, words[1:])]
    for i, word in enumerate(words[:-1]):
        letters, size, j = f"{word}\0\0\0", len(word), i + 1
        rows = [(1, 0, 1)] * (shared[j] + 1)
        while j < len(words):
            other = words[j]
            del rows[shared[j] + 1:]
            depth = len(rows) - 1
            less, same, more = rows[-1]
            for letter in other[depth:]:
                depth += 1
                a = less + (letter != letters[depth - 2])
                if same < a:
                    a = same + 1
                b = same + (letter != letters[depth - 1])
                if more < b:
                    b = more + 1
                if a < b:
                    b = a + 1
                c = more + (letter != letters[depth])
                if b < c:
                    c = b + 1
                less, same, more = a, b, c
                if a > 1 and b > 1 and c > 1:
                    j += 1
                    while j < len(words) and shared[j] >= depth:
                        j += 1
                    break
                rows.append((a, b, c))
            else:
                gap = size - len(other)
                if -1 <= gap <= 1 and (less, same, more)[gap + 1] == 1:
                    yield i, j
                j += 1


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many near words each word has (if any), and the most frequent of
    them; of equally frequent ones the first in code-point order."""
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    sides = counts.select("word", "n", shorter.alias("size")).where(F.col("size") >= MIN_LETTERS).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    turned = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    half = F.floor((F.col("size") + F.col("backwards").cast("int")) / 2).cast("int")
    dealt = (sides.select("size", "backwards", turned.alias("word"), "n", F.substring(turned, F.lit(1), half).alias("half"))
             .repartition("backwards", "size", "half").sortWithinPartitions("backwards", "size", "half", "word"))

    def compare(backwards: bool, size: int, words: list[str], counts: list[int]) -> Iterator[tuple[str, int, int, str]]:
        found: dict[int, list] = {}
        plain = [w[::-1] for w in words] if backwards else words
        for pair in near_pairs(words):
            one, other = (plain[k] for k in pair)
            if min(len(one), len(other)) != size or backwards and one[:size // 2] == other[:size // 2]:
                continue  # found in another list
            for here, there in (pair, pair[::-1]):
                offer = (-counts[there], plain[there])
                best = found.get(here)
                found[here] = [1, offer] if best is None else [best[0] + 1, min(best[1], offer)]
        for k, (near, (n, form)) in found.items():
            yield plain[k], near, -n, form

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, words, counts, out = None, [], [], []
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("backwards", "size", "half", "word", "n"))
            for backwards, size, half, word, n in zip(*columns):
                if (backwards, size, half) != current:
                    if len(words) > 1:
                        out += compare(*current[:2], words, counts)
                    current, words, counts = (backwards, size, half), [], []
                words.append(word)
                counts.append(n)
            yield rows(out)
            out = []
        if len(words) > 1:
            yield rows(list(compare(*current[:2], words, counts)))

    names = ["word", "n_near", "form_n", "form"]

    def rows(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names)

    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return (dealt.mapInArrow(run, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each ``word`` ends. Each step doubles the reach, and counts
    double from form to form, so a few steps suffice."""
    now = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while now.where("moved").limit(1).count():
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = now.drop("moved").join(after, "root", "left")
        step = materialize(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        discard(now)
        now = step
    return now.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of at least five letters that occurs three times.

    ``form`` and ``form_n`` are null for words without a form, whose ``root`` is the word itself. Null and
    empty texts have no words; repeated rows count each time; an empty table gives no rows.
    """
    counts = materialize(word_counts(docs.select("text")), "words")
    near = materialize(counts.join(near_words(counts), "word", "left"), "near-words")
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    roots = last_forms(near.where(has_form))
    return near.join(roots, "word", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"))
