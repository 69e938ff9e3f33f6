"""Text quality by the perplexity of an n-gram language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over the five bytes of UTF-8 text that end
at each position, one for every language. Counts of all trusted text and the n-grams that
documents ask for live in one distributed table, sharded by n-gram: a wanted n-gram never seen in
trusted text is simply a row with count zero, so each order needs one aggregate over contexts and
one join to the next lower order.

Documents are dealt into blocks of some megabytes. A block asks for each of its distinct n-grams
once and gets their log-probabilities back, so no task ever holds the model, and far fewer rows
travel than there are positions in the text.

A document is rejected when its perplexity lies beyond a fence above that of trusted documents of
its language which the model has not seen: the median, plus ``FENCE`` times the distance from
there to the upper quantile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tgraph.llm.tables import id_and_text, release_memory, small_side, table
from tgraph.session import discard, materialize

ORDER = 5
BLOCK_BYTES = 16 << 20
#: A task sums n-grams of a language until it holds so many.
HELD_GRAMS = 1_000_000
#: One trusted document in so many is kept from training, to measure what perplexity is usual.
HELD_OUT = 5
UPPER_QUANTILE = 0.95
FENCE = 4.0
#: A document counts as if so many bytes of usual text were added, as a few words prove little.
USUAL_BYTES = 60


def byte_grams(text: str | None) -> np.ndarray:
    """The ``ORDER`` bytes that end at each byte of a text, as one number each."""
    data = np.frombuffer(b"\n" * (ORDER - 1) + (text or "").encode("utf-8", "replace"), np.uint8).astype(np.int64)
    grams = data[ORDER - 1:].copy()
    for back in range(1, ORDER):
        grams |= data[ORDER - 1 - back:-back] << 8 * back
    return grams


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, ascending, and their summed counts."""
    grams, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.add.reduceat(counts[order], first)


def gram_counts(texts: DataFrame) -> DataFrame:
    """``lang, gram, n``: every n-gram of ``text`` by ``lang``, and how often it occurs in rows whose
    ``training`` is true. A task adds up what it has read before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes: dict[str, int] = {}

        def emit(lang: str) -> pa.RecordBatch:
            grams, counts = add_up(sums.pop(lang))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            for lang, training, text in zip(batch["lang"].to_pylist(), batch["training"].to_pylist(), batch["text"]):
                grams, counts = np.unique(byte_grams(text.as_py()), return_counts=True)
                if not len(grams):
                    continue
                sums.setdefault(lang, []).append((grams, counts * training))
                sizes[lang] = sizes.get(lang, 0) + len(grams)
                if sizes[lang] > HELD_GRAMS:
                    sums[lang] = [add_up(sums[lang])]
                    sizes[lang] = len(sums[lang][0][0])
                    if 2 * sizes[lang] > HELD_GRAMS:
                        sizes[lang] = 0
                        yield emit(lang)
        for lang in list(sums):
            yield emit(lang)
        release_memory()

    return (texts.select("lang", "text", "training").mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def with_probabilities(counts: DataFrame, order: int = ORDER, written: list[DataFrame] | None = None) -> DataFrame:
    """``lang, gram, p``: the model's probability of the last byte of ``gram`` after those before it.

    ``counts`` has ``lang, gram, n`` with ``n`` zero for n-grams that are only asked for. Below the
    highest order an n-gram counts as often as different bytes precede it. A language without any
    counts gives every byte the same probability. The rows of lower orders are written to files,
    which are added to ``written``.
    """
    written = [] if written is None else written
    n = lambda k: F.count_if(F.col("n") == k).cast("double")
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    y = share(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    discounts = materialize(counts.groupBy("lang").agg(*(n(k).alias(f"n{k}") for k in (1, 2, 3, 4))).select("lang", *(
        F.greatest(F.lit(0.05), F.least(F.lit(k - 0.05), k - (k + 1) * y * share(F.col(f"n{k + 1}"), F.col(f"n{k}")))).alias(f"d{k}")
        for k in (1, 2, 3))), "discounts")
    written.append(discounts)
    discount = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    same_context = Window.partitionBy("lang", F.shiftright("gram", 8))  # at most 256 rows each
    total, cut = (F.sum(c).over(same_context) for c in (F.col("n"), discount))
    own = counts.join(small_side(discounts), "lang").select(
        "lang", "gram", F.when(total > 0, (F.col("n") - discount) / total).otherwise(0.0).alias("p"),
        F.when(total > 0, cut / total).otherwise(1.0).alias("left_over"))
    if order == 1:
        return own.select("lang", "gram", (F.col("p") + F.col("left_over") / 256).alias("p"))
    shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
    below = materialize(counts.groupBy("lang", shorter.alias("shorter")).agg(F.count_if(F.col("n") > 0).alias("n"))
                        .withColumnRenamed("shorter", "gram"), "gram-counts")
    written.append(below)
    lower = with_probabilities(below, order - 1, written).select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower_p"))
    return own.withColumn("shorter", shorter).join(lower, ["lang", "shorter"]).select(
        "lang", "gram", (F.col("p") + F.col("left_over") * F.col("lower_p")).alias("p"))


def surprise(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, lang, n_bytes, surprise`` and the columns ``keep`` of every document: the mean negative
    log-probability of its bytes under the model of its language, 0 for an empty text.

    ``docs`` has ``doc_id, lang, text, training`` without nulls; the model learns where ``training`` is true.
    """
    written = [counts := materialize(gram_counts(docs), "gram-counts")]
    model = materialize(with_probabilities(counts, written=written).select("lang", "gram", F.log("p").alias("log_p")), "gram-model")
    discard(*written)

    sizes = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()
    blocks = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], r["bytes"] // BLOCK_BYTES + 1))) if sizes else F.create_map()
    block = F.pmod(F.xxhash64("doc_id", "text"), blocks[F.col("lang")]) if sizes else F.lit(0)
    dealt = docs.select("doc_id", "lang", "text", *keep, block.cast("int").alias("block")).groupBy("lang", "block")

    def ask(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        grams = np.empty(0, np.int64)
        for at in range(0, batch.num_rows, 500):
            grams = np.unique(np.concatenate([grams, *(np.unique(byte_grams(t.as_py())) for t in batch["text"].slice(at, 500))]))
        lang, number = (k.as_py() for k in key)
        release_memory()
        return pa.table({"lang": pa.array([lang] * len(grams), pa.string()), "block": pa.array([number] * len(grams), pa.int32()), "gram": grams})

    def score(batch: pa.Table, answers: pa.Table) -> pa.Table:
        grams, log_p = answers["gram"].to_numpy(), answers["log_p"].to_numpy()
        order = np.argsort(grams)
        grams, log_p = grams[order], log_p[order]
        lengths, means = [], []
        for text in batch["text"]:
            found, counts = np.unique(byte_grams(text.as_py()), return_counts=True)
            lengths.append(total := int(counts.sum()))
            means.append(float(-(log_p[np.searchsorted(grams, found)] @ counts) / total) if total else 0.0)
        release_memory()
        return pa.table({"doc_id": batch["doc_id"], "lang": batch["lang"], "n_bytes": pa.array(lengths, pa.int64()), "surprise": pa.array(means, pa.float64()),
                         **{c: batch[c] for c in keep}})

    answers = dealt.applyInArrow(ask, "lang string, block int, gram long").join(model, ["lang", "gram"])
    schema = ", ".join(["doc_id long, lang string, n_bytes long, surprise double", *(f"`{c}` {t}" for c, t in docs.select(*keep).dtypes)])
    scored = materialize(dealt.cogroup(answers.groupBy("lang", "block")).applyInArrow(score, schema), "surprise")
    discard(model)
    return scored


def classify_quality(docs: DataFrame, trusted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, lang, perplexity, limit, rejected`` and the columns ``keep`` of every document.

    ``docs`` has ``doc_id, text, lang``; ``trusted`` has a ``doc_id`` for each document whose text
    can be trusted. Null languages form a language of their own (``lang`` is then empty). Where a
    language has no trusted text, nothing is known to be usual: ``limit`` is null and all its
    documents stay. Null and empty texts have perplexity 1 and stay. Repeated rows are judged each.
    """
    texts = id_and_text(docs, F.coalesce("lang", F.lit("")).alias("lang"), *keep)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    known = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    training = small_side(known.where(~held_out).withColumn("trained", F.lit(True)))
    scored = surprise(texts.join(training, "doc_id", "left").withColumn("training", F.coalesce("trained", F.lit(False))), keep)

    usual = (scored.join(known.where(held_out), "doc_id", "left_semi").where("n_bytes > 0").groupBy("lang")
             .agg(F.percentile_approx("surprise", F.array(F.lit(0.5), F.lit(UPPER_QUANTILE))).alias("q"))
             .select("lang", F.col("q")[0].alias("middle"), (F.col("q")[0] + FENCE * (F.col("q")[1] - F.col("q")[0])).alias("fence")))
    evident = (F.col("surprise") * F.col("n_bytes") + F.col("middle") * USUAL_BYTES) / (F.col("n_bytes") + USUAL_BYTES)
    return scored.join(small_side(materialize(usual, "usual")), "lang", "left").select(
        "doc_id", "lang", F.exp("surprise").alias("perplexity"), F.exp("fence").alias("limit"),
        F.coalesce((F.col("n_bytes") > 0) & (evident > F.col("fence")), F.lit(False)).alias("rejected"), *keep)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good text that is not toxic."""
    return table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against the trusted ones of its language."""
    return classify_quality(table(spark, folder, "documents"), trusted_documents(spark, folder))
