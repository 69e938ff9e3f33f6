"""Training records for preference learning from pairs of conversations.

A chosen and a rejected conversation usually begin alike. Their longest common prefix of turns is
rendered once, as the prompt, and what follows as two completions. Each record carries the spans
of its text to learn from: the assistant's words and end marks in completions, nothing in prompts.

A turn is rendered as its role in ``<|...|>``, its text and ``<|end|>``. Conversations are compared turn
by turn with joins and aggregates, never gathered whole: texts are joined in chunks of
``CHUNK_TURNS`` turns. Nearly every conversation is a single chunk, and one of a million turns is
many short records instead of one that no executor can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_TURNS = 256
SPANS = "array<struct<start:bigint,length:bigint>>"


def format_preferences(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """``pair_id, part, chunk, text, learn`` from ``pair_id, chosen, turn, role, text``.

    ``turns`` has one row for each turn of the two conversations of a pair; ``chosen`` tells them
    apart. ``part`` is ``prompt``, ``chosen`` or ``rejected``; ``chunk`` orders the records of a part and is
    the turn number divided by ``chunk_turns``; ``learn`` lists the spans (``start``, ``length``, in
    characters of ``text``) that take part in the loss.

    Rows with a null ``pair_id``, ``chosen`` or ``turn`` belong to no place and are left out; a null role
    or text counts as empty. Repeated rows count once. Several different rows of one turn number
    are one turn, in order of role and text. Equal conversations are all prompt; if one side is
    missing, the other is all completion.
    """
    clean = turns.select(
        F.col("pair_id"), F.col("chosen").cast("boolean").alias("chosen"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where(
        "pair_id is not null and chosen is not null and turn is not null")
    # one row for each different turn, with the sides that have it
    shared = clean.groupBy("pair_id", "turn", "role", "text").agg(
        F.bool_or("chosen").alias("in_chosen"), F.bool_or(~F.col("chosen")).alias("in_rejected"))
    fork = shared.groupBy("pair_id").agg(F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), F.col("turn"))).alias("fork"))

    before = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    sides = F.filter(F.array(F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected"))), lambda s: s.isNotNull())
    placed = shared.join(fork, "pair_id").withColumn("part", F.explode(F.when(before, F.array(F.lit("prompt"))).otherwise(sides)))

    # a record is the turns of a chunk in order; its spans are found while adding up their lengths
    head = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"))
    body = lambda t: F.concat(t["text"], F.lit("<|end|>\n"))
    span = lambda start, length: F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(sums, t):
        start = sums["at"] + F.length(head(t))
        own = F.when(t["role"] == "assistant", F.array(span(start, F.length(body(t))))).otherwise(F.array().cast(SPANS))
        return F.struct((start + F.length(body(t))).alias("at"), F.concat(sums["spans"], own).alias("spans"))

    chunk = F.floor(F.col("turn") / chunk_turns)
    grouped = placed.groupBy("pair_id", "part", chunk.alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    learn = F.aggregate("turns", nothing, add, lambda sums: sums["spans"])
    return grouped.select(
        "pair_id", "part", "chunk", F.array_join(F.transform("turns", lambda t: F.concat(head(t), body(t))), "").alias("text"),
        F.when(F.col("part") == "prompt", F.array().cast(SPANS)).otherwise(learn).alias("learn"))
