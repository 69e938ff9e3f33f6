"""Repair of conversations whose turns are blank, repeated, broken off or in the wrong order.

A good conversation may begin with a system turn; then user and assistant take turns, and the assistant
has the last word. Or it has no turns. Each turn can be kept, given another role (``R``) or deleted
(``D``), and empty turns can be inserted (``I``), each at a cost. The cheapest repair is found by weighted
CYK parsing.

A nonterminal of the grammar stands for the turns that lead from one state of a conversation to another
(the states are the last role so far), and its rules join two such parts at the state between them. A cell
holds, for each nonterminal, the cheapest edits of a span of turns, and is closed under insertions. Spans
are combined bottom-up by their length. As the nonterminals name the states at both ends, a derivation
can be cut at any turn, so one split for each span finds the same minimum as all of them would, and
the work grows with the length of a conversation, not with its cube.

Of equally cheap repairs, the one whose edits come first in ASCII order is taken. The edits of a span that are
equally cheap never begin with one another, so the least edits of a whole are made up of the least edits of
its parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1
SPACES = " \t\n\x0b\f\r"
#: From the last role (by its initial, empty at the start) over the initial of a turn to the next state.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
COMPLETE = ("", "a")
#: For each pair of states the cost and letters of the cheapest edits that lead from one to the other.
Cell = dict[tuple[str, str], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    found: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for end in "sua" if middle else ("", "s", "u", "a"):
            if more := right.get((middle, end)):
                offer = (cost + more[0], edits + more[1])
                if offer < found.get((start, end), (offer[0] + 1, "")):
                    found[start, end] = offer
    return found


@lru_cache(1)
def insertions() -> Cell:
    """The cell of a span without turns."""
    cell: Cell = {(state, state): (0, "") for state in ("", "s", "u", "a")}
    one = cell | {(state, new): (INSERT, "I") for (state, role), new in NEXT.items() if role != "s"}
    while (longer := combine(cell, one)) != cell:
        cell = longer
    return cell


@lru_cache(None)
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, by the initial of its role and its fault; blank and repeated turns must go."""
    found: Cell = {(state, state): (DELETE, "D") for state in ("", "s", "u", "a")}
    if fault not in ("blank", "duplicate"):
        extra = KEEP_TRUNCATED if fault == "truncated" else 0
        for (state, initial), new in NEXT.items():
            if initial == role:
                found[state, new] = (extra, "K")
            elif initial != "s":
                found[state, new] = (REROLE + extra, "R")
    return combine(combine(insertions(), found), insertions())


def parse(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for the turns, each given by role initial and fault."""
    spans = [turn_cell(*turn) for turn in turns] or [insertions()]
    while len(spans) > 1:
        odd = spans[-1:] if len(spans) % 2 else []
        spans = [combine(*pair) for pair in zip(spans[::2], spans[1::2])] + odd
    return min(spans[0]["", state] for state in COMPLETE if ("", state) in spans[0])


@lru_cache(10_000)
def parse_short(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """As :func:`parse`; most conversations are short and alike."""
    return parse(turns)


def judged_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``place`` (from 1), ``initial``, ``fault`` and ``previous``, the initial before.

    Turns are in order of ``turn``, nulls first, then of role and text. Null roles and texts count as one
    space. A turn has the first fault that applies: ``blank``; ``duplicate`` of an earlier turn in role and
    text; ``truncated``, without a closing mark at its end.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    body = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(body == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    placed = filled.withColumn("initial", F.left("role", F.lit(1))).withColumns({
        "place": F.row_number().over(in_order), "previous": F.lag("initial").over(in_order), "turn_before": F.lag("turn").over(in_order)})
    return placed.withColumn("copy", F.row_number().over(alike)).withColumn("fault", fault).drop("copy")


def repaired_turns(judged: DataFrame) -> DataFrame:
    """``conv_id, step, edit, cost, role, text``: the edits of each conversation in order, deleted turns
    included with their own role and text.

    Each turn is sent twice, first without its text: so the whole repair is known before the first text
    comes by, and a task holds no more of a long conversation than a few letters for each turn. The rows
    of a conversation stay together and in order.
    """

    def repair(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[tuple[str, str]] = []
        edits, at, step, state = None, 0, 0, ""
        for batch in batches:
            out: list[tuple[int, str, int, str, str]] = []

            def insert_turns() -> None:
                nonlocal at, step, state
                while edits[at:at + 1] == "I":
                    role = "assistant" if state == "u" else "user"
                    at, step, state = at + 1, step + 1, role[0]
                    out.append((step, "I", INSERT, role, ""))

            columns = (batch[c].to_pylist() for c in ("with_text", "initial", "fault", "role", "text"))
            for with_text, initial, fault, role, text in zip(*columns):
                if not with_text:
                    kinds.append((initial, fault))
                    continue
                if edits is None:
                    edits = (parse_short(tuple(kinds)) if len(kinds) <= 16 else parse(kinds))[1]
                    insert_turns()
                edit = edits[at]
                cost = KEEP_TRUNCATED if fault == "truncated" and edit != "D" else 0
                if edit == "R":
                    role = "assistant" if state == "u" else "user"
                if edit != "D":
                    state = role[0]
                at, step = at + 1, step + 1
                out.append((step, edit, cost + {"K": 0, "R": REROLE, "D": DELETE}[edit], role, text))
                insert_turns()
            step_, edit_, cost_, role_, text_ = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0].as_py()] * len(out), pa.int64()), pa.array(step_, pa.int64()), pa.array(edit_, pa.string()),
                 pa.array(cost_, pa.int64()), pa.array(role_, pa.string()), pa.array(text_, pa.string())],
                ["conv_id", "step", "edit", "cost", "role", "text"])

    text = [F.when(F.col("with_text"), F.col(c)).alias(c) for c in ("role", "text")]
    sent = judged.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")).select(
        F.col("conv_id").cast("long").alias("conv_id"), "with_text", "place", "initial", "fault", *text)
    return (sent.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "place").groupBy("conv_id")
            .applyInArrow(repair, "conv_id long, step long, edit string, cost long, role string, text string"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, cost, audit, repaired_sha256`` of the rows of :func:`repaired_turns`: the letters of all edits, and the
    hash of the repaired turns, each as ``role:text`` on a line."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cost, audit, lines = None, 0, [], None

        def row(done: list[tuple[int, int, str, str]]) -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "cost", "audit", "repaired_sha256"])

        for batch in batches:
            done = []
            for conv_id, step, edit, paid, role, text in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if step == 1:
                    if lines is not None:
                        done.append((current, cost, "".join(audit), lines.hexdigest()))
                    current, cost, audit, lines, between = conv_id, 0, [], sha256(), ""
                cost += paid
                audit.append(edit)
                if edit != "D":
                    lines.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield row(done)
        if lines is not None:
            yield row([(current, cost, "".join(audit), lines.hexdigest())])

    return repaired.mapInArrow(digest, "conv_id long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` of every conversation.

    ``turns`` has ``conv_id, turn, role, text``. ``gaps`` counts the numbers missing between the first and the
    last ``turn``; ``illegal`` counts neighbouring turns whose roles can't follow each other. Rows without a
    ``conv_id`` form one conversation, and an empty table gives no rows.
    """
    judged = judged_turns(turns)
    legal = F.concat("previous", "initial").isin("su", "ua", "au")
    new_number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    facts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_number), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(F.col("previous").isNotNull() & ~legal).alias("illegal"))
    digests = repair_digests(repaired_turns(judged)).withColumnRenamed("conv_id", "id")
    return facts.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
