"""Conversation repair against trying all edits, on made-up turns."""

import itertools
import re
from hashlib import sha256

from tgraph.llm.conversation_repair import judged_turns, parse, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int"


def cheapest(turns, most=3):
    """Try every choice of edits with up to ``most`` insertions."""
    found = []
    choices = [["D"] if fault in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for _, fault in turns]
    for edits in itertools.product(*choices):
        for n in range(most + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for new in itertools.product("ua", repeat=n):
                    steps = []
                    for i in range(len(turns) + 1):
                        steps += [("I", r) for p, r in zip(places, new) if p == i]
                        steps += [(edits[i][0], edits[i][1:] or turns[i][0])] if i < len(turns) else []
                    if re.fullmatch("(s?(ua)+)?", "".join(r for e, r in steps if e != "D")):
                        cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e, _ in steps)
                        cost += sum(f == "truncated" and e != "D" for (_, f), e in zip(turns, edits))
                        found.append((cost, "".join(e for e, _ in steps)))
    return min(found)


def test_parse_finds_the_cheapest_repair():
    kinds = [("u", ""), ("a", ""), ("s", ""), ("a", "truncated"), ("u", "duplicate"), ("x", "")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert parse(turns) == cheapest(turns)
    assert parse([("u", ""), ("a", "")] * 5000) == (0, "K" * 10000)


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "And"), (1, 6, "assistant", " \n"),
            (2, None, None, None), (2, 3, "system", "Be kind."), (3, 1, "assistant", "Well."), (None, 1, "user", "Hm?")]
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    report = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert report[1] == (3, 1, 1, 1, 1, 9, "KKDDD", digest("user:Hi.\nassistant:Yes!"))
    assert report[2] == (0, 1, 0, 0, 1, 6, "DD", digest(""))
    assert report[3] == (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:Well."))
    assert report[None] == (0, 0, 0, 0, 0, 2, "KI", digest("user:Hm?\nassistant:"))
    edits = repaired_turns(judged_turns(turns)).where("conv_id = 3").collect()
    assert [tuple(r) for r in edits] == [(3, 1, "I", 2, "user", ""), (3, 2, "K", 0, "assistant", "Well.")]
    assert repair_report(turns.limit(0)).count() == 0
