"""Conversation repair against trying every series of edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from freightlens.llm import turn_repair


def _outcomes(turns: str, budget: int, roles: str = "", audit: str = "", cost: int = 0):
    """Every series of edits within the budget, as (cost, audit) of those that leave a sound conversation."""
    if cost > budget:
        return
    if not turns and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for role in "ua":
        yield from _outcomes(turns, budget, roles + role, audit + "I", cost + 5)
    if turns:
        head, rest = turns[0], turns[1:]
        yield from _outcomes(rest, budget, roles, audit + "D", cost + 2)
        if head != "x":
            late = 5 if head.isupper() else 0
            yield from _outcomes(rest, budget, roles + head.lower(), audit + "K", cost + late)
            for role in "ua":
                yield from _outcomes(rest, budget, roles + role, audit + "R", cost + 1 + late)


def test_edits_are_the_cheapest_and_first_of_all():
    cases = ["".join(c) for n in range(4) for c in itertools.product("suaoUAx", repeat=n)]
    draw = random.Random(1)
    cases += ["".join(draw.choices("suaoUAx", k=5)) for _ in range(40)]
    for turns in cases:
        cost, edits = turn_repair.EditSearch(turns).solve()
        assert (cost, "".join(e[0] for e in edits)) == min(_outcomes(turns, 2 * len(turns)))


def test_long_conversations_cost_the_same_in_one_block_or_many(monkeypatch):
    draw = random.Random(2)
    cases = ["".join(draw.choices("uauauausUAx", k=n)) for n in (65, 129, 200)]
    in_blocks = [turn_repair.EditSearch(turns).solve() for turns in cases]
    monkeypatch.setattr(turn_repair, "_BLOCK", 7)
    assert in_blocks == [turn_repair.EditSearch(turns).solve() for turns in cases]
    assert len(turn_repair.EditSearch("uuaxA" * 2_000).solve()[1]) >= 10_000


def _report(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r["conv_id"]: r.asDict() for r in turn_repair.repair_report(turns).collect()}


def _sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. "),
        (2, 0, "user", "Why?"), (2, 1, "user", "Because."),
        (3, None, None, None), (3, 2, "assistant", "cut of"), (3, 3, "assistant", "\t\n"),
        (4, 0, "user", "How" + " long" * 100_000 + "?"), (4, 1, "assistant", "Very."),
    ]
    found = _report(spark, rows)
    assert found[1] == {
        "conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 2, "audit": "KKDK",
        "repaired_sha256": _sha("system:Be kind.", "user:Hi!", "assistant:Hello. "),
    }
    assert (found[2]["cost"], found[2]["audit"], found[2]["illegal"]) == (1, "KR", 1)
    assert found[2]["repaired_sha256"] == _sha("user:Why?", "assistant:Because.")
    assert (found[3]["blank"], found[3]["truncated"], found[3]["audit"], found[3]["gaps"]) == (2, 1, "DDD", 0)
    assert found[3]["repaired_sha256"] == _sha("")
    assert found[4]["repaired_sha256"] == _sha("user:How" + " long" * 100_000 + "?", "assistant:Very.")
    assert _report(spark, []) == {}


def test_repaired_conversations_are_sound_and_inserted_turns_empty(spark):
    draw = random.Random(3)
    rows = [
        (conv, turn, draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["One.", "Two?", "thr", "", "Four!"]) )
        for conv in range(60) for turn in range(draw.randrange(1, 9))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = turn_repair.repair_conversations(turns)
    assert repaired.columns == ["conv_id", "turn", "role", "text"]
    whole = {}
    for r in sorted(repaired.collect()):
        assert r["turn"] == len(whole.setdefault(r["conv_id"], []))
        whole[r["conv_id"]].append(r["role"][0])
    assert whole and all(re.fullmatch("s?(ua)+", "".join(roles)) for roles in whole.values())
