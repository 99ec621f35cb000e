"""Repair of conversations against a search through all edits; all turns are made up for the tests."""

import random
import re
from itertools import product

from ridewatch.llm.turns import edits, repair_conversations

TURNS = "conv_id string, turn long, role string, text string, id int, audit string"


def every_repair(turns):
    """The least ``(cost, letters)`` of all edits that give system text, user and assistant in turn."""
    gaps = ["", "u", "a", "ua", "au"]
    fates = []
    for t in turns:
        extra = 3 * t.isupper()
        stays = [] if t == "-" else [(extra, "K", t.lower()), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        fates.append([(4, "D", ""), *stays])
    found = []
    for added in product(gaps, repeat=len(turns) + 1):
        for chosen in product(*fates):
            roles = "".join(a + c[2] for a, c in zip(added, chosen)) + added[-1]
            if re.fullmatch("(s?(ua)+)?", roles):
                cost = 3 * sum(map(len, added)) + sum(c[0] for c in chosen)
                letters = "".join("I" * len(a) + c[1] for a, c in zip(added, chosen)) + "I" * len(added[-1])
                found.append((cost, letters))
    return min(found)


def test_the_cheapest_edits_are_found():
    for n in range(4):
        for turns in product("suaUAx-", repeat=n):
            assert edits("".join(turns)) == every_repair(turns), turns


def test_pieces_change_no_repair(monkeypatch):
    draw = random.Random(4)
    cases = ["".join(draw.choices("suauauaSUAx-", k=draw.randint(10, 40))) for _ in range(60)]
    whole = [edits(c) for c in cases]
    monkeypatch.setattr("ridewatch.llm.turns.PIECE", 7)
    assert [edits(c) for c in cases] == whole
    cost, letters = edits("ua" * 5000 + "u")
    assert (cost, letters) == (3, "K" * 10_001 + "I")


def test_faults_and_repaired_turns(spark):
    rows = [
        ("a", 2, "assistant", "Yes."),
        ("a", 0, "user", "Is it?"),
        ("a", 2, "assistant", "Yes."),
        ("a", 5, "user", " \t"),
        ("b", None, "tool", "7!"),
        ("b", 1, "system", "cut off"),
        (None, None, None, None),
        ("c", 1, "user", "So"),
        ("c", 2, "assistant", "it is. \n"),
    ]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert len(got) == 4
    a, b, c, none = got["a"], got["b"], got["c"], got[None]
    assert (a["gaps"], a["blank"], a["duplicate"], a["truncated"], a["illegal"]) == (3, 1, 1, 0, 1)
    assert (a["cost"], a["audit"]) == (8, "KKDD")
    assert [tuple(t) for t in a["repaired"]] == [("user", "Is it?"), ("assistant", "Yes.")]
    # A tool's answer becomes the user's turn; deleting the cut-off system text and adding an answer costs as much as all else or less.
    assert (b["gaps"], b["truncated"], b["illegal"]) == (0, 1, 1)
    assert (b["cost"], b["audit"]) == every_repair("xS")
    assert (c["cost"], c["audit"], c["truncated"]) == (3, "KK", 1)
    assert (none["blank"], none["audit"], none["repaired"]) == (1, "D", [])


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
