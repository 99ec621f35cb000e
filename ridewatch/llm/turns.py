"""Repair of conversations whose turns are missing, empty, repeated, cut off or given the wrong role."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns searched at once; longer conversations are repaired piece by piece.
PIECE = 64
#: Repairs that a task remembers; most conversations are short and look like others.
REMEMBERED = 100_000

#: What has been said so far: nothing, a system text, a user's turn, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = frozenset({START, ASSISTANT})

RESULT = """gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,
    repaired array<struct<role:string,text:string>>"""


def expected(state: int) -> tuple[str, int]:
    """The role that speaks next, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def kept(initial: str, state: int) -> int | None:
    """The state after a turn keeps its role, or None if it may not."""
    if initial == "s":
        return SYSTEM if state == START else None
    role, after = expected(state)
    return after if initial == role[0] else None


def cheapest(turns: str, start: int, goals: frozenset) -> tuple[int, str, int] | None:
    """``(cost, edits, state)`` of the cheapest edits that lead from ``start`` to one of ``goals``.

    Each character of ``turns`` is a turn: the initial of its role, in upper case
    if the turn is cut off, or ``-`` if it must go. Iterative-deepening A*: edits
    are tried depth first in the order D, I, K, R under a growing bound of costs, so
    the first way found is the cheapest, and of equals the least in ASCII. A
    place that failed is remembered with the least cost it still needs.
    """
    n = len(turns)
    floor = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        least = DELETE if turn == "-" else min(DELETE, CUT_OFF * turn.isupper() + REROLE * (turn.lower() not in "sua"))
        floor[i] = floor[i + 1] + least
    needed: dict[tuple[int, int], float] = {}

    def search(i: int, state: int, left: int) -> tuple[str, int] | None:
        if needed.get((i, state), floor[i]) > left:
            return None
        if i == n and state in goals:
            return "", state
        role, after = expected(state)
        steps = [("I", INSERT, i, after)]
        if i < n:
            steps.insert(0, ("D", DELETE, i + 1, state))
            if turns[i] != "-":
                extra = CUT_OFF * turns[i].isupper()
                same = kept(turns[i].lower(), state)
                if same is not None:
                    steps.append(("K", extra, i + 1, same))
                steps.append(("R", REROLE + extra, i + 1, after))
        least = inf
        for edit, cost, j, then in steps:
            found = search(j, then, left - cost)
            if found:
                return edit + found[0], found[1]
            least = min(least, cost + needed.get((j, then), floor[j]))
        needed[i, state] = least
        return None

    bound = floor[0]
    # Deleting all turns but one and inserting two reaches every state that can be reached.
    while bound <= DELETE * n + 2 * INSERT:
        found = search(0, start, bound)
        if found:
            return bound, *found
        bound = needed[0, start]
    return None


def edits(turns: str, search: Callable = cheapest) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, found piece by piece with ``search``.

    The cheapest way to each state is carried from one piece to the next. Of two
    ways of one cost to the same state neither begins with the other, so the
    lesser in ASCII stays the lesser whatever follows.
    """
    ways = {START: (0, "")}
    pieces = [turns[i : i + PIECE] for i in range(0, len(turns), PIECE)] or [""]
    for k, piece in enumerate(pieces):
        goals = [COMPLETE] if k == len(pieces) - 1 else [frozenset({s}) for s in range(4)]
        found = [
            (cost + more[0], done + more[1], more[2])
            for state, (cost, done) in ways.items()
            for goal in goals
            if (more := search(piece, state, goal))
        ]
        ways = {}
        for cost, done, state in sorted(found):
            ways.setdefault(state, (cost, done))
    return min(ways.values())


def repair(rows: list[tuple], search: Callable = cheapest) -> tuple:
    """Counts of faults, and the repaired turns, of one conversation's ``(turn, role, text)`` in order."""
    numbers = {t for t, _, _ in rows if t is not None}
    counts, seen, symbols = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        said = text.rstrip(SPACE)
        fault = None
        if not said:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not said.endswith(STOPS):
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        symbols.append({None: initial, "truncated": initial.upper()}.get(fault, "-"))
    pairs = zip(rows, rows[1:])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    cost, audit = edits("".join(symbols), search)

    repaired, state, left = [], START, iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = kept(role[0], state)
        else:
            role, state = expected(state)
        repaired.append({"role": role, "text": text})
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts.values(), illegal, cost, audit, repaired


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns.

    Turns are taken by number, those without one first; equal numbers by role
    and text. ``gaps`` counts missing numbers. A turn is ``blank``, else a
    ``duplicate`` of an earlier one, else ``truncated`` if it does not end in a full
    stop, exclamation or question mark; ``illegal`` counts neighbours that do not
    take turns. ``audit`` holds one letter an edit: K keeps a turn (0), R gives it
    the role that is due (3), D deletes it (4; a must for blank turns and
    duplicates), I inserts an empty turn (3). A truncated turn that stays costs 3
    more. After the repair an optional system text is followed by user and
    assistant in turn, or nothing is left.

    Null roles and texts are one space. Turns without an id form one conversation.
    An empty table gives an empty one; other columns are ignored. Each
    conversation is one row of the result, so one task holds its text at a time.
    """
    blank = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(role_col, blank).alias("role"),
        F.coalesce(text_col, blank).alias("text"),
    )
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches):
        search = lru_cache(REMEMBERED)(cheapest)
        current, held = None, []
        for batch in batches:
            ids, *columns = batch.columns
            done = []
            for i, row in zip(ids.to_pylist(), zip(*(c.to_pylist() for c in columns))):
                if held and i != current:
                    done.append((current, *repair(held, search)))
                    held = []
                current = i
                held.append(row)
            yield table(done, ids.type)
        if held:
            yield table([(current, *repair(held, search))], ids.type)

    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def table(rows, id_type):
        kinds = [id_type, *[pa.int64()] * 6, pa.string(), pa.list_(turn)]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return rows.mapInArrow(run, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)
