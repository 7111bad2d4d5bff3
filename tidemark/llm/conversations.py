"""Repair the turn structure of conversations with the fewest, cheapest edits.

A well-formed conversation may begin with a system turn and then alternates
between user and assistant, which has the last word. A shortest path through a
graph of edits finds the repair. The weight of an edit is one whole number: its
high digits are the cost, and one low digit, whose place is that of the edit in
the repair, stands for the edit's letter. So the smallest sum is the cheapest
repair, and among equally cheap ones the first in the order of letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
LETTERS = "\0DIKR"  # delete, insert, keep, give another role; the digit 0 ends a repair
BITS = 3  # of a digit
CHUNK = 64  # turns whose letters one number holds
#: What may follow nothing, a system turn, a user turn and an assistant turn. A repair ends after nothing or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEPS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}


def plan(turns: list[tuple[str, bool, int]], chunk: int = CHUNK) -> tuple[int, str]:
    """The cost and the letters of the best repair of (role initial, must go, cost of staying) turns.

    Numbers hold the letters of ``chunk`` turns. Between chunks, the letters so
    far are replaced by their rank among the few states, as the first
    difference between two repairs decides their order.
    """
    places = 3 * chunk + 4  # before each turn two inserts at most, and a rank at the front
    shift = BITS * places
    digit = lambda value, letter: LETTERS.index(letter) << (BITS * (places - 1 - _length(value, places)))

    def insert(states: dict[int, int]) -> dict[int, int]:
        out = dict(states)
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in out:
                value = out[state] + (2 << shift) + digit(out[state], "I")
                out[NEXT[state]] = min(value, out.get(NEXT[state], value))
        return out

    # The least number that leads to each state; its first digit is the rank of the state that the chunk began with.
    states, before = {START: 1 << (shift - BITS)}, {1: START}
    history: list[tuple[dict[int, int], dict[int, int]]] = []
    for first in range(0, len(turns), chunk):
        for initial, must_go, extra in turns[first : first + chunk]:
            reached: dict[int, int] = {}
            for state, value in insert(states).items():
                edits = [("D", state, 3)]
                if not must_go:
                    edits.append(("R", NEXT[state], 2 + extra))
                    if (initial, state) in KEEPS:
                        edits.append(("K", KEEPS[initial, state], extra))
                for letter, to, cost in edits:
                    total = value + (cost << shift) + digit(value, letter)
                    reached[to] = min(total, reached.get(to, total))
            states = reached
        history.append((states, before))
        if first + chunk < len(turns):
            low = (1 << shift) - 1
            ranked = sorted(states, key=lambda s: states[s] & low)
            before = {rank: s for rank, s in enumerate(ranked, 1)}
            states = {s: (states[s] >> shift << shift) | rank << (shift - BITS) for rank, s in before.items()}
    ends = insert(states)
    value, letters = min(ends[s] for s in (START, ASSISTANT) if s in ends), []
    cost = value >> shift
    while history:
        _, before = history.pop()
        digits = [(value >> (BITS * (places - 1 - i))) & 7 for i in range(_length(value, places))]
        letters.append("".join(LETTERS[d] for d in digits[1:]))
        if history:
            value = history[-1][0][before[digits[0]]]
    return cost, "".join(reversed(letters))


def _length(value: int, places: int) -> int:
    """How many digits come before the zeros at the end."""
    return places - ((value & -value).bit_length() - 1) // BITS


def apply(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired (role, text) turns that the letters of a repair make of ``turns``."""
    out, state, rest = [], START, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = KEEPS[role[:1], state] if letter == "K" else NEXT[state]
        out.append((role if letter == "K" else NAMES[state], text))
    return out


def examine(places: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The faults of one conversation's turns in order, and its repair."""
    seen, counts, marked = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for role, text in turns:
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if key in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            counts[fault] += 1
        marked.append((role[:1], fault in ("blank", "duplicate"), int(fault == "truncated")))
    initials = [m[0] for m in marked]
    known = [p for p in places if p is not None]
    cost, audit = plan(marked)
    return counts | {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": r, "text": t} for r, t in apply(audit, turns)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, and ``illegal`` the neighbours
    whose roles may not follow each other. ``cost`` and ``audit`` are those of the
    cheapest repair, and ``repaired`` holds its turns. Keeping a turn is free,
    another role costs 2, leaving a turn out 3, an empty turn put in 2, and a
    truncated turn that stays 1 more. Blank and repeated turns always go.

    Turns are ordered by number, nulls first; equal numbers by role and text. A
    null role or text counts as empty, a null conv_id is a conversation of its
    own, and other columns are ignored. An empty table gives an empty one.

    Sorted turns pass through the tasks in a stream. A conversation becomes one
    row, so each task holds one conversation at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role: string, text: string>>"
    )

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids, places, own, out, held = None, None, [], [], [], 0
        for batch in batches:
            for key, conv_id, turn, role, text in batch.itertuples(index=False, name=None):
                if key != current and own:
                    out.append({"conv_id": ids} | examine(places, own))
                    places, own = [], []
                    if held > 1 << 23:
                        yield pd.DataFrame(out)
                        out, held = [], 0
                current, ids = key, conv_id
                places.append(None if turn is None else int(turn))
                own.append((role, text))
                held += len(text)
        if own:
            out.append({"conv_id": ids} | examine(places, own))
        if out:
            yield pd.DataFrame(out)

    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key"),
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    return rows.withColumn("turn", F.col("turn").cast("string")).mapInPandas(repaired, schema)
