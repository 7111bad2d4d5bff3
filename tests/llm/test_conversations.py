"""Repairs of conversations against a search of all short edit sequences; the turns are made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from tidemark.llm.conversations import apply, examine, plan, repair_conversations


def _search(turns):
    """The cheapest, then least letters over all edit sequences with up to two inserts in each gap."""
    best = None
    options = []
    for initial, must_go, extra in turns:
        own = [("D", "", 3)]
        if not must_go:
            own += [("K", initial, extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        options += [[("", "", 0), ("I", "u", 2), ("I", "a", 2), ("II", "ua", 4), ("II", "au", 4)], own]
    options.append([("", "", 0), ("I", "u", 2), ("I", "a", 2), ("II", "ua", 4)])
    for edits in itertools.product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
            found = (sum(e[2] for e in edits), "".join(e[0] for e in edits))
            best = found if best is None or found < best else best
    return best


def test_plan_equals_search_of_all_edits():
    draw = random.Random(5)
    for _ in range(250):
        turns = [(draw.choice("suax"), draw.random() < 0.15, int(draw.random() < 0.3)) for _ in range(draw.randrange(4))]
        assert plan(turns) == _search(turns), turns


def test_long_conversations_do_not_depend_on_chunks():
    draw = random.Random(6)
    for n in (5, 40, 200):
        for _ in range(20):
            turns = [(draw.choice("suuaax"), draw.random() < 0.1, int(draw.random() < 0.2)) for _ in range(n)]
            assert plan(turns, 1) == plan(turns, 3) == plan(turns, 64) == plan(turns, 1000)


def test_repair_is_well_formed():
    turns = [("system", "Be brief."), ("user", "Hi?"), ("user", "Are you there?"), ("assistant", "Yes"), ("bot", "Bye."), ("user", " ")]
    found = examine([0, 1, 2, 5, 5, None], turns)
    assert (found["gaps"], found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (2, 1, 0, 1, 3)
    roles = "".join(t["role"][0] for t in found["repaired"])
    assert re.fullmatch("(s?(ua)+)?", roles)
    assert apply("", []) == []


def test_odd_tables(spark):
    rows = [
        (1, None, "user", "Hello.", "x"), (1, 1, "assistant", "Hello!", "x"), (2, None, None, None, "x"), (None, 0, "user", "Lone question?", "x"),
        (3, 0, "user", "same.", "x"), (3, 0, "user", "same.", "x"), (3, 1, "assistant", "long answer. " * 50_000, "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert set(got) == {1, 2, 3, None}
    assert (got[1].audit, got[1].cost, got[2].audit, got[2].blank, got[2].repaired) == ("KK", 0, "D", 1, [])
    assert (got[3].audit, got[3].duplicate, len(got[3].repaired)) == ("KDK", 1, 2)
    assert got[None].audit == "KI" and got[None].repaired[1].role == "assistant"
    assert repair_conversations(table.where(F.lit(False))).collect() == []
