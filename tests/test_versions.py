"""Event rows are dealt out by key before they are combined, so no reading task holds all of its rows."""

import datetime as dt

from tidemark.contracts import KEYS
from tidemark.operators.quality import duplicate_key_report
from tidemark.operators.sequences import sessions
from tidemark.operators.versions import first_copy

AT = dt.datetime(2026, 7, 1)


def test_copies_are_combined_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, "late", AT + dt.timedelta(1)), (1, "first", AT), (2, None, AT), (None, "x", AT)], "id long, v string, landed_at timestamp")
    once = first_copy(rows, "id")
    above, below = once._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "Aggregate" in above and "Aggregate" not in below
    assert {(r.id, r.v, r.copies) for r in once.collect()} == {(1, "first", 2), (2, None, 1)}


def test_sessions_are_cut_in_as_many_parts_as_set(spark):
    rows = spark.createDataFrame([(1, AT), (1, AT + dt.timedelta(minutes=20)), (1, AT + dt.timedelta(hours=3))], "id long, t timestamp")
    found = sessions(rows, "id", "t", 1800)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.events for r in found.collect()) == [1, 2]


def test_duplicate_report_shuffles_each_table_once(spark):
    rows = [(1, "a", "f", AT), (1, "a", "f", AT), (1, "b", "g", AT), (2, "a", "f", AT)]
    tables = {n: spark.createDataFrame(rows, f"{k} long, v string, drop_file string, landed_at timestamp") for n, k in KEYS.items()}
    report = duplicate_key_report(tables)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == len(KEYS)
    for r in report.collect():
        assert (r["rows"], r.distinct_keys, r.repeated_keys, r.exact_repeat_rows, r.conflicting_keys) == (4, 2, 1, 1, 1)
