"""Stored tables that drops are merged into: order, replay, late rows, parts touched and failed runs."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import state
from tidemark.sources.published import merge, publish, read_published
from tidemark.sources.tables import read_source

TABLES = {
    "customers": (state.merge_customers, lambda s, r: read_published(s, r, "customers"), state.customers_current),
    "customers history": (state.merge_customer_history, state.stored_history, state.customer_history_scd2),
    "support_tickets": (state.merge_tickets, state.stored_tickets, state.ticket_current_state),
    "invoices": (state.merge_invoices, state.stored_invoices, state.invoice_current_state),
}


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", TABLES)
def test_any_order_and_replay_give_the_full_result(spark, data_dir, workdir, name):
    merge_drop, read, full = TABLES[name]
    rows = read_source(spark, f"{data_dir}/odd", name.split()[0])
    third = F.pmod(F.xxhash64("drop_file"), F.lit(3))
    want = _rows(full(rows))
    for order in ((0, 1, 2), (2, 0, 2, 1, 0)):
        store = f"{workdir}/{''.join(map(str, order))}"
        for n in order:
            merge_drop(spark, store, rows.where(third == n), parts=4)
        assert _rows(read(spark, store)) == want


def test_late_row_splits_a_version(spark, workdir):
    at = "timestamp'2026-08-{:02} 00:00:00'".format
    row = lambda day, plan: spark.range(1).selectExpr(
        "7L customer_id", "'A' customer_name", "null email", "null industry", "null company_size", "null country",
        "null signup_date", f"'{plan}' plan_type", "true is_active", f"{at(day)} landed_at",
    )
    for day, plan in ((1, "Free"), (5, "Free"), (9, "Pro"), (3, "Business")):
        state.merge_customer_history(spark, workdir, row(day, plan))
    got = state.stored_history(spark, workdir).orderBy("valid_from").selectExpr("plan_type", "day(valid_from)", "day(valid_to)", "is_current")
    assert [tuple(r) for r in got.collect()] == [("Free", 1, 3, False), ("Business", 3, 5, False), ("Free", 5, 9, False), ("Pro", 9, None, True)]


def _files(root):
    import pathlib

    return {str(p) for p in pathlib.Path(root).rglob("*.parquet")}


def test_only_touched_parts_are_rewritten(spark, workdir):
    combine = lambda stored, new: state.merge_latest(stored, new, "k", "t")
    rows = spark.range(1000).selectExpr("id k", "1 t", "'old' v")
    assert merge(spark, workdir, "x", rows, "k", combine, parts=16) == 16
    before = _files(workdir)
    changes = spark.createDataFrame([(5, 2, "new"), (None, 2, "lost"), (2000, 2, "added")], "k long, t int, v string")
    touched = merge(spark, workdir, "x", changes, "k", combine)
    assert touched <= 2 and len(_files(workdir) - before) == touched
    got = read_published(spark, workdir, "x")
    assert got.count() == 1001 and {r.k for r in got.where("v != 'old'").collect()} == {5, 2000}
    assert merge(spark, workdir, "x", changes.where("false"), "k", combine) == 0 and got.count() == 1001


def test_numbered_changes_apply_once(spark, workdir):
    add = lambda stored, new: (new if stored is None else stored.unionByName(new)).groupBy("k").agg(F.sum("n").alias("n"))
    for run in (0, 1, 1, 0, 2):
        merge(spark, workdir, "sums", spark.sql("select 1L k, 1L n"), "k", add, run=run)
    assert read_published(spark, workdir, "sums").first().n == 3


def test_failed_run_leaves_all_tables_as_they_were(spark, workdir):
    publish(spark, workdir, {"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(5).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        publish(spark, workdir, {"a": spark.range(30), "b": broken})
    assert (read_published(spark, workdir, "a").count(), read_published(spark, workdir, "b").count()) == (3, 4)
    publish(spark, workdir, {"b": spark.range(0)})
    assert (read_published(spark, workdir, "a").count(), read_published(spark, workdir, "b").count()) == (3, 0)
    with pytest.raises(KeyError):
        read_published(spark, workdir, "c")
