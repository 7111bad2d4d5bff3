"""Laws of the month-by-month reports and of the joint refresh."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.conformed import refresh_conformed
from tidemark.operators.customers import customer_360
from tidemark.operators.movements import customer_monthly_history, revenue_movement_by_month
from tidemark.plans import jobs
from tidemark.sources.published import read_published

SOURCES = ("customers", "product_events", "support_tickets", "invoices")


def _history(s):
    return customer_monthly_history(*[s[n] for n in SOURCES])


def _rows(df):
    return {(r.month, r.customer_id): (r.plan_type, r.is_active, r.events, r.open_tickets, round(r.paid_amount, 6)) for r in df.collect()}


def test_last_month_is_the_present_and_later_drops_change_no_earlier_month(spark, data_dir):
    s = jobs.sources(spark, f"{data_dir}/odd")
    found = _rows(_history(s))
    last = max(m for m, _ in found)
    now = customer_360(*[s[n] for n in SOURCES]).collect()
    assert {(last, r.customer_id): (r.plan_type, r.is_active, r.events, r.open_tickets, round(r.paid_amount, 6)) for r in now} == {
        k: v for k, v in found.items() if k[0] == last
    }
    until = F.col("landed_at") < F.lit("2026-11-01 00:00:00").cast("timestamp")
    earlier = _rows(_history({n: df.where(until) for n, df in s.items()}))
    assert earlier == {k: v for k, v in found.items() if k[0] < "2026-11"} and earlier


def test_amounts_carry_over_to_the_next_month(spark, data_dir):
    rows = revenue_movement_by_month(jobs.sources(spark, f"{data_dir}/sf0.01")["invoices"]).collect()
    months = sorted({r.month for r in rows})
    total = lambda month, name: sum(r[name] for r in rows if r.month == month)
    assert len(months) == 12 and all(abs(total(a, "amount") - total(b, "previous_amount")) < 0.01 for a, b in zip(months, months[1:]))
    assert {r.movement for r in rows} == {"new", "returned", "lost", "grown", "shrunk"} | ({"same"} & {r.movement for r in rows})


def test_failure_at_a_later_table_keeps_the_earlier_ones(spark, data_dir, workdir):
    s = jobs.sources(spark, f"{data_dir}/odd")
    first = refresh_conformed(spark, s, workdir).collect()
    assert all(r.source_rows == r.repeated_rows + r.other_versions + r.rejected_keys + r.published_keys for r in first)
    broken = s["support_tickets"].withColumn("status", F.raise_error(F.lit("made up to fail")).cast("string"))
    more = s["customers"].unionByName(s["customers"].withColumn("customer_id", F.col("customer_id") + 10_000_000))
    with pytest.raises(Exception, match="made up to fail"):
        refresh_conformed(spark, s | {"customers": more, "support_tickets": broken}, workdir)
    counts = {r.table_name: r.published_keys for r in first}
    assert {n: read_published(spark, workdir, n).count() for n in SOURCES} == counts
    assert refresh_conformed(spark, s, workdir).collect() == first
    events, rejected = (read_published(spark, workdir, n).select("event_id") for n in ("product_events", "product_events_rejected"))
    assert rejected.count() > 0 and events.intersect(rejected).count() == 0


def test_empty_sources(spark, data_dir, workdir):
    s = {n: df.where("false") for n, df in jobs.sources(spark, f"{data_dir}/odd").items()}
    assert _history(s).collect() == [] and revenue_movement_by_month(s["invoices"]).collect() == []
    assert {r.source_rows for r in refresh_conformed(spark, s, workdir).collect()} == {0}
