"""Estimates from stored daily summaries, against exact counts."""

import duckdb
from pyspark.sql import functions as F

from tidemark.operators.concurrency import usage_around_tickets
from tidemark.operators.summaries import rolling_active_customers, summarize_arrivals
from tidemark.plans.reference_sql import ROLLING_ACTIVE_CUSTOMERS_SQL
from tidemark.sources.tables import read_source


def _near(got, exact):
    return abs(got - exact) <= (6 if exact < 100 else 0.06 * exact)


def test_estimates_in_any_order_and_again(spark, data_dir, workdir):
    for scale in ("sf0.01", "odd"):
        root, store = f"{data_dir}/{scale}", f"{workdir}/{scale}"
        events = read_source(spark, root, "product_events")
        late = F.col("landed_at") >= F.lit("2026-10-15 00:00:00").cast("timestamp")
        for part in (late, ~late, late):
            summarize_arrivals(spark, store, events.where(part))
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW product_events AS SELECT * FROM read_parquet('{root}/product_events.parquet')")
        exact = {d: (a, b) for d, a, b in con.execute(ROLLING_ACTIVE_CUSTOMERS_SQL).fetchall()}
        got = {r.active_date: (r.customers_7d, r.customers_28d) for r in rolling_active_customers(spark, store).collect()}
        assert got.keys() == exact.keys() and all(_near(g, e) for d in exact for g, e in zip(got[d], exact[d]))


def test_a_new_day_touches_only_its_own_summaries(spark, data_dir, workdir):
    events = read_source(spark, f"{data_dir}/sf0.01", "product_events")
    summarize_arrivals(spark, workdir, events)
    day = events.where(F.to_date("landed_at") == F.lit("2026-11-11"))
    before = [tuple(r) for r in rolling_active_customers(spark, workdir).orderBy("active_date").collect()]
    assert summarize_arrivals(spark, workdir, day) == 1
    assert [tuple(r) for r in rolling_active_customers(spark, workdir).orderBy("active_date").collect()] == before
    assert summarize_arrivals(spark, f"{workdir}/none", events.where("false")) == 0
    assert rolling_active_customers(spark, f"{workdir}/none").collect() == []


def test_usage_around_tickets_deals_no_events_out_by_customer_alone(spark):
    events = [(i, 1, "login", f"2026-08-0{1 + i % 9} 10:00:00", 5, i) for i in range(18)] + [(99, 2, "login", "2026-08-05 10:00:00", 5, 0)]
    events = spark.createDataFrame(events, "event_id long, customer_id long, event_type string, event_timestamp string, session_duration_seconds int, at long")
    tickets = spark.createDataFrame(
        [(7, 1, "High", "Open", None, "2026-08-05 10:00:00", None, 0)],
        "ticket_id long, customer_id long, priority string, status string, category string, created_at string, resolution_hours int, at long",
    )
    events, tickets = (df.withColumn("landed_at", F.timestamp_micros("at")).drop("at") for df in (events, tickets))
    found = usage_around_tickets(events, tickets)
    assert [(r.ticket_id, r.events_before, r.events_after) for r in found.collect()] == [(7, 8, 10)]
    # A join of events by customer would give a large customer's events to one task.
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
