"""Sketch-based jobs against exact answers, within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs
from tidemark.operators.prepared import events_once
from tidemark.sources.tables import read_source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    return f"{data_dir}/{request.param}"


def _within(est, exact):
    return abs(est - exact) <= (6 if exact < 100 else 0.06 * exact)


def test_approx_daily_active_customers(spark, scale):
    exact = {
        r.event_date: r.customers
        for r in jobs.daily_active_customers(spark, scale).where("customers > 0").collect()
    }
    est = {r.event_date: r.customers_estimate for r in jobs.approx_daily_active_customers(spark, scale).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d]) for d in exact)


def test_approx_column_distincts(spark, scale):
    exact = {(r.table_name, r.column_name): (r.rows, r.distinct_values) for r in jobs.column_profile(spark, scale).collect()}
    for r in jobs.approx_column_distincts(spark, scale).collect():
        rows, d = exact[(r.table_name, r.column_name)]
        assert r.rows == rows
        assert _within(r.distinct_estimate, d), (r.table_name, r.column_name, r.distinct_estimate, d)


def test_approx_duration_quantiles_rank_error(spark, scale):
    ev = events_once(read_source(spark, scale, "product_events")).where(F.col("session_duration_seconds").isNotNull())
    values = {}
    for r in ev.select("event_kind", "session_duration_seconds").collect():
        values.setdefault(r.event_kind, []).append(r.session_duration_seconds)
    for r in jobs.approx_duration_quantiles(spark, scale).collect():
        vs = sorted(values[r.event_type])
        n = len(vs)
        assert r.events == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, v
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_customers(spark, scale):
    ev = read_source(spark, scale, "product_events").where(F.col("customer_id").isNotNull())
    n = ev.count()
    exact = {r.customer_id: r["count"] for r in ev.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.rows_estimate for r in jobs.approx_top_customers(spark, scale).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_stratified_sample_rates(spark, scale):
    ev = events_once(read_source(spark, scale, "product_events"))
    sizes = {r.event_kind: r["count"] for r in ev.groupBy("event_kind").count().collect()}
    sample = jobs.stratified_event_sample(spark, scale)
    kept = {r.event_type: r["count"] for r in sample.groupBy("event_type").count().collect()}
    for t, n in sizes.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(kept.get(t, 0) - mean) <= 4 * sd + 1e-9, t
    again = jobs.stratified_event_sample(spark, scale)
    assert sorted(sample.collect()) == sorted(again.collect())


def test_churn_model_holdout_auc(spark, data_dir):
    from tidemark.operators import models

    s = jobs.sources(spark, f"{data_dir}/sf0.01")
    scores, auc = models.churn_risk_model(s["customers"], s["product_events"], s["support_tickets"], s["invoices"])
    assert auc >= 0.70
    stats = scores.agg(F.min("inactive_probability"), F.max("inactive_probability"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == s["customers"].select("customer_id").distinct().count()


@pytest.mark.parametrize("level", ["sf0.01", "sf0.1"])
def test_forecast_held_out_accuracy(spark, data_dir, level):
    import datetime as dt

    from tidemark.functions.texttime import utc_date
    from tidemark.operators.models import event_volume_forecast

    ev = read_source(spark, f"{data_dir}/{level}", "product_events")
    arrived = utc_date(F.col("landed_at"))
    # hold out the last four weeks of arrivals, so the forecast days are fully arrived
    cut = ev.agg(F.max(arrived)).first()[0] - dt.timedelta(days=28)
    fc = event_volume_forecast(ev.where(arrived <= F.lit(cut)))
    actual = (
        events_once(ev)
        .where(F.col("event_kind").isNotNull())
        .groupBy(F.col("event_kind").alias("event_type"), F.col("event_date").alias("forecast_date"))
        .agg(F.count("*").alias("actual"))
    )
    j = fc.join(actual, ["event_type", "forecast_date"], "left").fillna(0, ["actual"])
    r = j.agg(
        (F.sum(F.abs(F.col("forecast_events") - F.col("actual"))) / F.sum("actual")).alias("wape"),
        F.avg(((F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))).cast("double")).alias("cover"),
        F.count("*").alias("n"),
    ).first()
    assert r.n == 14 * 5
    assert r.wape <= 0.25 and r.cover >= 0.6, r


def test_segments_reproducible(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    a = {r.customer_id: r.segment for r in jobs.customer_usage_segments(spark, sf).collect()}
    b = {r.customer_id: r.segment for r in jobs.customer_usage_segments(spark, sf).collect()}
    assert a == b
    assert set(a.values()) == {0, 1, 2, 3}
    assert len(a) == read_source(spark, sf, "customers").select("customer_id").distinct().count()
