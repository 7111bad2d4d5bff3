"""Product-usage reports over the event feed (events counted once per event_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.categories import ALLOWED
from tidemark.functions.texttime import utc_month
from tidemark.operators.prepared import customers_now, events_once
from tidemark.operators.sequences import sessions

EVENT_TYPES = ALLOWED["product_events"]["event_type"]


def customer_sessions(events: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per customer: a gap of more than ``gap_minutes`` starts a new one."""
    ev = events_once(events).where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    return sessions(ev.select("customer_id", "event_time"), "customer_id", "event_time", gap_minutes * 60, bucket_seconds)


def customer_usage_summary(events: DataFrame) -> DataFrame:
    """Per customer: events, active days, API calls, model runs, total duration, first/last time."""
    ev = events_once(events).where(F.col("customer_id").isNotNull())
    dur = F.col("session_duration_seconds")
    return ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(F.col("event_kind") == "api_call").alias("api_calls"),
        F.count_if(F.col("event_kind") == "model_run").alias("model_runs"),
        F.coalesce(F.sum(F.when(dur >= 0, dur)), F.lit(0)).cast("long").alias("total_duration_seconds"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def daily_active_customers(events: DataFrame) -> DataFrame:
    """Distinct customers and events per UTC date of valid event time."""
    ev = events_once(events).where(F.col("event_time").isNotNull())
    return ev.groupBy("event_date").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("events")
    )


def monthly_active_customers(events: DataFrame) -> DataFrame:
    """Distinct customers and events per UTC month (YYYY-MM) of valid event time."""
    ev = events_once(events).where(F.col("event_time").isNotNull())
    return ev.groupBy(utc_month(F.col("event_time")).alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("events")
    )


def approx_daily_active_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per UTC date; raw rows, no dedup needed
    since repeats do not change a distinct count."""
    from tidemark.functions.texttime import parse_time, utc_date

    t = parse_time(F.col("event_timestamp"))
    ev = events.where(t.isNotNull() & F.col("customer_id").isNotNull())
    return ev.groupBy(utc_date(t).alias("event_date")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate")
    )


def event_mix_by_plan(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Events and distinct customers per current plan and event type (null groups kept).

    Events are first reduced to one row per (customer, event type), so the
    join to customers carries no hot key.
    """
    per = (
        events_once(events)
        .groupBy("customer_id", F.col("event_kind").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    plans = customers_now(customers).select("customer_id", "plan_type")
    j = per.join(plans, "customer_id", "left")
    return j.groupBy("plan_type", "event_type").agg(
        F.sum("n").cast("long").alias("events"), F.count_distinct("customer_id").alias("customers")
    )


def exact_percentiles(df: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles per group: for each name -> X, the smallest value v with at
    least X% of the group's non-null values at or below it. Also returns ``n``
    (values), ``total`` (their sum) and ``top`` (the largest).

    Values are first counted per (group, value), so the ordered pass runs over
    distinct values only, and the X% test is done in integers.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    return ranked.groupBy(group).agg(
        F.max("_n").alias("n"),
        F.sum(F.col(value) * F.col("_c")).alias("total"),
        F.max(value).alias("top"),
        *[F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * x, F.col(value))).alias(name) for name, x in percents.items()],
    )


def session_duration_percentiles(events: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 of session duration per event type: the smallest value with at
    least that share of the group's values at or below it."""
    ev = events_once(events).select(F.col("event_kind").alias("event_type"), "session_duration_seconds")
    p = exact_percentiles(ev, "event_type", "session_duration_seconds", {"p50": 50, "p90": 90, "p99": 99})
    return p.select(
        "event_type",
        F.col("n").cast("long").alias("events"),
        *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")],
    )


def approx_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile estimates per event type; rank error at most 1/accuracy."""
    ev = events_once(events).where(F.col("session_duration_seconds").isNotNull())
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy(F.col("event_kind").alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    ).select(
        "event_type",
        "events",
        F.col("q")[0].cast("int").alias("q50"),
        F.col("q")[1].cast("int").alias("q90"),
        F.col("q")[2].cast("int").alias("q99"),
    )


def _customer_counts(events: DataFrame) -> DataFrame:
    return (
        events_once(events)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def top_customers_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most events (ties to the smaller id) and their share."""
    counts = _customer_counts(events)
    total = counts.agg(F.sum("events")).scalar()
    top = counts.orderBy(F.desc("events"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "events",
        (F.col("events") / total).alias("share"),
    )


def hot_customer_share(events: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customers holding at least ``threshold`` of all events, with running share.

    At most 1/threshold customers pass the filter, so the final ranking
    window runs over a bounded number of rows.
    """
    counts = _customer_counts(events)
    total = counts.agg(F.sum("events")).scalar()
    hot = counts.withColumn("share", F.col("events") / total).where(F.col("share") >= threshold)
    w = Window.orderBy(F.desc("events"), F.asc("customer_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hot.select("customer_id", "events", "share", F.sum("share").over(w).alias("cumulative_share"))


def retention_cohorts(events: DataFrame, horizon: int = 5) -> DataFrame:
    """Monthly retention by first-event month, for 0..``horizon`` months after."""
    ev = events_once(events).where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    active = ev.select("customer_id", F.trunc(F.col("event_date"), "month").alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    last_month = active.agg(F.max("m")).scalar()
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    retained = (
        active.join(first, "customer_id")
        .select("cohort", F.months_between("m", "cohort").cast("int").alias("months_after"))
        .where(F.col("months_after") <= horizon)
        .groupBy("cohort", "months_after")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = sizes.select("cohort", "customers", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("months_after"))
    grid = grid.where(F.add_months("cohort", F.col("months_after")) <= last_month)
    out = grid.join(retained, ["cohort", "months_after"], "left").fillna(0, ["retained"])
    return out.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"),
        "customers",
        F.col("retained").cast("long").alias("retained"),
        (F.col("retained") / F.col("customers")).alias("rate"),
    )


def activation_lag(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from each customer's valid signup date to the UTC date of its first valid event."""
    first = (
        events_once(events)
        .where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("event_date").alias("first_event_date"))
    )
    cust = customers_now(customers).where(F.col("signup").isNotNull()).select("customer_id", F.col("signup").alias("signup_date"))
    return cust.join(first, "customer_id").select(
        "customer_id",
        "signup_date",
        "first_event_date",
        F.datediff("first_event_date", "signup_date").cast("int").alias("lag_days"),
    )


def events_before_signup(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose valid current signup date comes after a valid event's UTC date.

    Events are reduced to one row per (customer, date) before the join.
    """
    days = (
        events_once(events)
        .where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("customer_id", "event_date")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_time"))
    )
    cust = customers_now(customers).where(F.col("signup").isNotNull()).select("customer_id", F.col("signup").alias("signup_date"))
    j = days.join(cust, "customer_id")
    return (
        j.groupBy("customer_id", "signup_date")
        .agg(
            F.min("first_time").alias("first_event_time"),
            F.coalesce(F.sum(F.when(F.col("event_date") < F.col("signup_date"), F.col("n"))), F.lit(0)).cast("long").alias("events_before"),
        )
        .where(F.col("events_before") > 0)
    )


def daily_event_anomalies(events: DataFrame, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Per listed event type and UTC date: volume, trailing mean and population standard
    deviation over the previous ``window_days`` days, and an anomaly flag."""
    ev = events_once(events).where(F.col("event_time").isNotNull())
    bounds = ev.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    types = days.select("event_date", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])).alias("event_type"))
    counts = (
        ev.where(F.col("event_kind").isNotNull())
        .groupBy(F.col("event_kind").alias("event_type"), "event_date")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    grid = types.join(counts, ["event_type", "event_date"], "left").fillna(0, ["events"])
    w = Window.partitionBy("event_type").orderBy("event_date").rowsBetween(-window_days, -1)
    n_prev = F.count(F.lit(1)).over(w)
    out = grid.select(
        "event_type",
        "event_date",
        F.col("events").cast("long").alias("events"),
        F.when(n_prev >= window_days, F.avg("events").over(w)).alias("mean_prev"),
        F.when(n_prev >= window_days, F.stddev_pop("events").over(w)).alias("std_prev"),
    )
    flag = F.coalesce(
        F.abs(F.col("events") - F.col("mean_prev")) > F.lit(sigmas) * F.col("std_prev"), F.lit(False)
    )
    return out.withColumn("is_anomaly", flag)


def stratified_event_sample(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct event with probability ``fraction``, decided by event_id and seed
    alone, so every event type is sampled at the same rate on any cluster."""
    ev = events_once(events)
    u = F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return ev.where(u < fraction).select("event_id", "customer_id", F.col("event_kind").alias("event_type"))


def approx_top_customers(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of the event rows (repeats included), with estimated counts."""
    from tidemark.operators.sketches import heavy_hitters

    hits = heavy_hitters(events.select(F.col("customer_id").cast("long")), share)
    return hits.select(F.col("key").alias("customer_id"), F.col("estimate").cast("long").alias("rows_estimate"))
