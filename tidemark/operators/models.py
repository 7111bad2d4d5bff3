"""Models over per-customer behaviour: churn risk, usage segments and volume forecasts.

Features come only from events, tickets and invoices (never from is_active or
plan changes), aggregated per customer with Spark; training uses Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prepared import amount_sum, customers_now, events_once, invoices_now, tickets_now
from tidemark.operators.usage import EVENT_TYPES
from tidemark.sources.checkpoint import checkpointed

FEATURES = [
    "events",
    "active_days",
    "days_since_last_event",
    "days_since_first_event",
    "recent_events_28d",
    "api_calls",
    "model_runs",
    "logins",
    "total_duration",
    "tickets",
    "open_tickets",
    "escalated_tickets",
    "invoices",
    "failed_invoices",
    "pending_invoices",
    "paid_amount",
    "days_since_last_invoice",
]


def customer_features(customers: DataFrame, events: DataFrame, tickets: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per customer id in ``customers``: behaviour features (0 when absent)."""
    ev = events_once(events).where(F.col("customer_id").isNotNull())
    horizon = ev.agg(F.max("event_time")).scalar()
    dur = F.col("session_duration_seconds")
    e = ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        (F.unix_seconds(F.lit(horizon)) - F.unix_seconds(F.max("event_time"))).alias("_since_last"),
        (F.unix_seconds(F.lit(horizon)) - F.unix_seconds(F.min("event_time"))).alias("_since_first"),
        F.count_if(F.col("event_time") > F.lit(horizon) - F.expr("INTERVAL 28 DAYS")).alias("recent_events_28d"),
        F.count_if(F.col("event_kind") == "api_call").alias("api_calls"),
        F.count_if(F.col("event_kind") == "model_run").alias("model_runs"),
        F.count_if(F.col("event_kind") == "login").alias("logins"),
        F.coalesce(F.sum(F.when(dur >= 0, dur)), F.lit(0)).alias("total_duration"),
    ).select(
        "*",
        (F.col("_since_last") / 86400.0).alias("days_since_last_event"),
        (F.col("_since_first") / 86400.0).alias("days_since_first_event"),
    ).drop("_since_last", "_since_first")
    t = tickets_now(tickets).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.coalesce(F.col("status") != "Resolved", F.lit(True))).alias("open_tickets"),
        F.count_if(F.col("status") == "Escalated").alias("escalated_tickets"),
    )
    inv_now = invoices_now(invoices)
    inv_horizon = inv_now.agg(F.max("invoice_time")).scalar()
    i = inv_now.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("payment_status") == "Failed").alias("failed_invoices"),
        F.count_if(F.col("payment_status") == "Pending").alias("pending_invoices"),
        amount_sum(F.col("payment_status") == "Paid").alias("paid_amount"),
        ((F.unix_seconds(F.lit(inv_horizon)) - F.unix_seconds(F.max("invoice_time"))) / 86400.0).alias(
            "days_since_last_invoice"
        ),
    )
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    out = ids.join(e, "customer_id", "left").join(t, "customer_id", "left").join(i, "customer_id", "left")
    never = {"days_since_last_event": 400.0, "days_since_first_event": 0.0, "days_since_last_invoice": 400.0}
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(never.get(c, 0.0))).alias(c) for c in FEATURES],
    )


def churn_risk_model(
    customers: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    invoices: DataFrame,
    seed: int = 42,
    model_path: str | None = None,
    rounds: int = 20,
) -> tuple[DataFrame, float]:
    """Train a gradient-boosted classifier of current inactivity and score every customer.

    Label: current is_active false (null is unlabelled). Customers whose id is
    divisible by 5 are held out of training; the returned area under the ROC
    curve is measured on the labelled holdout customers.
    """
    feats = customer_features(customers, events, tickets, invoices)
    label = customers_now(customers).select(
        "customer_id", F.when(F.col("is_active").isNotNull(), (~F.col("is_active")).cast("double")).alias("label")
    )
    data = checkpointed(
        feats.join(label, "customer_id", "left").withColumn("in_holdout", F.col("customer_id") % 5 == 0)
    )
    train = data.where(~F.col("in_holdout") & F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=rounds, maxDepth=4, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data).withColumn("inactive_probability", vector_to_array(F.col("probability"))[1])
    holdout = scored.where(F.col("in_holdout") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="inactive_probability", metricName="areaUnderROC"
    ).evaluate(holdout)
    return scored.select("customer_id", "inactive_probability", "in_holdout"), float(auc)


def load_churn_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def customer_usage_segments(
    customers: DataFrame, events: DataFrame, tickets: DataFrame, invoices: DataFrame, k: int = 4, seed: int = 42
) -> DataFrame:
    """K-means segments of customers on standardized log-scaled behaviour features."""
    feats = checkpointed(customer_features(customers, events, tickets, invoices))
    cols = ["events", "active_days", "api_calls", "model_runs", "total_duration", "tickets", "invoices", "paid_amount"]
    logged = feats.select("customer_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"l_{c}") for c in cols], *cols)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"l_{c}" for c in cols], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), *[F.col(c) for c in cols]
    )


def event_volume_forecast(events: DataFrame, horizon_days: int = 14, weeks: int = 4) -> DataFrame:
    """Daily event volume forecast per listed event type for the ``horizon_days``
    after the last arrival date.

    Seasonal-naive: the mean of the same weekday over the last ``weeks`` weeks
    up to the last arrival date, with a band of two standard deviations of
    those values. Events dated after the last arrival (clock skew) are ignored.
    """
    from tidemark.functions.texttime import utc_date

    origin = events.agg(F.max(utc_date(F.col("landed_at")))).scalar()
    ev = events_once(events).where(
        F.col("event_time").isNotNull() & F.col("event_kind").isNotNull() & (F.col("event_date") <= origin)
    )
    counts = ev.groupBy(F.col("event_kind").alias("event_type"), "event_date").agg(F.count(F.lit(1)).alias("events"))
    days = events.agg(F.max(utc_date(F.col("landed_at"))).alias("last")).select(
        F.explode(F.sequence(F.date_sub("last", weeks * 7 - 1), F.col("last"))).alias("event_date"),
        F.col("last"),
    )
    types = F.array(*[F.lit(t) for t in EVENT_TYPES])
    recent = days.select("event_date", F.explode(types).alias("event_type")).join(
        counts, ["event_type", "event_date"], "left"
    ).fillna(0, ["events"])
    profile = recent.groupBy("event_type", F.dayofweek("event_date").alias("dow")).agg(
        F.avg("events").alias("mean"), F.coalesce(F.stddev_samp("events"), F.lit(0.0)).alias("sd")
    )
    future = (
        days.select("last").distinct()
        .select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("forecast_date"))
        .select("forecast_date", F.explode(types).alias("event_type"))
    )
    out = future.join(profile, (future.event_type == profile.event_type) & (F.dayofweek(future.forecast_date) == profile.dow))
    return out.select(
        future.event_type,
        "forecast_date",
        F.col("mean").alias("forecast_events"),
        F.greatest(F.col("mean") - 2 * F.col("sd"), F.lit(0.0)).alias("lower"),
        (F.col("mean") + 2 * F.col("sd")).alias("upper"),
    )
