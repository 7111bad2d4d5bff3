"""Small stored summaries of each arrival day, from which reports are estimated without the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.texttime import parse_time, utc_date
from tidemark.sources.published import merge, read_published

TABLE = "active_customers"
PRECISION = 13  # 2**13 registers: a standard error of about 1.1%


def summarize_arrivals(spark: SparkSession, store: str, events: DataFrame) -> int:
    """Store who was active on each date, by the day on which the rows landed; returns the parts rewritten.

    A sketch holds a date's distinct customers. Adding rows again changes nothing,
    and days may be added in any order or in pieces; only their own summaries are read.
    """
    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        dated = new.select("landed_date", utc_date(parse_time(F.col("event_timestamp"))).alias("active_date"), "customer_id")
        dated = dated.where("active_date is not null and customer_id is not null")
        found = dated.groupBy("landed_date", "active_date").agg(F.hll_sketch_agg(F.col("customer_id").cast("long"), PRECISION).alias("customers"))
        if stored is None:
            return found
        return stored.unionByName(found).groupBy("landed_date", "active_date").agg(F.hll_union_agg("customers").alias("customers"))

    rows = events.select(utc_date(F.col("landed_at")).alias("landed_date"), "event_timestamp", "customer_id")
    return merge(spark, store, TABLE, rows, "landed_date", combine)


def rolling_active_customers(spark: SparkSession, store: str) -> DataFrame:
    """Estimated customers active in the 7 and 28 days that end with each date, from the stored summaries alone."""
    # A sketch for each date, so a few rows a day are left.
    dates = read_published(spark, store, TABLE).groupBy("active_date").agg(F.hll_union_agg("customers").alias("customers"))
    last = dates.agg(F.max("active_date")).first()[0]
    ahead = dates.select("customers", F.posexplode(F.sequence("active_date", F.date_add("active_date", 27))).alias("ahead", "active_date"))
    week = F.hll_union_agg(F.when(F.col("ahead") < 7, F.col("customers")))
    estimates = ahead.where(F.col("active_date") <= F.lit(last)).groupBy("active_date").agg(week.alias("week"), F.hll_union_agg("customers").alias("month"))
    # Joined with itself, a sketch is estimated from its registers alone, not from the order in which it grew.
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union(c, c)), F.lit(0)).cast("long")
    every = dates.agg(F.explode(F.sequence(F.min("active_date"), F.max("active_date"))).alias("active_date")) if last else dates.select("active_date")
    return every.join(estimates, "active_date", "left").select("active_date", estimate("week").alias("customers_7d"), estimate("month").alias("customers_28d"))
