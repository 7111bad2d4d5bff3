"""Export the four sources for use outside: ids replaced, personal data left out, rare profiles hidden."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.prepared import customers_now, events_once, invoices_now, tickets_now
from tidemark.sources.checkpoint import checkpointed
from tidemark.sources.published import publish, read_published

PROFILE = ["industry", "company_size", "country"]


def keyed_pseudonym(column: str, kind: str, secret: str) -> Column:
    """A pseudonym of an id that can't be computed without the secret; null stays null."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), F.col(column).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def with_common_profiles(customers: DataFrame, least: int) -> DataFrame:
    """Customers whose profile is null where fewer than ``least`` share it."""
    # Listed values only, so the combinations are few.
    common = customers.groupBy(*PROFILE).count().where(F.col("count") >= least).select(*[F.col(c).alias(f"_{c}") for c in PROFILE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    joined = customers.join(F.broadcast(common.withColumn("_common", F.lit(True))), same[0] & same[1] & same[2], "left")
    hidden = [F.when(F.col("_common"), F.col(c)).alias(c) for c in PROFILE]
    return joined.select(*[c for c in customers.columns if c not in PROFILE], *hidden)


def export_deidentified(
    spark: SparkSession, customers: DataFrame, events: DataFrame, tickets: DataFrame, invoices: DataFrame, store: str, secret: str, least: int = 10
) -> DataFrame:
    """Publish the four exported tables in ``store`` and return the customers with how many facts each has.

    Customers, tickets and invoices are exported in their current version, events
    once. Equal ids have equal pseudonyms in all tables and in every export with
    the same ``secret``. Industry, company size and country are hidden where fewer
    than ``least`` customers share them. Facts of unknown customers are exported too.
    """
    key = lambda column, kind: keyed_pseudonym(column, kind, secret).alias(f"{kind}_key")
    who = key("customer_id", "customer")
    people = customers_now(customers).select(who, *PROFILE, "plan_type", "is_active")
    publish(spark, store, {
        "customers": with_common_profiles(checkpointed(people), least),
        "product_events": events_once(events).select(key("event_id", "event"), who, F.col("event_kind").alias("event_type"), "event_time", "session_duration_seconds"),
        "support_tickets": tickets_now(tickets).select(key("ticket_id", "ticket"), who, "priority", "status", "category", F.col("created").alias("created_at"), "resolution_hours"),
        "invoices": invoices_now(invoices).select(key("invoice_id", "invoice"), who, "invoice_time", "amount", "payment_status"),
    })
    result = read_published(spark, store, "customers").select("customer_key", *PROFILE)
    for name, column in (("product_events", "events"), ("support_tickets", "tickets"), ("invoices", "invoices")):
        counts = read_published(spark, store, name).groupBy("customer_key").agg(F.count(F.lit(1)).alias(column))
        result = result.join(counts, "customer_key", "left")
    return result.fillna(0, ["events", "tickets", "invoices"])
