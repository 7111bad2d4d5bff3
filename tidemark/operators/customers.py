"""Customer-level views: the 360 row, roll-ups and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.categories import canonical_column
from tidemark.functions.cleaning import clean_email, name_key
from tidemark.operators.components import connected_components
from tidemark.operators.prepared import amount_sum, customers_now, events_once, invoices_now, tickets_now
from tidemark.operators.versions import latest_version
from tidemark.sources.checkpoint import checkpointed


def customer_360(customers: DataFrame, events: DataFrame, tickets: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per customer: current profile, usage, open tickets and billing.

    Each fact is aggregated per customer_id first, so every join is one row
    per customer on both sides.
    """
    cust = customers_now(customers).select("customer_id", "plan_type", "country", "is_active")
    ev = events_once(events).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event_time")
    )
    tk = tickets_now(tickets).groupBy("customer_id").agg(
        F.count_if(F.coalesce(F.col("status") != "Resolved", F.lit(True))).alias("open_tickets")
    )
    inv = invoices_now(invoices).groupBy("customer_id").agg(
        amount_sum(F.col("payment_status") == "Paid").alias("paid_amount"),
        amount_sum(F.col("payment_status") == "Pending").alias("pending_amount"),
    )
    out = cust.join(ev, "customer_id", "left").join(tk, "customer_id", "left").join(inv, "customer_id", "left")
    return out.select(
        "customer_id",
        "plan_type",
        "country",
        "is_active",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        "last_event_time",
        F.coalesce("open_tickets", F.lit(0)).cast("long").alias("open_tickets"),
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
        F.coalesce("pending_amount", F.lit(0.0)).alias("pending_amount"),
    )


def customer_rollup(customers: DataFrame) -> DataFrame:
    """Customer counts by country and industry, by country, and overall."""
    cur = customers_now(customers)
    g = cur.rollup("country", "industry").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "country_industry").when(F.col("_g") == 1, "country").otherwise("all")
    return g.select(level.alias("level"), "country", "industry", "customers", "active_customers")


def plan_size_cube(customers: DataFrame) -> DataFrame:
    """Customer counts over every combination of plan and company size, totals included."""
    cur = customers_now(customers)
    g = cur.cube("plan_type", "company_size").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.grouping("plan_type").alias("_p"),
        F.grouping("company_size").alias("_s"),
    )
    return g.select(
        "plan_type",
        "company_size",
        (F.col("_p") == 1).alias("plan_all"),
        (F.col("_s") == 1).alias("size_all"),
        "customers",
        "active_customers",
    )


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer_id, link) pairs: a customer's normalized email and its name-in-country key.

    Two customers sharing a link belong together. Using keys instead of pairs
    keeps the graph linear in customers even when many share one key.
    """
    cur = latest_version(customers, "customer_id").select(
        "customer_id",
        clean_email(F.col("email")).alias("email"),
        name_key(F.col("customer_name")).alias("name"),
        canonical_column("country").alias("country"),
    )
    email = cur.where(F.col("email").isNotNull()).select("customer_id", F.concat(F.lit("e:"), "email").alias("link"))
    name = cur.where(F.col("name").isNotNull() & F.col("country").isNotNull()).select(
        "customer_id", F.concat(F.lit("n:"), F.col("country"), F.lit(":"), F.col("name")).alias("link")
    )
    return email.unionByName(name)


def linked_groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(customer_id, label): every id with the smallest id that shared links lead to, over any number of steps."""
    first = links.groupBy("link").agg(F.min("customer_id").alias("first"))
    found = connected_components(links.join(first, "link").select("customer_id", "first"))
    found = found.select(F.col("node").alias("customer_id"), F.col("component").alias("label"))
    return ids.distinct().join(found, "customer_id", "left").withColumn("label", F.coalesce("label", "customer_id"))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids grouped by shared email or shared name in the same country, transitively."""
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    labels = checkpointed(linked_groups(ids, identity_links(customers)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
