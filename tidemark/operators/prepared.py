"""Shared views of the raw sources that most reports start from.

* events counted once per event_id, with the values of the earliest-landed copy;
* customers, tickets and invoices in their current version (latest landed_at);
* category columns in their listed spelling and text times parsed as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.categories import canonical_column
from tidemark.functions.texttime import parse_time, text_date, utc_date
from tidemark.operators.versions import first_copy, latest_version

EVENT_COLUMNS = ["event_id", "customer_id", "event_type", "event_timestamp", "session_duration_seconds"]


def events_once(events: DataFrame) -> DataFrame:
    """One row per event_id: contract columns of its earliest-landed copy, plus
    ``event_time`` (valid UTC time or null), ``event_date``, ``event_kind``
    (listed event type or null), ``first_landed_at`` and ``copies``."""
    # Parsed before the aggregate, so later filters and projections refer to
    # the parsed column instead of re-evaluating the parse.
    parsed = events.select(*EVENT_COLUMNS, parse_time(F.col("event_timestamp")).alias("event_time"), "landed_at")
    once = first_copy(parsed, "event_id")
    return once.withColumn("event_date", utc_date(F.col("event_time"))).withColumn(
        "event_kind", canonical_column("event_type")
    )


def customers_now(customers: DataFrame) -> DataFrame:
    """Each customer's current version with listed categories and a parsed signup date."""
    cur = latest_version(customers, "customer_id")
    return cur.select(
        "customer_id",
        "customer_name",
        "email",
        canonical_column("industry").alias("industry"),
        canonical_column("company_size").alias("company_size"),
        canonical_column("country").alias("country"),
        "signup_date",
        text_date(F.col("signup_date")).alias("signup"),
        canonical_column("plan_type").alias("plan_type"),
        "is_active",
        "landed_at",
        "versions",
        "first_landed_at",
    )


def tickets_now(tickets: DataFrame) -> DataFrame:
    """Each ticket's current version with listed categories and parsed ``created``."""
    parsed = tickets.withColumn("created", parse_time(F.col("created_at")))
    cur = latest_version(parsed, "ticket_id")
    return cur.select(
        "ticket_id",
        "customer_id",
        canonical_column("priority").alias("priority"),
        canonical_column("status").alias("status"),
        canonical_column("category").alias("category"),
        "created",
        "resolution_hours",
        "versions",
        "first_landed_at",
        "landed_at",
    )


def invoices_now(invoices: DataFrame) -> DataFrame:
    """Each invoice's current version with listed status, parsed ``invoice_time`` and
    ``billable`` (amount neither null nor NaN)."""
    parsed = invoices.withColumn("invoice_time", parse_time(F.col("invoice_date")))
    cur = latest_version(parsed, "invoice_id")
    return cur.select(
        "invoice_id",
        "customer_id",
        "invoice_time",
        "amount",
        canonical_column("payment_status").alias("payment_status"),
        (F.col("amount").isNotNull() & ~F.isnan(F.col("amount"))).alias("billable"),
        "versions",
        "landed_at",
    )


def paid(invoices_current: DataFrame) -> DataFrame:
    """Paid invoices: status Paid, a valid invoice time and a billable amount (credits count)."""
    return invoices_current.where(
        (F.col("payment_status") == "Paid") & F.col("invoice_time").isNotNull() & F.col("billable")
    )


def amount_sum(cond) -> F.Column:
    """Sum of billable amounts meeting ``cond``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(cond & F.col("billable"), F.col("amount"))), F.lit(0.0))
