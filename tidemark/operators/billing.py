"""Billing reports from current invoice states (latest landed_at per invoice)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.texttime import MICROS_PER_DAY, utc_instant, utc_month
from tidemark.operators.prepared import amount_sum, customers_now, invoices_now, paid
from tidemark.operators.sequences import running_sum


def revenue_by_month(invoices: DataFrame) -> DataFrame:
    """Paid invoices and paid amount per UTC month of invoice time."""
    p = paid(invoices_now(invoices))
    return p.groupBy(utc_month(F.col("invoice_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("paid_invoices"), F.sum("amount").alias("paid_amount")
    )


def revenue_by_plan_country(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Paid amount and paying customers per current plan and country (null groups kept).

    Paid invoices are summed per customer before the join to customers.
    """
    per = paid(invoices_now(invoices)).groupBy("customer_id").agg(F.sum("amount").alias("amt"))
    cust = customers_now(customers).select("customer_id", "plan_type", "country")
    j = per.join(cust, "customer_id", "left")
    return j.groupBy("plan_type", "country").agg(
        F.sum("amt").alias("paid_amount"), F.count("customer_id").alias("customers")
    )


def receivables_aging(invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending invoices by age bucket as of ``as_of``: 0-30, 31-60, 61-90, 91+, future, unknown."""
    cur = invoices_now(invoices).where(F.col("payment_status") == "Pending")
    as_of_us = F.unix_micros(utc_instant(as_of))
    age = F.floor((as_of_us - F.unix_micros("invoice_time")) / F.lit(MICROS_PER_DAY))
    bucket = (
        F.when(F.col("invoice_time").isNull(), F.lit("unknown"))
        .when(age < 0, F.lit("future"))
        .when(age <= 30, F.lit("0-30"))
        .when(age <= 60, F.lit("31-60"))
        .when(age <= 90, F.lit("61-90"))
        .otherwise(F.lit("91+"))
    )
    return cur.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), amount_sum(F.lit(True)).alias("amount")
    )


def payment_failure_rate_by_segment(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of current invoices (listed status) that failed, per customer company size."""
    per = (
        invoices_now(invoices)
        .where(F.col("payment_status").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("payment_status") == "Failed").alias("f"))
    )
    cust = customers_now(customers).select("customer_id", "company_size")
    j = per.join(cust, "customer_id", "left")
    return j.groupBy("company_size").agg(
        F.sum("n").cast("long").alias("invoices"), F.sum("f").cast("long").alias("failed")
    ).withColumn("failure_rate", F.col("failed") / F.col("invoices"))


def invoice_running_total(invoices: DataFrame, bucket_days: int = 31) -> DataFrame:
    """Each current invoice with its customer's running paid total up to and including it,
    ordered by invoice time then invoice_id."""
    cur = invoices_now(invoices).where(F.col("customer_id").isNotNull() & F.col("invoice_time").isNotNull())
    paid_amount = F.when((F.col("payment_status") == "Paid") & F.col("billable"), F.col("amount"))
    bucket = F.floor(F.unix_micros("invoice_time") / F.lit(bucket_days * MICROS_PER_DAY)).cast("long")
    out = running_sum(cur, "customer_id", ["invoice_time", "invoice_id"], paid_amount, "running_paid", bucket)
    return out.select("invoice_id", "customer_id", "invoice_time", "amount", "payment_status", "running_paid")


def free_plan_billing(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers currently on the Free plan who have invoices: invoice count and billable sum."""
    per = invoices_now(invoices).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), amount_sum(F.lit(True)).alias("amount")
    )
    free = customers_now(customers).where(F.col("plan_type") == "Free").select("customer_id")
    return per.join(free, "customer_id").select("customer_id", "invoices", "amount")
