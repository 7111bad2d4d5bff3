"""Support-ticket reports from ticket snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.categories import canonical_column
from tidemark.functions.texttime import utc_date, utc_month
from tidemark.operators.prepared import tickets_now


def resolution_on_unresolved(tickets: DataFrame) -> DataFrame:
    """Per current status: tickets, those carrying resolution hours, and negative hours."""
    cur = tickets_now(tickets)
    h = F.col("resolution_hours")
    return cur.groupBy("status").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(h.isNotNull()).alias("with_hours"),
        F.count_if(h < 0).alias("negative_hours"),
    )


def ticket_volume_by_category(tickets: DataFrame) -> DataFrame:
    """Tickets per UTC creation month, current category and priority (null groups kept)."""
    cur = tickets_now(tickets)
    return cur.groupBy(utc_month(F.col("created")).alias("month"), "category", "priority").agg(
        F.count(F.lit(1)).alias("tickets")
    )


def ticket_resolution_stats(tickets: DataFrame) -> DataFrame:
    """Resolved tickets with non-negative hours, per priority: count, mean, median, max."""
    from tidemark.operators.usage import exact_percentiles

    cur = tickets_now(tickets).where(
        (F.col("status") == "Resolved") & F.col("resolution_hours").isNotNull() & (F.col("resolution_hours") >= 0)
    )
    p = exact_percentiles(cur, "priority", "resolution_hours", {"median_hours": 50})
    return p.select(
        "priority",
        F.col("n").cast("long").alias("tickets"),
        (F.col("total") / F.col("n")).alias("mean_hours"),
        F.col("median_hours").cast("int").alias("median_hours"),
        F.col("top").cast("int").alias("max_hours"),
    )


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Known, open (not Resolved) and escalated tickets as known at the end of each UTC day.

    Each ticket contributes changes only on the days its state changes, so the
    work grows with the snapshots, not with tickets times days.
    """
    snaps = tickets.select(
        "ticket_id", "landed_at", utc_date(F.col("landed_at")).alias("d"), canonical_column("status").alias("status")
    )
    day_state = snaps.groupBy("ticket_id", "d").agg(F.max_by("status", "landed_at").alias("status"))
    day_state = day_state.select(
        "ticket_id",
        "d",
        F.coalesce(F.col("status") != "Resolved", F.lit(True)).cast("int").alias("open"),
        F.coalesce(F.col("status") == "Escalated", F.lit(False)).cast("int").alias("esc"),
    )
    w = Window.partitionBy("ticket_id").orderBy("d")
    deltas = day_state.select(
        "d",
        F.when(F.lag("d").over(w).isNull(), 1).otherwise(0).alias("dk"),
        (F.col("open") - F.coalesce(F.lag("open").over(w), F.lit(0))).alias("do"),
        (F.col("esc") - F.coalesce(F.lag("esc").over(w), F.lit(0))).alias("de"),
    ).groupBy("d").agg(F.sum("dk").alias("dk"), F.sum("do").alias("do"), F.sum("de").alias("de"))
    bounds = snaps.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    grid = days.join(deltas, "d", "left").fillna(0, ["dk", "do", "de"])
    run = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(
        F.col("d").alias("as_of_date"),
        F.sum("dk").over(run).cast("long").alias("known_tickets"),
        F.sum("do").over(run).cast("long").alias("open_tickets"),
        F.sum("de").over(run).cast("long").alias("escalated"),
    )
