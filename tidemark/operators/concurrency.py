"""How usage overlaps in time: sessions that run at once, and events around support tickets.

Both are running counts over ordered points in time. They are computed by time
bucket, with the totals of earlier buckets carried in, so no task has to go
through all of a day's or a large customer's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.texttime import MICROS_PER_DAY
from tidemark.operators.prepared import events_once, tickets_now
from tidemark.operators.sequences import running_sum

HOUR = 3_600_000_000


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """For each UTC date on which sessions start: how many do, and the most that run at one moment of it.

    An event with a valid time and a duration above 0 is a session; its end no
    longer counts. ``peak_at`` is the earliest such moment, maybe midnight with
    sessions of the day before. Returns ``session_date``, ``sessions``,
    ``peak_sessions`` and ``peak_at``.
    """
    sessions = events_once(events).where("event_time is not null and session_duration_seconds > 0").select(
        F.unix_micros("event_time").alias("start"), F.col("session_duration_seconds").cast("long").alias("seconds")
    )
    day = F.floor(F.col("start") / MICROS_PER_DAY).cast("long")
    ends = F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct((F.col("start") + F.col("seconds") * 1_000_000).alias("t"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        F.struct((day * MICROS_PER_DAY).alias("t"), F.lit(0).alias("change"), F.lit(0).alias("starts")),
    )
    points = sessions.select(F.inline(ends)).groupBy("t").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    points = points.withColumn("hour", F.floor(F.col("t") / HOUR).cast("long"))
    # One row an hour, so that a single task can add them up.
    hours = points.groupBy("hour").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy().orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = points.withColumn("running", running).join(hours, "hour").withColumn("count", F.col("before") + F.col("running"))
    most = F.max(F.struct("count", (-F.col("t")).alias("t"))).alias("peak")
    days = counted.groupBy(F.floor(F.col("t") / MICROS_PER_DAY).cast("int").alias("day")).agg(F.sum("starts").alias("sessions"), most)
    return days.where("sessions > 0").select(
        F.date_from_unix_date("day").alias("session_date"), "sessions", F.col("peak.count").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.t")).alias("peak_at"),
    )


def usage_around_tickets(events: DataFrame, tickets: DataFrame, hours: int = 168) -> DataFrame:
    """Each ticket with its customer's events in the ``hours`` before it was created and in those from then on.

    Tickets without a customer or a valid time are left out. Returns ``ticket_id``,
    ``customer_id``, ``priority``, ``created_at``, ``events_before`` and ``events_after``.

    Each ticket asks for the customer's running count at three moments, instead
    of meeting all the events in between.
    """
    asked = tickets_now(tickets).where("customer_id is not null and created is not null").select(
        "ticket_id", F.col("customer_id").cast("long").alias("customer_id"), "priority", F.col("created").alias("created_at")
    )
    width = hours * HOUR
    moment = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.unix_micros("created_at") + d).alias("t")) for i, d in enumerate((-width, 0, width))]))
    asks = asked.select("customer_id", "ticket_id", moment.alias("m")).select("customer_id", "ticket_id", "m.i", "m.t", F.lit(0.0).alias("n"))
    used = events_once(events).where("customer_id is not null and event_time is not null")
    # Events are never dealt out by customer alone, as one may have a large share of them.
    used = used.groupBy(F.col("customer_id").cast("long").alias("customer_id"), F.unix_micros("event_time").alias("t")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    # Questions come before events of the same moment, which they don't count.
    rows = asks.unionByName(used.withColumn("i", F.lit(3)), allowMissingColumns=True)
    day = F.floor(F.col("t") / MICROS_PER_DAY)
    rows = running_sum(rows, "customer_id", ["t", "i", "ticket_id"], F.col("n"), "so_far", day).where("i < 3")
    at = lambda i: F.max(F.when(F.col("i") == i, F.col("so_far")))
    counts = rows.groupBy("ticket_id").agg((at(1) - at(0)).cast("long").alias("events_before"), (at(2) - at(1)).cast("long").alias("events_after"))
    return asked.join(counts, "ticket_id")
