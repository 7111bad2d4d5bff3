"""Per-key ordered computations that stay balanced when one key holds a large share of rows.

A window partitioned by customer alone sends a hot customer's rows to one
task. These helpers partition by (key, time bucket) instead, compute inside
each bucket, and carry state across buckets through a per-key table of
bucket summaries (one row per key and bucket, so small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import dealt_by_key


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per key: (key, session_start, session_end, events).

    Rows of a key sorted by ``ts`` stay in one session while each gap to the
    previous row is at most ``gap_seconds``; equal times always share one.
    Sessions are first cut inside each (key, time bucket), which bounds the
    rows any window task sorts. The resulting local sessions, at most a few
    per key and bucket, are then stitched per key when the gap between one's
    end and the next one's start is small enough.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    b = dealt_by_key(df.select(key, ts, time_bucket(F.col(ts), bucket_seconds).alias("_b")), key, "_b")
    w_in = Window.partitionBy(key, "_b").orderBy(ts)
    prev = F.lag(ts).over(w_in)
    b = b.withColumn("_start", F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0))
    b = b.withColumn("_local", F.sum("_start").over(w_in))
    local = b.groupBy(key, "_b", "_local").agg(
        F.min(ts).alias("_ls"), F.max(ts).alias("_le"), F.count(F.lit(1)).alias("_n")
    )
    w_k = Window.partitionBy(key).orderBy("_ls")
    prev_end = F.lag("_le").over(w_k)
    local = local.withColumn("_new", F.when(prev_end.isNull() | (F.col("_ls") > prev_end + gap), 1).otherwise(0))
    local = local.withColumn("_sid", F.sum("_new").over(w_k.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return local.groupBy(key, "_sid").agg(
        F.min("_ls").alias("session_start"), F.max("_le").alias("session_end"), F.sum("_n").cast("long").alias("events")
    ).drop("_sid")


def running_sum(
    df: DataFrame, key: str, order: list[str], value: Column, out: str, bucket: Column
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order`` (which must be total within a key),
    computed per (key, bucket) plus the totals of the key's earlier buckets.

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    b = df.withColumn("_b", bucket).withColumn("_v", F.coalesce(value, F.lit(0.0)))
    w_in = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.sum("_v").over(w_in))
    totals = b.groupBy(key, "_b").agg(F.sum("_v").alias("_t"))
    w_b = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_t").over(w_b), F.lit(0.0))).select(key, "_b", "_before")
    return (
        b.join(totals, [key, "_b"])
        .withColumn(out, F.col("_before") + F.col("_local"))
        .drop("_b", "_v", "_local", "_before")
    )


def change_points(df: DataFrame, key: str, ts: str, cols: list[str], bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Rows of each key whose ``cols`` differ from the key's previous row (by ``ts``),
    with ``valid_to`` = the ``ts`` of the key's next kept row (null for the last).

    ``ts`` must be unique within a key. Rows are compared inside (key, time
    bucket) partitions; the first row of a bucket is compared with the last
    row of the key's previous bucket, taken from a per-bucket summary, so a key
    with very many rows is spread over many tasks.
    """
    state = F.struct(*cols)
    b = df.withColumn("_b", time_bucket(F.col(ts), bucket_seconds)).withColumn("_s", state)
    w_in = Window.partitionBy(key, "_b").orderBy(ts)
    b = b.withColumn("_prev", F.lag("_s").over(w_in)).withColumn("_first", F.row_number().over(w_in) == 1)

    w_b = Window.partitionBy(key).orderBy("_b")
    last = b.groupBy(key, "_b").agg(F.max_by("_s", F.col(ts)).alias("_last"))
    last = last.withColumn("_prev_last", F.lag("_last").over(w_b)).select(key, "_b", "_prev_last")
    b = b.join(last, [key, "_b"])
    prev = F.when(F.col("_first"), F.col("_prev_last")).otherwise(F.col("_prev"))
    kept = b.where(prev.isNull() | ~F.col("_s").eqNullSafe(prev)).drop("_prev", "_first", "_prev_last")

    next_in = F.lead(ts).over(w_in)
    kept = kept.withColumn("_next", next_in)
    firsts = kept.groupBy(key, "_b").agg(F.min(ts).alias("_bfirst"))
    firsts = firsts.withColumn(
        "_next_bucket_first", F.first("_bfirst").over(w_b.rowsBetween(1, Window.unboundedFollowing))
    ).select(key, "_b", "_next_bucket_first")
    return (
        kept.join(firsts, [key, "_b"])
        .withColumn("valid_to", F.coalesce(F.col("_next"), F.col("_next_bucket_first")))
        .drop("_b", "_s", "_next", "_next_bucket_first")
    )
