"""Current-state tables and histories built from feeds that re-export changed rows.

A merge keeps, per key, the row with the latest ``landed_at``; applying the
same drops again, or in another order, gives the same table. Histories keep
each distinct version with its validity interval.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.categories import canonical_column
from tidemark.functions.cleaning import clean_email, clean_name
from tidemark.functions.texttime import parse_time, text_date, time_form, utc_instant
from tidemark.operators.prepared import EVENT_COLUMNS, events_once, invoices_now, tickets_now
from tidemark.operators.sequences import change_points
from tidemark.operators.versions import first_copy
from tidemark.sources.published import merge, read_published
from tidemark.sources.tables import replace_partitions

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "industry",
    "company_size",
    "country",
    "signup_date",
    "plan_type",
    "is_active",
]
CLEAN_COLUMNS = CUSTOMER_COLUMNS[1:]
TICKET_COLUMNS = ["ticket_id", "customer_id", "priority", "status", "category", "created_at", "resolution_hours"]
INVOICE_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "amount", "payment_status"]


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with cleaning applied; ``landed_at`` kept."""
    return customers.select(
        "customer_id",
        clean_name(F.col("customer_name")).alias("customer_name"),
        clean_email(F.col("email")).alias("email"),
        canonical_column("industry").alias("industry"),
        canonical_column("company_size").alias("company_size"),
        canonical_column("country").alias("country"),
        text_date(F.col("signup_date")).alias("signup_date"),
        canonical_column("plan_type").alias("plan_type"),
        "is_active",
        "landed_at",
    )


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, order_col: str) -> DataFrame:
    """Upsert: insert new keys, replace a stored row only by a strictly newer one.

    Both inputs share one schema. Equal ``order_col`` values are copies of one
    version, so the result does not depend on arrival order, and replaying a
    drop changes nothing.
    """
    both = updates if current is None else current.unionByName(updates)
    others = [c for c in both.columns if c != key]
    return (
        both.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
        .select(key, "_row.*")
    )


def customers_current(customers: DataFrame) -> DataFrame:
    """One cleaned row per customer: its newest version, with ``updated_at`` = its landed_at."""
    newest = merge_latest(None, customers.select(*CUSTOMER_COLUMNS, "landed_at"), "customer_id", "landed_at")
    return clean_customers(newest).withColumnRenamed("landed_at", "updated_at")


def merge_customers(spark: SparkSession, store: str, drop: DataFrame, parts: int = 64) -> int:
    """Merge a drop of customer rows into the stored table ``customers``; returns the parts rewritten."""
    combine = lambda stored, new: merge_latest(stored, customers_current(new), "customer_id", "updated_at")
    return merge(spark, store, "customers", drop, "customer_id", combine, parts)


def customer_history_scd2(customers: DataFrame) -> DataFrame:
    """Every distinct cleaned version of each customer with ``valid_from`` / ``valid_to``.

    A row equal to the customer's previous version adds no version; copies
    landed together count once. Work is spread over (customer, month) buckets,
    so a customer with very many versions does not land in one task.
    """
    cleaned = clean_customers(customers).dropDuplicates(["customer_id", "landed_at"])
    versions = change_points(cleaned, "customer_id", "landed_at", CLEAN_COLUMNS)
    return versions.select(
        *CUSTOMER_COLUMNS, F.col("landed_at").alias("valid_from"), "valid_to"
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_customer_history(spark: SparkSession, store: str, drop: DataFrame, parts: int = 64) -> int:
    """Merge a drop of customer rows into the stored table ``customer_history``; returns the parts rewritten.

    A customer's open version is closed when its successor lands. Each stored
    version also keeps when equal rows landed again (``landings``), so that a
    row that lands late can split it. Read it with :func:`stored_history`.
    """
    ordered = Window.partitionBy("customer_id").orderBy("landed_at")

    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        # A customer has one row for each drop that names it, at most.
        rows = clean_customers(new)
        if stored is not None:
            rows = rows.unionByName(stored.select(*CUSTOMER_COLUMNS, F.explode("landings").alias("landed_at")))
        rows = rows.dropDuplicates(["customer_id", "landed_at"]).withColumn("_version", F.struct(*CLEAN_COLUMNS))
        changed = ~F.lag("_version").over(ordered).eqNullSafe(F.col("_version"))
        rows = rows.withColumn("_number", F.sum(changed.cast("int")).over(ordered))
        versions = rows.groupBy("customer_id", "_number").agg(
            F.first("_version").alias("_version"), F.array_sort(F.collect_list("landed_at")).alias("landings")
        )
        closed = F.lead(F.col("landings")[0]).over(Window.partitionBy("customer_id").orderBy("_number"))
        return versions.withColumn("valid_to", closed).select("customer_id", "_version.*", "landings", "valid_to")

    return merge(spark, store, "customer_history", drop, "customer_id", combine, parts)


def stored_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored customer history in the columns of :func:`customer_history_scd2`."""
    return read_published(spark, store, "customer_history").select(
        *CUSTOMER_COLUMNS, F.col("landings")[0].alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def ticket_current_state(tickets: DataFrame) -> DataFrame:
    """One row per ticket: its newest snapshot, listed categories, parsed creation time,
    the number of distinct versions and the first and last arrival."""
    cur = tickets_now(tickets)
    return cur.select(
        "ticket_id",
        "customer_id",
        "priority",
        "status",
        "category",
        F.col("created").alias("created_at"),
        "resolution_hours",
        "versions",
        "first_landed_at",
        F.col("landed_at").alias("last_landed_at"),
    )


def invoice_current_state(invoices: DataFrame) -> DataFrame:
    """One row per invoice: newest payment status (listed spelling), parsed time, amount as given."""
    cur = invoices_now(invoices)
    return cur.select(
        "invoice_id",
        "customer_id",
        "invoice_time",
        "amount",
        "payment_status",
        "versions",
        F.col("landed_at").alias("last_landed_at"),
    )


def _merge_snapshots(spark: SparkSession, store: str, name: str, drop: DataFrame, columns: list, parts: int) -> int:
    """Merge rows by their first column, where the newest snapshot wins; ``columns`` clean it.

    ``landings`` keeps when each version landed.
    """
    key = drop.columns[0]

    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*[c for c in new.columns if c != key]), "landed_at").alias("_row")
        chosen = new.groupBy(key).agg(newest, F.collect_set("landed_at").alias("landings")).select(key, "_row.*", "landings")
        rows = chosen.select(key, *columns, F.col("landed_at").alias("last_landed_at"), "landings")
        rows = rows if stored is None else stored.unionByName(rows)
        others = [c for c in rows.columns if c not in (key, "landings")]
        found = rows.groupBy(key).agg(
            F.max_by(F.struct(*others), "last_landed_at").alias("_row"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("landings")))).alias("landings"),
        )
        return found.select(key, "_row.*", "landings")

    return merge(spark, store, name, drop, key, combine, parts)


def merge_tickets(spark: SparkSession, store: str, drop: DataFrame, parts: int = 64) -> int:
    """Merge a drop of ticket snapshots into the stored table ``tickets``; returns the parts rewritten."""
    listed = [canonical_column(c).alias(c) for c in ("priority", "status", "category")]
    columns = [F.col("customer_id").cast("long").alias("customer_id"), *listed, parse_time(F.col("created_at")).alias("created_at"), "resolution_hours"]
    return _merge_snapshots(spark, store, "tickets", drop.select(*TICKET_COLUMNS, "landed_at"), columns, parts)


def merge_invoices(spark: SparkSession, store: str, drop: DataFrame, parts: int = 64) -> int:
    """Merge a drop of invoice exports into the stored table ``invoices``; returns the parts rewritten."""
    columns = [
        F.col("customer_id").cast("long").alias("customer_id"), parse_time(F.col("invoice_date")).alias("invoice_time"), "amount",
        canonical_column("payment_status").alias("payment_status"),
    ]
    return _merge_snapshots(spark, store, "invoices", drop.select(*INVOICE_COLUMNS, "landed_at"), columns, parts)


def stored_tickets(spark: SparkSession, store: str) -> DataFrame:
    """The stored tickets in the columns of :func:`ticket_current_state`."""
    rows = read_published(spark, store, "tickets")
    return rows.select(
        "ticket_id", "customer_id", "priority", "status", "category", "created_at", "resolution_hours",
        F.size("landings").cast("long").alias("versions"), F.col("landings")[0].alias("first_landed_at"), "last_landed_at",
    )


def stored_invoices(spark: SparkSession, store: str) -> DataFrame:
    """The stored invoices in the columns of :func:`invoice_current_state`."""
    rows = read_published(spark, store, "invoices")
    return rows.select(
        "invoice_id", "customer_id", "invoice_time", "amount", "payment_status",
        F.size("landings").cast("long").alias("versions"), "last_landed_at",
    )


def events_dedup(events: DataFrame) -> DataFrame:
    """One row per event_id: contract columns, earliest arrival and number of copies."""
    return first_copy(events.select(*EVENT_COLUMNS, "landed_at"), "event_id")


def business_time_parse(events: DataFrame) -> DataFrame:
    """Every event row with its parsed UTC time and the form its text was in."""
    parsed = events.select("event_id", "landed_at", "event_timestamp", parse_time(F.col("event_timestamp")).alias("event_time"))
    return parsed.select(
        "event_id", "landed_at", "event_time", time_form(F.col("event_timestamp"), F.col("event_time")).alias("time_form")
    )


def write_events_by_day(events: DataFrame, path: str) -> str:
    """Write deduplicated events partitioned by UTC event date (null for invalid times),
    replacing only the dates present in this write."""
    once = events_once(events)
    out = once.select(*EVENT_COLUMNS, "first_landed_at", "event_date")
    # No repartition by date: a date may be far larger than a task, so each task
    # writes its share of every date it holds, one date at a time.
    return replace_partitions(out.sortWithinPartitions("event_date"), path, ["event_date"])


def events_by_day_summary(written: DataFrame) -> DataFrame:
    """Events and distinct customers per event_date partition of the written table."""
    return written.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers")
    )


def snapshot_diff(customers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Customers added, removed or changed between the snapshot before ``cutoff`` and now.

    ``changed_columns`` lists the contract columns whose values differ (nulls
    equal to nulls, text compared exactly), sorted by name.
    """
    def snapshot(df: DataFrame) -> DataFrame:
        others = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
        return df.groupBy("customer_id").agg(F.max_by(F.struct(*others), "landed_at").alias("v"))

    a = snapshot(customers.where(F.col("landed_at") < utc_instant(cutoff))).withColumnRenamed("v", "a")
    b = snapshot(customers).withColumnRenamed("v", "b")
    joined = a.join(b, "customer_id", "full")
    diffs = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(CLEAN_COLUMNS)]),
            lambda x: x.isNotNull(),
        )
    )
    change = (
        F.when(F.col("a").isNull(), F.lit("added"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    out = joined.select(
        "customer_id",
        change.alias("change"),
        F.when(F.col("a").isNull() | F.col("b").isNull(), empty).otherwise(diffs).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))

