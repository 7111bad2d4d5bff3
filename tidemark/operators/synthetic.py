"""Reproducible synthetic SaaS sample data, generated as distributed Spark jobs.

Every value is a pure function of (seed, table, column, row id): a 64-bit
xxHash of those four, reduced to the needed range. The same parameters give
the same rows whatever the partitioning or cluster size, and no shuffle is
needed. Columns are drawn independently, so an event may precede its
customer's signup and a Free customer may be invoiced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.contracts import contract_for
from tidemark.functions.categories import allowed_values
from tidemark.functions.lineage import new_batch_id

# A repeated entry weights the pick: is_active is True three times in four.
ACTIVE_WEIGHTS = [True, True, True, False]

# Default sizes of the sample tables and the customer range facts draw from.
DEFAULT_ROWS = {"customers": 1000, "product_events": 9999, "support_tickets": 2999, "invoices": 4999}
DEFAULT_CUSTOMERS = 1000

_HASH_RANGE = 1 << 62


def draw(seed: int, table: str, column: str) -> Column:
    """A non-negative 62-bit hash of (seed, table, column, id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), F.col("id")), F.lit(_HASH_RANGE))


def uniform_int(seed: int, table: str, column: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.pmod(draw(seed, table, column), F.lit(hi - lo + 1))).cast("long")


def pick(seed: int, table: str, column: str, values: list) -> Column:
    """Uniform pick from a list (repeats weight the pick)."""
    idx = F.pmod(draw(seed, table, column), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _as_of(as_of: dt.datetime | None) -> dt.datetime:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of


def days_back_text(seed: int, table: str, column: str, as_of: dt.datetime, lo: int, hi: int) -> Column:
    """``as_of`` minus a uniform lo..hi whole days, as 'YYYY-MM-DD HH:MM:SS.ffffff' (UTC)."""
    days = uniform_int(seed, table, column, lo, hi).cast("int")
    date = F.date_sub(F.lit(as_of.date()), days)
    return F.concat(date.cast("string"), F.lit(" " + as_of.strftime("%H:%M:%S.%f")))


def _conform(df: DataFrame, contract: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def _ids(spark: SparkSession, rows: int, partitions: int | None) -> DataFrame:
    return spark.range(1, rows + 1, numPartitions=partitions)


def generate_customers(
    spark: SparkSession, contracts, rows: int = 1000, seed: int = 42, as_of: dt.datetime | None = None, partitions: int | None = None
) -> DataFrame:
    t, at = "customers", _as_of(as_of)
    df = _ids(spark, rows, partitions).select(
        F.col("id").alias("customer_id"),
        F.format_string("Customer %d", F.col("id")).alias("customer_name"),
        F.format_string("customer%d@example.com", F.col("id")).alias("email"),
        pick(seed, t, "industry", allowed_values("industry")).alias("industry"),
        pick(seed, t, "company_size", allowed_values("company_size")).alias("company_size"),
        pick(seed, t, "country", allowed_values("country")).alias("country"),
        F.date_sub(F.lit(at.date()), uniform_int(seed, t, "signup_date", 30, 1000).cast("int")).cast("string").alias("signup_date"),
        pick(seed, t, "plan_type", allowed_values("plan_type")).alias("plan_type"),
        pick(seed, t, "is_active", ACTIVE_WEIGHTS).alias("is_active"),
    )
    return _conform(df, contract_for(contracts, t))


def generate_product_events(
    spark: SparkSession, contracts, rows: int = 9999, n_customers: int = DEFAULT_CUSTOMERS, seed: int = 42,
    as_of: dt.datetime | None = None, partitions: int | None = None,
) -> DataFrame:
    t, at = "product_events", _as_of(as_of)
    df = _ids(spark, rows, partitions).select(
        F.col("id").alias("event_id"),
        uniform_int(seed, t, "customer_id", 1, n_customers).alias("customer_id"),
        pick(seed, t, "event_type", allowed_values("event_type")).alias("event_type"),
        days_back_text(seed, t, "event_timestamp", at, 0, 180).alias("event_timestamp"),
        uniform_int(seed, t, "session_duration_seconds", 10, 7200).alias("session_duration_seconds"),
    )
    return _conform(df, contract_for(contracts, t))


def generate_support_tickets(
    spark: SparkSession, contracts, rows: int = 2999, n_customers: int = DEFAULT_CUSTOMERS, seed: int = 42,
    as_of: dt.datetime | None = None, partitions: int | None = None,
) -> DataFrame:
    t, at = "support_tickets", _as_of(as_of)
    df = _ids(spark, rows, partitions).select(
        F.col("id").alias("ticket_id"),
        uniform_int(seed, t, "customer_id", 1, n_customers).alias("customer_id"),
        pick(seed, t, "priority", allowed_values("priority")).alias("priority"),
        pick(seed, t, "status", allowed_values("status")).alias("status"),
        pick(seed, t, "category", allowed_values("category")).alias("category"),
        days_back_text(seed, t, "created_at", at, 0, 180).alias("created_at"),
        uniform_int(seed, t, "resolution_hours", 1, 200).alias("resolution_hours"),
    )
    return _conform(df, contract_for(contracts, t))


def generate_invoices(
    spark: SparkSession, contracts, rows: int = 4999, n_customers: int = DEFAULT_CUSTOMERS, seed: int = 42,
    as_of: dt.datetime | None = None, partitions: int | None = None,
) -> DataFrame:
    t, at = "invoices", _as_of(as_of)
    df = _ids(spark, rows, partitions).select(
        F.col("id").alias("invoice_id"),
        uniform_int(seed, t, "customer_id", 1, n_customers).alias("customer_id"),
        days_back_text(seed, t, "invoice_date", at, 0, 365).alias("invoice_date"),
        (uniform_int(seed, t, "amount", 10_000, 2_500_000).cast("double") / F.lit(100.0)).alias("amount"),
        pick(seed, t, "payment_status", allowed_values("payment_status")).alias("payment_status"),
    )
    return _conform(df, contract_for(contracts, t))


GENERATORS = {
    "customers": generate_customers,
    "product_events": generate_product_events,
    "support_tickets": generate_support_tickets,
    "invoices": generate_invoices,
}


def write_sample_dataset(
    spark: SparkSession,
    contracts,
    raw_root: str,
    sizes: dict[str, int] | None = None,
    seed: int = 42,
    as_of: dt.datetime | None = None,
    n_customers: int | None = None,
) -> DataFrame:
    """Write the four sample sources as headered CSV folders ``<raw_root>/<table>.csv``.

    Each folder is replaced atomically; returns (table_name, row_count, path).
    """
    from tidemark.operators.ingest import counted
    from tidemark.sources.csv import write_csv

    sizes = {**DEFAULT_ROWS, **(sizes or {})}
    at = _as_of(as_of)
    n_cust = n_customers or (DEFAULT_CUSTOMERS if sizes["customers"] == DEFAULT_ROWS["customers"] else sizes["customers"])
    out = []
    for name, gen in GENERATORS.items():
        kwargs = {"rows": sizes[name], "seed": seed, "as_of": at}
        if name != "customers":
            kwargs["n_customers"] = n_cust
        df, obs = counted(gen(spark, contracts, **kwargs))
        path = write_csv(df, f"{raw_root.rstrip('/')}/{name}.csv")
        out.append((name, int(obs.get["rows"]), path))
    return spark.createDataFrame(out, "table_name string, row_count bigint, path string")


def land_sample_dataset(
    spark: SparkSession,
    contracts,
    raw_root: str,
    landed_root: str,
    sizes: dict[str, int] | None = None,
    batch_id: str | None = None,
    seed: int = 42,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Generate the four sources, land them from where they were written, and check the landed tables.

    Returns ``table_name``, ``batch_id``, ``row_count`` (of the landed table) and
    ``checks_passed`` (6 of 6 for a table with rows). With the same seed and
    ``as_of`` a rerun lands the same rows again.
    """
    from tidemark.operators.audit import audit
    from tidemark.operators.ingest import ingest_all

    batch_id = batch_id or new_batch_id()
    write_sample_dataset(spark, contracts, raw_root, sizes, seed, as_of)
    landed = ingest_all(spark, raw_root, landed_root, contracts, batch_id=batch_id)
    checks = audit(spark, landed_root, contracts, batch_id, list(GENERATORS))
    passed = checks.groupBy("table_name").agg(F.count_if("passed").cast("int").alias("checks_passed"))
    return landed.select("table_name", "batch_id", "row_count").join(passed, "table_name")
