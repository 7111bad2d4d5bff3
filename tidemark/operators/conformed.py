"""Build the four cleaned tables in one run and account for every landed row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import KEYS, SOURCES
from tidemark.operators import state
from tidemark.sources.checkpoint import checkpointed
from tidemark.sources.published import publish, read_published

CLEANED = {
    "product_events": state.events_dedup,
    "support_tickets": state.ticket_current_state,
    "invoices": state.invoice_current_state,
}


def _account(rows: DataFrame, key: str) -> DataFrame:
    """Source rows, repeated rows and further versions of one source, from one count for each key."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("landed_at").alias("versions"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return per_key.agg(
        total("rows").alias("source_rows"),
        total(F.col("rows") - F.col("versions")).alias("repeated_rows"),
        total(F.col("versions") - 1).alias("other_versions"),
    )


def refresh_conformed(spark: SparkSession, sources: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Publish cleaned customers, events, tickets and invoices together; returns an account of the landed rows.

    Each fact whose customer is null or unknown goes to ``<table>_rejected``. All
    seven tables of ``store`` become current at once, so a run that fails leaves
    the earlier ones readable, and a rerun gives the same tables. Read them with
    :func:`tidemark.sources.published.read_published`.

    The account has, for each source, ``source_rows``, ``repeated_rows`` (beyond the
    first with the same key and landed_at), ``other_versions``, ``rejected_keys`` and
    ``published_keys``; the last four add up to the first. Keys are never null.
    """
    customers = checkpointed(state.customers_current(sources["customers"]))
    known = customers.select(F.col("customer_id").alias("_known"))
    tables = {"customers": customers}
    for name, clean in CLEANED.items():
        # Cleaned once; both tables are then read from the result.
        facts = clean(sources[name])
        facts = checkpointed(facts.join(known, F.col("customer_id") == F.col("_known"), "left"))
        tables[name] = facts.where("_known is not null").drop("_known")
        tables[f"{name}_rejected"] = facts.where("_known is null").drop("_known")
    publish(spark, store, tables)
    parts = []
    for name in SOURCES:
        counts = {"published_keys": read_published(spark, store, name).count(), "rejected_keys": 0}
        if name in CLEANED:
            counts["rejected_keys"] = read_published(spark, store, f"{name}_rejected").count()
        parts.append(
            _account(sources[name], KEYS[name]).select(
                F.lit(name).alias("table_name"), "source_rows", "repeated_rows", "other_versions",
                *[F.lit(counts[c]).cast("long").alias(c) for c in ("rejected_keys", "published_keys")],
            )
        )
    account = parts[0]
    for part in parts[1:]:
        account = account.unionByName(part)
    return account
