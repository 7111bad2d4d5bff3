"""Named report, state and sample jobs over the raw source tables under ``root``."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import SOURCES, contracts_from_table
from tidemark.functions.lineage import new_batch_id, with_batch_id, with_ingested_at
from tidemark.functions.texttime import utc_date
from tidemark.operators import billing, concurrency, conformed, customers, deidentified, movements, quality, state, summaries, support, synthetic, usage
from tidemark.sources.checkpoint import new_folder
from tidemark.sources.published import read_published
from tidemark.sources.tables import read_source

# Fixed reference times of the jobs, in UTC: the receivables date, the
# snapshot boundary of the customer diff, and the clock of the sample generators.
RECEIVABLES_AS_OF = dt.datetime(2027, 1, 1)
SNAPSHOT_CUTOFF = dt.datetime(2026, 10, 1)
SAMPLE_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in SOURCES}


def _src(spark, root, name):
    return read_source(spark, root, name)


def contracts(spark: SparkSession, root: str):
    return contracts_from_table(read_source(spark, root, "declared_columns"))


# -- data quality ---------------------------------------------------------

def null_key_report(spark, root):
    return quality.null_key_report(sources(spark, root))


def duplicate_key_report(spark, root):
    return quality.duplicate_key_report(sources(spark, root))


def orphan_customer_refs(spark, root):
    return quality.orphan_customer_refs(sources(spark, root))


def domain_violations(spark, root):
    return quality.domain_violations(sources(spark, root))


def canonical_category_map(spark, root):
    return quality.canonical_category_map(sources(spark, root))


def column_profile(spark, root):
    return quality.column_profile(sources(spark, root))


def approx_column_distincts(spark, root):
    return quality.approx_column_distincts(sources(spark, root))


def freshness_report(spark, root):
    return quality.freshness_report(sources(spark, root))


def late_arrival_report(spark, root):
    return quality.late_arrival_report(_src(spark, root, "product_events"))


def schema_conformance(spark, root):
    return quality.schema_conformance(spark, sources(spark, root), contracts(spark, root))


# -- current state and history -------------------------------------------

def _merged(spark, rows, store, merge):
    """Merge a source into the tables of ``store`` as it landed: all earlier days, then the last one."""
    last_day = utc_date(F.lit(rows.agg(F.max("landed_at")).first()[0]))
    for drop in (rows.where(utc_date(F.col("landed_at")) < last_day), rows.where(utc_date(F.col("landed_at")) >= last_day)):
        merge(spark, store, drop)
    return store


def customers_current(spark, root):
    store = _merged(spark, _src(spark, root, "customers"), new_folder(spark, "current"), state.merge_customers)
    return read_published(spark, store, "customers")


def customer_history_scd2(spark, root):
    return state.stored_history(spark, _merged(spark, _src(spark, root, "customers"), new_folder(spark, "history"), state.merge_customer_history))


def ticket_current_state(spark, root):
    return state.stored_tickets(spark, _merged(spark, _src(spark, root, "support_tickets"), new_folder(spark, "current"), state.merge_tickets))


def invoice_current_state(spark, root):
    return state.stored_invoices(spark, _merged(spark, _src(spark, root, "invoices"), new_folder(spark, "current"), state.merge_invoices))


def events_dedup(spark, root):
    return state.events_dedup(_src(spark, root, "product_events"))


def business_time_parse(spark, root):
    return state.business_time_parse(_src(spark, root, "product_events"))


def snapshot_diff(spark, root):
    return state.snapshot_diff(_src(spark, root, "customers"), SNAPSHOT_CUTOFF)


# -- usage ----------------------------------------------------------------

def customer_sessions(spark, root):
    return usage.customer_sessions(_src(spark, root, "product_events"))


def customer_usage_summary(spark, root):
    return usage.customer_usage_summary(_src(spark, root, "product_events"))


def daily_active_customers(spark, root):
    return usage.daily_active_customers(_src(spark, root, "product_events"))


def monthly_active_customers(spark, root):
    return usage.monthly_active_customers(_src(spark, root, "product_events"))


def approx_daily_active_customers(spark, root):
    return usage.approx_daily_active_customers(_src(spark, root, "product_events"))


def event_mix_by_plan(spark, root):
    return usage.event_mix_by_plan(_src(spark, root, "product_events"), _src(spark, root, "customers"))


def session_duration_percentiles(spark, root):
    return usage.session_duration_percentiles(_src(spark, root, "product_events"))


def approx_duration_quantiles(spark, root):
    return usage.approx_duration_quantiles(_src(spark, root, "product_events"))


def top_customers_by_events(spark, root):
    return usage.top_customers_by_events(_src(spark, root, "product_events"))


def hot_customer_share(spark, root):
    return usage.hot_customer_share(_src(spark, root, "product_events"))


def retention_cohorts(spark, root):
    return usage.retention_cohorts(_src(spark, root, "product_events"))


def activation_lag(spark, root):
    return usage.activation_lag(_src(spark, root, "product_events"), _src(spark, root, "customers"))


def events_before_signup(spark, root):
    return usage.events_before_signup(_src(spark, root, "product_events"), _src(spark, root, "customers"))


def daily_event_anomalies(spark, root):
    return usage.daily_event_anomalies(_src(spark, root, "product_events"))


def stratified_event_sample(spark, root):
    return usage.stratified_event_sample(_src(spark, root, "product_events"))


# -- billing and support ---------------------------------------------------

def revenue_by_month(spark, root):
    return billing.revenue_by_month(_src(spark, root, "invoices"))


def revenue_by_plan_country(spark, root):
    return billing.revenue_by_plan_country(_src(spark, root, "invoices"), _src(spark, root, "customers"))


def receivables_aging(spark, root):
    return billing.receivables_aging(_src(spark, root, "invoices"), RECEIVABLES_AS_OF)


def payment_failure_rate_by_segment(spark, root):
    return billing.payment_failure_rate_by_segment(_src(spark, root, "invoices"), _src(spark, root, "customers"))


def invoice_running_total(spark, root):
    return billing.invoice_running_total(_src(spark, root, "invoices"))


def free_plan_billing(spark, root):
    return billing.free_plan_billing(_src(spark, root, "invoices"), _src(spark, root, "customers"))


def resolution_on_unresolved(spark, root):
    return support.resolution_on_unresolved(_src(spark, root, "support_tickets"))


def ticket_volume_by_category(spark, root):
    return support.ticket_volume_by_category(_src(spark, root, "support_tickets"))


def ticket_resolution_stats(spark, root):
    return support.ticket_resolution_stats(_src(spark, root, "support_tickets"))


def ticket_backlog_daily(spark, root):
    return support.ticket_backlog_daily(_src(spark, root, "support_tickets"))


# -- customers -------------------------------------------------------------

def customer_360(spark, root):
    s = sources(spark, root)
    return customers.customer_360(s["customers"], s["product_events"], s["support_tickets"], s["invoices"])


def customer_monthly_history(spark, root):
    s = sources(spark, root)
    return movements.customer_monthly_history(s["customers"], s["product_events"], s["support_tickets"], s["invoices"])


def revenue_movement_by_month(spark, root):
    return movements.revenue_movement_by_month(_src(spark, root, "invoices"))


def conformed_tables_refresh(spark, root):
    return conformed.refresh_conformed(spark, sources(spark, root), new_folder(spark, "conformed"))


def peak_concurrent_sessions(spark, root):
    return concurrency.peak_concurrent_sessions(_src(spark, root, "product_events"))


def usage_around_tickets(spark, root):
    return concurrency.usage_around_tickets(_src(spark, root, "product_events"), _src(spark, root, "support_tickets"))


def rolling_active_customers(spark, root):
    store = _merged(spark, _src(spark, root, "product_events"), new_folder(spark, "summaries"), summaries.summarize_arrivals)
    return summaries.rolling_active_customers(spark, store)


def deidentified_dataset_export(spark, root):
    """The secret is the setting ``spark.tidemark.pseudonymKey``. Without one, a new secret is drawn:
    pseudonyms then link ids within this export alone."""
    s, secret = sources(spark, root), spark.conf.get("spark.tidemark.pseudonymKey", None) or secrets.token_hex(32)
    return deidentified.export_deidentified(spark, *[s[n] for n in SOURCES], new_folder(spark, "export"), secret)


def customer_rollup(spark, root):
    return customers.customer_rollup(_src(spark, root, "customers"))


def plan_size_cube(spark, root):
    return customers.plan_size_cube(_src(spark, root, "customers"))


def customer_identity_clusters(spark, root):
    return customers.customer_identity_clusters(_src(spark, root, "customers"))


# -- lineage stamps on a source table -------------------------------------

def lineage_ingested_at(spark, root, at: dt.datetime | None = None):
    """Every product event row plus one ingest time for the whole write."""
    return with_ingested_at(_src(spark, root, "product_events"), at)


def lineage_batch_id(spark, root, batch_id: str | None = None):
    """Keys of product events and invoices stamped with one batch id for the run."""
    batch_id = batch_id or new_batch_id()
    ev = _src(spark, root, "product_events").select(
        F.lit("product_events").alias("table_name"), F.col("event_id").alias("row_key")
    )
    inv = _src(spark, root, "invoices").select(
        F.lit("invoices").alias("table_name"), F.col("invoice_id").alias("row_key")
    )
    return with_batch_id(ev.unionByName(inv), batch_id)


# -- synthetic sample tables ----------------------------------------------

def sample_sizes(spark, root) -> dict[str, int]:
    """Sample sizes matching the raw sources under ``root``, so generated volume
    scales with the data the jobs run against."""
    return {n: read_source(spark, root, n).count() for n in SOURCES}


def _generate(spark, root, name):
    sizes = sample_sizes(spark, root)
    kwargs = {"rows": sizes[name], "as_of": SAMPLE_AS_OF}
    if name != "customers":
        kwargs["n_customers"] = sizes["customers"]
    return synthetic.GENERATORS[name](spark, contracts(spark, root), **kwargs)


def generate_customers(spark, root):
    return _generate(spark, root, "customers")


def generate_product_events(spark, root):
    return _generate(spark, root, "product_events")


def generate_support_tickets(spark, root):
    return _generate(spark, root, "support_tickets")


def generate_invoices(spark, root):
    return _generate(spark, root, "invoices")


# -- sketches and models ---------------------------------------------------

def approx_top_customers(spark, root):
    return usage.approx_top_customers(_src(spark, root, "product_events"))


def churn_risk_model(spark, root, model_path: str | None = None):
    """Scores of every customer. With ``model_path`` the trained model is saved
    there and its holdout area under the ROC curve beside it, in
    ``<model_path>.metrics.json``."""
    import json
    import logging

    from tidemark.operators import models
    from tidemark.sources import fs

    s = sources(spark, root)
    scores, auc = models.churn_risk_model(
        s["customers"], s["product_events"], s["support_tickets"], s["invoices"], model_path=model_path
    )
    logging.getLogger(__name__).info("churn model holdout AUC=%.4f", auc)
    if model_path:
        fs.write_text(spark, f"{model_path.rstrip('/')}.metrics.json", json.dumps({"holdout_auc": auc}))
    return scores


def customer_usage_segments(spark, root):
    from tidemark.operators import models

    s = sources(spark, root)
    return models.customer_usage_segments(s["customers"], s["product_events"], s["support_tickets"], s["invoices"])


def event_volume_forecast(spark, root):
    from tidemark.operators import models

    return models.event_volume_forecast(_src(spark, root, "product_events"))
