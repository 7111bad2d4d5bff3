"""De-identified export and restoring landed batches."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.customers import customer_360
from tidemark.operators.deidentified import export_deidentified
from tidemark.plans import jobs
from tidemark.sources import fs
from tidemark.sources.published import read_published
from tidemark.sources.tables import replace_table, restore_batch

SOURCES = ("customers", "product_events", "support_tickets", "invoices")


def test_export_hides_ids_and_rare_profiles(spark, data_dir, workdir):
    s = jobs.sources(spark, f"{data_dir}/odd")
    tables = [s[n] for n in SOURCES]
    found = export_deidentified(spark, *tables, f"{workdir}/a", "made-up secret")
    rows = found.collect()
    profiles = {}
    for r in rows:
        profiles.setdefault((r.industry, r.company_size, r.country), []).append(r.customer_key)
    assert all(len(v) >= 10 for k, v in profiles.items() if k != (None, None, None))
    assert len({r.customer_key for r in rows}) == len(rows) == s["customers"].select("customer_id").distinct().count()
    assert sorted(r.events for r in rows) == sorted(r.events for r in customer_360(*tables).collect())
    again = export_deidentified(spark, *tables, f"{workdir}/b", "made-up secret")
    other = export_deidentified(spark, *tables, f"{workdir}/c", "another secret")
    keys = lambda df: {r.customer_key for r in df.select("customer_key").collect()}
    assert keys(again) == keys(found) and not keys(other) & keys(found)
    names = {c for n in SOURCES for c in read_published(spark, f"{workdir}/a", n).columns}
    assert not names & {"customer_id", "event_id", "ticket_id", "invoice_id", "customer_name", "email", "signup_date", "drop_file", "landed_at"}


def test_restore_brings_all_tables_back_or_none(spark, workdir, monkeypatch):
    for batch, n in (("b1", 3), ("b2", 5), ("b3", 0)):
        for name in ("x", "y-z"):
            replace_table(spark.range(n).withColumn("_batch_id", F.lit(batch)), f"{workdir}/{name}", batch_id=batch)
    replace_table(spark.range(1).withColumn("_batch_id", F.lit("b4")), f"{workdir}/x", batch_id="b4")
    count = lambda name: spark.read.parquet(f"{workdir}/{name}").count()
    for unknown in ("b4", "b9"):
        with pytest.raises(KeyError):
            restore_batch(spark, workdir, ("x", "y-z"), unknown)
        assert (count("x"), count("y-z")) == (1, 0)
    real, calls = fs.rename, []

    def fails(*args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(fs, "rename", fails)
    with pytest.raises(KeyboardInterrupt):
        restore_batch(spark, workdir, ("x", "y-z"), "b2")
    monkeypatch.setattr(fs, "rename", real)
    for batch, n in (("b2", 5), ("b2", 5), ("b1", 3), ("b3", 0), ("b2", 5)):
        restore_batch(spark, workdir, ("x", "y-z"), batch)
        assert (count("x"), count("y-z")) == (n, n)
        assert spark.read.parquet(f"{workdir}/x").where(F.col("_batch_id") != batch).count() == 0


def test_restore_moves_the_files_that_the_batch_wrote(spark, workdir):
    files = lambda: sorted(f.rpartition("/")[2] for f in fs.files(spark, f"{workdir}/x"))
    written = {}
    for batch in ("b1", "b2"):
        replace_table(spark.range(4), f"{workdir}/x", batch_id=batch)
        written[batch] = files()
    for batch in ("b1", "b2", "b1"):
        restore_batch(spark, workdir, ("x",), batch)
        assert files() == written[batch]
