"""Column functions: text times, categories, cleaning, lineage."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.categories import canonical_column
from tidemark.functions.cleaning import clean_email, clean_name, name_key
from tidemark.functions.lineage import relative_path, with_batch_id, with_ingested_at
from tidemark.functions.texttime import parse_time, text_date, time_form


def test_parse_time_forms(spark):
    cases = {
        "2026-07-05 01:11:22.123456": (dt.datetime(2026, 7, 5, 1, 11, 22, 123456), "space"),
        "2026-07-05 01:11:22.5": (dt.datetime(2026, 7, 5, 1, 11, 22, 500000), "space"),
        "2026-07-05T01:11:22Z": (dt.datetime(2026, 7, 5, 1, 11, 22), "iso"),
        "2026-07-05 01:11:22": (dt.datetime(2026, 7, 5, 1, 11, 22), "space"),
        "2026-02-30 01:00:00": (None, "invalid"),
        "2026-07-05 24:00:00": (None, "invalid"),
        "2026-07-05 23:59:60": (None, "invalid"),
        "2026-07-05T01:11:22": (None, "invalid"),
        "2026-07-05 01:11:22Z": (None, "invalid"),
        "2026-07-05 01:11:22.1234567": (None, "invalid"),
        "N/A": (None, "invalid"),
        "": (None, "invalid"),
        None: (None, "invalid"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.ts, r.form) for r in df.select("t", parse_time(F.col("t")).alias("ts"), time_form(F.col("t")).alias("form")).collect()}
    assert got == cases


def test_parse_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "t string")
        assert df.select(F.unix_micros(parse_time(F.col("t")))).first()[0] == 1772937000000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_date(spark):
    df = spark.createDataFrame([("2025-02-28",), ("2025-02-30",), ("02/28/2025",), ("TBD",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(text_date(F.col("t"))).collect()]
    assert got == [dt.date(2025, 2, 28), None, None, None, None, None]


def test_canonical_spellings(spark):
    df = spark.createDataFrame([(" finance",), ("FINANCE",), ("Finance",), ("Education",), (None,)], "industry string")
    assert [r[0] for r in df.select(canonical_column("industry")).collect()] == ["Finance", "Finance", "Finance", None, None]


def test_cleaning(spark):
    # Made-up names and addresses.
    df = spark.createDataFrame(
        [("  Café  Co ", " A.B@Example.COM "), ("x", "n/a"), ("y", "a@b@c"), (None, None)], "n string, e string"
    )
    got = df.select(clean_name(F.col("n")), clean_email(F.col("e")), name_key(F.col("n"))).collect()
    assert tuple(got[0]) == ("Café  Co", "a.b@example.com", "café co")
    assert got[1][1] is None and got[2][1] is None and tuple(got[3]) == (None, None, None)


def test_lineage_stamps(spark):
    at = dt.datetime(2027, 1, 2, 3, 4, 5)
    df = with_batch_id(with_ingested_at(spark.range(1000).repartition(7), at), "b1")
    assert df.select("_ingested_at", "_batch_id").distinct().collect() == [(at, "b1")]
    now = with_ingested_at(spark.range(1000).repartition(7))
    assert now.select("_ingested_at").distinct().count() == 1


def test_relative_path(spark):
    df = spark.createDataFrame([("file:/tmp/r%20a/landing/x+y%20z.csv",)], "p string")
    assert df.select(relative_path(F.col("p"), "file:///tmp/r%20a")).first()[0] == "landing/x+y z.csv"
