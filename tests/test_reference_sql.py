"""Each report job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from tidemark.plans import jobs
from tidemark.plans.reference_sql import REFERENCE_SQL
from tidemark.contracts import SOURCES


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale}/{t}.parquet')")
    return con


def _close(a: Counter, b: Counter) -> bool:
    if a == b:
        return True
    # sums of doubles may differ in the last digits with summation order
    ra, rb = sorted(a.elements(), key=repr), sorted(b.elements(), key=repr)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, scale, name):
    df = getattr(jobs, name)(spark, scale)
    got = _bag(df.collect())
    cur = duck.execute(REFERENCE_SQL[name])
    want = _bag(cur.fetchall())
    assert [c[0] for c in cur.description] == df.columns
    assert _close(got, want), (
        f"{name}: only in Spark {list((got - want).items())[:5]}; only in SQL {list((want - got).items())[:5]}"
    )


@pytest.mark.parametrize(
    "name",
    ["receivables_aging", "snapshot_diff", "daily_active_customers", "late_arrival_report", "ticket_backlog_daily",
     "monthly_active_customers", "retention_cohorts"],
)
def test_job_independent_of_session_zone(spark, duck, scale, name):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _bag(getattr(jobs, name)(spark, scale).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert _close(got, _bag(duck.execute(REFERENCE_SQL[name]).fetchall()))
