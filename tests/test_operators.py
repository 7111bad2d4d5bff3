"""Operators on small inputs built here, against brute-force versions."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.contracts import DEFAULT_CONTRACT_DDL, contracts_from_table
from tidemark.functions.categories import allowed_values
from tidemark.operators import audit, synthetic
from tidemark.operators.components import connected_components
from tidemark.operators.customers import linked_groups
from tidemark.operators.records import land_split
from tidemark.operators.sequences import running_sum, sessions
from tidemark.operators.sketches import heavy_hitters
from tidemark.sources.tables import read_source, replace_table

AS_OF = dt.datetime(2027, 1, 1, 12, 30, 0, 250000)


@pytest.fixture(scope="module")
def contracts(spark, data_dir):
    return contracts_from_table(read_source(spark, f"{data_dir}/sf0.001", "declared_columns"))


def test_generators_reproducible_across_partitions(spark, contracts):
    for name, gen in synthetic.GENERATORS.items():
        a = gen(spark, contracts, rows=5000, as_of=AS_OF, partitions=2).collect()
        b = gen(spark, contracts, rows=5000, as_of=AS_OF, partitions=7).collect()
        assert sorted(a) == sorted(b), name
        assert len(a) == 5000


def test_generator_domains_and_shares(spark, contracts):
    n = 200_000
    ev = synthetic.generate_product_events(spark, contracts, rows=n, n_customers=1000, as_of=AS_OF)
    stats = ev.agg(
        F.min("customer_id"), F.max("customer_id"), F.min("session_duration_seconds"),
        F.max("session_duration_seconds"), F.count_distinct("event_id"),
    ).first()
    assert tuple(stats) == (1, 1000, 10, 7200, n)
    shares = {r.event_type: r["count"] / n for r in ev.groupBy("event_type").count().collect()}
    assert set(shares) == set(allowed_values("event_type"))
    assert all(abs(s - 0.2) < 0.01 for s in shares.values())
    times = ev.select(F.substring("event_timestamp", 12, 15).alias("tod"), F.to_date(F.substring("event_timestamp", 1, 10)).alias("d"))
    assert times.select("tod").distinct().collect()[0][0] == "12:30:00.250000"
    lo, hi = times.agg(F.min("d"), F.max("d")).first()
    assert (lo, hi) == (dt.date(2026, 7, 5), dt.date(2027, 1, 1))
    cust = synthetic.generate_customers(spark, contracts, rows=n, as_of=AS_OF)
    active = cust.agg(F.avg(F.col("is_active").cast("double"))).first()[0]
    assert abs(active - 0.75) < 0.01
    assert cust.schema.simpleString() == "struct<customer_id:int,customer_name:string,email:string,industry:string,company_size:string,country:string,signup_date:string,plan_type:string,is_active:boolean>"
    inv = synthetic.generate_invoices(spark, contracts, rows=n, as_of=AS_OF)
    lo, hi, frac = inv.agg(F.min("amount"), F.max("amount"), F.max(F.abs(F.col("amount") * 100 - F.round(F.col("amount") * 100)))).first()
    assert 100.0 <= lo and hi <= 25000.0 and frac < 1e-6


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    keys = [1] * 3000 + [2] * 1200 + [3] * 1000 + [4] * 850 + [rng.randint(10, 5000) for _ in range(94_000)] + [None] * 500
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "customer_id long").repartition(6)
    n = sum(1 for k in keys if k is not None)
    exact = Counter(k for k in keys if k is not None)
    got = {r.key: r.estimate for r in heavy_hitters(df, 0.01).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def _union_find(n_ids, links):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for cid, link in links:
        by_link.setdefault(link, []).append(cid)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: min(j for j in n_ids if find(j) == find(i)) for i in n_ids}


def test_linked_groups_match_union_find(spark):
    rng = random.Random(3)
    ids = list(range(1, 301))
    links = [(i, f"k{rng.randint(1, 150)}") for i in ids if rng.random() < 0.7]
    links += [(i, f"chain{i // 2}") for i in range(100, 140)]
    got = {
        r.customer_id: r.label
        for r in linked_groups(
            spark.createDataFrame([(i,) for i in ids], "customer_id long"),
            spark.createDataFrame(links, "customer_id long, link string"),
        ).collect()
    }
    assert got == _union_find(ids, links)


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 500).select(F.col("id"), (F.col("id") + 1).alias("next"))
    more = spark.createDataFrame([(900, 901), (950, 950), (None, 3)], "id long, next long")
    got = {r.node: r.component for r in connected_components(links.unionByName(more)).collect()}
    assert got == {**{i: 1 for i in range(1, 501)}, 900: 900, 901: 900, 950: 950}


def test_sessions_match_sequential_rule(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 7, 1)
    rows = []
    for cust in (1, 2, 3):
        t = base
        for _ in range(400 if cust == 1 else 40):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 90, 600]))
            rows.append((cust, t))
    df = spark.createDataFrame(rows, "customer_id long, ts timestamp")
    want = Counter()
    for cust in (1, 2, 3):
        start, prev = None, None
        for _, t in sorted(x for x in rows if x[0] == cust):
            if prev is None or t - prev > dt.timedelta(minutes=30):
                start = t
            want[(cust, start)] += 1
            prev = t
    got_sessions = {(r.customer_id, r.session_start): r.events for r in sessions(df, "customer_id", "ts", 1800, 3600).collect()}
    assert got_sessions == dict(want)


def test_running_sum_matches_sequential(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 3), i, rng.randint(0, 40), float(rng.randint(-5, 100))) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, id long, day long, v double")
    out = running_sum(df, "k", ["day", "id"], F.col("v"), "run", F.floor(F.col("day") / 7))
    got = {r.id: r.run for r in out.collect()}
    want, acc = {}, Counter()
    for k, i, day, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        acc[k] += v
        want[i] = acc[k]
    assert got == want


def test_quarantine_reasons(spark, workdir):
    os.makedirs(f"{workdir}/raw")
    # Made-up invoice records, some deliberately broken.
    lines = ["invoice_id,customer_id,invoice_date,amount,payment_status", "1,2,2026-01-01 00:00:00,1.5,Paid",
             "2,2,,,", "3,2,x", "x,2,d,1,Paid", "4,abc,d,1,Paid", ",2,d,1,Paid", "5,2,d,12,5,Paid", ""]
    with open(f"{workdir}/raw/f.csv", "w") as fh:
        fh.write("\n".join(lines))
    schema = StructType(
        [StructField("invoice_id", LongType(), False), StructField("customer_id", IntegerType(), False),
         StructField("invoice_date", StringType()), StructField("amount", DoubleType()),
         StructField("payment_status", StringType())]
    )
    split = land_split(spark, f"{workdir}/raw", schema, f"{workdir}/landed", f"{workdir}/quarantine", "b1")
    got = [(r.record_no, r.status, r.reason) for r in split.orderBy("record_no").collect()]
    landed, bad = spark.read.parquet(f"{workdir}/landed"), spark.read.parquet(f"{workdir}/quarantine")
    assert sorted(r.invoice_id for r in landed.collect()) == [1, 2]
    assert sorted((r.record_no, r.reason, r._batch_id) for r in bad.collect()) == [(n, why, "b1") for n, s, why in got if s == "quarantined"]
    assert got == [
        (1, "clean", None), (2, "clean", None), (3, "quarantined", "field_count"), (4, "quarantined", "bad_value"),
        (5, "quarantined", "bad_value"), (6, "quarantined", "null_key"), (7, "quarantined", "field_count"),
    ]


def test_audit_failures(spark, workdir, contracts):
    root = f"{workdir}/landed"
    contract = contracts["invoices"]
    good = spark.createDataFrame(
        [(1, 2, "d", 1.0, "Paid", dt.datetime(2027, 1, 1), "f", "b1")],
        "invoice_id bigint, customer_id int, invoice_date string, amount double, payment_status string, "
        "_ingested_at timestamp, _source_file string, _batch_id string",
    )
    replace_table(good, f"{root}/good")
    replace_table(good.limit(0), f"{root}/empty")
    replace_table(good.withColumn("_batch_id", F.lit("old")), f"{root}/stale")
    replace_table(good.withColumn("customer_id", F.col("customer_id").cast("bigint")), f"{root}/wide")
    replace_table(good.drop("_source_file").select("_batch_id", *[c for c in good.columns if c not in ("_source_file", "_batch_id")]), f"{root}/nolineage")
    cs = {n: contract for n in ("good", "empty", "stale", "wide", "nolineage", "missing")}
    rows = audit.audit(spark, root, cs, "b1").collect()
    failed = {(r.table_name, r.check_name) for r in rows if not r.passed}
    assert len(rows) == 36
    assert failed == {
        ("empty", "non_empty"), ("empty", "single_batch"), ("stale", "single_batch"), ("wide", "schema_matches"),
        ("nolineage", "lineage_present"),
    } | {("missing", c) for c in audit.CHECKS}


def test_default_contracts_match_declared(spark, contracts):
    from tidemark.contracts import default_contracts

    assert {n: s.simpleString() for n, s in default_contracts().items()} == {
        n: contracts[n].simpleString() for n in DEFAULT_CONTRACT_DDL
    }


def test_change_points_match_sequential(spark):
    from tidemark.operators.sequences import change_points

    rng = random.Random(9)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for k in (1, 2, 3):
        t = base
        for _ in range(300 if k == 1 else 20):
            t += dt.timedelta(minutes=rng.choice([1, 7, 45, 200, 3000]))
            rows.append((k, t, rng.choice(["a", "b", None]), rng.choice([1, 2])))
    df = spark.createDataFrame(rows, "k long, t timestamp, x string, y int")
    got = {(r.k, r.t, r.valid_to) for r in change_points(df, "k", "t", ["x", "y"], bucket_seconds=3600).collect()}
    want = set()
    for k in (1, 2, 3):
        kept, prev = [], object()
        for _, t, x, y in sorted(r for r in rows if r[0] == k):
            if (x, y) != prev:
                kept.append(t)
            prev = (x, y)
        want |= {(k, t, nxt) for t, nxt in zip(kept, kept[1:] + [None])}
    assert got == want
