"""Data-quality reports over the raw sources.

Each report reads every table once and aggregates with partial (map-side)
aggregation; joins against the customer list are made after the fact table
is pre-aggregated per customer_id, so a hot customer never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.contracts import KEYS, SOURCES, type_name
from tidemark.functions.categories import ALLOWED, canonical
from tidemark.functions.texttime import date_start_utc, parse_time, text_date, utc_date
from tidemark.operators.versions import dealt_by_key

LINEAGE_IN_SOURCE = ("drop_file", "landed_at")
BUSINESS_TIME = {
    "product_events": "event_timestamp",
    "support_tickets": "created_at",
    "invoices": "invoice_date",
}
FACTS = ("product_events", "support_tickets", "invoices")


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null keys and null customer references per source: one row per table and key column."""
    parts = []
    for name in SOURCES:
        df = tables[name]
        cols = [KEYS[name]] + (["customer_id"] if name != "customers" else [])
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols
        ]
        stats = df.agg(*aggs)
        rows = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("null_rows")) for c in cols
        ]
        parts.append(
            stats.select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*rows))).select(
                "table_name",
                "column_name",
                "rows",
                "null_rows",
                (F.col("null_rows") / F.col("rows")).alias("null_share"),
            )
        )
    return union_all(parts)


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeats, re-deliveries and conflicting versions per source (one row per table).

    exact_repeat_rows = rows minus distinct rows over all columns;
    conflicting_keys = keys with more than one distinct combination of
    contract-column values (nulls equal to nulls, text compared exactly).
    """
    parts = []
    for name in SOURCES:
        df = tables[name]
        key = KEYS[name]
        contract_cols = [c for c in df.columns if c not in LINEAGE_IN_SOURCE]
        # All three steps group by the key, so one shuffle does for them.
        distinct_rows = dealt_by_key(df, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        combos = distinct_rows.groupBy(*contract_cols).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("full_rows")
        )
        per_key = combos.groupBy(key).agg(
            F.sum("n").alias("rows_k"), F.sum("full_rows").alias("full_k"), F.count(F.lit(1)).alias("combos")
        )
        parts.append(
            per_key.agg(
                F.sum("rows_k").cast("long").alias("rows"),
                F.count(key).alias("distinct_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("rows_k") > 1)).alias("repeated_keys"),
                (F.sum("rows_k") - F.sum("full_k")).cast("long").alias("exact_repeat_rows"),
                F.count_if(F.col(key).isNotNull() & (F.col("combos") > 1)).alias("conflicting_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return union_all(parts)


def orphan_customer_refs(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose customer_id is set but matches no customer row."""
    known = tables["customers"].select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = known.withColumn("known", F.lit(True))
    parts = []
    for name in FACTS:
        refs = tables[name].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        marked = refs.join(known, "customer_id", "left")
        orphan = F.col("customer_id").isNotNull() & F.col("known").isNull()
        parts.append(
            marked.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_refs"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return union_all(parts)


def _category_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, rows) for every category column's raw values."""
    parts = []
    for name, columns in ALLOWED.items():
        df = tables[name]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        long = df.select(F.inline(pairs))
        parts.append(
            long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "rows")
        )
    return union_all(parts)


def _canonical_by_column() -> F.Column:
    expr = None
    for columns in ALLOWED.values():
        for c, values in columns.items():
            cond = F.col("column_name") == c
            val = canonical(F.col("value"), values)
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def _listed_exactly() -> F.Column:
    expr = None
    for columns in ALLOWED.values():
        for c, values in columns.items():
            cond = F.col("column_name") == c
            val = F.col("value").isin(values)
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Category values outside each column's allowed list, with counts and canonical repair."""
    vals = _category_values(tables)
    return vals.where(F.col("value").isNotNull() & ~_listed_exactly()).select(
        "table_name", "column_name", "value", "rows", _canonical_by_column().alias("canonical")
    )


def canonical_category_map(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null raw category spelling with its canonical value (null when unknown)."""
    vals = _category_values(tables)
    return vals.where(F.col("value").isNotNull()).select(
        "table_name",
        "column_name",
        F.col("value").alias("raw_value"),
        _canonical_by_column().alias("canonical"),
        "rows",
    )


def _as_text(name: str, data_type) -> F.Column:
    col = F.col(name)
    if type_name(data_type) in ("double", "float"):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # -0.0 and 0.0 are one value
    return col.cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, nulls and exact distinct non-null values of every column of every source.

    Each table is unpivoted once into (column, value as text) pairs; rows and
    nulls come from one grouped aggregate and distinct values from a distinct
    over the pairs, so the plan stays narrow however many columns there are.
    Text is compared exactly and NaN counts as one value.
    """
    parts = []
    for name in SOURCES:
        df = tables[name]
        pairs = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(type_name(f.dataType)).alias("data_type"),
                    _as_text(f.name, f.dataType).alias("v"),
                )
                for f in df.schema.fields
            ]
        )
        long = df.select(F.inline(pairs))
        stats = long.groupBy("column_name", "data_type").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls")
        )
        distinct = (
            long.where(F.col("v").isNotNull())
            .select("column_name", "v")
            .distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values"))
        )
        parts.append(
            stats.join(distinct, "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                "data_type",
                "rows",
                "nulls",
                F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            )
        )
    return union_all(parts)


def approx_column_distincts(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-null values per column.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs with
    nulls dropped, and one sketch per column is built by a grouped aggregate,
    so the plan stays narrow however many columns a table has. ``rsd`` is the
    relative standard error of each estimate (default 1%).
    """
    parts = []
    for name in SOURCES:
        df = tables[name]
        pairs = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.when(F.col(f.name).isNotNull(), F.xxhash64(f.name)).alias("h"))
                for f in df.schema.fields
            ]
        )
        sketches = (
            df.select(F.inline(pairs))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("h", rsd).alias("distinct_estimate"))
        )
        parts.append(sketches.select(F.lit(name).alias("table_name"), "column_name", "rows", "distinct_estimate"))
    return union_all(parts)


def freshness_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Last arrival, last valid business time, distinct drop files and rows per source."""
    parts = []
    for name in SOURCES:
        df = tables[name]
        if name == "customers":
            business = date_start_utc(text_date(F.col("signup_date")))
        else:
            business = parse_time(F.col(BUSINESS_TIME[name]))
        parts.append(
            df.agg(
                F.max("landed_at").alias("last_landed_at"),
                F.max(business).alias("last_business_time"),
                F.count_distinct("drop_file").alias("files"),
                F.count(F.lit(1)).alias("rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return union_all(parts)


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows, late (valid time >24h before arrival), future and invalid times."""
    t = parse_time(F.col("event_timestamp"))
    late = t.isNotNull() & (t < F.col("landed_at") - F.expr("INTERVAL 24 HOURS"))
    return (
        events.select(utc_date(F.col("landed_at")).alias("landed_date"), "landed_at", t.alias("t"), late.alias("late"))
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("late")).alias("late_rows"),
            F.count_if(F.col("t").isNotNull() & (F.col("t") > F.col("landed_at"))).alias("future_rows"),
            F.count_if(F.col("t").isNull()).alias("invalid_time_rows"),
        )
    )


def schema_conformance(spark: SparkSession, tables: dict[str, DataFrame], contracts: dict[str, StructType]) -> DataFrame:
    """Stored schema against the declared contract, per table and column name."""
    rows = []
    for name in SOURCES:
        declared = {f.name: type_name(f.dataType) for f in contracts[name].fields}
        actual = {f.name: type_name(f.dataType) for f in tables[name].schema.fields}
        for col in list(declared) + [c for c in actual if c not in declared]:
            d, a = declared.get(col), actual.get(col)
            status = "ok" if d == a else "missing" if a is None else "extra" if d is None else "type_mismatch"
            rows.append((name, col, d, a, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, actual_type string, status string"
    )
