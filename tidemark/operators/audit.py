"""Inspect and audit landed tables; every result is a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.contracts import LINEAGE_COLUMNS, type_name
from tidemark.sources import fs
from tidemark.sources.tables import read_table

SUMMARY_SCHEMA = "table_name string, row_count bigint, ordinal int, column_name string, data_type string, nullable boolean"
AUDIT_SCHEMA = "table_name string, check_name string, passed boolean, detail string"
CHECKS = ("readable", "non_empty", "schema_matches", "lineage_present", "single_batch", "committed")


def batch_ids(df: DataFrame) -> DataFrame:
    """The distinct ``_batch_id`` values of a landed table (a null id is one row too)."""
    return df.select("_batch_id").distinct()


def summarize_table(df: DataFrame, name: str) -> DataFrame:
    """One row per stored column: table, row count, ordinal, name, type and nullability."""
    cols = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.inline(F.array(*cols))
    )


def summarize(spark: SparkSession, root: str, names, format: str = "parquet") -> DataFrame:
    """Row count and schema of each landed table; a table that cannot be read raises."""
    parts = [summarize_table(read_table(spark, root, n, format), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_lineage(df: DataFrame, n: int = 3, name: str | None = None) -> DataFrame:
    """Any ``n`` rows of the lineage columns, untruncated and unordered."""
    cols = list(LINEAGE_COLUMNS)
    out = df.select(*cols).limit(n)
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), *cols)
    return out


def _schema_problems(stored: StructType, contract: StructType) -> list[str]:
    have = {f.name: type_name(f.dataType) for f in stored.fields}
    problems = []
    for f in contract.fields:
        want = type_name(f.dataType)
        if f.name not in have:
            problems.append(f"{f.name} missing")
        elif have[f.name] != want:
            problems.append(f"{f.name} is {have[f.name]}, declared {want}")
    return problems


def audit_table(
    spark: SparkSession, root: str, name: str, contract: StructType, batch_id: str, format: str = "parquet"
) -> DataFrame:
    """The six post-load checks of one landed table, as rows; never raises.

    readable, non_empty, schema_matches (contract columns exist with exactly
    their type; order, nullability and extra columns ignored), lineage_present,
    single_batch (rows exist and every ``_batch_id`` equals the expected one,
    null failing), committed (the write's commit marker exists).
    """
    path = f"{root.rstrip('/')}/{name}"
    marker = f"{path}/_delta_log" if format == "delta" else f"{path}/_SUCCESS"
    try:
        df = read_table(spark, root, name, format)
        # Every stored column is read, so that a damaged file shows here.
        stale = ~F.col("_batch_id").eqNullSafe(F.lit(batch_id)) if "_batch_id" in df.columns else F.lit(True)
        n, st, _ = df.agg(F.count(F.lit(1)), F.count_if(stale), F.bit_xor(F.xxhash64(*df.columns))).first()
        committed = fs.exists(spark, marker)
    except Exception as exc:  # the audit reports, it does not raise
        reason = f"unreadable: {type(exc).__name__}"
        return spark.createDataFrame([(name, c, False, reason) for c in CHECKS], AUDIT_SCHEMA)

    problems = _schema_problems(df.schema, contract)
    missing = [c for c in LINEAGE_COLUMNS if c not in df.columns]
    checks = [
        (True, "table loads"),
        (n > 0, f"{n} rows"),
        (not problems, "; ".join(problems) or "contract columns match"),
        (not missing, "missing: " + ", ".join(missing) if missing else "all present"),
        (n > 0 and st == 0, f"{st} of {n} rows with another or null batch id"),
        (committed, ("found " if committed else "no ") + marker.rsplit("/", 1)[1]),
    ]
    return spark.createDataFrame([(name, c, *verdict) for c, verdict in zip(CHECKS, checks)], AUDIT_SCHEMA)


def audit(
    spark: SparkSession,
    root: str,
    contracts: dict[str, StructType],
    batch_id: str,
    names=None,
    format: str = "parquet",
) -> DataFrame:
    """Post-load audit of every landed table: one row per table and check."""
    names = list(names or contracts)
    parts = [audit_table(spark, root, n, contracts[n], batch_id, format) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_counts(df: DataFrame, name: str, files_root_uri: str) -> DataFrame:
    """Rows of a landed table per batch id and source file (relative to ``files_root_uri``)."""
    from tidemark.functions.lineage import relative_path

    return (
        df.groupBy("_batch_id", "_source_file")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(name).alias("table_name"),
            F.col("_batch_id").alias("batch_id"),
            relative_path(F.col("_source_file"), files_root_uri).alias("source_file"),
            "row_count",
        )
    )
