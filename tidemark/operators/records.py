"""Record-level validation of raw CSV drops: clean rows land, bad ones are quarantined.

Every record after a file's first one is checked against the contract, in
this order of reasons: ``field_count`` (fields differ from the declared
count), ``bad_value`` (a non-empty field fails its declared type),
``null_key`` (the first declared column is null). Empty non-key fields are
clean. Clean plus quarantined equals records, and the clean rows are exactly
what the landed table receives.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.contracts import SOURCES
from tidemark.functions.lineage import new_batch_id, relative_path, with_batch_id, with_ingested_at
from tidemark.sources import fs
from tidemark.sources.checkpoint import checkpointed
from tidemark.sources.csv import parse_records, raw_location, read_csv_records, read_text_files
from tidemark.sources.tables import read_table, replace_table

REASONS = ("field_count", "bad_value", "null_key")


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Add ``status`` ('clean' / 'quarantined') and ``reason`` to parsed data records."""
    parsed = parse_records(records.where(F.col("record_no") > 0), schema)
    key = schema.fields[0].name
    reason = (
        F.when(F.col("fields") != len(schema.fields), F.lit("field_count"))
        .when(F.size("bad_fields") > 0, F.lit("bad_value"))
        .when(F.col(f"row.{key}").isNull(), F.lit("null_key"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )


def clean_rows(validated: DataFrame, schema: StructType, batch_id: str, at: dt.datetime | None = None) -> DataFrame:
    """The clean ones of validated records: contract columns plus lineage."""
    rows = validated.where(F.col("status") == "clean").select("row.*", F.col("file_path").alias("_source_file"))
    return with_batch_id(with_ingested_at(rows, at), batch_id).select(
        *[f.name for f in schema.fields], "_ingested_at", "_source_file", "_batch_id"
    )


def quarantined_rows(validated: DataFrame, batch_id: str) -> DataFrame:
    """The other validated records, as text, with reason, file and batch id."""
    return validated.where(F.col("status") == "quarantined").select(
        F.col("file_path").alias("_source_file"), "record_no", "reason", "raw", F.lit(batch_id).alias("_batch_id")
    )


def land_split(
    spark: SparkSession,
    path,
    schema: StructType,
    landed_path: str,
    quarantine_path: str,
    batch_id: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Land clean records, quarantine the rest, and return all of them validated.

    Records are parsed once and checkpointed, so both writes and the result read
    the parsed records instead of the raw files.
    """
    validated = checkpointed(validate_records(read_csv_records(spark, path), schema))
    replace_table(clean_rows(validated, schema, batch_id, at), landed_path)
    replace_table(quarantined_rows(validated, batch_id), quarantine_path)
    return validated


def land_validated(
    spark: SparkSession,
    path,
    schema: StructType,
    landed_path: str,
    quarantine_path: str,
    batch_id: str,
    at: dt.datetime | None = None,
) -> tuple[int, int]:
    """:func:`land_split`, returning (clean rows, quarantined rows)."""
    validated = land_split(spark, path, schema, landed_path, quarantine_path, batch_id, at)
    by = {r["status"]: r["count"] for r in validated.groupBy("status").count().collect()}
    return int(by.get("clean", 0)), int(by.get("quarantined", 0))


def land_with_quarantine(
    spark: SparkSession, raw_root: str, landed_root: str, contracts: dict[str, StructType], batch_id: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Land the clean records of all sources and return the stored quarantine of the others.

    All tables carry one batch id. The quarantine, ``<landed_root>/quarantine``, has
    ``source``, ``file_name`` (relative to the folder that holds ``raw_root``),
    ``record_no``, ``reason``, ``raw`` and ``batch_id``; a rerun replaces it.
    """
    batch_id = batch_id or new_batch_id()
    files_root = fs.qualified_uri(spark, raw_root.rstrip("/").rpartition("/")[0])
    kept = []
    for source in SOURCES:
        validated = checkpointed(validate_records(read_csv_records(spark, raw_location(spark, raw_root, source)), contracts[source]))
        replace_table(clean_rows(validated, contracts[source], batch_id, at), f"{landed_root}/{source}")
        kept.append(
            quarantined_rows(validated, batch_id).select(
                F.lit(source).alias("source"), relative_path(F.col("_source_file"), files_root).alias("file_name"),
                "record_no", "reason", "raw", F.col("_batch_id").alias("batch_id"),
            )
        )
    replace_table(reduce(DataFrame.unionByName, kept), f"{landed_root}/quarantine")
    return read_table(spark, landed_root, "quarantine")


def file_line_stats(spark: SparkSession, path) -> DataFrame:
    """Per file: physical lines and empty lines after the first line.

    A carriage return before a line break belongs to the break, so a line
    holding only one counts as empty.
    """
    lines = F.split(F.col("value"), "\n", -1)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))
    blank = F.when(F.size(lines) > 1, F.size(F.filter(rest, lambda x: (x == "") | (x == "\r")))).otherwise(0)
    return read_text_files(spark, path).select(
        "file_path", F.size(lines).cast("long").alias("lines"), blank.cast("long").alias("blank_lines")
    )


def file_row_reconciliation(
    spark: SparkSession, path, landed: DataFrame, files_root_uri: str
) -> DataFrame:
    """Per raw file: lines, empty lines, data records and landed rows, and whether they balance."""
    stats = file_line_stats(spark, path)
    recs = (
        read_csv_records(spark, path)
        .where(F.col("record_no") > 0)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    landed_counts = landed.groupBy(F.col("_source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("landed_rows"))
    j = stats.join(recs, "file_path", "left").join(landed_counts, "file_path", "left").fillna(0, ["records", "landed_rows"])
    name = relative_path(F.col("file_path"), files_root_uri)
    return j.select(
        name.alias("file_name"),
        F.regexp_extract(name, "(?:^|/)landing/([^/]+)/", 1).alias("source"),
        "lines",
        "blank_lines",
        F.col("records").cast("long").alias("records"),
        F.col("landed_rows").cast("long").alias("landed_rows"),
        (F.col("records") == F.col("landed_rows")).alias("balanced"),
    )
