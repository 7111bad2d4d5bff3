"""Append newly arrived raw files to a landed table exactly once.

The table is partitioned by ``batch`` (the run's batch id). A run lists the
files that have arrived (modification time at or before its cut-off), skips
those recorded in the manifest of any other batch, writes the rest with
lineage into its own ``batch`` partition (replacing that partition, so a
restarted run with the same id never doubles rows), and only then records
its files in the manifest. A run killed before the manifest is written is
simply redone by the restart.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.ingest import stamp
from tidemark.sources import fs
from tidemark.sources.csv import read_csv_typed
from tidemark.functions.texttime import utc_instant

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "file string, batch_id string"


def arrived_files(spark: SparkSession, source: str, arrived_before: dt.datetime | None) -> DataFrame:
    """(file) URIs under ``source`` that arrived by the cut-off, listed by a Spark job.

    Only the listing columns are selected, so no file content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source)
        .select(F.col("path").alias("file"), F.col("modificationTime").alias("mtime"))
    )
    if arrived_before is not None:
        listing = listing.where(F.col("mtime") <= utc_instant(arrived_before))
    return listing.select("file")


def plan_batch(spark: SparkSession, source: str, manifest: str, batch_id: str, arrived_before=None) -> list[str]:
    """The files this batch must land: arrived, and not recorded by another batch.

    The batch's file list is returned to the driver, as any file read needs it.
    """
    new = arrived_files(spark, source, arrived_before)
    if fs.exists(spark, manifest):
        done = spark.read.schema(MANIFEST_SCHEMA).json(manifest).where(F.col("batch_id") != batch_id)
        new = new.join(done.select("file"), "file", "left_anti")
    return sorted(r.file for r in new.collect())


def write_batch(spark: SparkSession, files: list[str], schema: StructType, table: str, batch_id: str) -> None:
    """Write the batch's files with lineage into its own partition, replacing it."""
    if not files:
        return
    rows = stamp(read_csv_typed(spark, files, schema), batch_id).withColumn("batch", F.lit(batch_id))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(table)
    )


def record_batch(spark: SparkSession, files: list[str], manifest: str, batch_id: str) -> None:
    """Record the batch's files; done after the data write committed."""
    df = spark.createDataFrame([(f, batch_id) for f in files], MANIFEST_SCHEMA)
    df.coalesce(1).write.mode("overwrite").json(f"{manifest.rstrip('/')}/batch={batch_id}")


def incremental_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    manifest: str,
    batch_id: str,
    arrived_before: dt.datetime | None = None,
) -> int:
    """Land every newly arrived file once; returns the number of files landed."""
    files = plan_batch(spark, source, manifest, batch_id, arrived_before)
    write_batch(spark, files, schema, table, batch_id)
    record_batch(spark, files, manifest, batch_id)
    log.info("incremental ingest batch_id=%s files=%d", batch_id, len(files))
    return len(files)


def landed_by_file(table: DataFrame, files_root_uri: str) -> DataFrame:
    """Rows of the landed table per source file and the batch that landed it."""
    from tidemark.functions.lineage import relative_path

    return table.groupBy("_source_file", "_batch_id").agg(F.count(F.lit(1)).alias("row_count")).select(
        relative_path(F.col("_source_file"), files_root_uri).alias("source_file"),
        F.col("_batch_id").alias("batch_id"),
        "row_count",
    )
