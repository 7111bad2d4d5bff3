"""Landed tables: read by path, replace atomically, overwrite partitions.

Without a transactional table format, ``mode("overwrite")`` deletes the old
files before writing the new ones, so a write that fails midway leaves an
empty or partial table. ``replace_table`` instead writes the new content to a
staging folder beside the table, then swaps folders with two renames:

1. the old table folder is renamed aside to ``<parent>/_replaced/<name>-<id>``,
2. the staged folder is renamed into place (on failure the old one is put back).

Old versions stay under ``_replaced/`` for the storage's retention policy to
expire; this module never deletes a table it did not create in the same call.
Limits: one writer per table; the path is absent for the instant between the
two renames; a DataFrame opened on the old files fails after the swap; renames
on object stores are copies, not atomic. Pass ``format="delta"`` where Delta
Lake is installed to get its transaction log instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import fs

log = logging.getLogger(__name__)

BATCH = "_batch_id"  # the file in a table's folder that names the batch it came from


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw source table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, format: str = "parquet") -> DataFrame:
    """Read a landed table's current content by path; the schema comes from storage."""
    return spark.read.format(format).load(f"{root.rstrip('/')}/{name}")


def _schema_signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema_change(old: StructType, new: StructType, overwrite_schema: bool, path: str) -> None:
    """Refuse a change of column names or types unless ``overwrite_schema`` is set."""
    if overwrite_schema:
        return
    if _schema_signature(old) != _schema_signature(new):
        raise ValueError(
            f"schema change refused for {path}: stored {_schema_signature(old)} "
            f"vs new {_schema_signature(new)}; pass overwrite_schema=True to allow it"
        )


def _swap_in(spark: SparkSession, folder: str, path: str) -> None:
    """Move ``folder`` to ``path`` and what was there aside; on failure the old content is put back."""
    parent, _, name = path.rpartition("/")
    aside = f"{parent}/_replaced/{name}-{fs.unique_name()}"
    had_old = fs.exists(spark, path)
    if had_old and not fs.rename(spark, path, aside):
        raise OSError(f"could not move {path} aside")
    moved = False
    try:
        moved = fs.rename(spark, folder, path)
        if not moved:
            raise OSError(f"could not move {folder} into {path}")
    finally:
        if had_old and not moved:
            fs.rename(spark, aside, path)


def replace_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    overwrite_schema: bool = False,
    options: dict | None = None,
    partition_by: list[str] | None = None,
    batch_id: str | None = None,
) -> str:
    """Replace the table at ``path`` with ``df`` in one step; returns ``path``.

    A rerun with the same input gives the same rows, never duplicates. The
    write leaves Spark's ``_SUCCESS`` commit marker in the table folder, and
    ``batch_id`` beside it, by which :func:`versions_of` finds this content later.
    """
    spark = df.sparkSession
    options = dict(options or {})
    path = path.rstrip("/")
    if format == "delta":
        writer = df.write.format("delta").mode("overwrite").options(**options)
        if overwrite_schema:
            writer = writer.option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    if fs.exists(spark, path) and format == "parquet":
        check_schema_change(spark.read.parquet(path).schema, df.schema, overwrite_schema, path)

    parent, _, name = path.rpartition("/")
    token = fs.unique_name()
    staged = f"{parent}/_staging/{token}/{name}"
    writer = df.write.format(format).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(staged)
        if batch_id is not None:
            fs.write_text(spark, f"{staged}/{BATCH}", batch_id)
    except Exception:
        fs.delete_own(spark, f"{parent}/_staging/{token}")
        raise

    _swap_in(spark, staged, path)
    fs.delete_own(spark, f"{parent}/_staging/{token}")
    log.info("replaced table path=%s format=%s", path, format)
    return path


def earlier_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that keep a table's replaced content."""
    aside = f"{root.rstrip('/')}/_replaced"
    return [f"{aside}/{folder}" for folder in fs.subfolders(spark, aside) if folder.rpartition("-")[0] == name]


def versions_of(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The folder of each batch whose content a table has or keeps; the current one comes first."""
    found: dict[str, str] = {}
    for folder in [f"{root.rstrip('/')}/{name}", *earlier_versions(spark, root, name)]:
        batch = fs.read_text(spark, f"{folder}/{BATCH}")
        if batch is not None:
            found.setdefault(batch, folder)
    return found


def restore_batch(spark: SparkSession, root: str, names, batch_id: str) -> None:
    """Bring tables back to what a batch left, lineage included.

    A batch that isn't kept for one of the tables raises ``KeyError`` before any
    table changes. A restore that failed midway can be repeated, as tables that
    have the batch's content already stay as they are. The kept folder itself is
    moved into place, so no rows are read or written, however large the table is.
    Replaced content is kept, so a restore can itself be undone.
    """
    versions = {name: versions_of(spark, root, name) for name in names}
    missing = [name for name, found in versions.items() if batch_id not in found]
    if missing:
        raise KeyError(f"batch {batch_id!r} is not kept for {', '.join(missing)}")
    for name, found in versions.items():
        path = f"{root.rstrip('/')}/{name}"
        if found[batch_id] != path:
            _swap_in(spark, found[batch_id], path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], format: str = "parquet") -> str:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Uses Spark's dynamic partition overwrite, which stages the new partition
    folders and swaps each one in at commit.
    """
    (
        df.write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )
    return path
