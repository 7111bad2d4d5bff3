"""Lineage stamps added to every landed row."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.texttime import utc_instant


def new_batch_id() -> str:
    """A fresh run id (UUID4), made once per run and shared by all its tables."""
    return str(uuid.uuid4())


def with_ingested_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``_ingested_at``: ``at`` when given, else one current time for the whole query.

    ``current_timestamp()`` is fixed once per query by the optimizer, so all
    rows of a write share it; it is never a per-row or per-partition time.
    """
    value = utc_instant(at) if at is not None else F.current_timestamp()
    return df.withColumn("_ingested_at", value)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``_source_file``, the URI of the file each row was read from.

    Must be applied directly on a file scan. Uses the scan's hidden
    ``_metadata`` column, which keeps filters on it pushed to the scan.
    """
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


def with_batch_id(df: DataFrame, batch_id: str) -> DataFrame:
    """Add ``_batch_id``: the same literal on every row (never SQL ``uuid()``)."""
    return df.withColumn("_batch_id", F.lit(batch_id))


def _normalized_uri(c: Column) -> Column:
    # file:///x and file:/x name the same file; percent-encoding is undone,
    # with a literal + protected first since URL decoding reads it as a space.
    return F.regexp_replace(F.url_decode(F.regexp_replace(c, r"\+", "%2B")), "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def relative_path(uri: Column, root_uri: str) -> Column:
    """The part of a file URI below ``root_uri``, with percent-encoding undone."""
    decoded = _normalized_uri(uri)
    root = _normalized_uri(F.lit(root_uri.rstrip("/") + "/"))
    return F.when(F.startswith(decoded, root), decoded.substr(F.length(root) + 1, F.lit(1 << 30))).otherwise(decoded)
