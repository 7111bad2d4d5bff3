"""Land raw CSV sources as stamped tables.

One ingestion reads a source's raw files with its declared contract, stamps
each row with ``_ingested_at``, ``_source_file`` and ``_batch_id``, and
replaces the landed table at ``<landed_root>/<name>``. Nothing is filtered,
cleaned or deduplicated. The row count is observed on the write itself, so
each file is read once and the count is exactly what was written.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.contracts import SOURCES, contract_for
from tidemark.functions.lineage import new_batch_id, with_batch_id, with_ingested_at, with_source_file
from tidemark.sources.csv import read_raw
from tidemark.sources.tables import replace_table

log = logging.getLogger(__name__)

RESULT_SCHEMA = "table_name string, batch_id string, row_count bigint, output_path string"


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    batch_id: str
    row_count: int
    output_path: str


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by whatever action runs ``df``.

    Read the observation only after the action returns; it gives 0 on empty input.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def stamp(df: DataFrame, batch_id: str, at: dt.datetime | None = None) -> DataFrame:
    """The three lineage columns, in landed order.

    ``df`` is either a file scan, or a record read that carries ``file_path``.
    """
    df = with_ingested_at(df, at)
    if "file_path" in df.columns:
        df = df.withColumnRenamed("file_path", "_source_file").select(
            *[c for c in df.columns if c != "file_path"], "_source_file"
        )
    else:
        df = with_source_file(df)
    return with_batch_id(df, batch_id)


def ingest_table(
    spark: SparkSession,
    name: str,
    raw_root: str,
    landed_root: str,
    contracts: dict[str, StructType],
    batch_id: str,
    at: dt.datetime | None = None,
    format: str = "parquet",
) -> LoadResult:
    """Scan, stamp, count and replace one landed table, as one Spark job.

    A failure is logged with the table and batch id, then re-raised; the old
    table stays readable.
    """
    contract_for(contracts, name)
    output_path = f"{landed_root.rstrip('/')}/{name}"
    log.info("ingest start table=%s batch_id=%s", name, batch_id)
    try:
        df = stamp(read_raw(spark, raw_root, name, contracts), batch_id, at)
        df, obs = counted(df)
        replace_table(df, output_path, format=format, batch_id=batch_id)
        rows = int(obs.get["rows"])
    except Exception as exc:
        log.exception("ingest failed table=%s batch_id=%s", name, batch_id)
        exc.add_note(f"ingest failed for table={name} batch_id={batch_id}")
        raise
    log.info("ingest done table=%s batch_id=%s rows=%d path=%s", name, batch_id, rows, output_path)
    return LoadResult(name, batch_id, rows, output_path)


def ingest_all(
    spark: SparkSession,
    raw_root: str,
    landed_root: str,
    contracts: dict[str, StructType],
    names: list[str] | tuple[str, ...] | None = None,
    batch_id: str | None = None,
    at: dt.datetime | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Land several sources in order under one batch id; returns what was landed.

    Unknown names raise ``KeyError`` before anything is written. The run stops
    at the first failing table and re-raises: earlier tables stay replaced,
    later ones keep their previous content.
    """
    names = list(names or SOURCES)
    for n in names:
        contract_for(contracts, n)
    batch_id = batch_id or new_batch_id()
    results = [
        ingest_table(spark, n, raw_root, landed_root, contracts, batch_id, at, format)
        for n in names
    ]
    return spark.createDataFrame(
        [(r.table_name, r.batch_id, r.row_count, r.output_path) for r in results], RESULT_SCHEMA
    )
