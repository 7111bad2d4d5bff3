"""Stored tables that change together, each made of parts.

A set of tables is a folder. New rows are always written to new subfolders;
then one small file, ``_current.json``, which names the subfolders in use, is
replaced. So a run that fails leaves the earlier tables as they were, and
readers find all tables of a run or none. A table whose rows are parted by a
hash of their key needs new files only for the parts that a change touches.

One writer at a time may change a set. Earlier subfolders stay until the
storage's retention removes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import fs

CURRENT = "_current.json"
PART = "_part"


def _tables(spark: SparkSession, root: str) -> dict:
    text = fs.read_text(spark, f"{root}/{CURRENT}")
    return json.loads(text) if text else {}


def _make_current(spark: SparkSession, root: str, tables: dict) -> None:
    staged = f"{root}/_{fs.unique_name()}.json"
    fs.write_text(spark, staged, json.dumps(tables))
    fs.replace_file(spark, staged, f"{root}/{CURRENT}")


def _read(spark: SparkSession, root: str, table: dict, parts: list[int] | None = None) -> DataFrame:
    folders = [f for p, f in table["folders"].items() if parts is None or int(p) in parts]
    schema = StructType.fromJson(table["schema"])
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in folders]) if folders else spark.createDataFrame([], schema)


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    return name in _tables(spark, root.rstrip("/"))


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table's current rows; an unknown name raises ``KeyError``."""
    return _read(spark, root.rstrip("/"), _tables(spark, root.rstrip("/"))[name])


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Write several tables, then make all of them current at once; other tables of the set stay."""
    root, run = root.rstrip("/"), fs.unique_name()
    written = {}
    for name, df in tables.items():
        df.write.parquet(f"{root}/{run}/{name}")
        written[name] = {"schema": df.schema.jsonValue(), "folders": {"0": f"{run}/{name}"}, "parts": 1}
    _make_current(spark, root, _tables(spark, root) | written)


def merge(
    spark: SparkSession,
    root: str,
    name: str,
    changes: DataFrame,
    key: str,
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    parts: int = 64,
    run: int | None = None,
) -> int:
    """Change a stored table by ``combine(stored rows, changes)``; returns how many parts were rewritten.

    Rows are parted by a hash of ``key``. ``combine`` sees only the stored rows of
    parts that hold a key of ``changes`` (None if there are none) and returns
    what these parts hold from now on. Changes without a key are left out.
    ``parts`` counts for a new table; a part is one task's work, so size it
    by the table that is to come.

    ``run`` numbers changes that may not be applied twice: one whose number isn't
    above the last one's changes nothing.
    """
    root = root.rstrip("/")
    tables = _tables(spark, root)
    table = tables.get(name) or {"parts": parts, "folders": {}, "run": None}
    if run is not None and table["run"] is not None and run <= table["run"]:
        return 0
    number = F.pmod(F.xxhash64(key), F.lit(table["parts"])).cast("int")
    changes = changes.where(F.col(key).isNotNull())
    touched = sorted(r[0] for r in changes.select(number.alias(PART)).distinct().collect())
    stored = None
    if any(str(p) in table["folders"] for p in touched):
        stored = _read(spark, root, table, touched)
    rows = combine(stored, changes)
    folder = f"{name}/{fs.unique_name()}"
    if touched:
        rows.withColumn(PART, number).repartition(len(touched), PART).write.partitionBy(PART).parquet(f"{root}/{folder}")
    written = {x.partition("=")[2] for x in fs.subfolders(spark, f"{root}/{folder}")} if touched else set()
    folders = {p: f for p, f in table["folders"].items() if int(p) not in touched}
    folders |= {p: f"{folder}/{PART}={p}" for p in written}
    tables[name] = {"schema": rows.schema.jsonValue(), "folders": folders, "parts": table["parts"], "run": run if run is not None else table["run"]}
    _make_current(spark, root, tables)
    return len(touched)
