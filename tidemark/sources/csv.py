"""CSV sources and sinks.

Spark's own reader takes landing drops in, with a line feed as the given line
break: a record ends at one outside quotes, a carriage return before it belongs
to the break, and empty lines are skipped. So files that mix line endings or have
values that span lines keep all their records. ``read_csv_records`` gives the text
of each record besides, for the quarantine of bad ones; it cuts files into records
itself and splits large ones between tasks.

Field rules, from Spark's parser with the options below: fields bind by
position, short records are padded with null, extra fields are dropped;
empty or ``""`` fields are null, other text is kept as is; integers accept a
sign and digits of any script; doubles accept decimal or exponent form, a
trailing d/f, NaN, Infinity and -Infinity; booleans are true/false in any
case. A field that fails its type is null and the rest of the row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.contracts import contract_for
from tidemark.sources import fs
from tidemark.sources.tables import replace_table

# Options for parsing one field or record; the escape is a doubled quote, as
# written by common exporters, and only the spelled-out infinities parse.
FIELD_OPTIONS = {
    "escape": '"',
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "mode": "PERMISSIVE",
}

# Files may sit in dated subfolders of a source folder; read them all, with no
# partition discovery from folder names.
# The line break is given, as Spark would otherwise guess one for a whole file.
READ_OPTIONS = {**FIELD_OPTIONS, "header": "true", "multiLine": "true", "lineSep": "\n", "recursiveFileLookup": "true"}
MALFORMED = "_malformed"

# Timestamp text with microseconds and offset, so exports round-trip exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

RECORD_SCHEMA = "file_path string, record_no long, raw string"

# A quoted field: a quote at its start, then anything but quotes or doubled
# quotes, then a closing quote (written without nested repetition so that
# long values do not exhaust the regex engine's stack).
_QUOTED = '(?<![^,])"[^"]*(?:""[^"]*)*"'


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, **options) -> DataFrame:
    """Read headered CSV with a declared schema, binding fields by position.

    No schema inference; the header line of each file is skipped. Options
    given here override the defaults (for instance ``multiLine=False`` to let
    Spark split very large files).
    """
    opts = {**READ_OPTIONS, **{k: str(v) if isinstance(v, bool) else v for k, v in options.items()}}
    return spark.read.schema(_nullable(schema)).options(**opts).csv(path)


def quote_open(line: str, inside: bool) -> bool:
    """Whether a quoted value is open at the end of a line, given whether one was at its start."""
    if '"' not in line:
        return inside
    at = 0
    if not inside:
        if line[0] != '"':
            at = line.find(',"') + 1
            if not at:
                return False
        at += 1
    while True:
        at = line.find('"', at)
        if at < 0:
            return True
        if line.startswith('"', at + 1):
            at += 2
            continue
        at = line.find(',"', at + 1)
        if at < 0:
            return False
        at += 2


def split_records(text: str) -> Iterator[tuple[int, str]]:
    """Cut a file's text into (record index, record text) pairs; index 0 is the first record."""
    index, record, inside = 0, [], False
    for line in text.split("\n"):
        line = line.removesuffix("\r")
        if not inside and line == "":
            continue
        record.append(line)
        inside = quote_open(line, inside)
        if not inside:
            yield index, "\n".join(record)
            index, record = index + 1, []
    if record:
        yield index, "\n".join(record)


def _records_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chunk = 50_000
    for pdf in batches:
        paths, nos, raws = [], [], []
        for path, text in zip(pdf["file_path"], pdf["value"]):
            for no, raw in split_records(text):
                paths.append(path)
                nos.append(no)
                raws.append(raw)
                if len(raws) >= chunk:
                    yield pd.DataFrame({"file_path": paths, "record_no": nos, "raw": raws})
                    paths, nos, raws = [], [], []
        if raws:
            yield pd.DataFrame({"file_path": paths, "record_no": nos, "raw": raws})


def read_text_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file: ``file_path`` (URI) and ``value`` (the whole text)."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Rows of one split of one file at a time, and whether they begin it."""
    last = None
    for batch in batches:
        place = batch["file_path"] + batch["block"].astype(str)
        for _, rows in batch.groupby((place != place.shift()).cumsum(), sort=False):
            here = place[rows.index[0]]
            yield here != last, rows
            last = here


def _ends_of_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each split, its records and the open quote at its end, if it starts outside (0) or inside (1) a value."""
    found: list[list] = []
    for new, rows in _runs(batches):
        if new:
            found.append([rows["file_path"].iloc[0], rows["block"].iloc[0], 0, False, 0, True])
        for line in rows["value"]:
            line = line.removesuffix("\r")
            for k in (3, 5):
                if not found[-1][k]:
                    found[-1][k - 1] += line != ""
                found[-1][k] = quote_open(line, found[-1][k])
    yield pd.DataFrame(found, columns=["file_path", "block", "records_0", "open_0", "records_1", "open_1"])


def _starts_of_splits(splits: pd.DataFrame) -> pd.DataFrame:
    """For one file, the number of records before each split and whether it starts inside a value."""
    before, inside, rows = 0, False, []
    for path, block, *ends in splits.sort_values("block").itertuples(index=False):
        rows.append((path, block, before, inside))
        records, inside = ends[2:] if inside else ends[:2]
        before += records
    return pd.DataFrame(rows, columns=["file_path", "block", "before", "inside"])


def _records_of_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records, or with ``block`` set the parts of those that reach over the edge of a split."""
    record: list[str] = []
    last, inside, number, cut = None, False, 0, False

    def row(block):
        return last["file_path"], number, "\n".join(record), block

    for new, rows in _runs(batches):
        out = []
        if new:
            if record:
                out.append(row(last["block"]))
            last = rows.iloc[0]
            inside = cut = bool(last["inside"]) if pd.notna(last["inside"]) else False
            number = (int(last["before"]) if pd.notna(last["before"]) else 0) - inside
            record = []
        for line in rows["value"]:
            line = line.removesuffix("\r")
            if not inside and line == "":
                continue
            record.append(line)
            inside = quote_open(line, inside)
            if not inside:
                out.append(row(last["block"] if cut else None))
                record, number, cut = [], number + 1, False
        yield pd.DataFrame(out, columns=["file_path", "record_no", "raw", "block"]).astype({"block": "Int64"})
    if record:
        yield pd.DataFrame([row(last["block"])], columns=["file_path", "record_no", "raw", "block"])


def read_csv_records(spark: SparkSession, path: str | list[str], only: list[str] | None = None) -> DataFrame:
    """Records of CSV files: ``file_path``, ``record_no`` (0 for the first record) and ``raw``.

    ``raw`` is the record text without its final line break; a record whose
    quoted value spans lines keeps its inner line breaks. ``only`` limits the read
    to the files with these URIs; others aren't opened.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_size").alias("_size"),
            "value",
        )
    )
    if only is not None:
        lines = lines.where(F.col("file_path").isin(only))
    # Spark never splits files up to this size.
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    whole = min(to_bytes(spark.conf.get(f"spark.sql.files.{x}")) for x in ("openCostInBytes", "maxPartitionBytes"))
    large = lines.where(F.col("_size") > whole).drop("_size")
    ends = large.mapInPandas(
        _ends_of_splits, "file_path string, block long, records_0 long, open_0 boolean, records_1 long, open_1 boolean"
    )
    starts = ends.groupBy("file_path").applyInPandas(_starts_of_splits, "file_path string, block long, before long, inside boolean")
    # One row for each split after a file's first; a broadcast join keeps the order of lines.
    starts = F.broadcast(starts.where("block > 0"))
    schema = f"{RECORD_SCHEMA}, block long"
    small = lines.where(F.col("_size") <= whole).select("file_path", "block", "value", F.lit(0).alias("before"), F.lit(False).alias("inside"))
    records = large.join(starts, ["file_path", "block"], "left").mapInPandas(_records_of_splits, schema)
    parts = records.where("block is not null").groupBy("file_path", "record_no")
    joined = parts.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "raw"))), lambda x: x["raw"]), "\n").alias("raw"))
    return (
        small.mapInPandas(_records_of_splits, schema).drop("block")
        .unionByName(records.where("block is null").drop("block"))
        .unionByName(joined)
    )


def field_count(raw: Column) -> Column:
    """Number of comma-separated fields of a record, commas inside quotes excluded."""
    return F.size(F.split(F.regexp_replace(raw, _QUOTED, ""), ",", -1))


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record's ``raw`` text with the contract.

    Adds ``row`` (the typed fields), ``text`` (the same fields as strings),
    ``fields`` (field count) and ``bad_fields`` (names of non-empty fields that
    fail their type).
    """
    names = [f.name for f in schema.fields]
    text_schema = StructType([StructField(n, StringType(), True) for n in names])
    parsed = records.select(
        "*",
        F.from_csv("raw", _nullable(schema).simpleString(), FIELD_OPTIONS).alias("row"),
        F.from_csv("raw", text_schema.simpleString(), FIELD_OPTIONS).alias("text"),
        field_count(F.col("raw")).alias("fields"),
    )
    bad = F.filter(
        F.array(*[F.when(F.col(f"text.{n}").isNotNull() & F.col(f"row.{n}").isNull(), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    return parsed.withColumn("bad_fields", bad)


def drop_rows(reader, path: str | list[str], schema: StructType) -> DataFrame:
    """Typed rows of dirty CSV drops by a batch or stream ``reader``, with the file metadata column.

    The first record of each file is skipped whatever it holds; every other
    record is one row, malformed ones included. Records end at a line feed
    outside quotes. A carriage return before it belongs to the break, so it is
    taken off the last field, and a line that holds nothing else is no record.
    """
    *others, last = _nullable(schema).fields
    text = StructType([*others, StructField(last.name, StringType()), StructField(MALFORMED, StringType())])
    rows = reader.schema(text).options(**READ_OPTIONS, columnNameOfCorruptRecord=MALFORMED).csv(path)
    if others:
        # Spark refuses to read the text of malformed records alone, as a plain count would.
        rows = rows.where(F.col(others[0].name).isNotNull() | F.col(MALFORMED).isNull() | (F.col(MALFORMED) != "\r"))
    value = F.when(F.endswith(last.name, F.lit("\r")), F.col(last.name).substr(F.lit(1), F.length(last.name) - 1)).otherwise(F.col(last.name))
    value = F.nullif(value, F.lit(""))
    if not isinstance(last.dataType, StringType):
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.from_csv(quoted, StructType([last]).simpleString(), FIELD_OPTIONS)[last.name]
    return rows.select(*[f.name for f in others], value.alias(last.name), "_metadata")


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Typed rows of dirty CSV drops: the contract columns plus ``file_path``; see :func:`drop_rows`."""
    rows = drop_rows(spark.read, path, schema)
    return rows.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("file_path"))


def raw_location(spark: SparkSession, raw_root: str, name: str) -> str:
    """Where a source's raw files live: ``<raw_root>/<name>`` or, where that is absent, ``<raw_root>/<name>.csv``."""
    path = f"{raw_root.rstrip('/')}/{name}"
    return f"{path}.csv" if not fs.exists(spark, path) and fs.exists(spark, f"{path}.csv") else path


def read_raw(spark: SparkSession, raw_root: str, name: str, contracts: dict[str, StructType]) -> DataFrame:
    """Resolve a source name to its contract and raw location and read it typed, with ``file_path``.

    An unknown name raises ``KeyError`` before anything is read.
    """
    return read_csv_typed(spark, raw_location(spark, raw_root, name), contract_for(contracts, name))


def write_csv(df: DataFrame, path: str, **options) -> str:
    """Export a DataFrame as a headered CSV folder that reads back without loss.

    Every value is quoted and whitespace kept, quotes are doubled and
    timestamps carry microseconds. The folder is replaced atomically. Read it
    back with ``read_csv(spark, path, df.schema, timestampFormat=TIMESTAMP_FORMAT)``.
    """
    return replace_table(df, path, format="csv", options={**WRITE_OPTIONS, **options})


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with the table's own schema."""
    return read_csv(spark, path, schema, timestampFormat=TIMESTAMP_FORMAT, timestampNTZFormat=WRITE_OPTIONS["timestampNTZFormat"])
