"""CSV readers, lossless export and atomic table replace."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from tidemark.sources import fs
from tidemark.sources.csv import read_csv, read_csv_records, read_csv_typed, read_exported_csv, split_records, write_csv
from tidemark.sources.tables import read_table, replace_table

SCHEMA = StructType(
    [
        StructField("id", IntegerType(), False),
        StructField("name", StringType()),
        StructField("ok", BooleanType()),
        StructField("amt", DoubleType()),
    ]
)

# Deliberately malformed CSV lines, made up for this test.
DIRTY = [
    "1,a,True,1.5",
    ",b,FALSE,2",
    "x,c,true,3",
    "4,d,1,4",
    "5,e",
    "6,f,true,6,extra",
    "7.0,g,true,7",
    "2147483648,h,true,8",
    " 9,i,true, 9",
    '10,"",true,NaN',
    "11,NULL,true,inf",
    '12,"p,q",true,1e3',
    "id,name,ok,amt",
    '13,"say ""hi""",TRUE,Infinity',
    '14,"two\nlines",false,1.5d\r',
    "",
    "١٥,u,yes,-Infinity",
]

EXPECTED = [
    (1, "a", True, 1.5),
    (None, "b", False, 2.0),
    (None, "c", True, 3.0),
    (4, "d", None, 4.0),
    (5, "e", None, None),
    (6, "f", True, 6.0),
    (None, "g", True, 7.0),
    (None, "h", True, 8.0),
    (None, "i", True, 9.0),
    (10, None, True, "nan"),
    (11, "NULL", True, None),
    (12, "p,q", True, 1000.0),
    (None, "name", None, None),
    (13, 'say "hi"', True, float("inf")),
    (14, "two\nlines", False, 1.5),
    (15, "u", None, float("-inf")),
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _norm(rows):
    return sorted(
        (tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr
    )


def test_split_records_rules():
    text = 'h1,h2\r\n\n1,"a\nb"\r\n2,x\n\n3,"y ""z"""'
    assert list(split_records(text)) == [(0, "h1,h2"), (1, '1,"a\nb"'), (2, "2,x"), (3, '3,"y ""z"""')]


def test_stray_quotes_do_not_join_records():
    text = '1,5" pipe\n2,b\n3,"c"\n4,"a,""b\n""",x\n5,"'
    assert [r for _, r in split_records(text)] == ['1,5" pipe', "2,b", '3,"c"', '4,"a,""b\n""",x', '5,"']


def test_large_file_is_split_and_keeps_every_record(spark, workdir):
    # Made-up rows: mixed line breaks, stray quotes, and quoted values that span lines and splits.
    rows = []
    for i in range(3000):
        value = [f"v{i}", f'{i}" pipe', f'"a,""{i}\n{"x" * (i % 700)}\r\nb"'][i % 3]
        rows.append(f"{i},{value},true,{i}.5" + ["\n", "\r\n"][i % 2])
    _write(f"{workdir}/raw/big.csv", "id,name,ok,amt\r\n" + "".join(rows))
    _write(f"{workdir}/raw/small.csv", "id,name,ok,amt\n" + "-1,x,true,1\n\n")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in old:
            spark.conf.set(k, "20000b")
        records = read_csv_records(spark, f"{workdir}/raw")
        assert records.rdd.getNumPartitions() > 8
        got = {(r.file_path[-7:], r.record_no): r.raw for r in records.collect()}
        want = [x.removesuffix("\r\n").removesuffix("\n").replace("\r\n", "\n") for x in rows]
        assert len(got) == 3003
        assert [got["big.csv", i + 1] for i in range(3000)] == want
        typed = read_csv_typed(spark, f"{workdir}/raw", SCHEMA)
        assert sorted(r.id for r in typed.collect()) == list(range(-1, 3000))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_typed_scan_dirty_rows(spark, workdir):
    _write(f"{workdir}/raw/a/f1.csv", "id,name,ok,amt\r\n" + "\n".join(DIRTY))
    rows = read_csv_typed(spark, f"{workdir}/raw", SCHEMA).drop("file_path").collect()
    assert _norm(rows) == _norm(EXPECTED)


def test_typed_scan_first_record_skipped_and_empty_files(spark, workdir):
    _write(f"{workdir}/raw/noheader.csv", "1,a,true,1\n2,b,false,2")
    _write(f"{workdir}/raw/header_only.csv", "id,name,ok,amt\n")
    _write(f"{workdir}/raw/empty.csv", "")
    _write(f"{workdir}/raw/reversed.csv", "amt,ok,name,id\n5,true,a,1")
    rows = read_csv_typed(spark, f"{workdir}/raw", SCHEMA).collect()
    got = sorted((r.id, r.name, r.file_path.rsplit("/", 1)[1]) for r in rows)
    # fields bind by position, whatever the header says
    assert got == [(2, "b", "noheader.csv"), (5, "true", "reversed.csv")]


def test_missing_path_raises(spark, workdir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, f"{workdir}/nothing", SCHEMA).collect()


def test_export_round_trip(spark, workdir):
    # Made-up values with commas, quotes, line breaks, spaces and decomposed accents.
    rows = [
        (1, "a,b", dt.datetime(2026, 1, 2, 3, 4, 5, 123456), 1.5, True),
        (2, 'say "hi"\nthere', dt.datetime(2026, 1, 2, 3, 4, 5, 1), float("nan"), None),
        (3, "  spaced  ", None, None, False),
        (4, "Café " + "x" * 3000, dt.datetime(2026, 12, 31, 23, 59, 59, 999999), -0.25, True),
        (4, "Café " + "x" * 3000, dt.datetime(2026, 12, 31, 23, 59, 59, 999999), -0.25, True),
        (5, None, None, float("inf"), None),
    ]
    df = spark.createDataFrame(rows, "id long, t string, ts timestamp, v double, b boolean")
    path = f"{workdir}/export/t"
    write_csv(df, path)
    write_csv(df, path)
    back = read_exported_csv(spark, path, df.schema)
    assert _norm(back.collect()) == _norm(df.collect())


def test_replace_table_keeps_old_rows_when_write_fails(spark, workdir):
    path = f"{workdir}/landed/t"
    replace_table(spark.range(5).withColumn("x", F.col("id") * 2), path)
    failing = spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        replace_table(failing, path)
    assert sorted(r.id for r in read_table(spark, f"{workdir}/landed", "t").collect()) == [0, 1, 2, 3, 4]
    assert os.path.exists(f"{path}/_SUCCESS")


def test_replace_table_refuses_schema_change(spark, workdir):
    path = f"{workdir}/landed/t"
    replace_table(spark.range(3).withColumn("x", F.lit(1)), path)
    with pytest.raises(ValueError, match="schema change refused"):
        replace_table(spark.range(3).withColumn("x", F.lit("a")), path)
    replace_table(spark.range(3).withColumn("x", F.lit("a")), path, overwrite_schema=True)
    assert spark.read.parquet(path).schema["x"].dataType.simpleString() == "string"


def test_replace_table_rerun_gives_same_rows(spark, workdir):
    path = f"{workdir}/landed/t"
    df = spark.range(100)
    replace_table(df, path)
    replace_table(df, path)
    assert spark.read.parquet(path).count() == 100


def test_replace_table_restores_old_rows_when_the_swap_raises(spark, workdir, monkeypatch):
    path = f"{workdir}/landed/t"
    replace_table(spark.range(5), path)
    rename, calls = fs.rename, []

    def second_fails(session, src, dst):
        calls.append(src)
        if len(calls) == 2:
            raise OSError("storage went away")
        return rename(session, src, dst)

    monkeypatch.setattr(fs, "rename", second_fails)
    with pytest.raises(OSError, match="went away"):
        replace_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 5


def test_a_local_file_is_replaced_with_its_checksum_and_without_a_session(workdir):
    for name, text in (("new", "b"), (".new.crc", "sum of b"), ("old", "a"), (".old.crc", "sum of a")):
        with open(f"{workdir}/{name}", "w") as out:
            out.write(text)
    fs.replace_file(None, f"file:{workdir}/new", f"file://{workdir}/old")
    assert sorted(os.listdir(workdir)) == [".old.crc", "old"]
    assert [open(f"{workdir}/{name}").read() for name in ("old", ".old.crc")] == ["b", "sum of b"]
