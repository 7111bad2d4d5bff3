"""Laws of the current-state merges and dedup."""

from pyspark.sql import functions as F

from tidemark.operators.state import events_dedup, merge_latest
from tidemark.sources.tables import read_source


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_never_takes_older_version(spark):
    cur = spark.createDataFrame([(1, "new", 20), (2, "b", 5)], "k long, v string, t long")
    upd = spark.createDataFrame([(1, "old", 10), (3, "c", 1)], "k long, v string, t long")
    assert _rows(merge_latest(cur, upd, "k", "t")) == [(1, "new", 20), (2, "b", 5), (3, "c", 1)]


def test_event_dedup_ignores_more_copies(spark, data_dir):
    ev = read_source(spark, f"{data_dir}/odd", "product_events")
    once = events_dedup(ev)
    more = ev.unionByName(ev.where(F.col("event_id") % 3 == 0).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY")))
    twice = events_dedup(more)
    assert _rows(once.drop("copies")) == _rows(twice.drop("copies"))
    assert twice.agg(F.sum("copies")).first()[0] == more.count()
