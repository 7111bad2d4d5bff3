"""Streaming jobs on small files written here, delivered in two rounds with a restart."""

import os

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.sources.published import read_published
from tidemark.streaming import files as streams

SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("customer_id", IntegerType(), False),
        StructField("event_type", StringType()),
        StructField("event_timestamp", StringType()),
        StructField("session_duration_seconds", IntegerType()),
    ]
)

HEADER = "event_id,customer_id,event_type,event_timestamp,session_duration_seconds"
# Made-up event drops: file b repeats event 2, file c repeats event 3 a day later.
DROPS = [
    ("d1/a.csv", 1_000, ["1,7,login,2026-07-01 10:00:00,30", "2,7,api_call,2026-07-01 10:05:00.5,", '3,8,"report_export",N/A,-5']),
    ("d1/b.csv", 2_000, ["2,7,api_call,2026-07-01 10:05:00.5,", "4,,login,2026-07-01T11:00:00Z,12"]),
    ("d2/c.csv", 86_400_000 + 3_000, ["3,8,report_export,N/A,-5", "5,8,model_run,2026-07-02 09:00:00,100"]),
]


def _deliver(root, drops):
    for rel, ms, rows in drops:
        path = f"{root}/{rel}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join([HEADER] + rows) + "\n")
        os.utime(path, ns=(ms * 1_000_000, ms * 1_000_000))


def _two_rounds(root, start):
    _deliver(root, DROPS[:1])
    streams.run_available(start())
    _deliver(root, DROPS[1:])
    streams.run_available(start())


def test_ingest_stream_exactly_once(spark, workdir):
    src, table, ck = f"{workdir}/in", f"{workdir}/landed", f"{workdir}/ck"
    _two_rounds(src, lambda: streams.ingest_stream(spark, src, SCHEMA, table, ck))
    streams.run_available(streams.ingest_stream(spark, src, SCHEMA, table, ck))
    rows = spark.read.parquet(table).collect()
    assert sorted(r.event_id for r in rows) == [1, 2, 2, 3, 3, 4, 5]
    assert len({r._batch_id for r in rows}) == 2
    assert all(r._source_file.startswith("file:") for r in rows)


def test_dedup_stream_keeps_earliest_copy(spark, workdir):
    src, table, ck = f"{workdir}/in", f"{workdir}/dedup", f"{workdir}/ck"
    uri = "file:" + src
    _two_rounds(src, lambda: streams.dedup_events_stream(spark, src, SCHEMA, table, ck, uri))
    got = {r.event_id: r.first_source_file for r in spark.read.parquet(table).collect()}
    assert got == {1: "d1/a.csv", 2: "d1/a.csv", 3: "d1/a.csv", 4: "d1/b.csv", 5: "d2/c.csv"}


def test_usage_totals_stream(spark, workdir):
    src, table, ck = f"{workdir}/in", f"{workdir}/totals", f"{workdir}/ck"
    _two_rounds(src, lambda: streams.usage_totals_stream(spark, src, SCHEMA, table, ck))
    got = {r.customer_id: (r.events, r.total_duration_seconds) for r in read_published(spark, table, "usage_totals").collect()}
    assert got == {7: (2, 30), 8: (2, 100)}


def test_files_with_old_dates_are_counted(spark, workdir):
    src, day = f"{workdir}/in", 86_400_000
    # Made-up drops: the second file arrives later but is dated 30 days back, and repeats event 1.
    drops = [("new.csv", 60 * day, ["1,7,login,2026-07-01 10:00:00,5"]), ("old.csv", 30 * day, ["1,7,login,2026-07-01 10:00:00,5", "2,7,login,2026-06-01 10:00:00,6"])]
    for i in range(2):
        _deliver(src, drops[i : i + 1])
        streams.run_available(streams.dedup_events_stream(spark, src, SCHEMA, f"{workdir}/dedup", f"{workdir}/ck1", "file:" + src))
        streams.run_available(streams.usage_totals_stream(spark, src, SCHEMA, f"{workdir}/totals", f"{workdir}/ck2"))
    assert sorted(r.event_id for r in spark.read.parquet(f"{workdir}/dedup").collect()) == [1, 2]
    assert [(r.customer_id, r.events, r.total_duration_seconds) for r in read_published(spark, f"{workdir}/totals", "usage_totals").collect()] == [(7, 2, 11)]


def test_large_ids_survive_beside_unreadable_ones(spark, workdir):
    src, big = f"{workdir}/in", (1 << 60) + 1
    # Made-up drop with an event id that is no number.
    _deliver(src, [("a.csv", 1_000, [f"{big},7,login,x,1", "oops,7,login,x,1", f"{big + 1},7,login,x,1"])])
    streams.run_available(streams.dedup_events_stream(spark, src, SCHEMA, f"{workdir}/dedup", f"{workdir}/ck", "file:" + src))
    got = [r.event_id for r in spark.read.parquet(f"{workdir}/dedup").collect()]
    assert sorted(got, key=lambda x: x or 0) == [None, big, big + 1]


def test_hourly_counts_drop_rows_behind_watermark(spark, workdir):
    src, table, ck = f"{workdir}/in", f"{workdir}/hourly", f"{workdir}/ck"
    noon = 1_782_907_200_000  # 2026-07-01 12:00, in milliseconds
    # Made-up drops: the third file brings a row for 10:00 after event time reached 20:00; an event of 2099 closes nothing.
    drops = [
        ("a.csv", noon, ["1,7,login,2026-07-01 10:10:00,1", "2,7,Login ,2026-07-01 10:50:00,1", "3,7,api_call,2026-07-01 11:05:00,1"]),
        ("b.csv", noon + 1, ["4,8,login,2026-07-01 20:00:00,1", "5,8,bogus,2026-07-01 20:10:00,1", "9,8,login,2099-01-01 00:00:00,1"]),
        ("c.csv", noon + 2, ["6,9,login,2026-07-01 10:30:00,1", "7,9,login,2026-07-01 23:59:00,1", "8,9,login,2026-07-02 06:00:00,1"]),
    ]

    def start():
        return streams.hourly_counts_stream(spark, src, SCHEMA, table, ck, delay="6 hours", max_files_per_trigger=1)

    for i in range(3):
        _deliver(src, drops[i : i + 1])
        streams.run_available(start())
    got = {(str(r.hour_start), r.event_type): r.events for r in spark.read.parquet(table).collect()}
    # Windows are written once the watermark (latest time minus 6 hours) passes their end;
    # the 10:30 row of c.csv came after the 10:00 window closed, so it is not counted, and
    # the 06:00 window of the next day is still open.
    assert got == {
        ("2026-07-01 10:00:00", "login"): 2,
        ("2026-07-01 11:00:00", "api_call"): 1,
        ("2026-07-01 20:00:00", "login"): 1,
        ("2026-07-01 20:00:00", None): 1,
        ("2026-07-01 23:00:00", "login"): 1,
    }


def test_file_audit_writes_clean_and_quarantined_records(spark, workdir):
    # Made-up drops; the second file has a broken id and a short record.
    root, landed = f"{workdir}/in", f"{workdir}/landed"
    drops = [("landing/events/a.csv", 1_000, DROPS[0][2]), ("landing/events/b.csv", 2_000, ["x,7,login,,1", "9,7", "10,7,login,,1"])]
    for drop in drops:
        _deliver(root, [drop])
        streams.run_available(
            streams.file_audit_stream(spark, root, {"events": SCHEMA}, f"{workdir}/audit", f"{workdir}/ck", f"file://{root}", landed)
        )
    counts = {r.file_name: (r.records, r.clean, r.field_count, r.bad_value) for r in spark.read.parquet(f"{workdir}/audit").collect()}
    assert counts == {"landing/events/a.csv": (3, 3, 0, 0), "landing/events/b.csv": (3, 1, 1, 1)}
    assert sorted(r.event_id for r in spark.read.parquet(f"{landed}/events").collect()) == [1, 2, 3, 10]
    bad = spark.read.parquet(f"{landed}/events_quarantine").collect()
    assert sorted((r.record_no, r.reason) for r in bad) == [(1, "bad_value"), (2, "field_count")]


def _tasks_of_stages(spark, query):
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    return [info.numTasks for info in map(tracker.getStageInfo, stages) if info]


def test_files_of_a_micro_batch_are_found_in_few_tasks(spark, workdir):
    src = f"{workdir}/in"
    _deliver(src, [(f"{i}.csv", 1_000 + i, [f"{i},7,login,2026-07-01 10:00:00,30"]) for i in range(60)])
    query = streams.run_available(streams.ingest_stream(spark, src, SCHEMA, f"{workdir}/landed", f"{workdir}/ck"))
    assert spark.read.parquet(f"{workdir}/landed").count() == 60
    tasks = _tasks_of_stages(spark, query)
    assert tasks and max(tasks) <= 32


def test_hourly_counts_keep_their_state_in_few_parts(spark, workdir):
    src, before = f"{workdir}/in", spark.conf.get("spark.sql.shuffle.partitions")
    _deliver(src, DROPS)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        streams.run_available(streams.hourly_counts_stream(spark, src, SCHEMA, f"{workdir}/hourly", f"{workdir}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([x for x in os.listdir(f"{workdir}/ck/state/0") if x.isdigit()]) == 8


def test_a_micro_batch_is_read_once(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    rows = spark.range(10).selectExpr("id % 7 AS event_id", "timestamp '2026-07-01 10:00:00' AS _arrived_at", "'a' AS _source_file")
    landed = streams.land_first_copies(rows.mapInPandas(count, rows.schema), 0, ["event_id"], "event_id", f"{workdir}/events")
    assert landed.count() == 7
    assert read.value == 10
