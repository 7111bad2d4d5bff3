"""Structured Streaming jobs over raw CSV drops arriving as files.

Every job reads a folder as a file stream with the declared contract (no
inference), keeps its progress in a checkpoint folder, and can be stopped
and restarted from that checkpoint without losing or repeating a file.
A file's arrival time is its modification time, so late and re-delivered
rows can be judged by when they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.categories import canonical_column
from tidemark.functions.lineage import relative_path
from tidemark.functions.texttime import parse_time
from tidemark.operators.state import merge_tickets
from tidemark.sources import fs
from tidemark.sources.checkpoint import checkpointed
from tidemark.sources.csv import drop_rows
from tidemark.sources.published import merge

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
STATE_PARTS = "spark.sql.shuffle.partitions"


def stream_session(spark: SparkSession, **settings: str) -> SparkSession:
    """A session with the settings of ``spark`` that finds the files of a micro-batch in a few tasks.

    Spark looks up each file of a micro-batch by its path, by default in a task
    of its own, which takes longer than reading small files. Further
    ``settings`` hold for the streams of this session only.
    """
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, LISTING_TASKS: "32", **settings}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1000, **settings: str) -> DataFrame:
    """Rows of CSV files as they arrive, with ``_source_file`` and ``_arrived_at``; see :func:`stream_session` for ``settings``."""
    reader = stream_session(spark, **settings).readStream.option("maxFileAge", "365000d").option("maxFilesPerTrigger", max_files_per_trigger)
    return drop_rows(reader, path, schema).select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.file_modification_time").alias("_arrived_at"),
    )


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Land new files with lineage: one ``_batch_id`` and ``_ingested_at`` per micro-batch.

    The file sink's log makes each micro-batch land exactly once, also when a
    stopped query restarts from its checkpoint. Processes what has arrived,
    then stops (``availableNow``).
    """
    rows = file_stream(spark, source, schema, max_files_per_trigger)
    stamped = rows.select(
        *schema.fieldNames(),
        "_source_file",
        F.concat(F.lit("mb-"), F.unix_micros(F.current_timestamp()).cast("string")).alias("_batch_id"),
        F.current_timestamp().alias("_ingested_at"),
    )
    return (
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )


def land_first_copies(batch: DataFrame, epoch_id: int, columns: list[str], key: str, table: str, retention_days: int = 7) -> DataFrame | None:
    """Land the rows of a micro-batch whose ``key`` is new, the earliest-arriving copy of each, and return them.

    Keys that arrived up to ``retention_days`` before the batch's oldest file
    are compared with the landed table, which is parted by micro-batch and by
    day of arrival; so a file that arrives late, or with an old date, loses
    nothing, and only the days in question are read. Rows without a key all
    land. A replayed micro-batch replaces its own rows.

    The batch is kept while it is compared, so that its files are read once.
    """
    batch = batch.withColumn("_day", F.to_date("_arrived_at")).persist()
    try:
        return _land_first_copies(batch, epoch_id, columns, key, table, retention_days)
    finally:
        batch.unpersist()


def _land_first_copies(batch: DataFrame, epoch_id: int, columns: list[str], key: str, table: str, retention_days: int) -> DataFrame | None:
    spark = batch.sparkSession
    oldest = batch.agg(F.min("_day")).first()[0]
    if oldest is None:
        return None
    order, row = F.struct("_arrived_at", "_source_file"), F.struct(*columns, "_source_file", "_day")
    firsts = batch.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min_by(row, order).alias("_row"))
    if fs.exists(spark, table):
        known = spark.read.parquet(table).where((F.col("epoch") != epoch_id) & (F.col("_day") >= F.date_sub(F.lit(oldest), retention_days)))
        firsts = firsts.join(known.select(F.col(key).alias("_key")), "_key", "left_anti")
    rows = firsts.select("_row.*").unionByName(batch.where(F.col(key).isNull()).select(*columns, "_source_file", "_day"))
    path = f"{table.rstrip('/')}/epoch={epoch_id}"
    rows.write.mode("overwrite").partitionBy("_day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def dedup_events_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_root_uri: str,
    max_files_per_trigger: int = 10_000,
) -> StreamingQuery:
    """Land each event once, with the file of its earliest-arriving copy; see :func:`land_first_copies`.

    Each micro-batch is compared with a week of landed events, so a backlog is
    taken in large ones.
    """
    names = schema.fieldNames()
    rows = file_stream(spark, source, schema, max_files_per_trigger)
    rows = rows.withColumn("first_source_file", relative_path(F.col("_source_file"), files_root_uri))

    def land(batch: DataFrame, epoch_id: int) -> None:
        land_first_copies(batch, epoch_id, [*names, "first_source_file"], names[0], table)

    return rows.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def hourly_counts_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, delay: str = "6 hours",
    max_files_per_trigger: int = 1000, ahead: str = "1 day",
) -> StreamingQuery:
    """Events per hour of valid event time and listed event type.

    An event dated more than ``ahead`` after its file arrived has no valid
    time; it would otherwise close all hours before it.

    A window is written once the event-time watermark (latest event time seen
    minus ``delay``) passes its end; rows for windows already closed are
    dropped as too late.

    The state has one row for each open hour and event type, however many events
    there are, so it is kept in a few parts: each costs files in every micro-batch.
    """
    rows = file_stream(spark, source, schema, max_files_per_trigger, **{STATE_PARTS: "8"})
    timed = rows.select(
        parse_time(F.col("event_timestamp")).alias("event_time"), canonical_column("event_type").alias("event_type"), "_arrived_at"
    ).where(F.col("event_time") <= F.col("_arrived_at") + F.expr(f"INTERVAL {ahead}")).drop("_arrived_at")
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "event_type", "events"
        )
    )
    return (
        counts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
    )


def usage_totals_stream(
    spark: SparkSession, source: str, schema: StructType, store: str, checkpoint: str, max_files_per_trigger: int = 10_000
) -> StreamingQuery:
    """Running per-customer totals over events counted once: events, non-negative durations, latest valid time.

    The totals are the stored table ``usage_totals`` of ``store``, and the events
    counted so far lie in ``<store>/events``. A micro-batch rewrites only the parts
    that hold its customers, and a replayed one adds nothing. These are soon all
    parts, so a backlog is taken in large micro-batches.
    """
    rows = file_stream(spark, source, schema, max_files_per_trigger)
    names = ["event_id", "customer_id", "event_timestamp", "session_duration_seconds"]

    def totals(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        duration = F.col("session_duration_seconds")
        rows = new.select(
            "customer_id",
            F.lit(1).cast("long").alias("events"),
            F.when(duration >= 0, duration).otherwise(0).cast("long").alias("total_duration_seconds"),
            parse_time(F.col("event_timestamp")).alias("last_event_time"),
        )
        rows = rows if stored is None else stored.unionByName(rows)
        return rows.groupBy("customer_id").agg(
            F.sum("events").alias("events"),
            F.sum("total_duration_seconds").alias("total_duration_seconds"),
            F.max("last_event_time").alias("last_event_time"),
        )

    def add(batch: DataFrame, epoch_id: int) -> None:
        once = land_first_copies(batch, epoch_id, names, "event_id", f"{store.rstrip('/')}/events")
        if once is not None:
            merge(batch.sparkSession, store, "usage_totals", once, "customer_id", totals, run=epoch_id)

    return rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ticket_state_stream(
    spark: SparkSession, source: str, schema: StructType, store: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Keep the stored table ``tickets`` of ``store`` current: each micro-batch is merged by ticket_id.

    A snapshot replaces the stored one only when its ``landed_at``, the text time
    that ``schema`` ends with, is later. Merging a micro-batch again changes nothing.
    """
    rows = file_stream(spark, source, schema, max_files_per_trigger)
    rows = rows.withColumn("landed_at", parse_time(F.col("landed_at")))

    def add(batch: DataFrame, epoch_id: int) -> None:
        merge_tickets(batch.sparkSession, store, batch)

    return rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def file_audit_stream(
    spark: SparkSession,
    source: str,
    contracts: dict[str, StructType],
    table: str,
    checkpoint: str,
    files_root_uri: str,
    landed: str,
    max_files_per_trigger: int = 2000,
) -> StreamingQuery:
    """Validate raw CSV files as they arrive; keep per-file counts of clean and
    quarantined records by reason.

    Clean records go to ``<landed>/<source>`` and the others, with their reason,
    to ``<landed>/<source>_quarantine``. Each file is audited once: a
    micro-batch's rows are written under its batch number in all tables, so a
    replay overwrites them. Each writes to all tables, so a backlog is taken in
    large ones."""
    from tidemark.operators.records import clean_rows, quarantined_rows, validate_records
    from tidemark.sources.csv import _records_of_files, RECORD_SCHEMA

    texts = (
        stream_session(spark).readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "365000d")
        .load(source)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )

    def audit(batch: DataFrame, epoch_id: int) -> None:
        # Split into records once; every source's tables and the counts read the result.
        recs = checkpointed(batch.mapInPandas(_records_of_files, RECORD_SCHEMA))
        name = relative_path(F.col("file_path"), files_root_uri)
        src = F.regexp_extract(name, "(?:^|/)landing/([^/]+)/", 1)
        parts = []
        for table_name, schema in contracts.items():
            v = validate_records(recs.where(src == table_name), schema)
            batch_id = f"epoch-{epoch_id}"
            clean_rows(v, schema, batch_id).write.mode("overwrite").parquet(f"{landed}/{table_name}/epoch={epoch_id}")
            quarantined_rows(v, batch_id).write.mode("overwrite").parquet(f"{landed}/{table_name}_quarantine/epoch={epoch_id}")
            parts.append(v.select("file_path", "status", "reason"))
        allv = parts[0]
        for p in parts[1:]:
            allv = allv.unionByName(p)
        files = batch.select("file_path").distinct()
        counts = allv.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("status") == "clean").alias("clean"),
            F.count_if(F.col("status") == "quarantined").alias("quarantined"),
            F.count_if(F.col("reason") == "field_count").alias("field_count"),
            F.count_if(F.col("reason") == "bad_value").alias("bad_value"),
            F.count_if(F.col("reason") == "null_key").alias("null_key"),
        )
        out = files.join(counts, "file_path", "left").fillna(0).select(
            name.alias("file_name"), src.alias("source"), "records", "clean", "quarantined", "field_count", "bad_value", "null_key"
        )
        out.write.mode("overwrite").parquet(f"{table.rstrip('/')}/epoch={epoch_id}")

    return (
        texts.writeStream.foreachBatch(audit)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
