"""Streaming jobs over the topic.

What a job does is a function of a topic stream, from a folder
(``sources.topic.stream_topic``) or a broker (``stream_from_kafka``): either a
transformation of its rows, or a writer that also says where they go.  A writer
is started for good with ``streaming.live.keep_running``, or read to the end of
the backlog, as the jobs ``(spark, folder)`` here do: each writes under a
checkpoint in a fresh run folder and returns the table it wrote.
"""

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import DataStreamWriter

from tributary.functions.codec import encode_record, is_json_object, message_text
from tributary.functions.profile import strip_space
from tributary.functions.text import normalize_email
from tributary.functions.timecols import utc_day
from tributary.operators.messages import MESSAGE_ID, decode_messages, is_unreadable
from tributary.operators.ordered import offset_block, previous_high_water
from tributary.schemas import COMMIT_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA, VALUE_FIELDS
from tributary.sinks.keyed import compact_keyed, load_base, read_keyed, upsert_batch
from tributary.sinks.merged import MergedTable
from tributary.sinks.topic import TOPIC, key_partition
from tributary.sources.tables import read_table, table_path
from tributary.sources.topic import stream_topic
from tributary.streaming.bounded import EndOfInput, before_end, run_available_now, run_side_by_side, run_to_completion
from tributary.workspace import new_run_dir

# Event-time slack of the windowed jobs: the topic holds rows up to 72 hours
# older than their neighbours, so nothing is dropped with 73 hours.
LATE_SLACK = "73 hours"


def _topic_path(folder: str) -> str:
    return table_path(folder, "user_topic")


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return stream_topic(spark, _topic_path(folder))


def append_to(rows: DataFrame, checkpoint: str, format: str = "parquet", **options: str) -> DataStreamWriter:
    """Append a stream's rows to a table in any format that Spark can stream to:
    a folder with ``path=...``, or a store with its connector's own options."""
    return (rows.writeStream.format(format).outputMode("append").options(**options)
            .option("checkpointLocation", checkpoint))


def _append(df: DataFrame, run: str, name: str = "table") -> DataStreamWriter:
    return append_to(df, f"{run}/_checkpoints/{name}", path=f"{run}/{name}")


def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent landing of one micro-batch: a replayed batch replaces its
    own part instead of appending twice."""
    (df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))


# Lands one micro-batch, given its number.  A batch is landed again after a failure.
BatchSink = Callable[[DataFrame, int], None]


def to_parts(path: str) -> BatchSink:
    """Land micro-batches as parts of a Parquet table, each exactly once."""
    return lambda batch, number: _write_batch_part(batch, path, number)


def to_table(format: str, **options: str) -> BatchSink:
    """Append micro-batches to a table in any format.  Unless the store replaces
    rows by key, a batch that failed half-way may leave some of them twice."""
    return lambda batch, number: batch.write.format(format).options(**options).mode("append").save()


def ingest_topic(topic: DataFrame, run: str, keep=()):
    """Decode a topic stream into an append-only table ``<run>/table``
    (``keep`` envelope columns plus the nine record columns); returns the
    finished query.  A second call on the same run folder reads nothing new."""
    return run_available_now(_append(decode_messages(topic, keep=keep), run))


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded to the nine typed columns and appended."""
    run = new_run_dir(spark, "ingest_stream")
    ingest_topic(_topic(spark, folder), run)
    return spark.read.parquet(f"{run}/table").select(*RECORD_FIELDS)


def bounded_backlogs(spark: SparkSession, folder: str, run: str, max_rows: int, streams: int | None = None) -> list[DataFrame]:
    """The topic as streams to be read side by side, each row in one of them, whose
    micro-batches read at most ``max_rows`` rows.  By default there are as many
    as the cluster runs tasks, unless the topic has fewer micro-batches.

    A Kafka source bounds a trigger with ``maxOffsetsPerTrigger``.  The file
    source can only bound files per trigger, so the backlog is first cut
    into files of at most ``max_rows`` rows and read one file per trigger."""
    staged = f"{run}/backlog"
    rows = read_table(spark, folder, "user_topic")
    streams = streams or max(1, min(spark.sparkContext.defaultParallelism, -(-rows.count() // max_rows)))
    if streams == 1:
        rows.write.option("maxRecordsPerFile", str(max_rows)).parquet(f"{staged}/stream=0")
    else:
        # Whole micro-batches are dealt out in turn, so the streams are about equally long.
        place = F.monotonically_increasing_id()
        turn = F.shiftright(place, 33) + F.floor(F.pmod(place, F.lit(1 << 33)) / max_rows)
        (rows.withColumn("stream", F.pmod(turn, F.lit(streams))).write.partitionBy("stream")
         .option("maxRecordsPerFile", str(max_rows)).parquet(staged))
    # As a pattern, the path of a stream that got no rows need not exist.
    return [stream_topic(spark, f"{staged}/stream={n}/*.parquet", max_files_per_trigger=1) for n in range(streams)]


def bounded_backlog(spark: SparkSession, folder: str, run: str, max_rows: int) -> DataFrame:
    """The whole topic as one stream whose micro-batches read at most ``max_rows`` rows."""
    return bounded_backlogs(spark, folder, run, max_rows, streams=1)[0]


def throttled_ingest(spark: SparkSession, folder: str, max_rows: int = 10_000) -> DataFrame:
    """The ingest in micro-batches of at most ``max_rows`` input rows.

    So small a micro-batch keeps one core busy, so several streams are read side by side."""
    run = new_run_dir(spark, "throttled_ingest")
    streams = [decode_messages(topic) for topic in bounded_backlogs(spark, folder, run, max_rows)]
    run_side_by_side([rows.writeStream.foreachBatch(to_parts(f"{run}/table/stream={n}"))
                      .option("checkpointLocation", f"{run}/_checkpoints/{n}") for n, rows in enumerate(streams)])
    landed = T.StructType([*streams[0].schema.fields, T.StructField("stream", T.IntegerType()), T.StructField("_batch", T.LongType())])
    table = spark.read.schema(landed).parquet(f"{run}/table")
    sizes = table.groupBy("stream", F.col("_batch").alias("batch")).agg(F.count(F.lit(1)).alias("input_rows"))
    sizes.write.parquet(f"{run}/batch_sizes")
    most = spark.read.schema(sizes.schema).parquet(f"{run}/batch_sizes").agg(F.max("input_rows")).first()[0]
    if (most or 0) > max_rows:
        raise RuntimeError(f"a micro-batch read {most} rows, more than {max_rows}")
    return table.select(*RECORD_FIELDS)


def ingest_by_day(topic: DataFrame, run: str, stream: str = "0", table: MergedTable | None = None,
                  **options) -> tuple[DataStreamWriter, MergedTable]:
    """Append decoded messages to a table by UTC day, ``<run>/table``, that merges
    its small files as it grows.  ``options`` are those of ``MergedTable``.  Further
    streams, each with a name of its own, can fill the ``table`` of the first."""
    rows = decode_messages(topic, keep=("timestamp",)).select(utc_day(F.col("timestamp")).alias("day"), *RECORD_FIELDS)
    table = table or MergedTable(f"{run}/table", rows.schema, **options)
    writer = rows.writeStream.foreachBatch(lambda batch, number: table(batch, number, stream))
    return writer.option("checkpointLocation", f"{run}/_checkpoints/{stream}"), table


def live_compaction(spark: SparkSession, folder: str, max_rows: int = 10_000, merge_every: int = 4) -> DataFrame:
    """Rows, bytes and files per day of a table that was kept merged while the
    topic was read into it in bounded micro-batches."""
    run = new_run_dir(spark, "live_compaction")
    writers, table = [], None
    for n, topic in enumerate(bounded_backlogs(spark, folder, run, max_rows)):
        writer, table = ingest_by_day(topic, run, str(n), table, merge_every=merge_every)
        writers.append(writer)
    run_side_by_side(writers)
    table.merge(spark)
    files = (table.read(spark).groupBy("day", F.col("_metadata.file_path").alias("file"))
             .agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size")))
    return files.groupBy("day").agg(F.sum("rows").alias("messages"), F.sum("size").alias("bytes"),
                                    F.count(F.lit(1)).cast("int").alias("files"))


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_LOCAL_SESSIONS_CONF = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextlib.contextmanager
def _started_with(spark: SparkSession, name: str, value: str | None):
    """Start queries inside the block with a setting.  A query reads it when it
    starts, so the session's own setting is restored right after."""
    if value is None:
        yield
        return
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def stream_dedup(spark: SparkSession, folder: str, state_store: str | None = ROCKSDB_STATE_STORE) -> DataFrame:
    """The ingest with rows landed twice dropped, however far apart the
    copies arrive.  Every message id seen is kept as state, which grows with
    the topic, so the state lives in RocksDB (on local disk, spilled and
    checkpointed incrementally) rather than in executor memory."""
    run = new_run_dir(spark, "stream_dedup")
    stream = _topic(spark, folder).dropDuplicates(list(MESSAGE_ID))
    rows = decode_messages(stream, keep=("partition", "offset", "timestamp"))
    with _started_with(spark, _STATE_STORE_CONF, state_store):
        run_available_now(_append(rows, run))
    return spark.read.parquet(f"{run}/table")


def saved_offsets(commits: DataFrame) -> list[tuple[str, int, int]]:
    """Topic, partition and next offset to read of each partition that the
    commit log shows as read.  One row per topic partition, however long the log."""
    done = commits.where(F.col("committed_at").isNotNull()).groupBy("topic", "partition").agg(F.max("end_offset"))
    return sorted(tuple(row) for row in done.collect())


def resumed(topic: DataFrame, commits: DataFrame, run: str, land: BatchSink | None = None) -> DataStreamWriter:
    """Continue a stopped ingest from its commit log, handing its rows to ``land``
    (by default a new table, ``<run>/table``).

    Resume offsets are the largest committed ``end_offset`` per partition; a
    partition without committed rows starts from its earliest offset.  They are
    a plain filter on position, so the scan skips what was read before.  Each
    micro-batch appends its decoded rows and logs its own commit rows, so a
    later restart from ``<run>/commits`` (plus the old log) adds nothing.

    A broker need not send what was read before: give its reader the same progress
    as ``sources.topic.starting_offsets``."""
    land = land or to_parts(f"{run}/table")
    first_batch = commits.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0)).alias("_b")).first()["_b"]
    for name, partition, offset in saved_offsets(commits):
        topic = topic.where((F.col("topic") != name) | (F.col("partition") != partition) | (F.col("offset") >= offset))
    rows = decode_messages(topic, keep=("topic", "partition", "offset"))

    def land_and_log(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            land(batch.drop("topic"), first_batch + batch_id)
            log = (batch.groupBy("topic", "partition")
                   .agg(F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))
                   .select(F.lit(first_batch + batch_id).cast("long").alias("batch_id"), "topic", "partition",
                           "start_offset", "end_offset", F.current_timestamp().alias("committed_at")))
            _write_batch_part(log.select(*COMMIT_SCHEMA.fieldNames()), f"{run}/commits", batch_id)
        finally:
            batch.unpersist()

    return rows.writeStream.foreachBatch(land_and_log).option("checkpointLocation", f"{run}/_checkpoints/table")


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the stopped ingest from its saved progress."""
    run = new_run_dir(spark, "checkpoint_resume")
    run_available_now(resumed(_topic(spark, folder), read_table(spark, folder, "ingest_commits"), run))
    landed = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *RECORD_SCHEMA.fields])
    return spark.read.schema(landed).parquet(f"{run}/table").select("partition", "offset", *RECORD_FIELDS)


# Micro-batches after which a keyed table is compacted.
COMPACT_EVERY = 50


def keyed(topic: DataFrame, run: str, base: DataFrame | None = None, compact_every: int = COMPACT_EVERY) -> DataStreamWriter:
    """Keep the table ``<run>/keyed`` (``sinks.keyed.read_keyed``) at the last
    write per e-mail, on top of an existing store if ``base`` is given.

    Rows without an e-mail are rejected and counted in ``<run>/rejected``.  After
    every ``compact_every`` micro-batches the stream itself merges what it has
    landed, so however long it runs, a reader merges one snapshot and fewer parts
    than that."""
    table, metrics = f"{run}/keyed", f"{run}/rejected"
    if base is not None:
        load_base(base, table)
    rows = decode_messages(topic, keep=("partition", "offset", "timestamp"))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_batch(batch.where(F.col("email").isNotNull()), table, batch_id)
            rejected = batch.where(F.col("email").isNull()).agg(F.count(F.lit(1)).alias("rejected_null_key"))
            _write_batch_part(rejected, metrics, batch_id)
        finally:
            batch.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact_keyed(batch.sparkSession, table, upto=batch_id)

    return rows.writeStream.foreachBatch(land).option("checkpointLocation", f"{run}/_checkpoints/keyed")


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table kept current by upserting each micro-batch."""
    run = new_run_dir(spark, "stream_upsert")
    run_available_now(keyed(_topic(spark, folder), run))
    return read_keyed(spark, f"{run}/keyed")


def stream_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The existing store with each micro-batch of the topic merged in."""
    run = new_run_dir(spark, "stream_store_merge")
    run_available_now(keyed(_topic(spark, folder), run, base=read_table(spark, folder, "profile_store")))
    return read_keyed(spark, f"{run}/keyed", with_written_at=True)


def by_event_time(topic: DataFrame) -> DataFrame:
    """Decoded rows of a topic stream, ready for windows over their timestamps."""
    stream = topic.withWatermark("timestamp", LATE_SLACK).where(before_end(F.col("timestamp")))
    return decode_messages(stream, keep=("partition", "offset", "timestamp"))


def _event_time_job(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """Run ``build(by_event_time(topic))``, an append-mode aggregation, to
    completion; returns its output table."""
    run = new_run_dir(spark, name)
    end = EndOfInput(spark, f"{run}/_control")

    def start():
        return _append(build(by_event_time(end.attach(_topic(spark, folder)))), run)

    run_to_completion(spark, start, end)
    return spark.read.parquet(f"{run}/table")


def hourly_messages(rows: DataFrame) -> DataFrame:
    """Messages and unreadable payloads per hour ``w``."""
    return (rows.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(is_unreadable().cast("long")).alias("unreadable")))


def windowed_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and unreadable payloads per event-time hour."""
    out = _event_time_job(spark, folder, "windowed_message_counts", hourly_messages)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "unreadable")


def sliding_countries(rows: DataFrame) -> DataFrame:
    """Messages per country in windows ``w`` of 24 hours, one every 6 hours."""
    return (rows.groupBy(F.window("timestamp", "24 hours", "6 hours").alias("w"), "country")
            .agg(F.count(F.lit(1)).alias("messages")))


def sliding_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per country over 24-hour windows sliding every 6 hours."""
    out = _event_time_job(spark, folder, "sliding_country_counts", sliding_countries)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "country", "messages")


def sessions(rows: DataFrame, gap: str) -> DataFrame:
    """Messages in each session ``s`` of an e-mail, ended by a silence of ``gap``."""
    return (rows.where(F.col("email").isNotNull())
            .groupBy("email", F.session_window("timestamp", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("messages")))


def session_activity(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each e-mail's messages separated by more than ``gap``."""
    # Sessions are merged before the shuffle, so a very active e-mail sends few rows to its task.
    with _started_with(spark, _LOCAL_SESSIONS_CONF, "true"):
        out = _event_time_job(spark, folder, "session_activity", lambda rows: sessions(rows, gap))
    return out.select("email", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "messages")


def daily_people(rows: DataFrame) -> DataFrame:
    """Messages and distinct normalised e-mails per day ``w``: counts per day
    and e-mail, kept as state, feed a count per day."""
    per_email = (rows.select("timestamp", normalize_email(F.col("email")).alias("email_norm"))
                 .groupBy(F.window("timestamp", "1 day").alias("w"), "email_norm")
                 .agg(F.count(F.lit(1)).alias("n")))
    return per_email.groupBy("w").agg(F.sum("n").alias("messages"), F.count("email_norm").alias("distinct_emails"))


def running_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and exact distinct normalised e-mails per UTC day."""
    out = _event_time_job(spark, folder, "running_distinct_emails", daily_people)
    return out.select(utc_day(F.col("w.start")).alias("day"), "messages", "distinct_emails")


def clean_messages(topic: DataFrame, partitions: int = 12) -> DataFrame:
    """Readable messages that have an e-mail, keyed by the normalised e-mail."""
    rows = decode_messages(topic, keep=("partition", "offset", "timestamp"))
    rows = rows.withColumn("_norm", normalize_email(F.col("email"))).where(F.col("_norm").isNotNull())
    key = F.encode(F.col("_norm"), "UTF-8")
    value = encode_record(*[F.col("_norm").alias("email") if c == "email" else F.col(c) for c in RECORD_FIELDS])
    return rows.select(
        key.alias("key"), value.alias("value"), F.lit(TOPIC).alias("topic"),
        key_partition(key, partitions).cast("int").alias("partition"),
        # Unique and stable per source message, whatever the batch it falls in.
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def clean_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the clean messages as a new topic folder written by a streaming query."""
    run = new_run_dir(spark, "clean_topic_publish")
    run_available_now(_append(clean_messages(_topic(spark, folder)), run, "topic"))
    return spark.read.parquet(f"{run}/topic").select("source_partition", "source_offset", "key", "value")


QUARANTINE_REASONS = ("null", "bad_utf8", "blank", "not_object")


def quarantine_reason(value, text):
    """Why a payload cannot be read as a record, NULL when it can."""
    return (F.when(value.isNull(), "null")
            .when(~F.is_valid_utf8(text), "bad_utf8")
            .when(strip_space(text) == "", "blank")
            .when(~is_json_object(text), "not_object"))


_QUARANTINE_SCHEMA = "partition int, offset bigint, timestamp timestamp, reason string, raw_text string, _batch bigint"


def with_reasons(topic: DataFrame) -> DataFrame:
    """Decoded messages with their position and, of unreadable ones only, the
    ``reason`` and ``raw_text``.  Other payloads are not carried along, as they
    take several times the room of the decoded columns."""
    text = message_text(F.col("value"))
    stream = topic.select("partition", "offset", "timestamp", "value", text.alias("_text"))
    rows = decode_messages(stream, keep=("partition", "offset", "timestamp", "value", "_text"))
    rows = rows.withColumn("reason", quarantine_reason(F.col("value"), F.col("_text")))
    return rows.select("partition", "offset", "timestamp", "reason",
                       F.when(F.col("reason").isNotNull(), F.col("_text")).alias("raw_text"), *RECORD_FIELDS)


def with_quarantine(topic: DataFrame, run: str) -> DataStreamWriter:
    """Ingest into ``<run>/table`` and also set unreadable messages aside in
    ``<run>/quarantine``, with position, reason and raw text; the main table
    still gets their all-NULL rows."""
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch_part(batch.select(*RECORD_FIELDS), f"{run}/table", batch_id)
            bad = batch.where(F.col("reason").isNotNull()).select(
                "partition", "offset", "timestamp", "reason", "raw_text")
            _write_batch_part(bad, f"{run}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return with_reasons(topic).writeStream.foreachBatch(land).option("checkpointLocation", f"{run}/_checkpoints/q")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """What the ingest sets aside."""
    run = new_run_dir(spark, "ingest_quarantine")
    run_available_now(with_quarantine(_topic(spark, folder), run))
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(f"{run}/quarantine").drop("_batch")


def end_to_end_load(spark: SparkSession, folder: str) -> DataFrame:
    """Producer and ingest back to back: publish the landed responses keyed
    by e-mail, stream that topic folder into the keyed table, and read it."""
    from tributary.plans.producer import produce

    run = new_run_dir(spark, "end_to_end_load")
    paths = produce(spark, read_table(spark, folder, "api_responses"), run, key_by_email=True)
    run_available_now(keyed(stream_topic(spark, paths["topic"]), run))
    return read_keyed(spark, f"{run}/keyed").select("email", *VALUE_FIELDS)


def late_drop_counts(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Messages that an hourly event-time count with a short watermark would
    drop as too late, per window.

    A partition's watermark trails the latest timestamp before a message by
    ``delay``; the message is dropped when its window had ended by then.  Rows
    landed twice count once, and messages without a timestamp are left out."""
    rows = (read_table(spark, folder, "user_topic").select("topic", "partition", "offset", "timestamp")
            .where(F.col("timestamp").isNotNull()))
    rows = previous_high_water(rows, ["topic", "partition"], "offset", offset_block(F.col("offset"), 65_536),
                               "timestamp", unique_on=["offset"])
    window = F.window("timestamp", "1 hour")
    late = F.coalesce(window["end"] <= F.col("high_water") - F.expr(f"INTERVAL {delay}"), F.lit(False))
    counts = rows.select(window.alias("w"), late.alias("late")).groupBy("w").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("late").alias("dropped"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages",
                         (F.col("messages") - F.col("dropped")).alias("kept"), "dropped")
