"""Queries that keep running until their caller stops them, and jobs around them."""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tributary.operators.ordered import offset_block, positions
from tributary.operators.responses import typed_postcode
from tributary.plans.producer import load_days, publish_records
from tributary.schemas import COMMIT_SCHEMA, ENVELOPE_SCHEMA, VALUE_FIELDS
from tributary.sinks.keyed import read_keyed
from tributary.sinks.topic import CREATE_TIME, Publisher, to_folder
from tributary.sources.tables import read_table
from tributary.sources.topic import starting_offsets, stream_topic
from tributary.streaming.jobs import BatchSink, keyed, resumed, saved_offsets
from tributary.workspace import new_run_dir


def keep_running(writer: DataStreamWriter, every: str = "0 seconds") -> StreamingQuery:
    """Start a stream for good and return its handle.

    It looks for new input at the interval ``every``, by default as soon as a
    micro-batch is done.  ``awaitTermination`` on the handle blocks until it fails
    or another thread calls ``stop``; started again on its checkpoint, it goes on
    where it was."""
    return writer.trigger(processingTime=every).start()


def finish(query: StreamingQuery) -> None:
    """Wait until all that has been published is processed, then stop.  Raises
    the query's error if it failed."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def publish_days(table: DataFrame, publish: Publisher) -> None:
    """Publish a day-partitioned table of records, one date after another from the oldest."""
    days = sorted(row.run_date for row in table.select("run_date").distinct().collect())
    records = table.withColumn("_postcode", typed_postcode(F.col("postcode_text"), F.col("postcode_is_number")))
    for day in days:
        publish_records(records.where(F.col("run_date") == day), publish, key_by_email=True)


def live_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily loads one after another while one stream keeps the
    existing store current.

    Messages of one e-mail share a partition and carry the request id as offset, so
    the record fetched last wins, however often and in whatever batches it arrives."""
    run = new_run_dir(spark, "live_load")
    landed = load_days(spark, read_table(spark, folder, "api_responses"), read_table(spark, folder, "dag_runs"),
                       f"{run}/profiles", f"{run}/quarantine")
    publish = to_folder(f"{run}/topic")
    publish(spark.createDataFrame([], ENVELOPE_SCHEMA))
    query = keep_running(keyed(stream_topic(spark, f"{run}/topic"), run, base=read_table(spark, folder, "profile_store")))
    try:
        publish_days(landed, publish)
    finally:
        finish(query)
    return read_keyed(spark, f"{run}/keyed", with_written_at=True).select("email", *VALUE_FIELDS, "written_at")


def moved_messages(topic: DataFrame, commits: DataFrame) -> DataFrame:
    """Every message once with its offsets on the old topic and on a new, empty
    one, and whether an ingest with this commit log has yet to read it."""
    saved = topic.sparkSession.createDataFrame(saved_offsets(commits), "topic string, partition int, next long")
    rows = positions(topic.select("topic", "partition", "offset", "key", "value", "timestamp"), ["topic", "partition"],
                     "offset", offset_block(F.col("offset"), 65_536), "new_offset")
    return (rows.join(F.broadcast(saved), ["topic", "partition"], "left")  # one row per topic partition
            .select("topic", "partition", F.col("offset").alias("old_offset"), "new_offset", "key", "value", "timestamp",
                    F.coalesce(F.col("offset") >= F.col("next"), F.lit(True)).alias("pending")))


def move_topic(moved: DataFrame, publish: Publisher, run: str) -> DataFrame:
    """Publish ``moved_messages`` to the new topic and return the ingest's
    progress there, as a commit log for ``streaming.jobs.resumed``.

    ``<run>/starting_offsets`` has the same progress in the form that a broker's
    reader takes.  Partitions that were never read start from their first message."""
    publish(moved.select("key", "value", "topic", "partition", F.col("new_offset").alias("offset"), "timestamp",
                         F.lit(CREATE_TIME).alias("timestampType")))
    read = F.count_if(~F.col("pending"))  # what was read has the lowest offsets
    ends = moved.groupBy("topic", "partition").agg(read.alias("end_offset")).collect()  # one row per topic partition
    spark = moved.sparkSession
    commits = (spark.createDataFrame([(r.topic, r.partition, r.end_offset) for r in ends if r.end_offset],
                                     "topic string, partition int, end_offset long")
               .select(F.lit(0).cast("long").alias("batch_id"), "topic", "partition", F.lit(0).cast("long").alias("start_offset"),
                       "end_offset", F.current_timestamp().alias("committed_at")).select(*COMMIT_SCHEMA.fieldNames()))
    partitions: dict[str, list[int]] = {}
    for row in ends:
        partitions.setdefault(row.topic, []).append(row.partition)
    text = starting_offsets(partitions, saved_offsets(commits))
    spark.createDataFrame([(text,)], T.StructType([T.StructField("value", T.StringType())])).write.text(f"{run}/starting_offsets")
    return commits


def topic_move(spark: SparkSession, folder: str, land: BatchSink | None = None) -> DataFrame:
    """Move the topic to a new one whose offsets start anew, and let the stopped
    ingest go on there; returns the moved messages."""
    run = new_run_dir(spark, "topic_move")
    moved_messages(read_table(spark, folder, "user_topic"), read_table(spark, folder, "ingest_commits")).write.parquet(f"{run}/moved")
    moved = spark.read.parquet(f"{run}/moved")
    commits = move_topic(moved, to_folder(f"{run}/topic"), run)
    finish(keep_running(resumed(stream_topic(spark, f"{run}/topic"), commits, run, land)))
    return moved


# Reference SQL (DuckDB) of ``topic_move``.
TOPIC_MOVE_SQL = """
WITH m AS (SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value, any_value("timestamp") AS "timestamp"
           FROM user_topic GROUP BY topic, "partition", "offset"),
c AS (SELECT topic, "partition", max(end_offset) AS next FROM ingest_commits WHERE committed_at IS NOT NULL GROUP BY topic, "partition")
SELECT m.topic, m."partition", m."offset" AS old_offset,
       row_number() OVER (PARTITION BY m.topic, m."partition" ORDER BY m."offset") - 1 AS new_offset,
       key, value, "timestamp", coalesce(m."offset" >= next, true) AS pending
FROM m LEFT JOIN c ON c.topic = m.topic AND c."partition" = m."partition"
"""
