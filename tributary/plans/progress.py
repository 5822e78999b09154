"""Progress of the stopped streaming ingest, from its commit log."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators.ranges import points_in_ranges
from tributary.sources.tables import read_table


def committed(spark: SparkSession, folder: str) -> DataFrame:
    """Commit rows that were committed, each once."""
    c = read_table(spark, folder, "ingest_commits")
    return c.where(F.col("committed_at").isNotNull()).dropDuplicates()


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, the offset after the last committed batch."""
    return committed(spark, folder).groupBy("topic", "partition").agg(F.max("end_offset").alias("resume_offset"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the stopped ingest is behind each topic partition."""
    t = read_table(spark, folder, "user_topic").select("topic", "partition", "offset")
    ends = t.groupBy("partition").agg(F.min("offset").alias("earliest_offset"),
                                      (F.max("offset") + 1).alias("log_end"))
    commits = committed(spark, folder).groupBy("partition").agg(F.max("end_offset").alias("committed_offset"))
    lag = ends.join(commits, "partition", "left").withColumn(
        "_from", F.coalesce(F.col("committed_offset"), F.col("earliest_offset")))
    behind = (t.join(lag.select("partition", "_from"), "partition")
              .where(F.col("offset") >= F.col("_from"))
              .groupBy("partition").agg(F.count_distinct("topic", "offset").alias("lag_messages")))
    return (lag.join(behind, "partition", "left")
            .select("partition", "earliest_offset", "log_end", "committed_offset",
                    (F.col("log_end") - F.col("_from")).alias("lag_offsets"),
                    F.coalesce(F.col("lag_messages"), F.lit(0)).alias("lag_messages")))


def batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions, offset span and messages actually read per committed batch."""
    c = committed(spark, folder)
    per_batch = c.groupBy("batch_id").agg(
        F.first("committed_at").alias("committed_at"),
        F.count_distinct("partition").cast("int").alias("partitions"),
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("offsets"))
    t = read_table(spark, folder, "user_topic").select("topic", "partition", "offset").dropDuplicates()
    hits = points_in_ranges(t, c.select("batch_id", "topic", "partition", "start_offset", "end_offset"),
                            ["topic", "partition"], "offset", "start_offset", "end_offset")
    msgs = hits.groupBy("batch_id").agg(F.count_distinct("topic", "partition", "offset").alias("messages"))
    return (per_batch.join(msgs, "batch_id", "left")
            .select("batch_id", "committed_at", "partitions", "offsets",
                    F.coalesce(F.col("messages"), F.lit(0)).alias("messages")))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the two reports above return; tests compare the Spark jobs with it.
CONSUMER_LAG_SQL = """
WITH t AS (SELECT topic, "partition" AS p, "offset" AS o FROM user_topic),
ends AS (SELECT p, min(o) AS earliest_offset, max(o) + 1 AS log_end FROM t GROUP BY p),
c AS (SELECT "partition" AS p, max(end_offset) AS committed_offset
      FROM (SELECT DISTINCT * FROM ingest_commits WHERE committed_at IS NOT NULL) GROUP BY 1),
lag AS (SELECT e.p, earliest_offset, log_end, committed_offset,
               coalesce(committed_offset, earliest_offset) AS f
        FROM ends e LEFT JOIN c ON e.p = c.p),
behind AS (SELECT lag.p, count(DISTINCT (t.topic, t.o)) AS n
           FROM lag JOIN t ON t.p = lag.p AND t.o >= lag.f GROUP BY lag.p)
SELECT lag.p AS "partition", earliest_offset, log_end, committed_offset,
       log_end - f AS lag_offsets, coalesce(behind.n, 0) AS lag_messages
FROM lag LEFT JOIN behind ON behind.p = lag.p
"""

BATCH_SIZES_SQL = """
WITH c AS (SELECT DISTINCT * FROM ingest_commits WHERE committed_at IS NOT NULL),
b AS (SELECT batch_id, any_value(committed_at) AS committed_at,
             CAST(count(DISTINCT "partition") AS INTEGER) AS partitions,
             CAST(sum(end_offset - start_offset) AS BIGINT) AS offsets
      FROM c GROUP BY batch_id),
m AS (SELECT c.batch_id, count(DISTINCT (t.topic, t."partition", t."offset")) AS messages
      FROM c JOIN user_topic t
        ON t.topic = c.topic AND t."partition" = c."partition"
       AND t."offset" >= c.start_offset AND t."offset" < c.end_offset
      GROUP BY c.batch_id)
SELECT b.batch_id, committed_at, partitions, offsets, coalesce(messages, 0) AS messages
FROM b LEFT JOIN m ON m.batch_id = b.batch_id
"""
