"""One topic per country, so that each country's store holds who lives there now."""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tributary.operators.keyed import WRITE_ORDER
from tributary.operators.messages import MESSAGE_ID, decode_messages
from tributary.operators.ordered import time_block
from tributary.plans.inputs import topic
from tributary.sinks.topic import CREATE_TIME, TOPIC, key_partition, write_topics
from tributary.workspace import new_run_dir

# Width of the time blocks that a person's messages are split into, which bounds
# the rows that one task handles for a very active e-mail.
BLOCK_SECONDS = 3600
BEFORE_ALL = -(1 << 62)


def feed_name(country: "F.Column") -> "F.Column":
    """Topic of a country: a readable part, and a hash that tells apart
    countries with the same readable part.  NULL has a topic of its own."""
    readable = F.left(F.regexp_replace(F.lower(country), "[^a-z0-9]+", "-"), F.lit(60))
    return F.coalesce(F.concat(F.lit(f"{TOPIC}."), readable, F.lit("."), F.md5(country)), F.lit(f"{TOPIC}.none"))


def _with_previous(messages: DataFrame, block_seconds: int) -> DataFrame:
    """Each message once, with the country of the e-mail's message before it in
    the same time block as ``_before``, a struct that is NULL for the first."""
    block = F.coalesce(time_block(F.col("timestamp"), block_seconds), F.lit(BEFORE_ALL))
    rows = (messages.withColumn("_block", block).repartition("email", "_block")
            .dropDuplicates(["email", "_block", *MESSAGE_ID]))
    in_block = Window.partitionBy("email", "_block").orderBy(*WRITE_ORDER)
    return rows.withColumn("_before", F.lag(F.struct("country")).over(in_block))


def _moves(landed: DataFrame) -> DataFrame:
    """Messages whose e-mail had another country before, given as ``left``."""
    keep = ("email", "country", *WRITE_ORDER)
    last = landed.groupBy("email", "_block").agg(F.max_by(F.struct("country"), F.struct(*WRITE_ORDER)).alias("_last"))
    chain = Window.partitionBy("email").orderBy("_block")
    earlier = last.select("email", "_block", F.lag("_last").over(chain).alias("_before")).where(F.col("_before").isNotNull())
    first = landed.where(F.col("_before").isNull()).select(*keep, "_block").join(earlier, ["email", "_block"])
    followed = landed.where(F.col("_before").isNotNull()).select(*keep, "_before")
    pairs = followed.unionByName(first.select(*keep, "_before"))
    return (pairs.where(~F.col("_before.country").eqNullSafe(F.col("country")))
            .select("email", F.col("_before.country").alias("left"), *WRITE_ORDER))


def publish_feeds(messages: DataFrame, run: str, partitions: int = 12, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Split a topic into one per country under ``<run>/feeds``.

    A message goes to its country's feed as it is, keyed by e-mail.  If the e-mail's
    message before it had another country, that feed gets a deletion, a message
    without a value.  Whoever keeps the last entry per e-mail, by time and then source
    position, holds exactly the people whose last message names that country.
    Messages without an e-mail are left out.

    The topic is read once; what follows works on the landed rows, and only the
    first message of each e-mail and time block is compared across blocks."""
    spark = messages.sparkSession
    rows = decode_messages(messages, keep=(*MESSAGE_ID, "timestamp", "value")).where(F.col("email").isNotNull())
    rows = _with_previous(rows.select("email", "country", *MESSAGE_ID, "timestamp", "value"), block_seconds)
    rows.write.parquet(f"{run}/messages")
    landed = spark.read.schema(rows.schema).parquet(f"{run}/messages")
    own = landed.select("country", "email", *WRITE_ORDER, "value")
    deletions = _moves(landed).select(F.col("left").alias("country"), "email", *WRITE_ORDER,
                                      F.lit(None).cast("binary").alias("value"))
    key = F.encode(F.col("email"), "UTF-8")
    entries = own.unionByName(deletions).select(
        key.alias("key"), "value", feed_name(F.col("country")).alias("topic"),
        key_partition(key, partitions).cast("int").alias("partition"),
        # Unique and stable per source message, as one feed gets at most one entry for each.
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("offset"),
        "timestamp", F.lit(CREATE_TIME).alias("timestampType"), "country", "email",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    write_topics(entries, f"{run}/feeds")
    return spark.read.schema(entries.schema).parquet(f"{run}/feeds")


def regional_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every country's feed, with the message that caused it."""
    feeds = publish_feeds(topic(spark, folder), new_run_dir(spark, "regional_feeds"))
    return feeds.select("country", "email", F.col("source_partition").alias("partition"),
                        F.col("source_offset").alias("offset"), "timestamp", "value")
