"""Reports over the whole topic: traffic, payload quality, keys, duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tributary.functions.codec import is_json_object, message_text, object_fields
from tributary.functions.profile import strip_space
from tributary.functions.text import email_domain, first_invalid_utf8, maybe_invalid_utf8, normalize_email
from tributary.functions.timecols import seconds_between, utc_day
from tributary.operators.messages import decode_messages, is_unreadable, unique_messages
from tributary.operators.ordered import offset_block, previous_high_water
from tributary.operators.responses import postcode_kind
from tributary.plans.inputs import decoded, topic
from tributary.schemas import RECORD_FIELDS

def daily_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, distinct e-mails and unreadable payloads per UTC day and
    topic partition (a row landed twice is one message)."""
    rows = decoded(spark, folder, keep=("partition", "timestamp"), unique=True)
    return (rows.groupBy(utc_day(F.col("timestamp")).alias("day"), "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("email").alias("distinct_emails"),
                 F.sum(is_unreadable().cast("long")).alias("unreadable")))


def top_emails(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` e-mails with the most messages; ties by e-mail (binary order)."""
    rows = decoded(spark, folder, keep=("partition",), unique=True)
    counts = rows.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("email")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("email")))
    return top.select(rank.cast("int").alias("rank"), "email", "messages")


def first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last message time, message count and partitions per e-mail."""
    rows = decoded(spark, folder, keep=("partition", "timestamp"), unique=True)
    return (rows.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("partition").cast("int").alias("partitions")))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct normalised e-mails per e-mail domain."""
    rows = decoded(spark, folder, keep=("partition",), unique=True).where(F.col("email").isNotNull())
    norm = F.lower(strip_space(F.col("email")))
    rows = rows.select(norm.alias("email_norm"))
    return (rows.groupBy(email_domain(F.col("email_norm")).alias("domain"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct(F.when(F.col("email_norm") != "", F.col("email_norm"))).alias("people")))


def distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    """People behind the topic when e-mail case and surrounding spaces are
    ignored, with the number of spellings and messages of each."""
    rows = decoded(spark, folder, keep=("partition",), unique=True)
    rows = rows.select("email", normalize_email(F.col("email")).alias("email_norm"))
    return (rows.where(F.col("email_norm").isNotNull()).groupBy("email_norm")
            .agg(F.count_distinct("email").cast("int").alias("spellings"),
                 F.count(F.lit(1)).alias("messages")))


def field_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and fraction of every decoded column over all rows, plus
    ``*`` for rows in which all nine are NULL.  One pass over the topic."""
    rows = decoded(spark, folder, keep=())
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}") for c in RECORD_FIELDS]
    aggs.append(F.sum(is_unreadable().cast("long")).alias("n_all"))
    totals = rows.agg(*aggs)
    names = list(RECORD_FIELDS) + ["*"]
    cols = [f"n_{c}" for c in RECORD_FIELDS] + ["n_all"]
    pairs = ", ".join(f"'{n}', coalesce({c}, 0L)" for n, c in zip(names, cols))
    long = totals.selectExpr("rows", f"stack({len(names)}, {pairs}) AS (column, nulls)")
    return long.select("column", "rows", "nulls",
                       F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_fraction"))


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")).cast("float"))


def coordinate_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose decoded coordinates are NaN, infinite or outside the
    latitude/longitude limits (NULL coordinates are not reported)."""
    rows = decoded(spark, folder, keep=("partition", "offset"))
    lat, lon = F.col("latitude"), F.col("longitude")
    is_nan = F.isnan(lat) | F.isnan(lon)
    inf = F.lit(float("inf")).cast("float")
    is_inf = (F.abs(lat) == inf) | (F.abs(lon) == inf)
    out_of_range = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    problem = F.when(is_nan, "nan").when(is_inf, "infinite").when(out_of_range, "out_of_range")
    return (rows.select("partition", "offset", "email", "latitude", "longitude", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


_EMAIL_PRESENCE = T.StructType([T.StructField("email", T.VariantType())])


def null_email_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the keyed store rejects for a NULL e-mail, with the cause."""
    t = topic(spark, folder)
    text = message_text(F.col("value"))
    rows = decode_messages(t.select("partition", "offset", "timestamp", "value",
                                    text.alias("_text")),
                           keep=("partition", "offset", "timestamp", "_text"))
    present = F.from_json(F.col("_text"), _EMAIL_PRESENCE)["email"]
    cause = (F.when(~is_json_object(F.col("_text")), "unreadable")
             .when(present.isNull(), "email_missing")
             .otherwise("email_null"))
    return (rows.where(F.col("email").isNull())
            .select("partition", "offset", "timestamp", cause.alias("cause")))


def exact_duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids (topic, partition, offset) landed more than once, with
    whether all copies are identical in every column (NULL equals NULL).

    Copies are compared through their smallest and largest row, so no
    distinct expansion is needed, and payloads travel as SHA-256 digests."""
    t = topic(spark, folder)
    row = F.struct(F.sha2(F.col("value"), 256).alias("digest"), "key", "timestamp", "timestampType")
    return (t.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("topic", "partition", "offset", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def replayed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published more than once at different offsets.

    Messages are grouped by a SHA-256 digest of their bytes rather than the
    bytes themselves, so the shuffle carries 32 bytes and the decoded e-mail
    per message instead of whole payloads."""
    t = topic(spark, folder).where(F.col("value").isNotNull())
    email = F.from_json(message_text(F.col("value")), "email STRING")["email"]
    msgs = (t.select("topic", "partition", "offset", "timestamp",
                     F.sha2(F.col("value"), 256).alias("_digest"), email.alias("email"))
            .dropDuplicates(["topic", "partition", "offset"]))
    order = F.struct("timestamp", "partition", "offset")
    groups = (msgs.groupBy("_digest")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.min_by(F.struct("partition", "offset", "email"), order).alias("_first"),
                   F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"))
              .where(F.col("occurrences") >= 2))
    return groups.select(F.col("_first.partition").alias("first_partition"),
                         F.col("_first.offset").alias("first_offset"),
                         "occurrences", F.col("_first.email").alias("email"),
                         seconds_between(F.col("_t0"), F.col("_t1")).alias("span_seconds"))


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, NULL payloads and payload bytes per UTC day."""
    t = topic(spark, folder)
    size = F.octet_length("value")
    return (t.groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("value").isNull().cast("long")).alias("null_values"),
                 F.coalesce(F.sum(size.cast("long")), F.lit(0)).alias("total_bytes"),
                 F.min(size).alias("min_bytes"), F.max(size).alias("max_bytes"),
                 F.avg(size).alias("avg_bytes")))


def payload_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile payload size per UTC day.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per day
    (rank error 1/accuracy) and merges partial summaries map-side."""
    t = topic(spark, folder).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.99], accuracy)
    return (t.groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def invalid_utf8_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that are not valid UTF-8, with the first failing byte.

    The JVM check screens every row; only the few that fail it cross into
    Python to find the error position."""
    t = topic(spark, folder).where(F.col("value").isNotNull() & maybe_invalid_utf8(F.col("value")))
    rows = t.select("partition", "offset", "timestamp",
                    F.octet_length("value").alias("value_bytes"),
                    first_invalid_utf8(F.col("value")).alias("first_bad_byte"))
    return rows.where(F.col("first_bad_byte").isNotNull())


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level field names found in payloads and whether each is declared."""
    t = topic(spark, folder)
    keys = F.array_distinct(F.map_keys(object_fields(message_text(F.col("value")))))
    names = t.select(F.explode(keys).alias("field"))
    return (names.groupBy("field").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("declared", F.col("field").isin(*RECORD_FIELDS)))


_POSTCODE_VARIANT = T.StructType([T.StructField("postcode", T.VariantType())])
_POSTCODE_TEXT = T.StructType([T.StructField("postcode", T.StringType())])


def postcode_classes(spark: SparkSession, folder: str, keep=("partition", "offset")) -> DataFrame:
    """Every topic row with its postcode kind and text, and the decoded
    columns.  Kinds: 'unreadable', 'number', 'string', 'null' (or 'other'
    for a boolean, object or array postcode)."""
    t = topic(spark, folder)
    text = message_text(F.col("value"))
    rows = decode_messages(t.select(*keep, "value", text.alias("_text")), keep=(*keep, "_text"))
    kind = postcode_kind(F.from_json(F.col("_text"), _POSTCODE_VARIANT)["postcode"])
    kind = (F.when(~is_json_object(F.col("_text")), "unreadable")
            .otherwise(F.coalesce(kind, F.lit("null"))))
    as_text = F.from_json(F.col("_text"), _POSTCODE_TEXT)["postcode"]
    return rows.select("*", kind.alias("postcode_kind")).withColumn(
        "postcode_text", F.when(F.col("postcode_kind").isin("number", "string"), as_text))


def postcode_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's postcode as text with its JSON kind, beside the typed
    postcode that the record decode keeps."""
    rows = postcode_classes(spark, folder)
    return rows.select("partition", "offset", "postcode_kind", "postcode_text",
                       F.col("postcode").alias("postcode_int"))


def postcode_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded country: postcodes by JSON kind and how many the typed
    decode loses (strings and numbers outside 32-bit integers)."""
    rows = postcode_classes(spark, folder).where(F.col("postcode_kind") != "unreadable")
    kind = F.col("postcode_kind")
    lost = kind.isin("number", "string") & F.col("postcode").isNull()
    return (rows.groupBy("country")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum((kind == "number").cast("long")).alias("numeric"),
                 F.sum((kind == "string").cast("long")).alias("textual"),
                 F.sum((kind == "null").cast("long")).alias("missing"),
                 F.sum(lost.cast("long")).alias("lost"))
            .withColumn("lost_fraction", F.col("lost") / F.col("messages")))


def sample_messages(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Uniform Bernoulli sample of messages, repeatable for a seed.

    The keep decision is a hash of (seed, message id), so it is independent
    per message, identical for both copies of a row landed twice, and does
    not depend on partitioning or task retries."""
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(buckets)) < int(fraction * buckets)
    t = topic(spark, folder).where(keep)
    return unique_messages(t).select("partition", "offset", "timestamp", "value")


def late_messages(spark: SparkSession, folder: str, threshold_seconds: float = 600.0,
                  block_offsets: int = 1 << 16) -> DataFrame:
    """Messages older than what their partition had already shown by more
    than ``threshold_seconds``.  The running maximum per topic partition is
    computed block by block, so a partition is never one task."""
    t = topic(spark, folder).select("topic", "partition", "offset", "timestamp")
    scanned = previous_high_water(t, ["topic", "partition"], "offset",
                                  offset_block(F.col("offset"), block_offsets), "timestamp",
                                  unique_on=["offset"])
    lateness = seconds_between(F.col("timestamp"), F.col("high_water"))
    return (scanned.select("partition", "offset", "timestamp", "high_water", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))


def heavy_hitter_emails(spark: SparkSession, folder: str, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """E-mails producing at least ``share`` of all messages, in bounded memory.

    Misra-Gries summaries with ``counters`` counters per task undercount an
    e-mail by at most N / (counters + 1) (0.05% of N for the default), so
    keeping estimates of at least ``share`` minus that error finds every
    e-mail at ``share`` and none below ``0.9 * share``.  The message total
    is a one-row aggregate joined by broadcast."""
    from tributary.operators.sketches import frequent_items

    rows = decoded(spark, folder, keep=("partition",), unique=True)
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    summary = frequent_items(rows.where(F.col("email").isNotNull()), "email", counters)
    slack = 1.0 / (counters + 1)
    return (summary.crossJoin(F.broadcast(total))
            .where(F.col("est") >= (F.lit(share) - F.lit(slack)) * F.col("_n"))
            .select("email", F.col("est").cast("double").alias("est_messages")))


def approx_distinct_emails_daily(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct normalised e-mails per UTC day from HLL sketches.

    ``hll_sketch_agg`` keeps exact coupon lists at small cardinalities and a
    2^k-register sketch beyond (relative error about 1.04/sqrt(2^k), 0.8%
    at k=14); sketches merge map-side, so memory per day is bounded."""
    rows = decoded(spark, folder, keep=("timestamp",))
    rows = rows.select(utc_day(F.col("timestamp")).alias("day"),
                       normalize_email(F.col("email")).alias("email_norm")).where(F.col("email_norm").isNotNull())
    sketch = F.hll_sketch_agg("email_norm", lg_config_k)
    return rows.groupBy("day").agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_emails_est"))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the envelope-only reports above return; tests compare the jobs with it.
MESSAGE_SIZE_STATS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) AS messages,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes,
       CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes
FROM user_topic GROUP BY 1
"""

EXACT_DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", "timestampType")) = 1 AS identical
FROM user_topic GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM user_topic),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM m)
SELECT "partition", "offset", "timestamp", high_water,
       (epoch_us(high_water) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM h WHERE (epoch_us(high_water) - epoch_us("timestamp")) / 1e6 > 600
"""


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, distinct e-mails and share of all messages per topic
    partition, to spot partitions that would become hot tasks downstream."""
    rows = decoded(spark, folder, keep=("partition",), unique=True)
    per = rows.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"),
                                        F.count_distinct("email").alias("distinct_emails"))
    total = per.agg(F.sum("messages").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .select("partition", "messages", "distinct_emails", (F.col("messages") / F.col("_total")).alias("share")))


def key_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How message keys relate to the e-mail in the payload, per partition:
    no key, key equal to the decoded e-mail, equal after trimming and
    lower-casing, or different.  Keyed partitioning only keeps a person's
    messages together when keys agree with payloads."""
    t = unique_messages(topic(spark, folder))
    rows = decode_messages(t.select("partition", "offset", "timestamp", "value", "key",
                                    F.col("key").cast("string").alias("_key")),
                           keep=("partition", "_key"))
    kind = (F.when(F.col("_key").isNull(), "no_key")
            .when(F.col("_key") == F.col("email"), "same")
            .when(normalize_email(F.col("_key")) == normalize_email(F.col("email")), "same_normalized")
            .otherwise("different"))
    return rows.groupBy("partition", kind.alias("key_match")).agg(F.count(F.lit(1)).alias("messages"))
