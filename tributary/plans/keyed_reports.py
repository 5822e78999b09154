"""The keyed table (last write per e-mail) and reports over it."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from tributary.functions.profile import NAME_GAP, STREET_GAP, strip_space
from tributary.functions.text import fold_name, normalize_email
from tributary.functions.timecols import whole_days_between
from tributary.operators.keyed import last_write, same_values
from tributary.operators.messages import unique_messages
from tributary.plans.inputs import current_profiles, decoded, topic
from tributary.schemas import ENVELOPE_FIELDS, VALUE_FIELDS
from tributary.sinks.tables import read_current, write_version
from tributary.sinks.topic import TOPIC, envelope, key_partition, record_value, write_topic
from tributary.sources.tables import read_table
from tributary.workspace import new_run_dir

log = logging.getLogger(__name__)


def table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the keyed table: one row per exact decoded e-mail holding its
    last write by (timestamp, partition, offset).  Rows with a NULL e-mail
    are rejected and counted in the same pass (``Observation``)."""
    rows = decoded(spark, folder)
    rejects = Observation("null_key_rejects")
    rows = rows.observe(rejects, F.sum(F.col("email").isNull().cast("long")).alias("rejected"))
    out = f"{new_run_dir(spark, 'table_upsert')}/table"
    last_write(rows, "email").write.parquet(out)
    rejected = rejects.get.get("rejected") or 0
    log.info("table_upsert: %d rows rejected for a NULL e-mail", rejected)
    spark.createDataFrame([(int(rejected),)], "rejected_null_key long").write.parquet(out + "_rejects")
    return spark.read.parquet(out)


def table_upsert_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed view where e-mails differing only in case or surrounding white
    space are one person; ``email`` holds the normalised key."""
    rows = decoded(spark, folder)
    return last_write(rows, normalize_email(F.col("email")))


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles per country and how many still have a postcode."""
    return (current_profiles(spark, folder).groupBy("country")
            .agg(F.count(F.lit(1)).alias("profiles"), F.count("postcode").alias("with_postcode")))


def gender_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Gender mix of current profiles per country."""
    counts = current_profiles(spark, folder).groupBy("country", "gender").agg(F.count(F.lit(1)).alias("profiles"))
    per_country = F.sum("profiles").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("profiles") / per_country)


def _valid_point(lat, lon):
    inf = F.lit(float("inf")).cast("float")
    return (~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) != inf) & (F.abs(lon) != inf)
            & lat.between(-90, 90) & lon.between(-180, 180))


def coordinate_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles per one-degree cell of the 32-bit coordinates."""
    p = current_profiles(spark, folder)
    p = p.where(_valid_point(F.col("latitude"), F.col("longitude")))
    return (p.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                      F.floor("longitude").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("profiles")))


def approx_latitude_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile latitude per country, one pass
    with bounded rank error (exact ranks for small countries)."""
    p = current_profiles(spark, folder)
    lat = F.col("latitude")
    p = p.where(F.col("country").isNotNull() & ~F.isnan(lat) & (F.abs(lat) != F.lit(float("inf")).cast("float")))
    q = F.percentile_approx("latitude", [0.5, 0.9], accuracy)
    return (p.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def parse_names(profiles: DataFrame) -> DataFrame:
    """Split ``full_name`` = title + '. ' + first + 27 spaces + last."""
    fn = F.col("full_name")
    sep = F.instr(fn, ". ")
    rest = F.when(sep > 0, F.expr("substr(full_name, instr(full_name, '. ') + 2)"))
    gap = F.instr(rest, NAME_GAP)
    ok = fn.isNotNull() & (sep > 0) & (gap > 0)
    return profiles.select(
        "*",
        F.when(ok, F.expr("substr(full_name, 1, instr(full_name, '. ') - 1)")).alias("title"),
        F.when(ok, F.expr("substr(substr(full_name, instr(full_name, '. ') + 2), 1, "
                          f"instr(substr(full_name, instr(full_name, '. ') + 2), '{NAME_GAP}') - 1)")).alias("first_name"),
        F.when(ok, F.expr(f"substr(substr(full_name, instr(full_name, '. ') + 2), "
                          f"instr(substr(full_name, instr(full_name, '. ') + 2), '{NAME_GAP}') + {len(NAME_GAP)})")).alias("last_name"),
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
    )


def parse_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Title, first and last name of each current profile."""
    return parse_names(current_profiles(spark, folder)).select(
        "email", "title", "first_name", "last_name", "well_formed")


def parse_location(spark: SparkSession, folder: str) -> DataFrame:
    """Street number and name of each current profile."""
    p = current_profiles(spark, folder)
    loc = F.col("location")
    comma = F.instr(loc, ",")
    rest = F.expr("substr(location, instr(location, ',') + 1)")
    ok = loc.isNotNull() & (comma > 0) & rest.startswith(STREET_GAP)
    number = F.when(ok, F.expr("substr(location, 1, instr(location, ',') - 1)"))
    name = F.when(ok, F.expr(f"substr(location, instr(location, ',') + {1 + len(STREET_GAP)})"))
    as_int = F.when(number.rlike("^[0-9]+$"), number.try_cast("int"))
    return p.select("email", number.alias("street_number"), as_int.alias("street_number_int"),
                    name.alias("street_name"), F.coalesce(ok, F.lit(False)).alias("well_formed"))


def name_keys(profiles: DataFrame) -> DataFrame:
    """Add ``name_key``: first and last name in NFC form, case-folded and
    with white space collapsed, joined by '|' (NULL unless well formed)."""
    named = parse_names(profiles)
    key = F.concat_ws("|", fold_name(F.col("first_name")), fold_name(F.col("last_name")))
    return named.withColumn("name_key", F.when(F.col("well_formed"), key))


def name_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A comparable name key per current profile."""
    return name_keys(current_profiles(spark, folder)).select("email", "name_key")


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_store")


def store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How this ingest changes each stored e-mail: inserted, updated,
    rewritten with equal values, or unchanged."""
    store = _store(spark, folder).select("email", F.struct(*VALUE_FIELDS).alias("old"))
    new = current_profiles(spark, folder).select("email", F.struct(*VALUE_FIELDS).alias("new"))
    both = store.join(new, "email", "full_outer")
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("new").isNull(), "unchanged")
              .when(same_values("old", "new"), "rewritten")
              .otherwise("updated"))
    return both.select("email", change.alias("change"))


def stale_profiles(spark: SparkSession, folder: str, min_age_days: int = 90) -> DataFrame:
    """Stored profiles with no write in the topic and at least
    ``min_age_days`` old at the topic's last timestamp."""
    as_of = topic(spark, folder).agg(F.max("timestamp").alias("_as_of"))
    # Distinct first: combined map-side, so each e-mail crosses the shuffle
    # once per task rather than once per message.
    written = decoded(spark, folder, keep=()).where(F.col("email").isNotNull()).select("email").distinct()
    stale = _store(spark, folder).join(written, "email", "left_anti").crossJoin(F.broadcast(as_of))
    age = whole_days_between(F.col("written_at"), F.col("_as_of"))
    return stale.select("email", "written_at", age.alias("age_days")).where(F.col("age_days") >= min_age_days)


def merged_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows overlaid with the topic's last write per e-mail; a topic
    row replaces the stored one whatever its ``written_at``."""
    new = current_profiles(spark, folder, keep_order=True)
    new = new.select("email", *VALUE_FIELDS, F.col("timestamp").alias("written_at"))
    old = _store(spark, folder).join(new.select("email"), "email", "left_anti")
    return new.unionByName(old.select("email", *VALUE_FIELDS, "written_at"))


def store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged store as a new table version (the old one stays
    readable until the new write commits) and return it."""
    table = f"{new_run_dir(spark, 'store_merge')}/profile_store"
    write_version(spark, merged_store(spark, folder), table)
    return read_current(spark, table)


def store_republish(spark: SparkSession, folder: str, partitions: int = 12) -> DataFrame:
    """Publish every stored row as one JSON message keyed by e-mail, written
    as a topic folder; decoding a message gives the stored values back."""
    store = _store(spark, folder)
    key = F.encode(F.col("email"), "UTF-8")
    messages = envelope(store, record_value(), key_partition(key, partitions),
                        F.monotonically_increasing_id(), F.col("written_at"), key=key)
    path = f"{new_run_dir(spark, 'store_republish')}/topic"
    write_topic(messages, path)
    out = spark.read.parquet(path)
    return out.select(F.col("key").cast("string").alias("email"), "key", "value")


def topic_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each e-mail's last message as an envelope row (a compacted
    topic that replays to the same keyed table), written as a topic folder."""
    t = topic(spark, folder)
    email = F.from_json(F.col("value").cast("string"), "email STRING")["email"]
    last = F.max_by(F.struct(*ENVELOPE_FIELDS), F.struct("timestamp", "partition", "offset"))
    compact = (t.withColumn("_email", email).where(F.col("_email").isNotNull())
               .groupBy("_email").agg(last.alias("_m")).select("_m.*"))
    path = f"{new_run_dir(spark, 'topic_compact')}/topic"
    write_topic(compact, path)
    return spark.read.parquet(path)


def rekey_topic(spark: SparkSession, folder: str, partitions: int = 12) -> DataFrame:
    """Republish messages keyed by normalised e-mail into ``partitions``
    partitions, so all messages of one person share a partition."""
    t = unique_messages(topic(spark, folder))
    email = F.from_json(F.col("value").cast("string"), "email STRING")["email"]
    norm = F.lower(strip_space(email))
    t = t.withColumn("_new_key", F.when(email.isNotNull(), F.encode(norm, "UTF-8")))
    # Messages without a key are spread by position so they form no hot partition.
    spread = F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions))
    new_partition = F.when(F.col("_new_key").isNotNull(), key_partition(F.col("_new_key"), partitions)).otherwise(spread)
    # The envelope plus the source position, kept for lineage.
    with_src = t.withColumn("_p", new_partition).select(
        F.col("_new_key").alias("key"), "value", F.lit(TOPIC).alias("topic"),
        F.col("_p").cast("int").alias("partition"), F.monotonically_increasing_id().alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    path = f"{new_run_dir(spark, 'rekey_topic')}/topic"
    with_src.sortWithinPartitions("partition", "offset").write.parquet(path)
    out = spark.read.parquet(path)
    return out.select("source_partition", "source_offset", F.col("key").alias("new_key"),
                      F.col("partition").alias("new_partition"), "value", "timestamp")


def approx_new_emails(spark: SparkSession, folder: str, fpp: float = 0.001) -> DataFrame:
    """E-mails of the keyed view that the store does not have yet, tested
    against a Bloom filter of the stored e-mails.  A stored e-mail is never
    reported; a new one is missed only on a false positive (rate ``fpp``)."""
    from tributary.operators.sketches import BloomFilter

    rows = decoded(spark, folder, keep=("timestamp",)).where(F.col("email").isNotNull())
    candidates = rows.groupBy("email").agg(F.min("timestamp").alias("first_seen"))
    stored = BloomFilter(_store(spark, folder).select("email"), "email", fpp)
    tested = stored.might_contain(candidates, "email")
    return tested.where(~F.col("might_contain")).select("email", "first_seen")
