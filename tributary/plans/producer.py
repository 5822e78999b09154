"""The producer: API responses to published records, and its reports."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.profile import parse_decimal
from tributary.functions.timecols import seconds_between
from tributary.operators.responses import RECORD_OUTPUT, classify_responses, gives_record, person_fields, parse_responses
from tributary.sinks.tables import overwrite_partitions, read_partitions
from tributary.sinks.topic import Publisher, envelope, record_value, to_folder
from tributary.sources.tables import read_table
from tributary.workspace import new_run_dir

# Partitions of a topic the producer publishes to.
TOPIC_PARTITIONS = 12


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def publish_records(accepted: DataFrame, publish: Publisher, partitions: int = TOPIC_PARTITIONS,
                    key_by_email: bool = False) -> None:
    """Publish accepted records as JSON messages (postcode keeps its JSON
    type, NULL fields written as null).  The request id is the offset and
    the fetch time the producer timestamp.  Unkeyed messages spread by
    request id; keyed ones go by e-mail so one person's messages stay in
    order in one partition."""
    key = F.encode(F.col("email"), "UTF-8") if key_by_email else None
    spread_on = F.col("email") if key_by_email else F.col("request_id")
    partition = F.coalesce(F.pmod(F.xxhash64(spread_on), F.lit(partitions)), F.lit(0))
    value = record_value(postcode=F.col("_postcode"))
    publish(envelope(accepted, value, partition, F.col("request_id"), F.col("fetched_at"), key=key))


def produce(spark: SparkSession, responses: DataFrame, run_dir: str, key_by_email: bool = False,
            publish: Publisher | None = None) -> dict:
    """Classify every response once, then land the records, publish them (to
    ``<run_dir>/topic`` unless ``publish`` sends them elsewhere) and quarantine
    the rejected responses with their reason.  Returns the paths written."""
    keep = [c for c in ("request_id", "run_date", "status", "fetched_at") if c in responses.columns]
    classified = classify_responses(responses, keep=tuple(keep)).persist(StorageLevel.DISK_ONLY)
    paths = {k: f"{run_dir}/{k}" for k in ("records", "topic", "quarantine")}
    try:
        accepted = classified.where(F.col("reason").isNull())
        accepted.select("request_id", *RECORD_OUTPUT).write.parquet(paths["records"])
        publish_records(accepted, publish or to_folder(paths["topic"]), key_by_email=key_by_email)
        classified.where(F.col("reason").isNotNull()).select(*keep, "reason").write.parquet(paths["quarantine"])
    finally:
        classified.unpersist()
    return paths


def produce_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each landed response to one record, publish it to a topic
    folder and quarantine the rest; returns the records."""
    paths = produce(spark, _responses(spark, folder), new_run_dir(spark, "produce_profiles"))
    return spark.read.parquet(paths["records"])


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that give no record, with the first reason."""
    c = classify_responses(_responses(spark, folder), keep=("request_id", "run_date", "status"))
    return c.where(F.col("reason").isNotNull()).select("request_id", "run_date", "status", "reason")


def api_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per run date and HTTP status, with bodies and records."""
    r = classify_responses(_responses(spark, folder).select("run_date", "status", "body"),
                           keep=("run_date", "status", "body"))
    return (r.groupBy("run_date", "status")
            .agg(F.count(F.lit(1)).alias("responses"), F.count("body").alias("with_body"),
                 F.sum(F.col("reason").isNull().cast("long")).alias("records")))


def run_attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each producer try with its outcome, responses and records."""
    runs = read_table(spark, folder, "dag_runs")
    r = gives_record(_responses(spark, folder).select("run_id", "try_number", "body"))
    per_try = (r.groupBy("run_id", "try_number")
               .agg(F.count(F.lit(1)).alias("_responses"), F.sum(F.col("gives_record").cast("long")).alias("_records")))
    joined = runs.join(per_try, ["run_id", "try_number"], "left")
    responses = F.coalesce(F.col("_responses"), F.lit(0))
    records = F.coalesce(F.col("_records"), F.lit(0))
    return joined.select("run_id", "try_number", "logical_date", "state",
                         seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
                         responses.alias("responses"), records.alias("records"),
                         (responses - records).alias("failures"))


def api_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """People the API returned in two or more accepted responses."""
    c = classify_responses(_responses(spark, folder), keep=("request_id", "fetched_at"))
    rec = c.where(F.col("reason").isNull() & F.col("email").isNotNull())
    return (rec.groupBy("email")
            .agg(F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"), F.count_distinct("location").alias("locations"))
            .where(F.col("responses") >= 2))


def all_results_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every person of every response, leniently flattened, with its
    position in ``results``."""
    parsed = parse_responses(_responses(spark, folder).select("request_id", "body"), keep=("request_id",))
    people = parsed.where(F.col("_is_object") & F.col("_results").isNotNull()).select(
        "request_id", F.posexplode("_results").alias("position", "_p"))
    return people.select("request_id", F.col("position").cast("int").alias("position"),
                         *person_fields(F.col("_p"), with_variant=False))


def coordinate_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each response's coordinate texts parse, and whether they lie on Earth."""
    parsed = parse_responses(_responses(spark, folder).select("request_id", "body"), keep=("request_id",))
    p = F.col("_person")
    rows = parsed.where(F.col("_is_object") & (F.coalesce(F.size("_results"), F.lit(0)) > 0)).select(
        "request_id",
        p["location"]["coordinates"]["latitude"].alias("latitude_text"),
        p["location"]["coordinates"]["longitude"].alias("longitude_text"))
    rows = rows.withColumn("latitude", parse_decimal(F.col("latitude_text"))) \
               .withColumn("longitude", parse_decimal(F.col("longitude_text")))
    lat, lon = F.col("latitude"), F.col("longitude")
    check = (F.when(lat.isNull() | lon.isNull(), "unparsable")
             .when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), "ok")
             .otherwise("out_of_range"))
    return rows.withColumn("check", check)


def chosen_tries(dag_runs: DataFrame) -> DataFrame:
    """Per logical date, the successful try that started last."""
    latest = F.max_by(F.struct("run_id", "try_number"), F.col("started_at"))
    return (dag_runs.where(F.col("state") == "success").groupBy("logical_date")
            .agg(latest.alias("_t")).select("logical_date", "_t.run_id", "_t.try_number"))


def load_days(spark: SparkSession, responses: DataFrame, dag_runs: DataFrame, table: str,
              quarantine: str, days: list | None = None) -> DataFrame:
    """Land the chosen try's records of each run date as one partition of
    ``table`` (and its rejects under ``quarantine``).  Only the partitions
    being loaded are replaced, so dates load in any order and a rerun of a
    date gives the same table.  A date whose chosen try gave no record, or no
    reject, loses what an earlier load landed there."""
    tries = chosen_tries(dag_runs)
    r = responses.join(tries, ["run_id", "try_number"], "left_semi")
    if days is not None:
        r = r.where(F.col("run_date").isin(list(days)))
        tries = tries.where(F.col("logical_date").isin(list(days)))
    loaded = tries.select(F.col("logical_date").alias("run_date"))
    c = classify_responses(r, keep=("request_id", "run_date", "fetched_at")).persist(StorageLevel.DISK_ONLY)
    records = c.where(F.col("reason").isNull()).select("run_date", "request_id", "fetched_at", *RECORD_OUTPUT)
    try:
        overwrite_partitions(records, table, "run_date", loaded)
        overwrite_partitions(c.where(F.col("reason").isNotNull()).select("run_date", "request_id", "reason"),
                             quarantine, "run_date", loaded)
    finally:
        c.unpersist()
    return read_partitions(records, table, "run_date")


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every run date's records as one partition each and return the table."""
    run = new_run_dir(spark, "daily_load")
    return load_days(spark, _responses(spark, folder), read_table(spark, folder, "dag_runs"),
                     f"{run}/profiles", f"{run}/quarantine").select("run_date", "request_id", *RECORD_OUTPUT)


def missed_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the first and last logical date with no successful try."""
    return missed_days(read_table(spark, folder, "dag_runs"))


def missed_days(runs: DataFrame) -> DataFrame:
    """``day``, ``tries`` and ``last_state`` of each day without a successful run."""
    span = runs.agg(F.min("logical_date").alias("_lo"), F.max("logical_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    per_day = (runs.groupBy(F.col("logical_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("_tries"),
                    F.max((F.col("state") == "success").cast("int")).alias("_ok"),
                    F.max_by("state", "started_at").alias("last_state")))
    out = days.join(per_day, "day", "left").where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return out.select("day", F.coalesce(F.col("_tries"), F.lit(0)).cast("int").alias("tries"), "last_state")


# Reference SQL (DuckDB) of ``missed_run_dates``; tests compare with it.
MISSED_RUN_DATES_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS day
           FROM dag_runs),
r AS (SELECT logical_date AS day, count(*) AS tries,
             max(CASE WHEN state = 'success' THEN 1 ELSE 0 END) AS ok,
             arg_max_null(state, started_at) AS last_state
      FROM dag_runs GROUP BY 1)
SELECT d.day, CAST(coalesce(r.tries, 0) AS INTEGER) AS tries, r.last_state
FROM d LEFT JOIN r ON r.day = d.day
WHERE coalesce(r.ok, 0) = 0
"""


def fetch_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, how long after the start of the logical day responses
    were fetched (minimum, median, maximum hours) and how many came from
    tries other than the first, to watch scheduling lag and retries."""
    r = _responses(spark, folder)
    # Start of the logical day in UTC, from epoch days: independent of the session time zone.
    hours = (F.unix_micros("fetched_at") / 1e6 - F.unix_date("run_date") * 86400.0) / 3600.0
    return (r.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.min(hours).alias("min_delay_hours"),
                 F.percentile_approx(hours, 0.5, 10_000).alias("median_delay_hours"),
                 F.max(hours).alias("max_delay_hours"),
                 F.sum((F.col("try_number") > 1).cast("long")).alias("from_retries")))


# Reference SQL (DuckDB) of the producer's rules over api_responses: the
# first person of each body, its coordinate parse and the first rejection
# reason.  The reports below state their results on top of it.
_CLASSIFIED_SQL = r"""
WITH r AS (SELECT *, TRY(json(body)) AS j FROM api_responses),
p AS (SELECT *,
             j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
             coalesce(json_type(j, '$.results') = 'ARRAY' AND json_array_length(j, '$.results') > 0, false)
               AS has_results,
             json_extract(j, '$.results[0]') AS person
      FROM r),
t AS (SELECT *,
             json_extract_string(person, '$.location.coordinates.latitude') AS latitude_text,
             json_extract_string(person, '$.location.coordinates.longitude') AS longitude_text
      FROM p),
c AS (SELECT *,
             CASE WHEN regexp_full_match(trim(latitude_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim(latitude_text) AS DOUBLE) END AS latitude,
             CASE WHEN regexp_full_match(trim(longitude_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim(longitude_text) AS DOUBLE) END AS longitude
      FROM t)
SELECT *,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN NOT is_object THEN 'not_json'
            WHEN NOT has_results THEN 'no_results'
            WHEN json_extract_string(person, '$.name.title') IS NULL
              OR json_extract_string(person, '$.name.first') IS NULL
              OR json_extract_string(person, '$.name.last') IS NULL THEN 'name_part'
            WHEN json_extract_string(person, '$.location.street.number') IS NULL
              OR json_extract_string(person, '$.location.street.name') IS NULL THEN 'street_part'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_coordinate'
       END AS reason
FROM c
"""

RESPONSE_QUARANTINE_SQL = f"""
SELECT request_id, run_date, status, reason FROM ({_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

API_STATUS_SUMMARY_SQL = f"""
SELECT run_date, status, count(*) AS responses, count(body) AS with_body,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS records
FROM ({_CLASSIFIED_SQL}) GROUP BY run_date, status
"""

COORDINATE_PARSE_AUDIT_SQL = f"""
SELECT request_id, latitude_text, longitude_text, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'unparsable'
            WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'ok'
            ELSE 'out_of_range' END AS "check"
FROM ({_CLASSIFIED_SQL}) WHERE is_object AND has_results
"""

RUN_ATTEMPT_SUMMARY_SQL = f"""
WITH a AS (SELECT run_id, try_number, count(*) AS n,
                  count(*) FILTER (WHERE reason IS NULL) AS ok
           FROM ({_CLASSIFIED_SQL}) GROUP BY run_id, try_number)
SELECT d.run_id, d.try_number, d.logical_date, d.state,
       (epoch_us(d.ended_at) - epoch_us(d.started_at)) / 1e6 AS duration_seconds,
       coalesce(a.n, 0) AS responses, CAST(coalesce(a.ok, 0) AS BIGINT) AS records,
       CAST(coalesce(a.n, 0) - coalesce(a.ok, 0) AS BIGINT) AS failures
FROM dag_runs d LEFT JOIN a ON a.run_id = d.run_id AND a.try_number = d.try_number
"""

_RECORDS_SQL = f"""
SELECT request_id, run_id, try_number, run_date, fetched_at,
       json_extract_string(person, '$.name.title') || '. ' || json_extract_string(person, '$.name.first')
         || repeat(' ', 27) || json_extract_string(person, '$.name.last') AS full_name,
       json_extract_string(person, '$.gender') AS gender,
       json_extract_string(person, '$.location.street.number') || ',' || repeat(' ', 26)
         || json_extract_string(person, '$.location.street.name') AS location,
       json_extract_string(person, '$.location.city') AS city,
       json_extract_string(person, '$.location.country') AS country,
       json_extract_string(person, '$.location.postcode') AS postcode_text,
       CASE WHEN json_type(person, '$.location.postcode') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN true
            WHEN json_type(person, '$.location.postcode') IS NULL
              OR json_type(person, '$.location.postcode') = 'NULL' THEN NULL
            ELSE false END AS postcode_is_number,
       latitude, longitude,
       json_extract_string(person, '$.email') AS email
FROM ({_CLASSIFIED_SQL}) WHERE reason IS NULL
"""

PRODUCE_PROFILES_SQL = f"""
SELECT request_id, full_name, gender, location, city, country, postcode_text, postcode_is_number,
       latitude, longitude, email
FROM ({_RECORDS_SQL})
"""

API_DUPLICATE_PEOPLE_SQL = f"""
SELECT email, count(*) AS responses, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT location) AS locations
FROM ({_RECORDS_SQL}) WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""

DAILY_LOAD_SQL = f"""
WITH chosen AS (SELECT arg_max(run_id, started_at) AS run_id, arg_max(try_number, started_at) AS try_number
                FROM dag_runs WHERE state = 'success' GROUP BY logical_date)
SELECT r.run_date, r.request_id, r.full_name, r.gender, r.location, r.city, r.country, r.postcode_text,
       r.postcode_is_number, r.latitude, r.longitude, r.email
FROM ({_RECORDS_SQL}) r JOIN chosen c ON c.run_id = r.run_id AND c.try_number = r.try_number
"""

ALL_RESULTS_FLATTEN_SQL = r"""
WITH r AS (SELECT request_id, TRY(json(body)) AS j FROM api_responses),
e AS (SELECT request_id, j, unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS pos
      FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'),
p AS (SELECT request_id, pos, json_extract(j, '$.results[' || pos || ']') AS person FROM e),
t AS (SELECT *,
             json_extract_string(person, '$.location.coordinates.latitude') AS lat_text,
             json_extract_string(person, '$.location.coordinates.longitude') AS lon_text
      FROM p)
SELECT request_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(person, '$.name.title') || '. ' || json_extract_string(person, '$.name.first')
         || repeat(' ', 27) || json_extract_string(person, '$.name.last') AS full_name,
       json_extract_string(person, '$.gender') AS gender,
       json_extract_string(person, '$.location.street.number') || ',' || repeat(' ', 26)
         || json_extract_string(person, '$.location.street.name') AS location,
       json_extract_string(person, '$.location.city') AS city,
       json_extract_string(person, '$.location.country') AS country,
       json_extract_string(person, '$.location.postcode') AS postcode_text,
       CASE WHEN json_type(person, '$.location.postcode') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN true
            WHEN json_type(person, '$.location.postcode') IS NULL
              OR json_type(person, '$.location.postcode') = 'NULL' THEN NULL
            ELSE false END AS postcode_is_number,
       CASE WHEN regexp_full_match(trim(lat_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(lat_text) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(lon_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(lon_text) AS DOUBLE) END AS longitude,
       json_extract_string(person, '$.email') AS email
FROM t
"""


def fetch_and_produce(spark: SparkSession, requests: int, client, run_dir: str,
                      partitions: int | None = None) -> dict:
    """The producer run end to end: fetch ``requests`` responses from the
    API in parallel (``client`` as in ``sources.api``), land the raw bodies
    first (the API cannot be replayed), then flatten, publish and quarantine
    them.  Returns the paths written, ``responses`` included."""
    from tributary.sources.api import fetch_responses

    slots = partitions or spark.sparkContext.defaultParallelism
    ids = spark.range(requests, numPartitions=slots).select(F.col("id").alias("request_id"))
    landed = f"{run_dir}/responses"
    fetch_responses(ids, client).write.parquet(landed)
    paths = produce(spark, spark.read.parquet(landed), run_dir)
    paths["responses"] = landed
    return paths


def superseded_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, responses fetched by tries that the daily load does not
    land (failed, still running, or replaced by a later successful try), and
    how many of them would have given a record: the API calls retries waste."""
    responses = _responses(spark, folder).select("run_date", "run_id", "try_number", "body")
    # One chosen try per logical date: small by construction.
    landed = chosen_tries(read_table(spark, folder, "dag_runs"))
    wasted = responses.join(F.broadcast(landed), ["run_id", "try_number"], "left_anti")
    c = classify_responses(wasted, keep=("run_date", "run_id", "try_number"))
    return (c.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("run_id", "try_number").alias("tries"),
                 F.sum(F.col("reason").isNull().cast("long")).alias("records")))

SUPERSEDED_FETCHES_SQL = f"""
WITH chosen AS (SELECT arg_max(run_id, started_at) AS run_id, arg_max(try_number, started_at) AS try_number
                FROM dag_runs WHERE state = 'success' GROUP BY logical_date),
c AS ({_CLASSIFIED_SQL})
SELECT c.run_date, count(*) AS responses, count(DISTINCT (c.run_id, c.try_number)) AS tries,
       CAST(count(*) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS records
FROM c WHERE NOT EXISTS (SELECT 1 FROM chosen h WHERE h.run_id = c.run_id AND h.try_number = c.try_number)
GROUP BY c.run_date
"""
