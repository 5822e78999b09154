"""Fetching what is still missing: open requests, and days that the schedule missed."""

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators.responses import RECORD_OUTPUT, classify_responses
from tributary.plans.producer import missed_days, publish_records
from tributary.sinks.tables import overwrite_partitions, read_partitions
from tributary.sinks.topic import Publisher, to_folder
from tributary.sources.api import final_answers
from tributary.sources.tables import read_table
from tributary.workspace import new_run_dir


def api_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Land the answer that each open request ends with, after retries."""
    path = f"{new_run_dir(spark, 'api_fetch')}/responses"
    final_answers(read_table(spark, folder, "api_replies")).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) of ``api_fetch``.
API_FETCH_SQL = """
WITH r AS (SELECT *, status IS NULL OR status IN (429, 500, 502, 503, 504) AS failed FROM api_replies),
n AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY failed, CASE WHEN failed THEN -attempt ELSE attempt END) AS place FROM r)
SELECT request_id, status, body, attempt AS attempts FROM n WHERE place = 1
"""


def catch_up(runs: DataFrame, answers: DataFrame, table: str, publish: Publisher) -> DataFrame:
    """Land answers for the days without a successful run and publish their records.

    Each request serves the missed day whose number is its id modulo their count.
    ``<table>`` gets one partition per day, ``<table>_quarantine`` the answers that
    give no record, ``<table>_runs`` a successful run for each day, so that a later
    call whose ``runs`` include them finds nothing missed.  All other days stay as
    they are, and a day that is caught up on again is replaced."""
    spark = runs.sparkSession
    # A calendar of missed days: a few hundred a year at most.
    days = sorted(row.day for row in missed_days(runs).select("day").collect())
    numbered = spark.createDataFrame([*enumerate(days)], "number long, run_date date")
    served = answers.withColumn("number", F.pmod("request_id", F.lit(max(1, len(days))))).join(F.broadcast(numbered), "number")
    found = classify_responses(served.withColumn("fetched_at", F.current_timestamp()), keep=("run_date", "request_id", "fetched_at"))
    found.persist(StorageLevel.DISK_ONLY)
    accepted = found.where(F.col("reason").isNull())
    records = accepted.select("run_date", "request_id", *RECORD_OUTPUT)
    try:
        overwrite_partitions(records, table, "run_date", numbered)
        overwrite_partitions(found.where(F.col("reason").isNotNull()).select("run_date", "request_id", "reason"),
                             f"{table}_quarantine", "run_date", numbered)
        publish_records(accepted, publish)
    finally:
        found.unpersist()
    now = datetime.datetime.now(datetime.timezone.utc)
    log = [(f"catch_up__{day}", day, 1, "manual", "success", now, now) for day in days]
    spark.createDataFrame(log, runs.select("run_id", "logical_date", "try_number", "run_type", "state", "started_at", "ended_at").schema) \
        .write.mode("append").parquet(f"{table}_runs")
    return read_partitions(records, table, "run_date")


def catch_up_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch profiles for the days that the schedule missed, and load them."""
    run = new_run_dir(spark, "catch_up_load")
    answers = final_answers(read_table(spark, folder, "api_replies"))
    return catch_up(read_table(spark, folder, "dag_runs"), answers, f"{run}/profiles", to_folder(f"{run}/topic")).select(
        "run_date", "request_id", *RECORD_OUTPUT)
