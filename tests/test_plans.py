"""Physical plans: decoding stays in the JVM, parses once, needs no
shuffle; keyed writes combine map-side; filters reach the scan."""

import re

from pyspark.sql import functions as F

from tests.conftest import data
from tributary.operators.keyed import last_write
from tributary.operators.messages import decode_messages
from tributary.schemas import ENVELOPE_SCHEMA

FOLDER = data("sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def topic_files(spark):
    # Read without spreading, as a multi-file topic would be.
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{FOLDER}/user_topic.parquet")


def test_decode_is_one_jvm_parse_without_shuffle(spark):
    plan = plan_of(decode_messages(topic_files(spark)))
    # Every payload is parsed once; only one that repeats a field is parsed again.
    assert len(re.findall(r"(?<!THEN )from_json", plan)) == 1
    assert "EvalPython" not in plan
    assert "Exchange" not in plan


def test_filter_on_decoded_field_reaches_scan(spark):
    rows = decode_messages(topic_files(spark)).where(F.col("email").isNotNull())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_keyed_write_is_partially_aggregated(spark):
    plan = plan_of(last_write(decode_messages(topic_files(spark)), "email"))
    assert len(re.findall(r"(Sort|Hash|ObjectHash)Aggregate", plan)) >= 2
    assert "Window" not in plan
