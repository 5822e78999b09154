"""Text rules: UTF-8 validity, e-mail normalisation."""

from pyspark.sql import functions as F

from tests.conftest import data, rows_of
from tributary.plans.inputs import decoded
from tributary.streaming import jobs

# Byte strings made up for the test: valid text and each kind of invalid form.
SAMPLES = [
    b'{"a": "caf\xc3\xa9"}',          # valid two-byte form
    b'{"a": "\xf0\x9f\x98\x80"}',      # valid four-byte form
    b'{"a": "\xc0\xaf"}',              # overlong
    b'{"a": "\xed\xa0\x80"}',          # surrogate
    b'{"a": "\xf4\x90\x80\x80"}',      # above U+10FFFF
    b'{"a": "\xff"}',                  # never valid
    b'{"a": "\xe2\x82"}',              # truncated sequence
]


def test_sliding_counts_equal_batch_counts(spark):
    folder = data("odd")
    rows = decoded(spark, folder, keep=("timestamp",))
    want = (rows.groupBy(F.window("timestamp", "24 hours", "6 hours").alias("w"), "country")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start"), F.col("w.end"), "country", "messages"))
    assert rows_of(jobs.sliding_country_counts(spark, folder)) == rows_of(want)
