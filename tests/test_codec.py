"""Decoding message payloads into the nine typed columns."""

import math

from pyspark.sql import functions as F

from tributary.functions.codec import decode_record, encode_record, is_json_object, message_text, record_columns
from tributary.operators.messages import decode_messages
from tributary.schemas import RECORD_FIELDS

# Payloads made up for these tests, one per decode rule.
FULL = ('{"full_name": "Mr. A", "gender": "male", "location": "1, B", "city": "C", "country": "D", '
        '"postcode": 12345, "latitude": 10.5, "longitude": -20.25, "email": "a@example.com"}')


def decode(spark, payloads):
    df = spark.createDataFrame([(p if p is None else p.encode("utf-8") if isinstance(p, str) else p,)
                                for p in payloads], "value binary")
    out = df.select(decode_record(message_text(F.col("value"))).alias("_record")).select(*record_columns())
    return [r.asDict() for r in out.collect()]


def test_well_formed_record(spark):
    [row] = decode(spark, [FULL])
    assert row["full_name"] == "Mr. A" and row["postcode"] == 12345
    assert row["latitude"] == 10.5 and row["longitude"] == -20.25 and row["email"] == "a@example.com"


def test_postcode_must_be_a_32_bit_json_integer(spark):
    cases = ['{"postcode": "01234", "city": "x"}', '{"postcode": "AB1 2CD", "city": "x"}',
             '{"postcode": "", "city": "x"}', '{"postcode": 3000000000, "city": "x"}',
             '{"postcode": 12.0, "city": "x"}']
    for row in decode(spark, cases):
        assert row["postcode"] is None and row["city"] == "x"


def test_coordinates_are_32_bit_floats(spark):
    rows = decode(spark, ['{"latitude": -122.4194}', '{"latitude": 7}', '{"latitude": NaN}',
                          '{"latitude": -Infinity}', '{"latitude": "1.5"}'])
    assert rows[0]["latitude"] == -122.41940307617188
    assert rows[1]["latitude"] == 7.0
    assert math.isnan(rows[2]["latitude"])
    assert rows[3]["latitude"] == float("-inf")
    assert rows[4]["latitude"] is None


def test_string_fields_take_other_json_values_as_text(spark):
    rows = decode(spark, ['{"gender": 5}', '{"gender": {"q":1}}'])
    assert rows[0]["gender"] == "5" and rows[1]["gender"] == '{"q":1}'


def test_field_names_match_exactly_and_last_duplicate_wins(spark):
    rows = decode(spark, ['{"Email": "a@x"}', '{"email": "a@x", "email": "b@x", "extra": 1}'])
    assert rows[0]["email"] is None
    assert rows[1]["email"] == "b@x"


def test_lenient_json_forms_parse(spark):
    rows = decode(spark, ["{'email': 'a@x'}", '{"email": "a@x"} trailing', '{"email": "caf\\u00e9"}'])
    assert [r["email"] for r in rows] == ["a@x", "a@x", "café"]


def test_unreadable_payloads_give_all_null_rows(spark):
    rows = decode(spark, ['{"email": "a', "not json", "null", '[{"email": "a@x"}]', "{}", "", "   ", None])
    for row in rows:
        assert all(row[c] is None for c in RECORD_FIELDS)


def test_is_json_object(spark):
    texts = ['{"a": 1}', "{'a': 1}", '{"a": 1} x', "{}", "[1]", "null", "nope", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_json_object(F.col("t"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def test_encode_then_decode_round_trips(spark):
    # Made-up record values, including NULLs and non-ASCII text.
    df = spark.createDataFrame(
        [("Dr. Zoë" + " " * 27 + "Ø", None, "7," + " " * 26 + "Rue", "Köln", None, 1234, 1.25, float("nan"), "z@x")],
        "full_name string, gender string, location string, city string, country string, "
        "postcode int, latitude float, longitude float, email string")
    enc = df.select(encode_record(*[F.col(c) for c in RECORD_FIELDS]).alias("value"))
    back = enc.select(decode_record(message_text(F.col("value"))).alias("_record")).select(*record_columns())
    a, b = df.first().asDict(), back.first().asDict()
    assert math.isnan(b.pop("longitude")) and math.isnan(a.pop("longitude"))
    assert a == b
    assert '"gender":null' in enc.select(F.col("value").cast("string")).first()[0]


def test_of_a_repeated_field_the_last_value_counts_whatever_its_type(spark):
    payloads = ['{"postcode": 123, "postcode": "0123"}', '{"postcode": 123, "postcode": 12.0}', '{"postcode": "1", "postcode": 7}',
                '{"postcode": 1, "postcode": 3000000000}', '{"postcode": 1, "postcode": {"a": 1}}', '{"postcode": 1, "postcode": null}',
                '{"latitude": 1, "latitude": "x"}', '{"latitude": 1, "latitude": -122.4194}', '{"latitude": 1, "latitude": "NaN", "postcode": 5}',
                '{"longitude": 1, "longitude": -Infinity}', '{"city": "my postcode is a postcode", "postcode": 8}']
    df = spark.createDataFrame([(n, p.encode()) for n, p in enumerate(payloads)], "offset int, value binary")
    rows = [r for r in decode_messages(df, keep=("offset",)).orderBy("offset").collect()]
    assert [r.postcode for r in rows] == [None, None, 7, None, None, None, None, None, 5, None, 8]
    assert rows[6].latitude is None and rows[7].latitude == -122.41940307617188 and math.isnan(rows[8].latitude)
    assert rows[9].longitude == float("-inf")
