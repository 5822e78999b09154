"""Schemas shared by the producer, the topic and the consumer."""

from pyspark.sql import types as T

# Names of the nine record fields, in the order the producer writes them.
RECORD_FIELDS = (
    "full_name", "gender", "location", "city", "country",
    "postcode", "latitude", "longitude", "email",
)

# The eight non-key record fields (everything but ``email``).
VALUE_FIELDS = RECORD_FIELDS[:-1]

# Typed record as the consumer declares it: postcode is a 32-bit integer and
# coordinates are 32-bit floats.
RECORD_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("postcode", T.IntegerType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("email", T.StringType()),
])

# Message envelope of a topic (the column layout of Spark's Kafka source).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ENVELOPE_FIELDS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# Progress log of a streaming ingest: one row per (batch, partition) range.
COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The parts of one API person that the producer reads.  Leaf types are chosen
# so that nothing is lost: street numbers and coordinates are kept as their
# JSON text (a number or a string both arrive as text), and postcode keeps its
# JSON type as a VARIANT so a string postcode stays a string on the wire.
PERSON_SCHEMA = T.StructType([
    T.StructField("gender", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
    ])),
    T.StructField("location", T.StructType([
        T.StructField("street", T.StructType([
            T.StructField("number", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postcode", T.VariantType()),
        T.StructField("coordinates", T.StructType([
            T.StructField("latitude", T.StringType()),
            T.StructField("longitude", T.StringType()),
        ])),
    ])),
    T.StructField("email", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(PERSON_SCHEMA)),
])
