"""Topic messages to typed rows."""

from pyspark.sql import DataFrame, functions as F

from tributary.functions.codec import all_null, decode_record, message_text, record_columns, repeated_fields
from tributary.schemas import RECORD_FIELDS

MESSAGE_ID = ("topic", "partition", "offset")


def decode_messages(topic: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Envelope rows to ``keep`` columns plus the nine decoded record columns.

    One row per input row; nothing is dropped.  A single ``from_json`` parses
    each payload once, and Catalyst prunes the parse schema to the fields a
    caller actually uses.  Of a repeated field the last value counts, which
    takes a second parse in the rare payloads that repeat a typed field."""
    text = message_text(F.col("value"))
    decoded = topic.select(*keep, decode_record(text).alias("_record"), repeated_fields(text).alias("_repeated"))
    return decoded.select(*keep, *record_columns("_record", repeated_col="_repeated"))


def unique_messages(topic: DataFrame) -> DataFrame:
    """One row per message: a row landed twice in the dump is the same
    message, identified by (topic, partition, offset)."""
    return topic.dropDuplicates(list(MESSAGE_ID))


def is_unreadable() -> "F.Column":
    """Decoded row is all NULL (the payload gave no field at all)."""
    return all_null(*[F.col(c) for c in RECORD_FIELDS])
