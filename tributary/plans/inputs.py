"""Shared inputs of the reports: the topic, its decoded rows, the keyed view."""

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.keyed import last_write
from tributary.operators.messages import MESSAGE_ID, decode_messages
from tributary.sources.tables import read_table


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_topic")


def decoded(spark: SparkSession, folder: str, keep=("partition", "offset", "timestamp"),
            unique: bool = False) -> DataFrame:
    """Decoded topic rows; ``unique`` counts a row landed twice once.

    Rows are decoded before duplicates are dropped, so the de-duplicating
    shuffle carries only the decoded columns a report uses (Catalyst prunes
    the rest), never the raw payloads."""
    t = topic(spark, folder)
    if not unique:
        return decode_messages(t, keep=keep)
    ids = [c for c in MESSAGE_ID if c not in keep]
    rows = decode_messages(t, keep=(*keep, *ids)).dropDuplicates(list(MESSAGE_ID))
    return rows.drop(*ids)


def current_profiles(spark: SparkSession, folder: str, keep_order: bool = False) -> DataFrame:
    """The keyed view of the topic: last decoded write per exact e-mail."""
    rows = decoded(spark, folder, keep=("partition", "offset", "timestamp"))
    return last_write(rows, "email", keep_order=keep_order)
