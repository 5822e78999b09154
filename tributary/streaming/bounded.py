"""Bounded runs of streaming queries.

A bounded run reads the backlog with ``trigger(availableNow=True)`` and
stops.  Event-time aggregations in append mode emit a window only after the
watermark passes it, so the windows near the end of the backlog would wait
for data that never comes.  ``EndOfInput`` closes them the streaming way: the
query reads a second, control folder next to the topic; after the backlog run
one marker row with a far-future event time is added there, and a second run
on the same checkpoint moves the watermark past every open window, which Spark
then emits.  The marker is filtered out right after the watermark, on its
event time, so it never reaches an aggregate.
"""

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tributary.schemas import ENVELOPE_SCHEMA

# Event time of the end-of-input marker; later than any real message.
END_OF_INPUT = datetime.datetime(9999, 12, 31)
MARKER_KEY = b"end-of-input"
MARKER_VALUE = json.dumps({
    "full_name": "end-of-input", "gender": "end-of-input", "location": "end-of-input",
    "city": "end-of-input", "country": "end-of-input", "postcode": 0, "latitude": 0.0,
    "longitude": 0.0, "email": "end-of-input"}).encode("utf-8")


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that reads what is available, wait for it, and raise
    its error if it failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_side_by_side(writers: list[DataStreamWriter]) -> None:
    """Start queries that read what is available, all at once, and wait for them.
    If one fails, the others are stopped and its error is raised."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class EndOfInput:
    """Control folder carrying the end-of-input marker of a bounded run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], ENVELOPE_SCHEMA).write.mode("overwrite").parquet(path)

    def attach(self, topic_stream: DataFrame) -> DataFrame:
        """The topic stream plus the control stream (same envelope schema)."""
        control = self.spark.readStream.schema(ENVELOPE_SCHEMA).parquet(self.path)
        return topic_stream.unionByName(control)

    def close(self) -> None:
        """Append the marker row.  It carries a complete, readable record so
        that filters on decoded fields, which Catalyst may push below the
        watermark or into the file scan, never drop it before the watermark
        has seen its event time."""
        row = [(MARKER_KEY, MARKER_VALUE, "", 0, 0, END_OF_INPUT, 0)]
        self.spark.createDataFrame(row, ENVELOPE_SCHEMA).write.mode("append").parquet(self.path)


def before_end(ts: Column) -> Column:
    """Keeps real rows and drops the marker; apply after ``withWatermark``."""
    return ts < F.lit(END_OF_INPUT)


def run_to_completion(spark: SparkSession, start, end: EndOfInput) -> None:
    """Run ``start()`` (a function starting the query) over the backlog,
    then close the input and run it once more to flush open windows."""
    run_available_now(start())
    end.close()
    run_available_now(start())
