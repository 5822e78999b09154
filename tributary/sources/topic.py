"""The message topic as a batch or streaming DataFrame.

Offline, a topic is a Parquet folder (or file) with the Kafka envelope
columns; against a broker the same functions read ``format("kafka")``.  Both
give the envelope schema, so every downstream transformation is shared.
"""

import json
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tributary.schemas import ENVELOPE_SCHEMA
from tributary.workspace import path_is_file


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Whole topic as a batch DataFrame with the envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic folder as an unbounded stream from its earliest rows.

    A single Parquet file is streamed through its parent folder with a file
    name filter, because the file source needs a folder."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


EARLIEST = -2


def starting_offsets(partitions: Mapping[str, Iterable[int]], saved: Iterable[tuple[str, int, int]]) -> str:
    """Saved progress as a broker reader's ``startingOffsets``.

    ``saved`` has topic, partition and next offset to read.  The reader wants every
    partition of its topics named, so ``partitions`` lists them; those without saved
    progress start from their earliest message."""
    known = {(topic, partition): offset for topic, partition, offset in saved}
    return json.dumps({topic: {str(p): known.get((topic, p), EARLIEST) for p in sorted(own)} for topic, own in partitions.items()})


def stream_from_kafka(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same stream from a Kafka broker (needs the Kafka connector on the
    classpath).  ``maxOffsetsPerTrigger`` bounds how much one trigger reads."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
