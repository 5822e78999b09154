"""An appended table whose small files are merged while its streams run.

A micro-batch may hold rows of many days, and a small file for each would cost
far more than the rows.  So a micro-batch lands as it is, and merges deal the
rows of all that landed since the last one out to their days.

The table is what its newest version lists, and the micro-batches that landed
since.  A merge writes its data first and then one new version, which also says
up to which micro-batch of each stream it has the rows.  So whoever reads the
table at any moment finds every committed row once, and a step that was cut off
leaves nothing behind but files that do not count.
"""

import math
import re
import threading
import time
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tributary.sinks.tables import committed_versions, delete_file, finished_files, read_current, write_version

FILE_BYTES = 128 << 20


class DataFile(NamedTuple):
    path: str
    day_text: str | None  # None: a micro-batch as it landed
    bytes: int
    batches: int  # micro-batches whose rows may be in it


_FILES = "path string, day_text string, bytes long, batches long"
# One row per data file, and one per stream with the last micro-batch that is in them.
_VERSION = f"{_FILES}, stream string, last long"


class MergedTable:
    """A table with a column ``day``, by which its merged files are partitioned.
    One process writes it at a time, with any number of streams.

    It is a sink for micro-batches: call it with a batch, its number and the name
    of its stream.  After every ``merge_every`` batches of a stream it merges, unless
    it is merging for another stream.  Files that it wrote and has replaced are
    deleted after ``keep_seconds``, which must be longer than any reader takes."""

    def __init__(self, path: str, schema: T.StructType, merge_every: int = 10, keep_seconds: float = 86_400.0,
                 file_bytes: int = FILE_BYTES):
        self.path, self.schema = path, schema
        self.merge_every, self.keep_seconds, self.file_bytes = merge_every, keep_seconds, file_bytes
        self._opening, self._merging = threading.Lock(), threading.Lock()
        self._merged: list[DataFile] | None = None  # None until the table is opened for writing
        self._merged_to: dict[str, int] = {}
        self._landed: list[tuple[str, int, list[DataFile]]] = []
        self._last: dict[str, int] = {}
        self._written: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def __call__(self, batch: DataFrame, number: int, stream: str = "0") -> None:
        """Land a micro-batch; one that was committed before is left out."""
        spark = batch.sparkSession
        self._open(spark)
        if number > self._last.get(stream, -1):
            folder = f"{self.path}/landed/stream={stream}/batch={number}"
            batch.write.mode("overwrite").parquet(folder)
            files = [DataFile(path, None, size, 1) for path, size in finished_files(spark, folder)]
            self._written.update(f.path for f in files)
            self._last[stream] = number
            self._landed.append((stream, number, files))
        if (number + 1) % self.merge_every == 0 and self._merging.acquire(blocking=False):
            try:
                self._merge_landed(spark)
                self.delete_replaced(spark)
            finally:
                self._merging.release()

    def files(self, spark: SparkSession) -> DataFrame:
        """The data files as of now."""
        merged, _, landed = self._stored(spark)
        return spark.createDataFrame([*merged, *(f for *_, files in landed for f in files)], _FILES)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of now."""
        merged, _, landed = self._stored(spark)
        return self._rows(spark, [f.path for f in merged] + [f.path for *_, files in landed for f in files])

    def merge(self, spark: SparkSession) -> None:
        """Merge small files until each day has at most one per ``file_bytes``, rounded up.

        Files that are large enough stay as they are.  Merged files can be smaller than
        their parts together, in which case another pass joins them further."""
        self._open(spark)
        with self._merging:
            self._merge_landed(spark)
            while True:
                days = defaultdict(list)
                for file in self._merged:
                    days[file.day_text].append(file)
                crowded = {day: [f for f in files if f.bytes < self.file_bytes] for day, files in days.items()
                           if len(files) > math.ceil(sum(f.bytes for f in files) / self.file_bytes)}
                if not crowded:
                    return
                parts = {day: max(1, sum(f.bytes for f in small) // self.file_bytes) for day, small in crowded.items()}
                self._replace(spark, [f for small in crowded.values() for f in small], parts)

    def delete_replaced(self, spark: SparkSession) -> None:
        """Delete what this object wrote and replaced at least ``keep_seconds`` ago."""
        due = time.monotonic() - self.keep_seconds
        for since, path in self._replaced:
            if since <= due:
                delete_file(spark, path)
        self._replaced = [(since, path) for since, path in self._replaced if since > due]

    def _stored(self, spark: SparkSession) -> tuple[list[DataFile], dict[str, int], list[tuple[str, int, list[DataFile]]]]:
        """Merged files, the last micro-batch of each stream in them, and the later
        ones.  The version is read first: what it lacks is not deleted soon."""
        versions = committed_versions(spark, f"{self.path}/versions")
        rows = read_current(spark, f"{self.path}/versions").collect() if versions else []
        merged = [DataFile(r.path, r.day_text, r.bytes, r.batches) for r in rows if r.path is not None]
        merged_to = {r.stream: r.last for r in rows if r.path is None}
        landed = defaultdict(list)
        for path, size in finished_files(spark, f"{self.path}/landed/stream=*/batch=*"):
            stream, number = re.search(r"/stream=([^/]*)/batch=(\d+)/[^/]*$", path).groups()
            if int(number) > merged_to.get(stream, -1):
                landed[stream, int(number)].append(DataFile(path, None, size, 1))
        return merged, merged_to, [(*batch, files) for batch, files in sorted(landed.items())]

    def _open(self, spark: SparkSession) -> None:
        """Go on from what an earlier writer left."""
        with self._opening:
            if self._merged is None:
                merged, self._merged_to, self._landed = self._stored(spark)
                self._last = self._merged_to | {stream: number for stream, number, _ in self._landed}
                self._merged = merged

    def _merge_landed(self, spark: SparkSession) -> None:
        """Deal the landed rows out to their days.

        A day's small file is written again only with rows of at least as many other
        micro-batches, so a row is written a few times, however long the streams run."""
        landed = list(self._landed)
        if not landed:
            return
        joined, batches = [], defaultdict(lambda: len(landed))
        for file in sorted(self._merged, key=lambda f: f.batches):
            if file.bytes < self.file_bytes and file.batches <= batches[file.day_text]:
                batches[file.day_text] += file.batches
                joined.append(file)
        self._merged_to = self._replace(spark, [f for *_, files in landed for f in files] + joined, {},
                                        self._merged_to | {stream: number for stream, number, _ in landed}, batches)
        del self._landed[:len(landed)]  # other streams only add to its end

    def _replace(self, spark: SparkSession, old: list[DataFile], parts: dict[str, int], merged_to: dict[str, int] | None = None,
                 batches: dict[str, int] | None = None) -> dict[str, int]:
        """Write the rows of some files again, each day in one file or as many as
        ``parts`` says, and commit a version with these instead."""
        merged_to = self._merged_to if merged_to is None else merged_to
        if batches is None:
            batches = defaultdict(int)
            for file in old:
                batches[file.day_text] += file.batches
        paths = [f.path for f in old]
        day_text = F.coalesce(F.col("day").cast("string"), F.lit("none"))
        # Row numbers follow from the files alone, so a repeated task deals its rows out in the same way.
        rows = self._rows(spark, paths).withColumn("day_text", day_text).withColumn("_row", F.monotonically_increasing_id())
        wanted = spark.createDataFrame(list(parts.items()), "day_text string, parts long")
        rows = (rows.join(F.broadcast(wanted), "day_text", "left").withColumn("_part", F.pmod("_row", F.coalesce("parts", F.lit(1))))
                .repartition(sum(parts.values()) or spark.sparkContext.defaultParallelism, "day_text", "_part").drop("_row", "_part", "parts"))
        new = self._write(rows, f"merge={len(committed_versions(spark, f'{self.path}/versions'))}", batches)
        gone = set(paths)
        merged = [f for f in self._merged if f.path not in gone] + new
        version = [(*f, None, None) for f in merged] + [(None, None, None, None, *last) for last in merged_to.items()]
        write_version(spark, spark.createDataFrame(version, _VERSION).coalesce(1), f"{self.path}/versions")
        self._merged = merged
        self._replaced += [(time.monotonic(), p) for p in paths if p in self._written]
        return merged_to

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, name: str, batches: dict[str, int]) -> list[DataFile]:
        """Write data files by day, which no reader sees yet, and list them."""
        folder = f"{self.path}/data/{name}"
        rows.write.mode("overwrite").partitionBy("day_text").parquet(folder)
        # Only names and sizes are read, never the content.
        listed = (rows.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", "*.parquet").load(folder)
                  .select("path", F.regexp_extract("path", "/day_text=([^/]*)/", 1), "length").collect())
        self._written.update(path for path, *_ in listed)
        return [DataFile(path, day, size, batches[day]) for path, day, size in listed]
