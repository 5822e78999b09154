"""Sorted hash tables in the shared folder, memory-mapped by workers.

A table is cut into shards by the top bits of its 64-bit keys.  Each shard is
written by the task that merged it: one file of sorted keys and one file per
value column.  Readers map the files, so a lookup touches only the pages that
its binary search visits and the table never has to fit in memory.

Files are written under another name and renamed, so a repeated or concurrent
try of a task leaves one whole file.  On a file system that cannot be mapped,
a shard is copied once per reading task to an unnamed local file, which
disappears with the task.
"""

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 16 << 20
#: Rows of one or two short columns (up to about 50 MB) that may be sent to every task.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark short rows for a broadcast join if they are few; else Spark joins by
    a shuffle.  This counts the rows, which should be cheap to make again."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def shard_bits(texts: DataFrame, column: str) -> int:
    """Top bits that cut what is gathered from these texts into shards of about
    16 MB of text each, at least eight."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(3, math.ceil(math.log2(size / SHARD_BYTES + 1)))


def _local(uri: str) -> str | None:
    parts = urlparse(uri)
    return parts.path if parts.scheme in ("", "file") else None


def save(uri: str, values: np.ndarray) -> None:
    part = f"{uri}.{uuid.uuid4().hex}"
    if path := _local(part):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        values.tofile(path)
        os.replace(path, _local(uri))
    else:
        store, path = fs.FileSystem.from_uri(part)
        store.create_dir(os.path.dirname(path), recursive=True)
        with store.open_output_stream(path) as out:
            out.write(np.ascontiguousarray(values))
        store.move(path, fs.FileSystem.from_uri(uri)[1])


def load(uri: str, dtype: str) -> np.ndarray:
    if path := _local(uri):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    store, path = fs.FileSystem.from_uri(uri)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)


class SortedTable:
    """Values by 64-bit key.  ``columns`` maps column names to NumPy types."""

    def __init__(self, root: str, bits: int, columns: dict[str, str]):
        self.root, self.bits, self.columns = root, bits, {"key": "u8"} | columns
        self._open: dict[tuple[int, str], np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def shard(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def cuts(self, keys: np.ndarray) -> np.ndarray:
        """Where each shard begins in sorted keys, and their end."""
        firsts = np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
        return np.append(np.searchsorted(keys, firsts), len(keys))

    def write(self, shard: int, **values: np.ndarray) -> None:
        for name, dtype in self.columns.items():
            save(f"{self.root}/{shard:06d}.{name}", values[name].astype(dtype, copy=False))

    def column(self, shard: int, name: str) -> np.ndarray:
        """One column of a shard; a shard that no task wrote has no keys."""
        if (shard, name) not in self._open:
            try:
                self._open[shard, name] = load(f"{self.root}/{shard:06d}.{name}", self.columns[name])
            except FileNotFoundError:
                self._open[shard, name] = np.zeros(0, self.columns[name])
        return self._open[shard, name]

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For sorted keys: a shard, the positions in ``keys`` that it holds,
        and where they stand in the shard."""
        cuts = self.cuts(keys)
        for shard in np.flatnonzero(np.diff(cuts)):
            held = self.column(int(shard), "key")
            if len(held):
                wanted = keys[cuts[shard]:cuts[shard + 1]]
                at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                found = np.flatnonzero(held[at] == wanted)
                yield int(shard), cuts[shard] + found, at[found]

    def get(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """Values of sorted keys, one array per column; 0 where a key is missing."""
        out = [np.zeros(len(keys), self.columns[n]) for n in names]
        for shard, here, there in self.find(keys):
            for values, name in zip(out, names):
                values[here] = self.column(shard, name)[there]
        return out
