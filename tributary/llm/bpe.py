"""Byte-pair encoding and decoding of whole text columns.

Most words of a corpus repeat, so each distinct word is encoded once: tasks
gather their distinct words, Spark brings equal ones together by hash, and the
encoded table is stored as sorted arrays in the shared folder.  Encoding a
text then is a join of its words, in order, with that table; decoding joins
each id with its piece.  The result is that of the ``tokenizers`` library.

This holds for tokenizers that drop white space before they split a text and
that join pieces with spaces when they decode; ``WordTokenizer`` refuses others.
"""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import table_path
from ..workspace import new_run_dir
from .arrays import SortedTable, shard_bits
from .words import WordReader, Words, gather, runs

HELD_BYTES = 16 << 20
DECODED_IDS = 250_000
_WORDS = "shard int, keys binary, sizes binary, letters binary"


def _binary(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column whose rows are the bytes between the bounds."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _distinct_words(table: SortedTable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gather_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=False)
        seen, held = np.zeros(0, np.uint64), []

        def flush() -> pa.RecordBatch:
            keys, sizes, letters = (np.concatenate([h[k] for h in held]) for k in range(3))
            held.clear()
            order = np.argsort(keys)
            starts = np.cumsum(sizes) - sizes
            keys, letters, sizes = keys[order], gather(letters, starts[order], sizes[order]), sizes[order]
            cuts = table.cuts(keys)
            ends = np.append(0, np.cumsum(sizes))
            shards = np.flatnonzero(np.diff(cuts))
            parts = [(cuts[s], cuts[s + 1]) for s in shards]
            return pa.RecordBatch.from_arrays(
                [pa.array(shards, pa.int32()),
                 pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                 pa.array([sizes[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary()),
                 pa.array([letters[ends[a]:ends[b]].tobytes() for a, b in parts], pa.binary())],
                names=["shard", "keys", "sizes", "letters"])

        for batch in batches:
            for _, _, words in reader.read(batch.column(0)):
                keys, at = np.unique(words.hashes, return_index=True)
                if len(seen):
                    new = seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys
                    keys, at = keys[new], at[new]
                if not len(keys):
                    continue
                sizes = words.ends[at] - words.starts[at]
                held.append((keys, sizes, gather(words.data, words.starts[at], sizes)))
                seen = np.sort(np.concatenate([seen, keys]), kind="stable")
                if sum(len(h[2]) for h in held) > HELD_BYTES:
                    yield flush()
                    seen = np.zeros(0, np.uint64)
        if held:
            yield flush()

    return gather_words


def _encoder(table: SortedTable, tokenizer: str) -> Callable[[pa.Table], pa.Table]:
    made: list[Tokenizer] = []  # once per task, not per shard

    def encode(block: pa.Table) -> pa.Table:
        if not made:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
            made.append(_plain(Tokenizer.from_str(tokenizer)))
        model = made[0]
        keys, sizes, letters = (np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in block.column(name)])
                                for name, kind in (("keys", "u8"), ("sizes", "u4"), ("letters", "u1")))
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        order = np.argsort(keys)
        order = order[runs(keys[order])]
        text, counts, ids = letters.tobytes(), [], []
        for part in range(0, len(order), 1_000):
            words = [text[starts[i]:starts[i] + sizes[i]].decode("utf-8", "replace") for i in order[part:part + 1_000]]
            found = [e.ids for e in model.encode_batch_fast(words, add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for f in found for i in f), np.uint32))
        counts, ids = np.concatenate(counts), np.concatenate(ids)
        table.write(block.column("shard")[0].as_py(), key=keys[order], start=np.cumsum(counts) - counts, size=counts, ids=ids)
        return pa.table({"words": pa.array([len(order)], pa.int64())})

    return encode


def _plain(model: Tokenizer) -> Tokenizer:
    model.no_truncation()
    model.no_padding()
    return model


class WordTokenizer:
    """Encodes and decodes columns with the tokenizer stored at ``path``, after
    ``learn`` has encoded the distinct words of the texts to come."""

    def __init__(self, path: str):
        self.model = _plain(Tokenizer.from_file(path))
        encode = lambda text: self.model.encode(text, add_special_tokens=False).ids
        whole = encode("One two,\n three's\t4")
        if whole != [i for word in ("One", "two,", "three's", "4") for i in encode(word)] or \
                self.model.decode(whole, skip_special_tokens=False) != " ".join(map(self.model.id_to_token, whole)):
            raise ValueError(f"{path}: this tokenizer keeps white space or does not join pieces with spaces")
        self.table: SortedTable | None = None

    def learn(self, texts: DataFrame, column: str = "text") -> "WordTokenizer":
        root = new_run_dir(texts.sparkSession, "encoded-words")
        self.table = SortedTable(root, shard_bits(texts, column), {"start": "u4", "size": "u4", "ids": "u4"})
        (texts.select(column).mapInArrow(_distinct_words(self.table), _WORDS)
         .groupBy("shard").applyInArrow(_encoder(self.table, self.model.to_str()), "words long")
         .agg(F.sum("words")).first())
        return self

    def encode(self, text: Column | str, decoded: bool = False) -> Column:
        """A struct for each text: ``n_tokens``, and ``ids`` as packed
        little-endian unsigned 32-bit integers.  A null text is encoded as an
        empty one, which has no ids.  With ``decoded`` the struct also has what
        ``decode`` makes of the ids, in the same pass over the texts."""
        table, pieces = self.table, self._pieces() if decoded else None

        @F.arrow_udf("n_tokens long, ids binary" + ", decoded string" * decoded)
        def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = WordReader(fold_case=False)
            for column in columns:
                for _, _, words in reader.read(column):
                    ids, bounds = _ids_of(words, table)
                    found = {"n_tokens": pa.array(np.diff(bounds)), "ids": _binary(ids, 4 * bounds, pa.binary())}
                    if pieces:
                        found["decoded"] = pieces.join(ids, bounds)
                    yield pa.StructArray.from_arrays([*found.values()], names=[*found])

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of packed ids: their pieces with a space between any two."""
        pieces = self._pieces()

        @F.arrow_udf("string")
        def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                column = column.cast(pa.large_binary()).fill_null(b"")
                bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 4
                every = np.frombuffer(column.buffers()[2] or b"", np.uint32)
                row = 0
                while row < len(column):
                    stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + DECODED_IDS, side="right")) - 1)
                    yield pieces.join(every[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
                    row = stop

        return decoded(ids)

    def _pieces(self) -> "_Pieces":
        return _Pieces([(self.model.id_to_token(i) or "").encode() for i in range(self.model.get_vocab_size())])


class _Pieces:
    """The piece of each id, for joining ids back into text."""

    def __init__(self, pieces: list[bytes]):
        self.letters = np.frombuffer(b"".join(p + b" " for p in pieces), np.uint8)
        self.sizes = np.array([len(p) + 1 for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        size = self.sizes[ids]
        size[bounds[1:][np.diff(bounds) > 0] - 1] -= 1  # no space after the last piece
        return _binary(gather(self.letters, self.starts[ids], size), np.append(0, np.cumsum(size))[bounds], pa.string())


def _ids_of(words: Words, table: SortedTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts, one text after the other, and the bounds of each."""
    keys, where = np.unique(words.hashes, return_inverse=True)
    starts, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    parts, held, known = [np.zeros(0, np.uint32)], 0, 0
    for shard, here, there in table.find(keys):
        size = table.column(shard, "size")[there].astype(np.int64)
        parts.append(gather(table.column(shard, "ids"), table.column(shard, "start")[there].astype(np.int64), size))
        starts[here], sizes[here] = held + np.cumsum(size) - size, size
        held, known = held + len(parts[-1]), known + len(here)
    if known < len(keys):
        raise ValueError("these texts have words that learn() was not given")
    sizes = sizes[where]
    return gather(np.concatenate(parts), starts[where], sizes), np.append(0, np.cumsum(sizes))[words.bounds]


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests show that both are exact."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).learn(docs)
    return (docs.select("doc_id", tokenizer.encode("text", decoded=True).alias("found"))
            .select("doc_id", "found.n_tokens", F.sha2("found.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256")))
