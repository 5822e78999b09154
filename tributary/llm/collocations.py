"""Phrases whose words occur together far more often than apart.

A phrase can only be frequent if the two shorter phrases that it begins and ends
with are, so phrases are counted one length after the other:

* Frequent words are numbered, and the texts are kept as streams of these numbers,
  with 0 where a phrase cannot go on.
* A phrase of k words is the pair of its first and last k - 1 words, which have
  numbers already.  Each task sorts and counts the pairs in its part of the streams,
  so only distinct pairs are shuffled, and those that stay frequent are numbered.
* The counts of each length are read in two orders, by first part and by last part,
  and merged in step with those of the length before.  Both merges hand on the
  counts of all shorter beginnings and endings, so every cut of a phrase has its
  left and right count there; read the other way round, they give each shorter
  phrase the count of its most frequent extension.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..workspace import new_run_dir, work_root
from .arrays import SortedTable
from .words import mix, runs, text_buffer

#: Words of which no phrase crosses one: punctuation and line breaks.
_BREAK = b"."
_FOLD = bytes(46 if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words that a task holds at a time; a longer text is held whole.
HELD = 1 << 19
#: Numbers in one file of a table.
SHARD_ROWS = 1_000_000
_HALF = np.uint64(32)


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A to Z only), and a full stop for each character that ends a phrase."""
    return text.translate(_FOLD).replace(_BREAK, b" . ").split()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of each row of ``(lang, text)``."""
    data, bounds = text_buffer(batch.column(1))
    for row, lang in enumerate(batch.column(0).to_pylist()):
        yield lang, tokens(data[bounds[row]:bounds[row + 1]].tobytes())


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its count ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from collections import Counter, defaultdict

        held, size = defaultdict(Counter), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                del counts[_BREAK]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array([*counts], pa.binary()).cast(pa.string()),
                                                  pa.array([*counts.values()], pa.int64())], names=["lang", "word", "n"])
            held.clear()

        for batch in batches:
            for lang, words in _texts(batch):
                held[lang].update(words)
                size += len(words)
                if size >= 2 * HELD:
                    yield from flush()
                    size = 0
        yield from flush()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_key(pairs: DataFrame) -> DataFrame:
    """Spread pairs evenly over all keys, without giving two the same."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(mix(batch.column("pair").to_numpy().view(np.uint64)).view(np.int64)))

    return (pairs.mapInArrow(spread, "pair long, n long, key long")
            .select("key", F.shiftrightunsigned("pair", 32).alias("first"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("last"), "n"))


def _numbered(rows: DataFrame, root: str) -> tuple[DataFrame, SortedTable]:
    """Give each row an ``id`` from 1 on, and keep the ids by ``key`` in a table."""
    bits = max(1, int(np.ceil(np.log2(rows.count() / SHARD_ROWS + 1))))
    table = SortedTable(f"{root}-ids", bits, {"id": "u4"})

    def number(block: pa.Table) -> pa.Table:
        keys = block["key"].to_numpy().view(np.uint64)
        ids = (np.arange(len(keys)) << bits) + block["shard"][0].as_py() + 1
        if ids[-1] >> 32:
            raise OverflowError("more than four billion frequent phrases of one length")
        order = np.argsort(keys)
        table.write(block["shard"][0].as_py(), key=keys[order], id=ids[order])
        return block.append_column("id", pa.array(ids, pa.int64())).drop_columns(["key", "shard"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "key")
    (rows.withColumn("shard", F.shiftrightunsigned("key", 64 - bits).cast("int"))
     .groupBy("shard").applyInArrow(number, f"{kept}, id long").write.parquet(root))
    return rows.sparkSession.read.parquet(root), table


def _as_numbers(docs: DataFrame, table: SortedTable) -> DataFrame:
    """Texts as streams of word ids, packed as 32-bit integers; 0 for breaks and rare words."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}

        def flush() -> pa.RecordBatch:
            parts = []
            for lang, words in held.items():
                seed = xxhash.xxh64_intdigest(lang, 42)
                distinct = [*dict.fromkeys(words)]
                keys = np.array([xxhash.xxh64_intdigest(w, seed) for w in distinct], np.uint64)
                order = np.argsort(keys)
                ids = np.zeros(len(keys), np.uint32)
                ids[order], = table.get(keys[order], "id")
                known = dict(zip(distinct, ids.tolist()))
                known[_BREAK] = 0
                parts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
            held.clear()
            stream = np.concatenate(parts)
            stream = stream[np.append(True, (stream[1:] > 0) | (stream[:-1] > 0))]  # one 0 says as much as many
            return pa.RecordBatch.from_arrays([pa.array([stream.tobytes()], pa.binary())], names=["words"])

        for batch in batches:
            for lang, words in _texts(batch):
                own = held.setdefault(lang, [])
                own += words
                own.append(_BREAK)
                if sum(map(len, held.values())) >= HELD:
                    yield flush()
        if held:
            yield flush()

    return docs.mapInArrow(number, "words binary")


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ids follow each other, and both as one number."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return at, ids[at] << _HALF | ids[at + 1]


def _count_pairs(streams: DataFrame, tables: list[SortedTable]) -> DataFrame:
    """Counts ``n`` of all phrases one word longer than those of the last table, by
    ``pair``: the ids of their first and last part, 32 bits each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])
        for stream in (s for batch in batches for s in batch.column(0)):
            ids = np.frombuffer(stream.as_buffer(), np.uint32).astype(np.uint64)
            for table in tables:
                at, found = _pairs(ids)
                keys, where = np.unique(mix(found), return_inverse=True)
                longer = np.zeros(max(0, len(ids) - 1), np.uint64)
                longer[at] = table.get(keys, "id")[0][where]
                ids = longer
            found, often = np.unique(_pairs(ids)[1], return_counts=True)
            pairs, counts = _summed(np.concatenate([pairs, found]), np.concatenate([counts, often]))
            if len(pairs) >= 2 * HELD:
                yield rows()
                pairs, counts = pairs[:0], counts[:0]
        yield rows()

    return streams.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One count for each key, in ascending order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = runs(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Merge the counts of one length, by first and by last part, with those of
    the length before: language, text, and the counts of all beginnings
    (``firsts``) and endings (``lasts``), the shortest first."""
    heads = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("head"), F.concat("firsts", F.array("n")).alias("firsts"))
    tails = shorter.select(F.col("id").alias("last"), F.substring_index("phrase", " ", -1).alias("tail"), F.concat("lasts", F.array("n")).alias("lasts"))
    return (pairs.join(heads.hint("merge"), "first").join(tails.hint("merge"), "last")
            .select("id", "first", "last", "n", "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "firsts", "lasts"))


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in
    their language, with ``size`` in words, and the words ``total`` of each language."""
    spark = docs.sparkSession
    work_root(spark)
    root = new_run_dir(spark, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    count_words(docs).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    numbers, table = _numbered(words.filter(F.col("n") >= least).withColumn("key", F.xxhash64("lang", "word")), f"{root}/1")
    _as_numbers(docs, table).write.parquet(f"{root}/streams")
    streams = spark.read.parquet(f"{root}/streams")
    none = F.array().cast("array<long>")
    known = [numbers.select("id", F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"), "n", "lang",
                            F.col("word").alias("phrase"), none.alias("firsts"), none.alias("lasts"))]
    tables: list[SortedTable] = []
    for size in range(2, longest + 1):
        pairs, table = _numbered(_with_key(_count_pairs(streams, tables).filter(F.col("n") >= least).checkpoint()), f"{root}/{size}")
        _described(pairs, known[-1]).write.parquet(f"{root}/phrases-{size}")
        known.append(spark.read.parquet(f"{root}/phrases-{size}"))
        tables.append(table)
    phrases = reduce(DataFrame.unionByName, (rows.withColumn("size", F.lit(size)) for size, rows in enumerate(known, 1)))
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("total"))


#: How much more often a phrase occurs than its parts would meet by chance, in
#: thousandths, for its weakest cut.  Decimals hold products beyond 64 bits.
_WEAKEST_CUT = """array_min(transform(sequence(1, size - 1), k -> named_struct(
    'score', (1000 * cast(n as decimal(17, 0)) * cast(total as decimal(17, 0))) div (cast(firsts[k - 1] as decimal(19, 0)) * cast(lasts[size - k - 1] as decimal(19, 0))),
    'k', k, 'l', firsts[k - 1], 'r', lasts[size - k - 1])))"""


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, inside: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of both sides of its
    weakest cut, the words ``n`` of the language, and ``score``.

    Phrases have 2 to ``longest`` words, occur ``least`` times or more, and cross no
    punctuation or line break.  One that is part of a longer such phrase in at least
    ``inside`` percent of its occurrences is left out.  Of cuts or phrases with equal
    scores the earlier cut, the more frequent phrase and then the one that sorts
    first counts.  A null ``lang`` is ``und``, a null text is empty, repeated rows
    count as often as they occur, and other columns are ignored."""
    phrases, totals = frequent_phrases(docs, least, longest)
    longer = phrases.filter("size > 1")
    extended = (longer.select(F.explode(F.array("first", "last")).alias("id"), (F.col("size") - 1).alias("size"), F.col("n").alias("longer"))
                .groupBy("size", "id").agg(F.max("longer").alias("longer")))
    alone = (longer.join(extended.hint("merge"), ["size", "id"], "left")
             .filter(F.coalesce(100 * F.col("longer") < inside * F.col("n"), F.lit(True))))
    scored = alone.join(totals, "lang").withColumn("cut", F.expr(_WEAKEST_CUT))
    rows = scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
