"""Word language model with interpolated modified Kneser-Ney smoothing.

Training counts word pairs over all texts in Spark.  Each task counts its own
pairs first; what it has counted is then shuffled as packed arrays, keyed by
the top bits of the pair's hash, so a very frequent word is spread over all
shards and adds at most one entry per pair and task.  The merged counts are
stored as sorted hash arrays in the shared folder.  Scoring maps those arrays
and looks up each distinct word and pair of a chunk of text once.

A text is its words, lower-cased in A-Z, then one end mark, which is predicted
like a word.  All words that training never saw share one entry.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..workspace import new_run_dir
from .arrays import SortedTable, shard_bits
from .words import WordReader, Words, pair, runs

START, END = np.uint64(1), np.uint64(2)
HELD_PAIRS = 3_000_000
#: Bytes of text counted at a time; more of them leave fewer pairs to hold.
CHUNK = 1 << 20

_BLOCK = "shard int, first binary, second binary, counts binary, of1 long, of2 long, of3 long, of4 long"
_TOTALS = "tokens long, words long, kinds long, " + ", ".join(f"pairs{k} long, follows{k} long" for k in range(1, 5))


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it, and where each text begins."""
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    first = words.bounds[:-1] + np.arange(len(words.bounds) - 1)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first] = START
    return before, tokens, first


def _merged(before: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs in the order of their hash, with added-up counts."""
    keys = pair(before, tokens)
    order = np.argsort(keys)
    keys = keys[order]
    first = runs(keys)
    total = np.add.reduceat(counts[order], first) if len(first) else counts
    return keys[first], before[order[first]], tokens[order[first]], total


def _blocks(table: SortedTable, keys: np.ndarray, columns: list[np.ndarray], of: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per shard with the packed columns of its part of sorted keys."""
    cuts = table.cuts(keys)
    shards = np.flatnonzero(np.diff(cuts))
    packed = [pa.array([c[cuts[s]:cuts[s + 1]].tobytes() for s in shards], pa.binary()) for c in columns]
    extra = np.zeros((len(shards), 4), np.int64)
    if of is not None and len(shards):
        extra[0] = of
    return pa.RecordBatch.from_arrays(
        [pa.array(shards, pa.int32()), *packed, *(pa.array(extra[:, k]) for k in range(4))],
        names=["shard", "first", "second", "counts", "of1", "of2", "of3", "of4"])


def _pair_counter(pairs: SortedTable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(chunk=CHUNK)
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            columns = [np.concatenate([h[k] for h in held]) for k in range(3)]
            held.clear()
            return _merged(*columns)

        def packed(keys: np.ndarray, before: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            # Equal first words side by side shrink well when the shuffle compresses them.
            order = np.lexsort((before, pairs.shard(keys)))
            return _blocks(pairs, keys, [before[order], tokens[order], counts[order]])

        for batch in batches:
            for _, _, words in reader.read(batch.column(0)):
                before, tokens, _ = sentences(words)
                held.append(_merged(before, tokens, np.ones(len(tokens), np.float32))[1:])
                if sum(len(h[0]) for h in held) >= HELD_PAIRS:
                    found = merged()
                    if len(found[0]) > 0.9 * HELD_PAIRS:  # few repeat, so nothing is gained by holding them
                        yield packed(*found)
                    else:
                        held.append(found[1:])
                    del found
        if held:
            yield packed(*merged())

    return count


def _unpack(block: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_buffer(), dtype) for v in block.column(name)])


def _of_counts(counts: np.ndarray) -> np.ndarray:
    """How many entries were counted once, twice, three and four times."""
    return np.array([np.count_nonzero(counts == k) for k in (1, 2, 3, 4)], np.int64)


def _pair_merger(pairs: SortedTable, words: SortedTable) -> Callable[[pa.Table], pa.Table]:
    def merge(block: pa.Table) -> pa.Table:
        shard = block.column("shard")[0].as_py()
        keys, before, tokens, counts = _merged(
            _unpack(block, "first", "u8"), _unpack(block, "second", "u8"), _unpack(block, "counts", "f4").astype(np.float64))
        pairs.write(shard, key=keys, count=counts)
        # What each word's entry gains: as the later word its count and number
        # of different words before it; as the earlier word how many words
        # follow it once, twice and more often.
        later = _added(tokens, np.column_stack([counts, np.ones(len(counts))]))
        opening = np.where(before == START, counts, 0)
        earlier = _added(before, np.column_stack([opening, counts == 1, counts == 2, counts > 2]))
        gains = np.zeros((len(later[0]) + len(earlier[0]), 5))
        gains[:len(later[0]), :2] = later[1]
        gains[len(later[0]):, [0, 2, 3, 4]] = earlier[1]
        names, gains = _added(np.concatenate([later[0], earlier[0]]), gains)
        stats = [np.ascontiguousarray(gains[:, :1]), gains[:, 1:].astype(np.float32)]
        return pa.Table.from_batches([_blocks(words, names, [names, *stats], _of_counts(counts))])

    return merge


def _added(keys: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = runs(keys)
    return keys[first], np.add.reduceat(gains[order], first, axis=0)


def _word_merger(words: SortedTable) -> Callable[[pa.Table], pa.Table]:
    def merge(block: pa.Table) -> pa.Table:
        shard = block.column("shard")[0].as_py()
        gains = np.column_stack([_unpack(block, "second", "f8"), _unpack(block, "counts", "f4").reshape(-1, 4)])
        keys, stats = _added(_unpack(block, "first", "u8"), gains)
        words.write(shard, key=keys, **dict(zip(("count", "follows", "next1", "next2", "next3"), stats.T)))
        real = keys != START
        follows = _of_counts(stats[real, 1])
        totals = {"tokens": int(stats[real, 0].sum()), "words": int(np.count_nonzero(real)), "kinds": int(stats[real, 1].sum())}
        for k in range(4):
            totals |= {f"pairs{k + 1}": sum(block.column(f"of{k + 1}").to_pylist()), f"follows{k + 1}": int(follows[k])}
        return pa.table({k: pa.array([v], pa.int64()) for k, v in totals.items()})

    return merge


def discounts(of: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from
    how many entries were counted once to four times.  Counts too small to
    tell give the usual 0.5, 1 and 1.5."""
    n1, n2, n3, n4 = of
    if not all(of):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


@dataclass(frozen=True)
class WordModel:
    """A fitted model: its tables in the shared folder and its few totals."""

    pairs: SortedTable
    words: SortedTable
    tokens: int
    distinct: int
    kinds: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float

    def log10(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each token after the one before it, and how
        often training saw the token."""
        names, where = np.unique(np.concatenate([before, tokens]), return_inverse=True)
        left, right = where[:len(before)], where[len(before):]
        count, follows, next1, next2, next3 = self.words.get(names, "count", "follows", "next1", "next2", "next3")
        cut = self.word_discounts[np.minimum(follows, 3).astype(int)]
        single = np.maximum(follows - cut, 0) / max(self.kinds, 1) + self.unseen
        cut = self.pair_discounts
        spared = (cut[1] * next1 + cut[2] * next2 + cut[3] * next3) / np.maximum(count, 1)
        keys, at = np.unique(pair(before, tokens), return_inverse=True)
        seen, = self.pairs.get(keys, "count")
        both = np.maximum(seen - cut[np.minimum(seen, 3).astype(int)], 0)[at]
        # A word that training never saw before another leaves all to the single-word model.
        spared = np.where(count > 0, spared, 1)[left]
        return np.log10(both / np.maximum(count, 1)[left] + spared * single[right]), count[right]

    def score(self, text: Column | str) -> Column:
        """A struct for each text: its tokens (``n_tokens``), those that
        training saw (``n_known``), the log10 probability by add-0.1 word
        frequencies (``base_score``) and by this model (``score``).  A null or
        empty text is one end mark.  Perplexity is ``10 ** (-score / n_tokens)``."""
        model = self

        @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
        def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = WordReader(chunk=CHUNK)
            for column in columns:
                parts = [np.zeros((0, 4))]
                for _, _, words in reader.read(column):
                    before, tokens, first = sentences(words)
                    score, count = model.log10(before, tokens)
                    base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
                    each = np.column_stack([np.ones(len(tokens)), count > 0, base, score])
                    parts.append(np.add.reduceat(each, first, axis=0))
                found = np.concatenate(parts)
                yield pa.StructArray.from_arrays(
                    [pa.array(found[:, 0].astype(np.int64)), pa.array(found[:, 1].astype(np.int64)),
                     pa.array(found[:, 2]), pa.array(found[:, 3])], names=["n_tokens", "n_known", "base_score", "score"])

        return scored(text)


def fit(texts: DataFrame, column: str = "text") -> WordModel:
    """Count every text and store the model in the shared folder."""
    root = new_run_dir(texts.sparkSession, "language-model")
    bits = shard_bits(texts, column)
    pairs = SortedTable(f"{root}/pairs", bits, {"count": "f4"})
    words = SortedTable(f"{root}/words", bits, {"count": "f8"} | dict.fromkeys(("follows", "next1", "next2", "next3"), "f4"))
    totals = (texts.select(column)
              .mapInArrow(_pair_counter(pairs), _BLOCK)
              .groupBy("shard").applyInArrow(_pair_merger(pairs, words), _BLOCK)
              .groupBy("shard").applyInArrow(_word_merger(words), _TOTALS)
              .groupBy().sum().first())
    got = {k.removeprefix("sum(").removesuffix(")"): v or 0 for k, v in totals.asDict().items()}
    follows = [got[f"follows{k}"] for k in range(1, 5)]
    cut = discounts(follows)
    # Mass that single words give up, shared by every word and the unseen one.
    spared = cut[1] * follows[0] + cut[2] * follows[1] + cut[3] * (got["words"] - follows[0] - follows[1])
    unseen = (spared / got["kinds"] if got["kinds"] else 1.0) / (got["words"] + 1)
    return WordModel(pairs, words, got["tokens"], got["words"], got["kinds"],
                     discounts([got[f"pairs{k}"] for k in range(1, 5)]), cut, unseen)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of nine tenths of them.

    A document is held out of training when the CRC-32 of its id leaves no
    remainder by ten, so held-out scores show how well the model predicts."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("found"))
            .select("doc_id", "held_out", "found.n_tokens", "found.n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score"))
