"""Compact summaries built with DataFrame operations.

``BloomFilter`` answers "might this key be in the set?" without false
negatives.  Its bits are grouped into 64-bit words, one row per non-empty
word, so the filter is a small table of (word, bits): about 1.8 bytes per key
at a 0.1% false-positive rate, instead of the keys themselves.  Testing keys
is an equi-join on the word, which Spark broadcasts when the filter is small
and shuffles when it is not.
"""

import math

from pyspark.sql import Column, DataFrame, functions as F


def bloom_size(n: int, fpp: float) -> tuple[int, int]:
    """Bits and hash functions for ``n`` keys at false-positive rate ``fpp``."""
    n = max(n, 1)
    bits = max(64, int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2))))
    hashes = max(1, int(round(bits / n * math.log(2))))
    return bits, hashes


def _positions(key: Column, bits: int, hashes: int) -> Column:
    """Bit positions of a key by double hashing: h1 + i*h2 (mod bits)."""
    h1 = F.pmod(F.xxhash64(key), F.lit(bits))
    h2 = F.pmod(F.xxhash64(key, F.lit("bloom")), F.lit(bits - 1)) + 1
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: F.pmod(h1 + i.cast("long") * h2, F.lit(bits)))


class BloomFilter:
    """A Bloom filter over the non-NULL values of one column."""

    def __init__(self, keys: DataFrame, column: str, fpp: float = 0.001):
        n = keys.where(F.col(column).isNotNull()).count()
        self.bits, self.hashes = bloom_size(n, fpp)
        pos = keys.where(F.col(column).isNotNull()).select(
            F.explode(_positions(F.col(column), self.bits, self.hashes)).alias("_pos"))
        self.words = (pos.groupBy(F.floor(F.col("_pos") / 64).alias("_word"))
                      .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_pos % 64 AS INT))")).alias("_bits")))

    def might_contain(self, df: DataFrame, column: str, out: str = "might_contain") -> DataFrame:
        """``df`` with ``out`` = True when the value may be in the set (always
        True for members), False when it is certainly not.  Each distinct
        value is probed once; the answer is joined back on the value."""
        values = df.select(column).where(F.col(column).isNotNull()).distinct()
        probes = values.select(column, F.explode(_positions(F.col(column), self.bits, self.hashes)).alias("_pos"))
        probes = probes.withColumn("_word", F.floor(F.col("_pos") / 64))
        hit = F.col("_bits").isNotNull() & (F.expr("shiftright(_bits, CAST(_pos % 64 AS INT)) & 1") == 1)
        found = (probes.join(self.words, "_word", "left")
                 .groupBy(column).agg(F.min(hit.cast("int")).alias("_all")))
        return (df.join(found, column, "left")
                .withColumn(out, F.coalesce(F.col("_all") == 1, F.lit(False)))
                .drop("_all"))


def _reduce_counters(counts, k: int):
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from
    all and drop those that reach zero (the Misra-Gries step)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def frequent_items(df: DataFrame, column: str, k: int) -> DataFrame:
    """Misra-Gries summaries of ``column``, one per task, summed per value.

    Each task folds its Arrow batches into at most ``k`` counters, so its
    memory is bounded by ``k`` plus one batch, whatever the data size.
    Summed over tasks, a value's estimate ``est`` satisfies
    ``count - N / (k + 1) <= est <= count`` (N = non-NULL rows), and every
    value with ``count > N / (k + 1)`` is present.  The summed table has at
    most ``k`` rows per input partition."""
    import pandas as pd

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[column].dropna().value_counts()
            counts = _reduce_counters(counts.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({column: counts.index.astype(object), "est": counts.values.astype("int64")})

    summaries = df.select(column).mapInPandas(summarise, f"{column} string, est long")
    return summaries.groupBy(column).agg(F.sum("est").alias("est"))
