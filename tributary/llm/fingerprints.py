"""Fingerprints by which a text and a lightly edited copy of it are found alike.

I-Match: only terms in a middle band of document frequency describe a text;
very common words are in every text and very rare ones are mostly slips.  One
hash over all of them would break with any change, so the terms of several
random parts of the lexicon are hashed, each part on its own.  Parts come in
three sizes, since a long text has many terms in a large part.  The likeness of
two texts is the share of equal parts at the size that tells most.

Some texts have hardly any term in the band: those in a rare language, or those
with thousands of edited copies.  So each fingerprint ends with the smallest
hashes of all its text's terms, which decide where the parts are nearly empty.

A part's value combines the hashes of its distinct terms by exclusive or, which
gives what hashing their sorted list gives: one value for one set of terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import broadcast_if_small

#: Shares of all distinct texts between which a term's document frequency lies.  The
#: lower bound also bounds the lexicon: a text's average number of distinct
#: terms divided by it, whatever the number of texts.
BAND = (0.0005, 0.05)
PARTS = 16
#: One term in so many belongs to each part, by size of part.
RATES = (16, 128, 1024)
#: Filled parts of one size from which they are enough to compare texts by.
ENOUGH = 4
#: Smallest hashes kept of all terms of a text.
SMALLEST = 16


def terms(text: str) -> Column:
    """Hashes of the distinct words of a text column, and 0, so that a text without any keeps a row."""
    words = F.split(F.lower(F.col(text)), r"\s+")
    return F.array_append(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.lit(0).cast("long"))


def lexicon(texts: DataFrame, column: str = "text") -> DataFrame:
    """The terms in the frequency band, and 0.  Copies of a text count once."""
    key = F.xxhash64(column)
    copies = texts.groupBy(key.alias("copied")).count().checkpoint()
    size = copies.count()
    # Each copy counts for its part, so the texts themselves need not be brought together.
    copies = copies.filter("count > 1").select("copied", (1 / F.col("count")).alias("part"))
    counts = (texts.join(broadcast_if_small(copies), key == F.col("copied"), "left")
              .select(F.coalesce("part", F.lit(1.0)).alias("part"), F.explode(terms(column)).alias("term"))
              .groupBy("term").agg(F.round(F.sum("part")).alias("count")))
    low, high = BAND[0] * size, max(BAND[1] * size, 2)
    return counts.filter(F.col("count").between(max(low, 1), high) | (F.col("term") == 0)).select("term").checkpoint()


def smallest(terms: Column) -> Column:
    """The upper halves of the smallest hashes of a text's terms, in order."""
    few = F.array_remove(F.slice(F.sort_array(terms), 1, SMALLEST + 1), 0)
    return F.transform(F.slice(few, 1, SMALLEST), lambda t: F.shiftright(t, 32).cast("int"))


def fingerprint(texts: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
    """The keys and ``parts`` of each row's ``terms``: the hash of the terms in
    each part of the lexicon, 0 where there are none, and then up to
    ``SMALLEST`` hashes of any terms."""
    # In a step of its own: beside explode it would run once per term.
    texts = texts.select(*keys, "terms", smallest(F.col("terms")).alias("smallest"))
    held = texts.select(*keys, "smallest", F.explode("terms").alias("term")).join(F.broadcast(known), "term")
    parts = []
    for size, rate in enumerate(RATES):
        # One draw per size decides which part, if any, has the term.
        held = held.withColumn(f"part{size}", F.when(F.col("term") != 0, F.pmod(F.xxhash64("term", F.lit(size)), F.lit(rate))))
        parts += [F.bit_xor(F.when(F.col(f"part{size}") == p, F.hash("term"))) for p in range(PARTS)]
    grouped = held.groupBy(*keys, "smallest").agg(*(p.alias(f"p{i}") for i, p in enumerate(parts)))
    found = F.array(*(F.coalesce(f"p{i}", F.lit(0)) for i in range(len(parts))))
    return grouped.select(*keys, F.concat(found, "smallest").alias("parts"))


def as_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: the highest share, among the sizes of part, of equal ones of
    those that either text fills.  A size counts fully from ``ENOUGH`` filled
    parts.  If a text fills fewer of the largest parts, which hold all of its
    terms in the lexicon, it is the share of equal terms of any kind, estimated
    from the smallest hashes.  Two texts without any term are alike: 1."""
    shares = []
    for size in range(len(RATES)):
        pairs = F.arrays_zip(F.slice(one, size * PARTS + 1, PARTS).alias("a"), F.slice(other, size * PARTS + 1, PARTS).alias("b"))
        filled = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
        equal = F.size(F.filter(pairs, lambda p: (p["a"] != 0) & (p["a"] == p["b"])))
        shares.append(equal / F.greatest(filled, F.lit(ENOUGH)))
    sparse = [F.size(F.filter(F.slice(x, 1, PARTS), lambda p: p != 0)) < ENOUGH for x in (one, other)]
    a, b = (F.slice(x, len(RATES) * PARTS + 1, SMALLEST) for x in (one, other))
    lowest = F.slice(F.sort_array(F.array_union(a, b)), 1, SMALLEST)
    common = F.size(F.array_intersect(lowest, F.array_intersect(a, b))) / F.greatest(F.size(lowest), F.lit(1))
    return F.when(one == other, F.lit(1.0)).when(sparse[0] | sparse[1], common).otherwise(F.greatest(*shares))
