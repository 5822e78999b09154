"""Which short texts stand, nearly whole, somewhere inside long documents.

The short texts are divided by size, each class up to twice as long as the one
before.  For a class, documents are read through overlapping windows twice as
long as its longest member, so each passage lies whole in one window and the
window is never much longer than what is sought.  MinHash bands then retrieve
the short texts that a window resembles, and the exact share of their word
shingles found in the window decides.

Shingles that no short text has cannot add to that share, so they are dropped
before windows are formed; what is left is small unless most documents match.
Everything is built from column expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root
from .arrays import broadcast_if_small

SHINGLE = 5
CONTAINED = 0.8
RECALL = 0.999


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), F.array().cast("array<string>"))


def shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words in an array column."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(size))))).otherwise(F.array().cast("array<bigint>"))


def band_count(containment: float = CONTAINED, recall: float = RECALL) -> int:
    """MinHash values, each a band of its own, with which a match shares at
    least one with probability ``recall``.  A window has up to four times the
    shingles of the shortest text of its class, which bounds their Jaccard
    similarity from below."""
    least = containment / (4 + 1 - containment)
    return math.ceil(math.log(1 - recall) / math.log(1 - least))


def _signatures(shingle_rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key and band with the smallest hash of the key's shingles."""
    bands = range(band_count())
    lowest = shingle_rows.groupBy(*keys).agg(*(F.min(F.xxhash64(F.lit(b), "shingle")).alias(f"m{b}") for b in bands))
    return lowest.select(*keys, F.posexplode(F.array(*(f"m{b}" for b in bands))).alias("band", "lowest"))


def find_contained(documents: DataFrame, items: DataFrame, least_words: int = SHINGLE) -> DataFrame:
    """Pairs of a document and an item of which it has the share ``CONTAINED``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; further columns are ignored.  Returns ``doc_id``, ``text_hash``
    (``xxhash64`` of the document's text), ``item_id`` and ``containment``, the
    highest share of the item's shingles in one window.  Items below
    ``least_words`` words are not sought; those with fewer than five words are
    one shingle.  Null and empty texts match nothing, repeated rows of a
    document give one row per item, and an empty table gives an empty result.
    """
    return (find_passages(documents, items.select("item_id", "text", F.lit(None).cast("string").alias("telling")), least_words)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("share").alias("containment")))


def find_passages(documents: DataFrame, items: DataFrame, least_words: int = SHINGLE) -> DataFrame:
    """As ``find_contained``, with a row for each window that holds an item:
    its ``share`` there, its ``size`` in shingles and its ``start``, the place
    in the document where its first word would be.  ``items`` also has
    ``telling``: five words in a row without which it is not found, or null."""
    work_root(documents.sparkSession)  # makes sure that there is a folder for checkpoints
    sought = (items.select("item_id", words(F.col("text")).alias("words"), words(F.col("telling")).alias("telling"))
              .filter(F.size("words") >= max(1, least_words))
              .withColumn("width", F.least(F.size("words"), F.lit(SHINGLE))))
    widths = [r.width for r in sought.select("width").distinct().collect()]  # five at most
    cut = F.coalesce(*(F.when(F.col("width") == w, shingles("words", w)) for w in widths or [SHINGLE]))
    sought = (sought.select("item_id", F.array_distinct(cut).alias("all"), F.get(shingles("telling", SHINGLE), F.lit(0)).alias("telling"))
              .select("item_id", "telling", F.size("all").alias("size"), F.posexplode("all").alias("at", "shingle"))
              .withColumn("told", F.coalesce(F.col("shingle") == F.col("telling"), F.lit(True))).drop("telling")
              .withColumn("level", F.ceil(F.log2("size")).cast("int")).distinct().checkpoint())
    levels = broadcast_if_small(sought.select("shingle", "level").distinct())
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    step = F.floor(F.col("place") / F.pow(F.lit(2), "level"))
    runs = [texts.select("doc_id", "text_hash", F.posexplode(shingles("words", w)).alias("place", "shingle")) for w in widths or [SHINGLE]]
    found = runs[0]
    for more in runs[1:]:
        found = found.unionAll(more)
    found = (found.join(levels, "shingle")
             .select("doc_id", "text_hash", "level", "shingle", "place", F.explode(F.array(step, step - 1)).alias("window"))
             .groupBy("doc_id", "text_hash", "level", "shingle", "window").agg(F.min("place").alias("place")).checkpoint())
    window = ["doc_id", "text_hash", "level", "window"]
    near = (_signatures(found, *window)
            .join(_signatures(sought, "item_id", "size", "level"), ["level", "band", "lowest"])
            .select(*window, "item_id", "size").distinct())
    held = found.select(F.col("shingle").alias("held"), "place", *(F.col(c).alias(f"{c}_held") for c in window))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_held")) for c in window]
    share = F.count("*") / F.col("size")
    return (near.join(held, same)
            .select(*near.columns, F.col("held").alias("shingle"), "place")
            .join(sought.select("item_id", "shingle", "at", "told"), ["item_id", "shingle"])
            .groupBy(*window, "item_id", "size")
            .agg(share.alias("share"), F.mode(F.col("place") - F.col("at"), True).alias("start"), F.max("told").alias("told"))
            .filter((F.col("share") >= CONTAINED) & F.col("told")).drop("told"))
