"""Shards of equal size that keep linked documents together.

Balanced label propagation: linked documents move, round by round, to the shard
where most of those they are linked to lie, as far as its room allows, until no
more would move.  Groups that take up a good part of a shard are first spread so
that each has room.  Documents without links take what is left: row counts then
differ by at most one.  All steps are joins and aggregates over short rows.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import table_path
from ..workspace import work_root

#: Share of a shard that one group may fill; a larger group is split.
FULL = 0.95
#: Groups above this share of a shard are spread by size.  There can be at most
#: a hundred of them for each shard.
LARGE = 0.01
BLOCK_ROWS = 20_000


def copy_links(rows: DataFrame, shards: int) -> DataFrame:
    """Links ``row`` -> ``other`` from each copy of a text to the first copy.
    ``rows`` has ``row`` and ``text_key``, null where a text is linked with
    nothing.  Only copies that no shard has room for are linked in several parts."""
    most = F.lit(max(1.0, FULL * rows.count() / shards))
    parts = (rows.dropna(subset=["text_key"]).groupBy("text_key").agg(F.count("*").alias("copies"))
             .filter("copies > 1").withColumn("parts", F.ceil(F.col("copies") / most)))
    members = (rows.join(parts, "text_key")
               .select("row", "text_key", F.pmod(F.xxhash64("row"), "parts").alias("part")))
    firsts = members.groupBy("text_key", "part").agg(F.min("row").alias("other"))
    return members.join(firsts, ["text_key", "part"]).filter("row != other").select("row", "other")


def _seeds(links: DataFrame, shards: int, room: float) -> DataFrame:
    """First shards of the rows that others are linked to: large groups go to the
    emptiest shard, the largest first, and the others by chance to where room is left."""
    groups = links.groupBy("other").count().checkpoint()
    large = groups.filter(F.col("count") + 1 > LARGE * room).orderBy(F.desc("count"), "other").collect()
    taken, seeds = [0.0] * shards, []
    for row in large:
        shard = taken.index(min(taken))
        taken[shard] += row["count"] + 1
        seeds.append((row.other, shard))
    bounds = list(accumulate(max(1, round(room - t)) for t in taken))
    chance = _pick(F.pmod(F.xxhash64("other"), F.lit(bounds[-1])), bounds, list(range(shards)))
    placed = links.sparkSession.createDataFrame(seeds, "other long, placed int")
    return groups.join(F.broadcast(placed), "other", "left").select(F.col("other").alias("row"), F.coalesce("placed", chance).alias("seed"))


def propagate(rows: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``row`` and ``shard``.  A row follows those before it that it is linked to,
    so two rows never just swap places."""
    links = links.select(F.greatest("row", "other").alias("row"), F.least("row", "other").alias("other")).checkpoint()
    room = rows.count() / shards
    by_chance = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    linked = links.select("row").union(links.select("other")).distinct()
    state = linked.join(_seeds(links, shards, room), "row", "left").select("row", F.coalesce("seed", by_chance).alias("shard")).checkpoint()
    apart, step = rows.count() + 1, 0
    while True:
        votes = (links.join(state.withColumnRenamed("row", "other"), "other")
                 .groupBy("row", F.col("shard").alias("wish")).count())
        wishes = votes.groupBy("row").agg(F.max_by("wish", F.struct("count", -F.col("wish"))).alias("wish"))
        state = state.join(wishes, "row", "left").withColumn("wish", F.coalesce("wish", "shard"))
        wished = state.groupBy("wish").agg(F.count("*").alias("rows"), F.count_if(F.col("wish") != F.col("shard")).alias("moving")).collect()
        before, apart = apart, sum(r.moving for r in wished)
        if not 0 < apart < before:
            return rows.select("row").join(state, "row", "left").select("row", F.coalesce("shard", by_chance).alias("shard")).checkpoint()
        let = F.create_map(*(F.lit(x) for r in wished for x in (r.wish, min(1.0, room / r.rows))))
        moves = F.pmod(F.xxhash64("row", F.lit(step)), F.lit(1 << 20)) / (1 << 20) < let[F.col("wish")]
        state = state.select("row", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")).checkpoint()
        step += 1


def _pick(number: Column, bounds: list[int], values: list[int]) -> Column:
    """The value whose range of numbers, up to its bound, holds the number."""
    out = F.lit(values[-1])
    for bound, value in list(zip(bounds, values))[-2::-1]:
        out = F.when(number < bound, F.lit(value)).otherwise(out)
    return out


def settle(state: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``row``, ``shard`` and ``slot``: counts at most one apart, slots from 0
    without gaps.  Rows leave a shard that is too full from its last slot on:
    those without links first, then few groups as a whole rather than a bit of many."""
    small = links.groupBy("other").count().filter(F.col("count") < BLOCK_ROWS).select("other", F.col("other").alias("near"))
    linked = (links.union(links.select("other", "other")).join(small, "other", "left")
              .groupBy("row").agg(F.min("near").alias("near")).withColumn("loose", F.lit(0)))
    state = (state.join(linked, "row", "left")
             .select("row", "shard", F.coalesce("near", "row").alias("near"), F.coalesce("loose", F.lit(1)).alias("loose")).checkpoint())
    sizes = {r.shard: r["count"] for r in state.groupBy("shard").count().collect()}
    sizes = [sizes.get(s, 0) for s in range(shards)]
    total = sum(sizes)
    blocks = total // (BLOCK_ROWS * shards) + 1
    state = state.withColumn("block", F.pmod(F.xxhash64("near", F.lit(-1)), F.lit(blocks)))
    # Numbers run inside blocks of bounded size; what lies before a block comes from the few block counts.
    within = Window.partitionBy("shard", "loose", "block").orderBy("near", "row")
    before = Window.partitionBy("shard").orderBy("loose", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (state.groupBy("shard", "loose", "block").count()
              .select("shard", "loose", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    state = (state.withColumn("number", F.row_number().over(within) - 1).join(starts, ["shard", "loose", "block"])
             .select("row", "shard", (F.col("start") + F.col("number")).alias("slot")))
    shares = [total // shards + (s < total % shards) for s in range(shards)]
    over, free = ([max(0, d) for d in ds] for ds in ([a - b for a, b in zip(sizes, shares)], [b - a for a, b in zip(sizes, shares)]))
    everyone = list(range(shards))
    shift = [o - d for o, d in zip([0, *accumulate(over)], shares)]
    number = F.col("slot") + F.element_at(F.array(*map(F.lit, shift)), F.col("shard") + 1)
    filled = list(accumulate(free))
    target = _pick(number, filled, everyone)
    slot = number + F.element_at(F.array(*(F.lit(s - f + n) for s, f, n in zip(sizes, filled, free))), target + 1)
    stays = F.col("slot") < F.element_at(F.array(*map(F.lit, shares)), F.col("shard") + 1)
    return state.select("row", F.when(stays, F.col("shard")).otherwise(target).cast("int").alias("shard"),
                        F.when(stays, F.col("slot")).otherwise(slot).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Put every document into a shard, copies of a text together.

    Size is that of the UTF-8 text and eight bytes more.  A null text counts as
    empty and is linked with nothing.  Every row is placed, repeated rows and those
    with a null or repeated ``doc_id`` too."""
    work_root(spark)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = (spark.read.parquet(table_path(folder, "documents"))
            .select("doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.when(F.col("text").isNotNull(), F.struct(F.xxhash64("text"), F.crc32(text), F.length(text))).alias("text_key"),
                    F.monotonically_increasing_id().alias("row")).checkpoint())
    links = copy_links(rows, shards).checkpoint()
    placed = settle(propagate(rows, links, shards), links, shards)
    return rows.join(placed, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
