"""Ordered scans over keys that can be very hot.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key in one
task.  When one key holds a large share of all rows (a load-test account, a
topic partition) that task becomes the whole job.  These helpers split each
key into blocks of a monotone ordering column (a time bucket or an offset
range), run the window inside each block, and carry state between blocks with
a second, much smaller window over per-block summaries.  The result equals the
plain window, with task size bounded by the block width instead of the key.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F


def _block_window(keys, order):
    return Window.partitionBy(*keys, "_block").orderBy(*order)


def previous_high_water(df: DataFrame, keys: list[str], order_col: str, block: Column,
                        value_col: str, out_col: str = "high_water",
                        unique_on: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over earlier rows of the same key
    (ordered by ``order_col``), NULL for the first row.

    ``block`` must be monotone in ``order_col`` within a key.  ``unique_on``
    drops repeated rows first, inside the same shuffle as the scan."""
    rows = df.withColumn("_block", block).repartition(*[F.col(k) for k in keys], F.col("_block"))
    if unique_on:
        rows = rows.dropDuplicates([*keys, "_block", *unique_on])
    w = _block_window(keys, [order_col]).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(value_col).over(w))
    blocks = rows.groupBy(*keys, "_block").agg(F.max(value_col).alias("_block_max"))
    wb = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_block_max").over(wb)).drop("_block_max")
    out = rows.join(blocks, [*keys, "_block"], "left")
    return (out.withColumn(out_col, F.greatest(F.col("_in_block"), F.col("_before")))
            .drop("_block", "_in_block", "_before"))


def positions(df: DataFrame, keys: list[str], order_col: str, block: Column, out_col: str) -> DataFrame:
    """Number the rows of each key 0, 1, 2, ... by ``order_col``.  Rows that are
    equal in both are copies, of which one stays.  ``block`` must be monotone in
    ``order_col`` within a key."""
    rows = (df.withColumn("_block", block).repartition(*[F.col(k) for k in keys], F.col("_block"))
            .dropDuplicates([*keys, "_block", order_col]))
    blocks = rows.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(_block_window(keys, [order_col])) - 1
    return (rows.withColumn("_place", place).join(blocks, [*keys, "_block"])
            .withColumn(out_col, F.col("_before") + F.col("_place")).drop("_block", "_place", "_before"))


def change_versions(df: DataFrame, key: str, order: list[str], block: Column,
                    value: Column, out_col: str = "version", unique_on: list[str] | None = None) -> DataFrame:
    """Number runs of equal ``value`` per key in ``order``: version 1 starts at
    the first row, and every row whose ``value`` differs (NULL-safe) from the
    previous row's starts the next version.  ``unique_on`` drops repeated
    rows first, inside the same shuffle as the scan.

    Works block by block: inside a block a window gives each row's change
    flag and running count; per-block summaries (first and last value, inner
    change count) are then chained with a window over blocks only."""
    order_struct = F.struct(*[F.col(c) for c in order])
    rows = (df.withColumn("_block", block).withColumn("_v", value)
            .repartition(F.col(key), F.col("_block")))
    if unique_on:
        rows = rows.dropDuplicates([key, "_block", *unique_on])
    w = _block_window([key], order)
    prev = F.lag("_v").over(w)
    rows = rows.withColumn("_inner_flag", (prev.isNotNull() & ~prev.eqNullSafe(F.col("_v"))).cast("int"))
    rows = rows.withColumn("_inner_cum", F.sum("_inner_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = rows.groupBy(key, "_block").agg(
        F.min_by("_v", order_struct).alias("_first_v"),
        F.max_by("_v", order_struct).alias("_last_v"),
        F.sum("_inner_flag").alias("_inner_sum"))
    wb = Window.partitionBy(key).orderBy("_block")
    prev_last = F.lag("_last_v").over(wb)
    blocks = blocks.withColumn(
        "_first_flag", (prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first_v"))).cast("int"))
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum(F.col("_first_flag") + F.col("_inner_sum")).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    blocks = blocks.select(key, "_block", "_first_flag", "_before")
    out = rows.join(blocks, [key, "_block"])
    out = out.withColumn(out_col, (F.col("_before") + F.col("_first_flag") + F.col("_inner_cum")).cast("int"))
    return out.drop("_block", "_v", "_inner_flag", "_inner_cum", "_first_flag", "_before")


def time_block(ts: Column, width_seconds: int) -> Column:
    """Bucket of a timestamp: whole ``width_seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / (width_seconds * 1_000_000))


def offset_block(offset: Column, width: int) -> Column:
    """Bucket of an offset: whole ``width`` offsets."""
    return F.floor(offset / width)
