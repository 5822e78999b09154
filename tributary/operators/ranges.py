"""Range joins expressed as equi-joins on buckets.

Matching points to ``[start, end)`` ranges with only an inequality makes
Spark compare every point with every range of its key.  Cutting the number
line into buckets and exploding each range into the buckets it covers turns
the match into an equi-join on (key, bucket) plus a filter, so each point meets
only the few ranges near it."""

from pyspark.sql import DataFrame, functions as F


def points_in_ranges(points: DataFrame, ranges: DataFrame, keys: list[str], point_col: str,
                     start_col: str, end_col: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Pairs of (point row, range row) with ``start <= point < end`` and equal ``keys``."""
    w = F.lit(bucket_width)
    exploded = ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(start_col) / w),
                                        F.floor((F.col(end_col) - 1) / w))))
    pts = points.withColumn("_bucket", F.floor(F.col(point_col) / w))
    joined = pts.join(exploded, [*keys, "_bucket"])
    return joined.where((F.col(point_col) >= F.col(start_col)) & (F.col(point_col) < F.col(end_col))).drop("_bucket")
