"""Documents that hold benchmark items, found inside texts of any length.

The search is that of ``containment``: items divided by size, MinHash bands
over document windows of fitting length, and exact shingle containment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .arrays import broadcast_if_small
from .containment import find_contained


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item.
    Documents with the same text share their fate; null texts stay."""
    leaks = find_contained(documents, benchmark).select("text_hash").distinct().checkpoint()
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))  # so no name can clash
    return rows.join(broadcast_if_small(leaks), "text_hash", "left_anti").select("row.*")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and what share of each.
    Items of fewer than five words are no evidence and are not sought."""
    documents, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return find_contained(documents, benchmark).select("doc_id", "item_id", "containment")
