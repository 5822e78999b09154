"""Landed input tables, one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.  Column pruning and filter pushdown
    reach the scan, so callers should select only what they use."""
    return spark.read.parquet(table_path(folder, name))
