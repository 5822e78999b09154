"""Table writers: versioned snapshots and day-partitioned loads."""

from pyspark.sql import DataFrame, SparkSession, functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file, for callers that wrote it themselves; fine if it is gone."""
    p, fs = _fs(spark, path)
    fs.delete(p, False)


def finished_files(spark: SparkSession, folders: str) -> list[tuple[str, int]]:
    """Path and size of each Parquet file in the folders that match a pattern and
    whose write finished (``_SUCCESS``)."""
    def matching(name: str) -> list:
        p, fs = _fs(spark, f"{folders}/{name}")
        return list(fs.globStatus(p) or [])

    done = {status.getPath().getParent().toString() for status in matching("_SUCCESS")}
    found = [(status.getPath().toString(), status.getLen()) for status in matching("*.parquet")]
    return [(path, size) for path, size in found if path.rpartition("/")[0] in done]


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write finished (``_SUCCESS``)."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def write_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a table.  Earlier versions are
    left untouched, so readers keep the old table until the new one has
    committed; a failed write leaves no ``_SUCCESS`` and is never read."""
    versions = committed_versions(spark, table_dir)
    path = f"{table_dir}/v={(versions[-1] + 1) if versions else 0}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(f"{table_dir}/v={versions[-1]}")


def overwrite_partitions(df: DataFrame, path: str, column: str, loaded: DataFrame | None = None) -> None:
    """Replace only the ``column`` partitions present in ``df``; all others
    stay as they are.  Loading a partition twice gives the same table.

    ``loaded`` lists further ``column`` values to replace.  One without rows
    in ``df`` gets a single row that is NULL in all other columns, so nothing
    of an earlier load stays; ``read_partitions`` leaves such rows out.

    Rows are clustered by ``column`` so each task writes few files, and Spark
    splits large partitions and joins small ones by their measured size."""
    if loaded is not None:
        empty = loaded.select(column).distinct().join(df.select(column), column, "left_anti")
        df = df.unionByName(empty, allowMissingColumns=True)
    (df.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """What was landed from ``df``, with its schema; empty if no row was."""
    landed = df.sparkSession.read.schema(df.schema).parquet(path)
    return landed.dropna("all", subset=[c for c in landed.columns if c != column])
