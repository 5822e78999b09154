"""A keyed table maintained by appended micro-batches.

Each micro-batch lands its winners (last write per key, with the order
columns) as one part, replacing that part if the batch is replayed after a
failure.  The current table is the last write per key over all parts, by the
same total order, so batch sizes, boundaries, replays and restarts never
change it: a later batch replaces a stored row only when its write is later.
A base snapshot (an existing store) is one more part whose rows rank below
every topic write.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tributary.operators.keyed import last_write
from tributary.schemas import RECORD_SCHEMA, VALUE_FIELDS

ORDER = ("_rank", "timestamp", "partition", "offset")
PART = "_batch"
# Columns of a landed part, so that a table without rows can be read too.
PART_SCHEMA = T.StructType([
    *RECORD_SCHEMA.fields,
    T.StructField("written_at", T.TimestampType()),
    T.StructField("_rank", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField(PART, T.LongType()),
])


def _write_part(df: DataFrame, table: str, part_id: int) -> None:
    (df.withColumn(PART, F.lit(part_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(table))


def upsert_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Land one micro-batch of decoded rows: its last write per e-mail."""
    winners = last_write(rows.withColumn("_rank", F.lit(1)), "email", order=ORDER,
                         values=VALUE_FIELDS, keep_order=True)
    winners = winners.withColumn("written_at", F.col("timestamp"))
    _write_part(winners.select("email", *VALUE_FIELDS, "written_at", *ORDER), table, batch_id)


def load_base(store: DataFrame, table: str) -> None:
    """Land an existing store as the base part (ranks below the topic)."""
    base = store.select("email", *VALUE_FIELDS, "written_at",
                        F.lit(0).alias("_rank"), F.col("written_at").alias("timestamp"),
                        F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"))
    _write_part(base, table, -1)


def _latest_snapshot(spark: SparkSession, table: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{table}_snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [int(st.getPath().getName()[len("upto="):]) for st in fs.listStatus(root)
            if st.getPath().getName().startswith("upto=") and fs.exists(st.getPath().suffix("/_SUCCESS"))]
    return max(done) if done else None


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows to merge: the newest snapshot plus the parts landed after it
    (found by partition pruning on the batch id), or all parts."""
    parts = spark.read.schema(PART_SCHEMA).parquet(table)
    upto = _latest_snapshot(spark, table)
    if upto is None:
        return parts.drop(PART)
    snapshot = spark.read.parquet(f"{table}_snapshots/upto={upto}")
    return snapshot.unionByName(parts.where(F.col(PART) > upto).drop(PART))


def read_keyed(spark: SparkSession, table: str, with_written_at: bool = False) -> DataFrame:
    """The current keyed table: last write per e-mail over all parts."""
    values = (*VALUE_FIELDS, "written_at") if with_written_at else VALUE_FIELDS
    return last_write(current_rows(spark, table), "email", order=ORDER, values=values)


def compact_keyed(spark: SparkSession, table: str, upto: int | None = None) -> int:
    """Write the current table (with its order columns) as a snapshot of
    every part landed so far (the last one is ``upto``, if the caller knows);
    later reads merge only the snapshot and the newer parts.  Parts are never
    deleted, a snapshot that did not finish has no ``_SUCCESS`` and is ignored,
    and one that is there already is kept.  Returns the last batch id covered."""
    if upto is None:
        upto = spark.read.schema(PART_SCHEMA).parquet(table).agg(F.max(PART)).first()[0]
    if upto is not None and _latest_snapshot(spark, table) != upto:
        rows = last_write(current_rows(spark, table), "email", order=ORDER,
                          values=(*VALUE_FIELDS, "written_at"), keep_order=True)
        (rows.select("email", *VALUE_FIELDS, "written_at", *ORDER)
         .write.mode("overwrite").parquet(f"{table}_snapshots/upto={upto}"))
    return upto
