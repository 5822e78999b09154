"""Type-2 profile history built from the topic, and change feeds over it."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators.ordered import change_versions, time_block
from tributary.plans.inputs import decoded
from tributary.schemas import VALUE_FIELDS
from tributary.workspace import work_root

# Width of the time blocks an e-mail's messages are split into while
# numbering versions; bounds the rows one task handles for a hot e-mail.
BLOCK_SECONDS = 3600


def profile_versions(spark: SparkSession, folder: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per version: a run of consecutive messages of one e-mail
    (ordered by timestamp, partition, offset) with equal values."""
    rows = decoded(spark, folder, keep=("topic", "partition", "offset", "timestamp")).where(
        F.col("email").isNotNull())
    order = ["timestamp", "partition", "offset"]
    # A row landed twice is one message: copies share e-mail and block, so
    # they are dropped inside the block shuffle rather than by a shuffle of their own.
    numbered = change_versions(rows, "email", order, time_block(F.col("timestamp"), block_seconds),
                               F.struct(*VALUE_FIELDS), unique_on=["topic", "partition", "offset"])
    first = F.min_by(F.struct(*VALUE_FIELDS), F.struct(*order))
    # Written once to the shared checkpoint folder: both sides of the join
    # below read it instead of re-deriving versions from the topic.
    work_root(spark)
    versions = (numbered.groupBy("email", "version")
                .agg(first.alias("_v"), F.min("timestamp").alias("valid_from"),
                     F.count(F.lit(1)).alias("messages"))).checkpoint()
    # The next version's start closes this one: an equi-join on
    # (email, version + 1) spreads a hot e-mail's versions over tasks.
    nxt = versions.select("email", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(nxt, ["email", "version"], "left")


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version of each person's profile with its validity."""
    v = profile_versions(spark, folder)
    return v.select("email", "version", *[F.col(f"_v.{c}").alias(c) for c in VALUE_FIELDS],
                    "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "messages")


def _with_previous(spark: SparkSession, folder: str) -> DataFrame:
    v = profile_versions(spark, folder).select("email", "version", "_v", "valid_from")
    prev = v.select("email", (F.col("version") + 1).alias("version"), F.col("_v").alias("_prev"))
    return v.where(F.col("version") > 1).join(prev, ["email", "version"])


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For each new version, the fields that differ from the previous one,
    in record order (NULL equals NULL, NaN equals NaN)."""
    pairs = _with_previous(spark, folder)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_v.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in VALUE_FIELDS]))
    return pairs.select("email", "version", F.col("valid_from").alias("changed_at"), changed.alias("changed_fields"))


def country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose country differs from the previous version's."""
    pairs = _with_previous(spark, folder)
    return (pairs.where(~F.col("_v.country").eqNullSafe(F.col("_prev.country")))
            .select("email", "version", F.col("_prev.country").alias("from_country"),
                    F.col("_v.country").alias("to_country"), F.col("valid_from").alias("moved_at")))
