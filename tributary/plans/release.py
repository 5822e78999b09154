"""Releases of profile data for analysis, without what identifies a person."""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tributary.operators.keyed import WRITE_ORDER
from tributary.plans.inputs import decoded
from tributary.workspace import new_run_dir

TRAITS = ("country", "city", "gender")


def release_levels(combinations: DataFrame, k: int) -> DataFrame:
    """The level at which each combination of traits may be shown.

    ``combinations`` has the three traits and ``profiles``, how many share
    them.  Level 1 shows all three, level 2 country and gender, level 3 the
    country; each only where at least ``k`` of the profiles that no earlier
    level shows share what is shown.  NULL: withheld.  The sums run over
    combinations, not profiles, so a country with most people stays small."""
    left = combinations.withColumn("level", F.when(F.col("profiles") >= k, 1))
    for level, shared in ((2, ("country", "gender")), (3, ("country",))):
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("profiles"))).over(Window.partitionBy(*shared))
        left = left.withColumn("_waiting", waiting).withColumn(
            "level", F.coalesce("level", F.when(F.col("_waiting") >= k, level)))
    return left.drop("_waiting", "profiles")


def anonymous_profiles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Current profiles with their number of messages, each with as much of
    country, city and gender as at least ``k`` released profiles share; the
    rest is withheld.  No other field of a person is released."""
    latest = F.max_by(F.struct(*TRAITS), F.struct(*WRITE_ORDER))
    people = (decoded(spark, folder, unique=True).where(F.col("email").isNotNull())
              .groupBy("email").agg(latest.alias("_last"), F.count(F.lit(1)).alias("messages")))
    path = f"{new_run_dir(spark, 'anonymous_profiles')}/people"
    people.select("_last.*", "messages").write.parquet(path)
    people = spark.read.parquet(path)
    levels = release_levels(people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("profiles")), k)
    levels = levels.where(F.col("level").isNotNull()).toDF(*(f"_{c}" for c in TRAITS), "level")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS]
    return people.join(levels, same).select(
        "level", "country", F.when(F.col("level") == 1, F.col("city")).alias("city"),
        F.when(F.col("level") < 3, F.col("gender")).alias("gender"), "messages")
