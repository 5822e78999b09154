"""Learned fill-ins for missing profile fields, trained with Spark ML.

Each model holds out a fixed 20% of e-mails, chosen by a hash of the e-mail
(never by label), trains on the rest, and is saved with its holdout accuracy
next to the predictions, so a run can be audited and reused.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tributary.plans.inputs import current_profiles
from tributary.plans.keyed_reports import parse_names
from tributary.workspace import new_run_dir, work_root

log = logging.getLogger(__name__)

HOLDOUT_BUCKETS, HOLDOUT_SEED = 5, 7


def is_holdout(email: Column) -> Column:
    """A fixed fifth of e-mails, independent of any label."""
    return F.pmod(F.xxhash64(F.lit(HOLDOUT_SEED), email), F.lit(HOLDOUT_BUCKETS)) == 0


def _saved(model, run: str):
    """Save the fitted pipeline and return it loaded back.  Predictions come
    from the saved model, and the loaded copy carries no training summary
    (which holds a reference to the session that tasks cannot serialise)."""
    model.write().overwrite().save(f"{run}/model")
    return PipelineModel.load(f"{run}/model")


def _once(rows: DataFrame) -> DataFrame:
    """Rows that training, scoring and measuring read again and again, worked out
    once: without this each pass would decode the whole topic anew."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def _save_metrics(spark: SparkSession, run: str, accuracy: float, holdout_rows: int) -> None:
    spark.createDataFrame([(float(accuracy), int(holdout_rows))], "holdout_accuracy double, holdout_rows long") \
        .write.mode("overwrite").parquet(f"{run}/metrics")
    log.info("model saved to %s: holdout accuracy %.4f on %d rows", run, accuracy, holdout_rows)


def _land(spark: SparkSession, predictions: DataFrame, run: str) -> DataFrame:
    """Write the predictions next to the model and return them as read back,
    so callers get a short lineage instead of the whole training plan."""
    predictions.write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def _holdout_accuracy(scored: DataFrame, truth: str, predicted: str) -> tuple[float, int]:
    row = (scored.where(F.col("is_holdout") & F.col(truth).isNotNull())
           .agg(F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n"))
           .first())
    return (row["acc"] or 0.0), row["n"]


def gender_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Predict gender from title and first name (hashed tokens: the title,
    the first name and its last two and three letters, into a logistic
    regression); fills profiles whose gender is missing."""
    run = new_run_dir(spark, "gender_from_name")
    named = parse_names(current_profiles(spark, folder)).where(F.col("well_formed"))
    title, first = F.lower(F.trim("title")), F.lower(F.col("first_name"))
    tokens = F.array(F.concat(F.lit("t="), title), F.concat(F.lit("f="), first),
                     F.concat(F.lit("s2="), F.substring(first, -2, 2)),
                     F.concat(F.lit("s3="), F.substring(first, -3, 3)))
    label = F.when(F.col("gender") == "male", 1.0).when(F.col("gender") == "female", 0.0)
    rows = _once(named.select("email", tokens.alias("_tokens"), label.alias("_label"),
                              is_holdout(F.col("email")).alias("is_holdout")))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << 18),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001, maxIter=30),
    ])
    model = _saved(pipeline.fit(rows.where(~F.col("is_holdout") & F.col("_label").isNotNull())), run)
    scored = model.transform(rows).withColumn("probability_male", vector_to_array("probability")[1])
    scored = scored.withColumn(
        "predicted_gender", F.when(F.col("probability_male") >= 0.5, "male").otherwise("female"))
    truth = scored.withColumn("_truth", F.when(F.col("_label") == 1.0, "male").when(F.col("_label") == 0.0, "female"))
    acc, n = _holdout_accuracy(truth, "_truth", "predicted_gender")
    _save_metrics(spark, run, acc, n)
    return _land(spark, scored.select("email", "predicted_gender", "probability_male", "is_holdout"), run)


def _points(spark: SparkSession, folder: str) -> DataFrame:
    p = current_profiles(spark, folder)
    lat, lon = F.col("latitude"), F.col("longitude")
    inf = F.lit(float("inf")).cast("float")
    ok = (~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) != inf) & (F.abs(lon) != inf)
          & lat.between(-90, 90) & lon.between(-180, 180))
    return p.where(ok)


def country_from_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Predict country from latitude and longitude with a random forest."""
    run = new_run_dir(spark, "country_from_coordinates")
    rows = _once(_points(spark, folder).select(
        "email", "country", F.col("latitude").cast("double").alias("_lat"),
        F.col("longitude").cast("double").alias("_lon"), is_holdout(F.col("email")).alias("is_holdout")))
    train = rows.where(~F.col("is_holdout") & F.col("country").isNotNull())
    indexer = StringIndexer(inputCol="country", outputCol="_label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=["_lat", "_lon"], outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=20, maxDepth=12,
                               maxBins=256, seed=11),
        IndexToString(inputCol="prediction", outputCol="predicted_country", labels=indexer.labels),
    ])
    model = _saved(pipeline.fit(train), run)
    scored = model.transform(rows)
    acc, n = _holdout_accuracy(scored, "country", "predicted_country")
    _save_metrics(spark, run, acc, n)
    return _land(spark, scored.select("email", "predicted_country", "is_holdout"), run)


def location_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Group current profiles into ``k`` regions by k-means on their
    coordinates, for regional routing of updates."""
    run = new_run_dir(spark, "location_clusters")
    rows = _once(_points(spark, folder).select("email", "latitude", "longitude"))
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="_features").transform(rows)
    fitted = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=3).fit(assembled)
    fitted.write().overwrite().save(f"{run}/model")
    model = KMeansModel.load(f"{run}/model")
    centers = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, center_latitude double, center_longitude double")
    clustered = model.transform(assembled).select("email", "cluster", "latitude", "longitude")
    # k rows: the cluster centres, broadcast by construction.
    return _land(spark, clustered.join(F.broadcast(centers), "cluster"), run)
