"""Learned fill-ins meet their quality bars on held-out e-mails."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from tributary.plans import models
from tributary.plans.inputs import current_profiles

FOLDER = data("sf0.01")


def _accuracy(pred, truth, predicted, actual):
    rows = pred.where("is_holdout").join(truth, "email").where(F.col(actual).isNotNull())
    return rows.agg(F.avg((F.col(predicted) == F.col(actual)).cast("double"))).first()[0]


def test_gender_from_name(spark):
    pred = models.gender_from_name(spark, FOLDER)
    assert pred.where((F.col("probability_male") >= 0.5) != (F.col("predicted_gender") == "male")).count() == 0
    truth = current_profiles(spark, FOLDER).where(F.col("gender").isin("male", "female")).select("email", "gender")
    assert _accuracy(pred, truth, "predicted_gender", "gender") >= 0.90


def test_country_from_coordinates(spark):
    pred = models.country_from_coordinates(spark, FOLDER)
    truth = current_profiles(spark, FOLDER).select("email", "country")
    assert _accuracy(pred, truth, "predicted_country", "country") >= 0.85
    share = pred.agg(F.avg(F.col("is_holdout").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_location_clusters(spark):
    out = models.location_clusters(spark, FOLDER, k=8)
    assert out.select("cluster").distinct().count() <= 8
    assert out.count() == out.select("email").distinct().count()


@pytest.mark.parametrize("name", ["gender_from_name", "country_from_coordinates", "location_clusters"])
def test_profiles_are_worked_out_once(spark, monkeypatch, name):
    read = spark.sparkContext.accumulator(0)

    def count(email: str) -> str:
        read.add(1)
        return email

    counted = F.udf(count).asNondeterministic()
    people = current_profiles(spark, FOLDER).checkpoint()
    monkeypatch.setattr(models, "current_profiles", lambda *_: people.withColumn("email", counted("email")))
    getattr(models, name)(spark, FOLDER)
    assert 0 < read.value <= people.count()
