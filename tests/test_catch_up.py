import pytest
from pyspark.sql import functions as F

from tests.conftest import data, rows_of, sql_rows
from tributary.plans import catch_up
from tributary.sources.api import final_answers


def test_failed_tries_are_followed_by_later_ones(spark):
    tries = [(1, 1, None, None), (1, 2, 503, "busy"), (1, 3, 200, "a"), (1, 4, 200, "late"), (2, 1, 404, "none"), (2, 2, 200, "x"),
             (3, 1, 429, "slow"), (3, 2, None, None), (4, 1, 200, None)]
    rows = final_answers(spark.createDataFrame(tries, "request_id long, attempt int, status int, body string")).collect()
    assert {tuple(r) for r in rows} == {(1, 200, "a", 3), (2, 404, "none", 1), (3, None, None, 2), (4, 200, None, 1)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_landed_answers_match_sql(spark, name):
    assert rows_of(catch_up.api_fetch(spark, data(name))) == sql_rows(data(name), catch_up.API_FETCH_SQL)
