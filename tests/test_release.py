"""Released profiles against the rule counted by hand and in plain Python."""

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data, rows_of
from tributary.plans.inputs import current_profiles, decoded
from tributary.plans.release import anonymous_profiles, release_levels


def expected(people, k):
    """Rows of (country, city, gender, messages) released level by level."""
    out, left = [], people
    for level, shown in ((1, (0, 1, 2)), (2, (0, 2)), (3, (0,))):
        seen = lambda p: tuple(p[i] if i in shown else None for i in range(3))
        often = Counter(map(seen, left))
        out += [(level, *seen(p), p[3]) for p in left if often[seen(p)] >= k]
        left = [p for p in left if often[seen(p)] < k]
    return sorted(out, key=repr)


def test_levels_by_hand(spark):
    rows = spark.createDataFrame(
        [("A", "x", "f", 10), ("A", "y", "f", 6), ("A", "z", "f", 4), ("A", "x", None, 9), ("A", None, "m", 1), ("B", "x", "f", 9)],
        "country string, city string, gender string, profiles long")
    got = {(r.country, r.city, r.gender): r.level for r in release_levels(rows, 10).collect()}
    assert got == {("A", "x", "f"): 1, ("A", "y", "f"): 2, ("A", "z", "f"): 2, ("A", "x", None): 3, ("A", None, "m"): 3, ("B", "x", "f"): None}


def test_released_rows(spark):
    for folder, k in ((data("odd"), 2), (data("sf0.001"), 10)):
        messages = Counter(r.email for r in decoded(spark, folder, unique=True).select("email").collect())
        people = [(r.country, r.city, r.gender, messages[r.email]) for r in current_profiles(spark, folder).collect()]
        got = anonymous_profiles(spark, folder, k)
        assert rows_of(got) == expected(people, k)
        shown = got.groupBy("level", "country", "city", "gender").count()
        assert shown.where(F.col("count") < k).isEmpty()
