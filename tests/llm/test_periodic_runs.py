import random

import pytest
from pyspark.sql import functions as F

from tributary.llm.periodic_runs import repeated_runs


def plain_runs(words):
    """Every maximal run, by trying all periods from the smallest."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, size, p) for (s, size), p in found.items())


def plain_collapse(words, runs):
    gone = {i for start, size, period in runs for i in range(start + period, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words over small vocabularies with repeated stretches put in."""
    rng = random.Random(3)
    for n in range(400):
        letters = "abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])]
        words = []
        while len(words) < rng.choice([5, 40, 300, 1500]):
            piece = [rng.choice(letters) for _ in range(rng.randint(1, rng.choice([3, 12, 90])))]
            words += (piece * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randint(1, 600)]
        yield " ".join(words)


def test_runs_equal_those_of_a_plain_search(spark):
    texts = [*made_up_texts(), None, "", " \n", "one", "no " * 5, "No no no no no no", "a\tb\n" * 4, "x\x1cy " * 6, "é " * 7 + "e", "w " * 30_000]
    rows = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "id int, text string, runs int")
    found = {r.id: r.found for r in rows.select("id", repeated_runs("text").alias("found")).collect()}
    assert len(found) == len(texts)
    repeated = 0
    for n, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        assert [tuple(r) for r in found[n].runs] == want, (n, text)
        assert found[n].collapsed == plain_collapse(words, want)
        repeated += len(want)
    assert repeated > 500


@pytest.mark.parametrize("period", [5, 64, 1000])
def test_long_texts(spark, period):
    rng = random.Random(period)
    ahead, unit = ([str(rng.random()) for _ in range(n)] for n in (20_000, period))
    text = " ".join(ahead + unit * 5 + ahead[:7])
    row = spark.range(1).select(repeated_runs(F.lit(text)).alias("found")).first().found
    assert [tuple(r) for r in row.runs] == [(20_000, 5 * period, period)]
    assert row.collapsed == " ".join(ahead + unit + ahead[:7])


def test_no_rows(spark):
    assert spark.createDataFrame([], "text string").select(repeated_runs("text")).collect() == []
