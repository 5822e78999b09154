"""Blocked ordered scans equal the plain per-key scan, hot keys included."""

import datetime
import random

from pyspark.sql import functions as F

from tributary.operators.ordered import change_versions, offset_block, previous_high_water, time_block

T0 = datetime.datetime(2025, 1, 1)


def random_rows(seed=1, n=3000):
    # Made-up messages: one hot key with most rows, spread over many hours.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"
        ts = T0 + datetime.timedelta(seconds=rnd.randint(0, 20 * 3600))
        value = rnd.choice(["a", "b", None])
        rows.append((key, ts, rnd.randint(0, 3), i, value))
    return rows


def test_change_versions_matches_plain_scan(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o long, v string")
    got = change_versions(df, "k", ["ts", "p", "o"], time_block(F.col("ts"), 600), F.struct("v"))
    got = {(r.k, r.o): r.version for r in got.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        version, prev = 0, object()
        for r in ordered:
            if r[4] != prev:
                version += 1
            prev = r[4]
            want[(key, r[3])] = version
    assert got == want


def test_previous_high_water_matches_plain_scan(spark):
    rnd = random.Random(5)
    rows = [("t", rnd.randint(0, 2), o, T0 + datetime.timedelta(seconds=rnd.randint(0, 10_000)))
            for o in range(2000)]
    rows += rows[:50]  # rows landed twice
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    got = previous_high_water(df, ["topic", "partition"], "offset", offset_block(F.col("offset"), 64), "ts",
                              unique_on=["offset"])
    got = {(r.partition, r.offset): r.high_water for r in got.collect()}
    assert len(got) == 2000
    for p in range(3):
        best = None
        for _, _, o, ts in sorted({r for r in rows if r[1] == p}, key=lambda r: r[2]):
            assert got[(p, o)] == best
            best = ts if best is None else max(best, ts)


def test_frequent_items_bounds(spark):
    from tributary.operators.sketches import frequent_items

    # Made-up keys: a few heavy ones and a long tail, over many partitions.
    rnd = random.Random(3)
    keys = [f"h{rnd.randint(0, 4)}" if rnd.random() < 0.3 else f"t{rnd.randint(0, 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(k,) for k in keys], "email string").repartition(7)
    k = 50
    est = {r.email: r.est for r in frequent_items(df, "email", k).collect()}
    truth = {}
    for key in keys:
        truth[key] = truth.get(key, 0) + 1
    n = len(keys)
    for key, c in truth.items():
        e = est.get(key, 0)
        assert c - n / (k + 1) <= e <= c
        if c > n / (k + 1):
            assert key in est
