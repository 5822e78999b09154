import os
from collections import Counter, defaultdict

import pytest

from tributary.llm import sharding


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_even_shards_that_keep_copies_together(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = sharding.document_shards(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = defaultdict(Counter)
    for r in rows:
        if r.size > 8:
            groups[r.size, r.text_crc32][r.shard] += 1
    copied = [g for g in groups.values() if g.total() > 1]
    # Share of copies that lie with most of their group; at random it would be near a half.
    assert sum(max(g.values()) for g in copied) / sum(g.total() for g in copied) > 0.85


def test_fewer_rows_than_shards(spark):
    rows = spark.range(3).select(("id"), "id").toDF("row", "same").select("row", "row").toDF("row", "x").select("row")
    links = spark.createDataFrame([(2, 0)], "row long, other long")
    placed = sharding.settle(sharding.propagate(rows, links, 5), links, 5).collect()
    assert sorted(r.shard for r in placed) == [0, 1, 2] and {r.slot for r in placed} == {0}


def shards_of(spark, sizes, shards=24):
    """Shards of made-up groups of equal texts, by group."""
    keys = [group for group, size in enumerate(sizes) for _ in range(size)]
    rows = spark.createDataFrame([(n, k) for n, k in enumerate(keys)], "row long, text_key long").repartition(4).checkpoint()
    links = sharding.copy_links(rows, shards).checkpoint()
    placed = {r.row: r.shard for r in sharding.settle(sharding.propagate(rows, links, shards), links, shards).collect()}
    counts = Counter(placed.values())
    assert len(placed) == len(keys) and max(counts.values()) - min(counts[s] for s in range(shards)) <= 1
    found = defaultdict(Counter)
    for row, key in enumerate(keys):
        found[key][placed[row]] += 1
    return found


def test_a_group_that_fits_stays_in_one_shard(spark):
    found = shards_of(spark, [500, 900, 300, *[7] * 300] + [1] * 20_200)
    assert all(len(found[group]) == 1 for group in range(303))


def test_a_group_larger_than_a_shard_is_spread_over_few(spark):
    found = shards_of(spark, [8000, *[3] * 2000] + [1] * 10_000)
    assert len(found[0]) <= 11
    assert sum(len(found[group]) == 1 for group in range(1, 2001)) > 1900


def test_copies_without_any_single_rows(spark):
    found = shards_of(spark, [10] * 1000)
    assert sum(len(f) == 1 for f in found.values()) > 900
