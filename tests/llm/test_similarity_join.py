"""Similarity groups against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm import similarity_join


def plain_groups(docs, width, percent):
    sets = {}
    for i, (_, text) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = frozenset(tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))) if words else frozenset()
    parent = list(range(len(docs)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_size = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for n, a in enumerate(by_size):
        for b in by_size[n + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                parent[find(a)] = find(b)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), smallest[find(i)]) for i, (d, _) in enumerate(docs))


def found_groups(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert found_groups(similarity_join.document_groups(spark, folder)) == plain_groups(docs, 3, 90)


def test_chains_of_edits_near_the_limit(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CELL_MEMBERS", 7)
    rng = random.Random(3)
    docs = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "Two WORDS"), (5, "one")]
    for family in range(5):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(40):
            docs.append((len(docs), " ".join(text)))
            for _ in range(rng.randrange(3)):  # drift, so the ends of a family are linked only through its middle
                text[rng.randrange(len(text))] = f"w{rng.randrange(400)}"
    for percent in (80, 90):
        df = spark.createDataFrame(docs, "doc_id int, text string").withColumnRenamed("x", "y")
        assert found_groups(similarity_join.similar_groups(df, 3, percent)) == plain_groups(docs, 3, percent)


def test_shingles_are_ordered_by_their_counts_in_all_texts(spark, tmp_path):
    """Each phrase is in 4 of 12,000 texts, so a part of them would seldom show that it is shared."""
    docs = spark.range(12_000).selectExpr("id as doc_id", """concat_ws(' ', transform(sequence(1, 10), i -> concat('own', id, '-', i)),
                                          transform(sequence(1, 10), i -> concat('phrase', id % 3000, '-', i)))""").toDF("doc_id", "text")
    counts = similarity_join.ShingleCounts(docs, 3, str(tmp_path), 3)
    rows = similarity_join._first_shingles(docs, 3, 80, counts).select("size", "first").collect()
    assert {r["size"] for r in rows} == {18}
    assert {n for r in rows for n in counts.get(np.frombuffer(r["first"], np.uint64)).tolist()} == {0}
    assert counts.table.bits == 3 and sum(len(counts.table.column(shard, "n")) for shard in range(8)) == 3000 * 8
    assert {n for shard in range(8) for n in counts.table.column(shard, "n").tolist()} == {4}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12), st.sampled_from([50, 80, 90]))
def test_search_finds_all_similar_sets(sets, percent):
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    expected = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if 100 * len(x & y) >= percent * len(x | y)}
    assert set(similarity_join.search(arrays, arrays, percent)) == expected


def test_forest_keeps_groups_with_one_link_per_member():
    forest = similarity_join._Forest()
    top = 2 ** 64 - 1
    for one in (7, 3, top, 9):
        for other in (9, 7, top, 3):
            forest.join(one, other)
    forest.join(5, 4)
    forest.join(6, 6)
    assert sorted(forest.links()) == [(3, 7), (3, 9), (3, top), (4, 5)]
