import os

import numpy as np
import pytest

from tributary.llm.vector_groups import embedding_groups, vector_groups


def plain_groups(rows, least=0.9):
    """Links and smallest reachable id by comparing all pairs."""
    good = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = np.eye(len(rows), dtype=bool)
    for i in good:
        for j in good:
            if len(rows[i][1]) == len(rows[j][1]):
                a, b = (np.array(rows[k][1], float) / np.abs(rows[k][1]).max() for k in (i, j))
                near[i, j] = i == j or a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= least
    reach = near
    while ((wider := reach @ reach) != reach).any():
        reach = wider
    out = []
    for i, (vec_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in np.flatnonzero(reach[i]) if rows[j][0] is not None]
        first = min(ids, default=None)
        out.append((vec_id, int(near[i].sum()) - 1, first, vec_id == first))
    return sorted(out, key=repr)


def found_groups(df, **options):
    return sorted(map(tuple, vector_groups(df, **options).collect()), key=repr)


@pytest.mark.parametrize("tile", [2048, 7])
def test_groups_equal_those_of_all_pairs(spark, tile):
    """Chains of near copies around random vectors, cut into many tiles."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 20))
    rows = [(int(n), (base[n % 12] + rng.normal(size=20) * rng.choice([0, 0.2, 0.4])).tolist()) for n in rng.permutation(150)]
    rows += [(900, rows[0][1]), (None, rows[1][1]), (901, [1e200 * x for x in rows[2][1]]), (5, rows[3][1])]
    rows += [(910 + k, v) for k, v in enumerate([None, [], [0.0] * 20, [None, *[1.0] * 19], [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 4.0], [-1.0, 2.0]])]
    df = spark.createDataFrame([(*r, "made up") for r in rows], "vec_id long, embedding array<double>, member string").repartition(5)
    want = plain_groups(rows)
    assert found_groups(df, tile=tile) == want
    assert len({w[2] for w in want}) < 100 and any(w[1] == 0 for w in want)


def test_no_rows(spark):
    assert found_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")) == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landed_embeddings(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_groups(spark, folder).collect()), key=repr) == plain_groups(rows)
