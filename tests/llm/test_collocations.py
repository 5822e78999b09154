import os
import random
import re
from collections import Counter

import pytest

from tributary.llm.collocations import _WEAKEST_CUT, collocations


def plain_collocations(docs, least, longest, top, inside):
    """Counts all phrases, then scores and compares them one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for i in range(len(words)) for k in range(1, longest + 1) if i + k <= len(words))
    often = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    covered = Counter()
    for (lang, *words), n in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i:i + k])
                covered[part] = max(covered[part], n)
    rows = []
    for (lang, *words), a in often.items():
        if 100 * covered[(lang, *words)] < inside * a:
            n = totals[lang]
            cuts = [(1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.append((lang, " ".join(words), a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], n, score))
    out = []
    for lang in totals:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        out += [(lang, rank, *r[1:]) for rank, r in enumerate(own, 1)]
    return sorted(out)


@pytest.mark.parametrize("options", [(3, 5, 2000, 100), (2, 3, 7, 60), (5, 2, 50, 100)])
def test_random_texts(spark, options):
    rng = random.Random(7)
    vocabulary = ["the", "The", "cat", "of", "É", "é", "x\x1cy", "well-known", "a", "b", "c"]
    docs = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"])
                                                          for _ in range(rng.randint(0, 60)))) for _ in range(120)]
    docs += [("en", None), ("en", ""), ("de", "..!"), *docs[:30]]
    df = spark.createDataFrame([(*d, 1, "made up") for d in docs], "lang string, text string, n int, word string").repartition(4)
    want = plain_collocations(docs, *options)
    assert sorted(map(tuple, collocations(df, *options).collect())) == want
    assert len(want) > 10


def test_landed_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    docs = spark.read.parquet(path)
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], 20, 5, 500, 100)
    assert sorted(map(tuple, collocations(docs, 20, 5, 500).collect())) == want and want


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_beyond_64_bits(spark):
    n, total, left, right = 3 * 10**12, 7 * 10**14 + 1, 5 * 10**12 + 3, 4 * 10**12 + 1
    row = spark.createDataFrame([(n, total, [left], [right], 2)], "n long, total long, firsts array<long>, lasts array<long>, size int")
    assert row.selectExpr(f"{_WEAKEST_CUT}.score").first()[0] == 1000 * n * total // (left * right)
