"""The Kneser-Ney model against a plain-Python count of the same small texts."""

import math
import re
from collections import Counter

import pytest

from tributary.llm import language_model

# Made up for the test, odd rows included.
TEXTS = ["the cat sat on the mat", "the cat sat", "The dog sat on a mat\nand the cat", "", None, " \t ",
         "the cat sat on the mat", "a a a a b", "é\x0bè the", "one two three four five six seven eight"]
NEW = ["the cat ran", None, "zebra", "the dog sat on the mat"]


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [*words, "</s>"]


def plain_model(texts):
    pairs = Counter(p for t in texts for p in zip(["<s>", *tokens(t)], tokens(t)))
    count = Counter(w for t in texts for w in tokens(t))
    left = Counter()
    for (a, _), c in pairs.items():
        left[a] += c
    follows = Counter(b for _, b in pairs)
    of = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    pair_cut, word_cut = (language_model.discounts(of(c)) for c in (pairs, follows))
    spare = sum(word_cut[min(c, 3)] for c in follows.values()) / len(pairs)

    def probability(a, b):
        single = max(follows[b] - word_cut[min(follows[b], 3)], 0) / len(pairs) + spare / (len(count) + 1)
        if not left[a]:
            return single
        spared = sum(pair_cut[min(c, 3)] for (x, _), c in pairs.items() if x == a) / left[a]
        return max(pairs[a, b] - pair_cut[min(pairs[a, b], 3)], 0) / left[a] + spared * single

    return probability, count


def test_scores_match_a_plain_count(spark):
    model = language_model.fit(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    probability, count = plain_model(TEXTS)
    total, kinds = sum(count.values()), len(count)
    assert (model.tokens, model.distinct) == (total, kinds)
    rows = (spark.createDataFrame(list(enumerate(TEXTS + NEW)), "id int, text string")
            .select("id", model.score("text").alias("r")).select("id", "r.*").collect())
    assert len(rows) == len(TEXTS + NEW)
    for row in rows:
        own = tokens((TEXTS + NEW)[row.id])
        assert (row.n_tokens, row.n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own))
        assert row.score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *own], own)), rel=1e-6)


def test_probabilities_add_up_to_one(spark):
    probability, count = plain_model(TEXTS)
    for before in ("the", "<s>", "never-seen"):
        assert sum(probability(before, w) for w in [*count, "any unseen word"]) == pytest.approx(1)


def test_a_model_of_nothing_scores_everything_alike(spark):
    model = language_model.fit(spark.createDataFrame([], "text string"))
    row = spark.createDataFrame([("a b",)], "text string").select(model.score("text").alias("r")).first().r
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
