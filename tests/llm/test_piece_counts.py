"""Piece counts against a greedy longest match that tries every length."""

import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np
from sentencepiece import SentencePieceProcessor

from tributary.llm import piece_counts


def greedy(word, vocabulary):
    """Pieces of a word, 0 if it cannot be spelled."""
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 0
        word, count = word[size:], count + 1
    return count


def lengths(automaton, words):
    data = np.frombuffer("".join(words).encode(), np.uint8)
    sizes = np.array([len(w.encode()) for w in words], np.int64)
    return automaton.lengths(data, np.cumsum(sizes) - sizes, sizes).tolist()


def greedy_bytes(word, vocabulary):
    """The same where each byte is a piece too."""
    data, pieces, count = word.encode(), {piece.encode() for piece in vocabulary}, 0
    longest = max(map(len, pieces), default=1)
    while data:
        size = next((n for n in range(min(longest, len(data)), 0, -1) if data[:n] in pieces), 1)
        data, count = data[size:], count + 1
    return count


@pytest.mark.parametrize("few", [0, 2, 64])  # words read side by side, both ways, and one by one
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abcé", min_size=1, max_size=5), max_size=12), st.lists(st.text("abcéd", min_size=1, max_size=12), min_size=1, max_size=6))
def test_same_counts_as_trying_every_length(few, pieces, words):
    piece_counts.FEW = few
    assert lengths(piece_counts.PieceAutomaton(pieces), words) == [greedy(w, set(pieces)) for w in words]
    assert lengths(piece_counts.PieceAutomaton(pieces, "b"), words) == [greedy("b" + w, set(pieces)) for w in words]
    assert lengths(piece_counts.PieceAutomaton(pieces, byte_pieces=True), words) == [greedy_bytes(w, pieces) for w in words]


def test_very_long_word():
    automaton = piece_counts.PieceAutomaton(["abc", "ab", "c"], byte_pieces=True)
    started = time.monotonic()
    assert lengths(automaton, ["abcab" * 400_000, "ab"]) == [800_000, 1]
    assert time.monotonic() - started < 10


def test_texts_with_a_public_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    vocabulary = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    # Made up for the test, odd rows included.
    texts = ["Hello wonderful World", None, "", " \n", "unbelievably 日本語 \U0001f469x", "a" * 9000, "the the the", "the the the"]
    found = (spark.createDataFrame(list(enumerate(texts)), "id int, text string")
             .select("id", piece_counts.sentence_pieces(path).count_pieces("text").alias("r")).select("id", "r.*").collect())
    assert len(found) == len(texts)
    for row in found:
        own = [greedy_bytes("▁" + w, vocabulary) for w in (texts[row.id] or "").split()]
        assert (row.n_pieces, row.n_words, row.n_unknown) == (sum(own), len(own), 0)
