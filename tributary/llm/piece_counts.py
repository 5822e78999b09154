"""How many word pieces a text has, without building the pieces.

A word is cut greedily: at each place the longest vocabulary piece is taken.
Trying every length makes that quadratic in the word.  Here the vocabulary is a
trie whose nodes carry a failure link and the number of pieces that are settled
when the link is followed, so each byte of a word is read once.  All distinct
words of a chunk go through the automaton side by side, one byte at a time.
"""

import os
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.tables import table_path
from .words import WordReader

NOWHERE = -1
# Words are read side by side while there are more than this many, and one by one after that.
FEW = 64


class PieceAutomaton:
    """Counts greedy longest-match pieces over a vocabulary.  ``mark`` is put
    before each word, for vocabularies that mark the pieces that begin one.  With
    ``byte_pieces`` each byte is a piece too, so a character that no other piece
    has counts as its UTF-8 bytes and every word can be spelled."""

    def __init__(self, pieces: list[str], mark: str = "", byte_pieces: bool = False):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        single = [bytes([b]) for b in range(256)] if byte_pieces else []
        for piece in [piece.encode() for piece in pieces] + single:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = node > 0
        size = len(children)
        # Following a node's link settles `settled` pieces of what was read.
        link, settled = np.full(size, NOWHERE), np.zeros(size, np.int64)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children[parent].items():
                waiting.append(node)
                if whole[node]:
                    link[node], settled[node] = 0, 1
                    continue
                at, count = link[parent], settled[parent]
                while at != NOWHERE and byte not in children[at]:
                    at, count = link[at], count + settled[at]
                if at != NOWHERE:
                    link[node], settled[node] = children[at][byte], count
        # Pieces still to settle when a word ends at a node; NOWHERE if it has no cut.
        rest = np.zeros(size, np.int64)
        for start in range(1, size):
            at, count = start, 0
            while at > 0:
                at, count = link[at], count + settled[at]
            rest[start] = NOWHERE if at == NOWHERE else count
        edges = sorted((node << 8 | byte, child) for node, own in enumerate(children) for byte, child in own.items())
        self.edges, self.targets = (np.array(x, np.int64) for x in zip(*edges)) if edges else (np.full(1, -1), np.zeros(1, np.int64))
        self.link, self.settled, self.rest = link, settled, rest
        self.node, self.count = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for byte in mark.encode():
            self._read(self.node, self.count, np.zeros(1, np.int64), np.array([byte]))

    def _read(self, nodes: np.ndarray, counts: np.ndarray, own: np.ndarray, byte: np.ndarray) -> None:
        """Let the words ``own`` read a byte each."""
        while len(own):
            key = nodes[own] << 8 | byte
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[at] == key
            nodes[own[found]] = self.targets[at[found]]
            own, byte = own[~found], byte[~found]
            counts[own] += self.settled[nodes[own]]
            nodes[own] = self.link[nodes[own]]
            alive = nodes[own] != NOWHERE
            own, byte = own[alive], byte[alive]

    @cached_property
    def _steps(self) -> dict[int, int]:
        return dict(zip(self.edges.tolist(), self.targets.tolist()))

    def _read_rest(self, node: int, count: int, rest: bytes) -> tuple[int, int]:
        """Let one word read the bytes it has left."""
        steps, link, settled = self._steps, self._links, self._counts
        for byte in rest:
            while node != NOWHERE and (node << 8 | byte) not in steps:
                count += settled[node]
                node = link[node]
            if node == NOWHERE:
                break
            node = steps[node << 8 | byte]
        return node, count

    @cached_property
    def _links(self) -> list[int]:
        return self.link.tolist()

    @cached_property
    def _counts(self) -> list[int]:
        return self.settled.tolist()

    def lengths(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pieces of each word; 0 for one that the vocabulary cannot spell."""
        order = np.argsort(-sizes)
        starts, sizes = starts[order], sizes[order]
        nodes, counts = np.repeat(self.node, len(sizes)), np.repeat(self.count, len(sizes))
        longer = len(sizes)
        for place in range(int(sizes[0]) if len(sizes) else 0):
            longer = int(np.searchsorted(-sizes[:longer], -place))  # words with a byte at this place
            if longer <= FEW:
                for i in range(longer):
                    rest = data[starts[i] + place:starts[i] + sizes[i]].tobytes()
                    nodes[i], counts[i] = self._read_rest(int(nodes[i]), int(counts[i]), rest)
                break
            own = np.flatnonzero(nodes[:longer] != NOWHERE)
            self._read(nodes, counts, own, data[starts[own] + place].astype(np.int64))
        rest = np.where(nodes == NOWHERE, NOWHERE, self.rest[nodes])
        out = np.zeros(len(sizes), np.int64)
        out[order] = np.where(rest == NOWHERE, 0, counts + rest)
        return out

    def count_pieces(self, text: Column | str) -> Column:
        """A struct for each text: ``n_pieces``, ``n_words`` and ``n_unknown``,
        the words that cannot be spelled, which count as one piece each.  A
        null or empty text has none of them.  Words are divided by ASCII white
        space and taken as they are, in upper and lower case."""
        automaton = self

        @F.arrow_udf("n_pieces long, n_words long, n_unknown long")
        def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = WordReader(fold_case=False)
            for column in columns:
                parts = [np.zeros((0, 3), np.int64)]
                for _, _, words in reader.read(column):
                    _, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
                    starts = words.starts[first]
                    pieces = automaton.lengths(words.data, starts, words.ends[first] - starts)[where]
                    sums = np.zeros((len(pieces) + 1, 2), np.int64)
                    np.cumsum(np.column_stack([np.maximum(pieces, 1), pieces == 0]), axis=0, out=sums[1:])
                    each = np.diff(sums[words.bounds], axis=0)
                    parts.append(np.column_stack([each[:, 0], np.diff(words.bounds), each[:, 1]]))
                found = np.concatenate(parts)
                yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T],
                                                 names=["n_pieces", "n_words", "n_unknown"])

        return counted(text)


def sentence_pieces(path: str) -> PieceAutomaton:
    """The automaton of a SentencePiece model's pieces, without its special ones.
    Its byte pieces count if it has any."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    skipped = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [model.id_to_piece(i) for i in ids if not any(f(i) for f in skipped)]
    return PieceAutomaton(pieces, "▁", byte_pieces=any(map(model.is_byte, ids)))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size every document in word pieces, to plan batches and budgets before
    anything is tokenized."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    automaton = sentence_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", automaton.count_pieces("text").alias("found")).select("doc_id", "found.*")
