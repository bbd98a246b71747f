"""Counts word pieces without building them.

Greedy longest-match tokenization takes the longest piece of the vocabulary at
the start of what is left of a word.  :class:`PieceCounter` walks a trie of the
vocabulary once over each word.  Each node has a failure link, to the node that
stands for the text after the pieces that are then certain, and the number of
those pieces; both are computed beforehand, so that a word takes linear time.

A word is a run without ASCII white space.  Pieces that start a word begin with
a space.  A word that the vocabulary cannot spell counts as one unknown token.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revtally.llm import frames

VOCABULARY = "byte_bpe_50k.json"
WORDS_HELD = 1_000_000


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file.

    Such files write printable Latin-1 bytes as themselves, and the others, in
    order, as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    with open(path, encoding="utf-8") as f:
        loaded = json.load(f)
    special = {t["content"] for t in loaded["added_tokens"]}
    return [bytes(byte[c] for c in piece) for piece in loaded["model"]["vocab"] if piece not in special]


class PieceCounter:
    """Counts the pieces of words by greedy longest match."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            ends.add(node)
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.fail[child], self.popped[child] = 0, 1
                    continue
                after, popped = self.fail[node], self.popped[node]
                while after is not None and byte not in self.next[after]:
                    popped += self.popped[after]
                    after = self.fail[after]
                if after is not None:
                    self.fail[child], self.popped[child] = self.next[after][byte], popped

    def count(self, word: bytes) -> int | None:
        """The number of pieces of ``word``, or None if it cannot be spelled."""
        node = total = 0
        for byte in word:
            while byte not in self.next[node]:
                if self.fail[node] is None:
                    return None
                total += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node:
            if self.fail[node] is None:
                return None
            total += self.popped[node]
            node = self.fail[node]
        return total


def token_counts(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` of ``docs (doc_id, text)``; a null text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    out = docs.selectExpr("doc_id", "0L AS n_words", "0L AS n_tokens", "0L AS n_unknown").schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = shared.value, {}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                if len(known) > WORDS_HELD:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(b" " + word) or 0
                pieces = list(map(known.__getitem__, words))
                unknown = pieces.count(0)
                rows.append((len(words), sum(pieces) + unknown, unknown))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], out.names)

    return docs.select("doc_id", "text").mapInArrow(count, out)


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; ``vocabulary`` is a file, by default the one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts(frames.table(spark, base_dir, "documents", "doc_id", "text"), read_pieces(path))
