"""Removes passages that repeat from earlier documents.

A window is ``window`` consecutive words.  A word goes if some window that covers
it also starts in a document with a smaller id.  Texts are read three times:

1. Every window has an anchor, the smallest hash of the ``GRAM``-word sequences
   in it.  Equal windows have equal anchors, so counts of anchors never fall
   short of counts of windows.  Each task counts its anchors in a count-min
   sketch; the sketches are merged piece by piece, and one bit for each cell,
   "seen twice", goes to all tasks.
2. Windows whose anchor may repeat are grouped exactly, by 128 bits of hash.  A
   task first settles repeats among its own documents, so that it sends one row
   for each window, however many copies a passage has.  Rows are sorted by
   window and document, and all after the first are repeats.
3. The repeats are joined to their documents, which lose those words.

The sketch has a fixed size.  A corpus that fills it sends more windows to the
exact step and gets the same result.

Words are runs without ASCII white space.  Null texts have none.  A document
without an id counts as later than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames

WINDOW = 50
GRAM = 25
CELL_BITS = 27  # cells in each row of the sketch, as a power of two
PIECE_BITS = 20
WORDS_AT_ONCE = 2_000_000
LAST = (1 << 63) - 1

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """Hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * salt)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` codes."""
    up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), _STEP)]), dtype=np.uint64)
    down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), _BACK)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * up[:-1], dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * down[: len(sums) - size]


def _smallest(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` numbers."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


class Hasher:
    """Word hashes of texts; words seen before are looked up."""

    def __init__(self) -> None:
        self.seen: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.seen) > 1_000_000:
            self.seen.clear()
        seen = self.seen
        for word in set(words).difference(seen):
            seen[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))


def _anchors(codes: np.ndarray, window: int) -> np.ndarray:
    gram = min(GRAM, window)
    return _smallest(_mixed(_rolling(codes, gram), 1), window - gram + 1)


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    """The cell of each anchor in both rows of the sketch; the second row follows the first."""
    low = np.uint64((1 << CELL_BITS) - 1)
    return [anchors & low, (anchors >> np.uint64(CELL_BITS) & low) + np.uint64(1 << CELL_BITS)]


def _texts(batch: pa.RecordBatch, name: str) -> list[bytes]:
    column = batch.column(batch.schema.get_field_index(name))
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (t.as_py() or b"" for t in column.cast(kind))


def repeated_cells(docs: DataFrame, window: int) -> dict[int, bytes]:
    """For each piece of the sketch, a bit for each cell that counted two anchors or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = Hasher(), []

        def sketch() -> Iterator[pa.RecordBatch]:
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            piece = (cells >> np.uint64(PIECE_BITS)).astype(np.int64)
            for at in np.flatnonzero(np.diff(piece, prepend=-1)):
                end = np.searchsorted(piece, piece[at], side="right")
                inside = (cells[at:end] & np.uint64((1 << PIECE_BITS) - 1)).astype("<u4")
                yield _row("piece", int(piece[at]), inside.tobytes(), inside[n[at:end] > 1].tobytes())

        for batch in batches:
            for text in _texts(batch, "text"):
                words = text.split()
                if len(words) >= window:
                    anchors = _anchors(hasher(words), window)
                    held += _cells(anchors[np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))])
            if sum(map(len, held)) > WORDS_AT_ONCE:
                yield from sketch()
                held = []
        if held:
            yield from sketch()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, cells, twice in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = bits.setdefault(piece, np.zeros((2, 1 << PIECE_BITS), bool))
                cells = np.frombuffer(cells, "<u4")
                again[cells[once[cells]]] = True
                again[np.frombuffer(twice, "<u4")] = True
                once[cells] = True
        for piece, (_, again) in bits.items():
            if again.any():
                yield _row("piece", piece, np.packbits(again, bitorder="little").tobytes(), b"")

    schema = "piece bigint, cells binary, twice binary"
    return {r.piece: bytes(r.cells) for r in docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(merge, schema).collect()}


def _row(name: str, key: int, cells: bytes, twice: bytes) -> pa.RecordBatch:
    columns = [pa.array([key], pa.int64()), pa.array([cells], pa.binary()), pa.array([twice], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [name, "cells", "twice"])


_WINDOWS = "a bigint, b bigint, doc bigint, key bigint, at int, words int"


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.int32()] * 2
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, k) for c, k in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(arrays, ["a", "b", "doc", "key", "at", "words"])


def _later(a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows sorted by window and document: the first of each window, and the later documents."""
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    first = np.flatnonzero(new)
    return first, doc > doc[first][np.cumsum(new) - 1]


def _runs(doc: np.ndarray, key: np.ndarray, at: np.ndarray, window: int) -> pa.RecordBatch:
    """Repeated windows as rows of covered words, with neighbours joined."""
    order = np.lexsort((at, key, doc))
    doc, key, at = doc[order], key[order], at[order].astype(np.int64)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (at[1:] > at[:-1] + window)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(doc)]]) - 1
    zero = np.zeros(len(first), np.int64)
    return _batch(_mixed(key[first].view(np.uint64) + at[first].view(np.uint64), 5), zero, doc[first], key[first], at[first], at[last] - at[first] + window)


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc, key, at, words)``: words of ``docs (doc, key, text)`` that repeat from documents with a smaller ``doc``."""
    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = Hasher(), []
        sketch = np.zeros(((2 << CELL_BITS) >> PIECE_BITS, (1 << PIECE_BITS) // 8), np.uint8)
        for piece, packed in bits.value.items():
            sketch[piece] = np.frombuffer(packed, np.uint8)
        sketch = sketch.ravel()

        def settled() -> Iterator[pa.RecordBatch]:
            a, b, doc, key, at = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((at, doc, b, a))
            a, b, doc, key, at = a[order], b[order], doc[order], key[order], at[order]
            first, later = _later(a, b, doc)
            if later.any():
                yield _runs(doc[later], key[later], at[later], window)
            # Every row that no smaller document of this task repeats still has to meet the others.
            yield _batch(*(x[~later] for x in (a, b, doc, key, at)), np.zeros((~later).sum(), np.int64))

        for batch in batches:
            doc, key = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for i, text in enumerate(_texts(batch, "text")):
                words = text.split()
                if len(words) < window:
                    continue
                codes = hasher(words)
                anchors = _anchors(codes, window)
                maybe = np.ones(len(anchors), bool)
                for cell in _cells(anchors):
                    maybe &= (sketch[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(maybe)
                if len(at):
                    a, b = _rolling(codes, window)[at], _rolling(_mixed(codes, 3), window)[at]
                    held.append((a, b, np.full(len(at), doc[i]), np.full(len(at), key[i]), at))
            if sum(len(x[0]) for x in held) > WORDS_AT_ONCE:
                yield from settled()
                held = []
        if held:
            yield from settled()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            a, b, doc, key, at, words = (c.to_numpy() for c in batch.columns)
            if not len(a):
                continue
            done = words > 0
            if done.any():
                yield batch.filter(pa.array(done))
            a, b, doc, key, at = (x[~done] for x in (a, b, doc, key, at))
            if not len(a):
                continue
            if before and before[:2] == (a[0], b[0]):  # the first document of this window came in an earlier batch
                a, b, doc, key, at = (np.concatenate([[x], y]) for x, y in zip((*before, 0, 0), (a, b, doc, key, at)))
            first, later = _later(a, b, doc)
            before = (a[-1], b[-1], doc[first[-1]])
            if later.any():
                yield _runs(doc[later], key[later], at[later], window)

    found = docs.select("doc", "key", "text").mapInArrow(candidates, _WINDOWS)
    ordered = found.repartition("a", "b").sortWithinPartitions("a", "b", "doc")
    return ordered.mapInArrow(meet, _WINDOWS).select("doc", "key", "at", "words")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` packed by :func:`frames.carried`, with ``text`` and ``repeats``, an array of ``(at, words)`` or null."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST))
    rows = frames.carried(docs, doc=doc, key=F.xxhash64("text"), text=F.col("text"))
    repeats = repeated_words(rows, window).groupBy(F.col("doc").alias("_doc"), F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("at", "words")).alias("repeats")
    )
    return rows.join(repeats, (F.col("doc") == F.col("_doc")) & (F.col("key") == F.col("_key")), "left")


def kept_words(text: bytes, repeats: list | None) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside ``repeats``."""
    words = text.split()
    if repeats is None or not len(repeats):
        return len(words), words
    gone = np.zeros(len(words), bool)
    for r in repeats:
        gone[r["at"] : r["at"] + r["words"]] = True
    return len(words), [words[i] for i in np.flatnonzero(~gone)]


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document: ``(doc_id, n_words, n_removed, kept_sha256)``."""
    docs = frames.table(spark, base_dir, "documents", "doc_id", "text")
    rows = without_repeats(docs).select(F.col(frames.ROW)["doc_id"].alias("doc_id"), "text", "repeats")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, repeats in zip(_texts(batch, "text"), batch.column(2)):
                n, kept = kept_words(text, repeats.as_py())
                out.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            n, removed, digests = zip(*out) if out else ((), (), ())
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return rows.mapInArrow(digest, schema)
