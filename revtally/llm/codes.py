"""Vector codes of one byte per part, with exact nearest codebook entries.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  :class:`SlicedCodebook` finds that
entry by slices.  Each dimension keeps the entries' coordinates sorted, and beside
them the sets of all entries up to that place, as bits of 64-bit words.  A radius
selects a range in each dimension.  Two such sets give the entries within a range,
and the intersection over all dimensions gives the candidates, whose distances are
measured.  The nearest of them is the nearest of all if it lies within the radius.
Otherwise the part searches again: with that distance as the radius, or with twice
the radius if it had no candidate.

Codebooks are fitted to all vectors.  Tasks send sums for each entry, so that what
reaches the driver has a fixed size.

Left out are vectors that are null, hold a component that is null, not finite, or
131,072 or more in size, or differ in length from the vector with the smallest id.
Of equally near entries the lower number wins.  Repeated rows count each time.  With
fewer vectors than ``ENTRIES`` the codebooks are smaller; without any the result is
empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames, vectors

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SEARCHED_AT_ONCE = 512
MANY = 16  # with more candidates a part, one matrix product measures them faster than pair by pair
DOUBLE_LIMIT = 1 << 22  # below this size, squared distances are exact in double precision
FAR = np.iinfo(np.int64).max


class SlicedCodebook:
    """Codebook entries, one a row, sorted in each dimension for slicing."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, self.width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        own_bit = np.zeros((n, -(-n // 64)), np.uint64)
        own_bit[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.upto = np.zeros((self.width, n + 1, own_bit.shape[1]), np.uint64)
        np.bitwise_or.accumulate(own_bit[order.T], axis=1, out=self.upto[:, 1:])

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """``[part, entry]``: whether the two differ by at most the part's radius in every dimension."""
        found = np.full((len(parts), self.upto.shape[2]), ~np.uint64(0))
        for axis in range(self.width):
            low = np.searchsorted(self.sorted[axis], parts[:, axis] - radius)
            high = np.searchsorted(self.sorted[axis], parts[:, axis] + radius, side="right")
            found &= self.upto[axis][high] ^ self.upto[axis][low]
        bits = np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].view(bool)

    def _measured(self, parts: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Squared distances of the candidates, ``FAR`` elsewhere."""
        apart = np.full(found.shape, FAR)
        if max(np.abs(parts).max(), np.abs(self.entries).max()) < DOUBLE_LIMIT and found.sum() > MANY * len(parts):
            x, entries = parts.astype(float), self.entries.astype(float)
            every = (x * x).sum(axis=1)[:, None] - 2 * x @ entries.T + (entries * entries).sum(axis=1)
            np.copyto(apart, every, where=found, casting="unsafe")
        else:
            part, entry = np.nonzero(found)
            apart[part, entry] = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        return apart

    def _search(self, parts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        best, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        asking, reach = np.arange(len(parts)), np.full(len(parts), radius)
        while len(asking):
            apart = self._measured(parts[asking], self.candidates(parts[asking], reach))
            best[asking], error[asking] = apart.argmin(axis=1), apart.min(axis=1)
            least = error[asking]
            missed = least > reach**2
            wider = np.where(least == FAR, 2 * reach, np.ceil(np.sqrt(least))).astype(np.int64) + 1
            asking, reach = asking[missed], wider[missed]
        return best, error

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each part, and its squared distance."""
        if not len(parts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Some parts, spread over all, show which radius serves most of them at once.
        probed = self._search(parts[:: max(len(parts) // 64, 1)], int(np.abs(self.entries).max()))
        radius = int(np.sqrt(np.quantile(probed[1], 0.9))) + 1
        found = [self._search(parts[i : i + SEARCHED_AT_ONCE], radius) for i in range(0, len(parts), SEARCHED_AT_ONCE)]
        best, error = zip(*found)
        return np.concatenate(best), np.concatenate(error)


def fit_codebooks(rows: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks ``[part, entry, position]`` after ``rounds`` of moving each entry to the mean of its parts.

    ``rows(vector)`` holds packed vectors and is read once a round.
    """
    books = first
    parts, size, width = books.shape

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sliced = [SlicedCodebook(book) for book in books]
            n, total = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
            for batch in batches:
                whole = vectors.unpacked(batch.column(0), "<i4", parts * width).astype(np.int64)
                for at, book in enumerate(sliced):
                    part = whole[:, at * width : (at + 1) * width]
                    best = book.nearest(part)[0]
                    n[at] += np.bincount(best, minlength=size)
                    np.add.at(total[at], best, part)
            at, entry = np.nonzero(n)
            columns = [pa.array(at), pa.array(entry), pa.array(n[at, entry]), pa.array(list(total[at, entry]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

        partial = rows.select("vector").mapInArrow(sums, "part bigint, entry bigint, n bigint, sums array<bigint>")
        books = books.copy()
        for row in vectors.summed(partial, ["part", "entry"], width):
            books[row.part, row.entry] = [x // row.n for x in row.total]
    return books


def with_codes(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with ``code`` (two hex digits a part) and ``error`` (squared distance) in place of ``vector``."""
    parts, _, width = books.shape
    kept = rows.drop("vector")
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedCodebook(book) for book in books]
        for batch in batches:
            whole = vectors.unpacked(batch.column("vector"), "<i4", parts * width).astype(np.int64)
            found = [b.nearest(whole[:, i * width : (i + 1) * width]) for i, b in enumerate(sliced)]
            code = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            columns = [batch.column(c) for c in names]
            columns += [pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "code", "error"])

    schema = kept.withColumn("code", F.lit("")).withColumn("error", F.lit(0).cast("bigint")).schema
    return rows.mapInArrow(encode, schema)


def compressed(
    df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", scale: int = SCALE, parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``df`` with ``code`` and ``error`` in place of ``vector``, and the codebooks.

    Codebooks start as the parts of the ``entries`` smallest ids (256 at most).
    """
    length = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).agg(F.min_by(F.size(vector), vec_id)).first()[0]
    width = (length or parts) // parts
    carried = frames.carried(df, vec_id=F.col(vec_id), vector=F.col(vector))
    dropped = carried.select(F.col(frames.ROW).dropFields(vector).alias(frames.ROW), "vec_id", "vector")
    rows = frames.staged(vectors.whole_vectors(dropped, "vector", scale, parts * width), "whole-vectors")
    firsts = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([np.frombuffer(r.vector, "<i4") for r in firsts], np.int64).reshape(-1, parts, width)
    books = fit_codebooks(rows, start.transpose(1, 0, 2).copy(), rounds) if len(start) else np.zeros((parts, 0, width), int)
    return frames.unpacked(with_codes(rows.drop("vec_id"), books), "code", "error"), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings: ``(vec_id, code, error, label_error, codebooks_sha256)``."""
    coded, books = compressed(frames.table(spark, base_dir, "embeddings", "vec_id", "embedding", "label"))
    coded = frames.staged(coded, "vector-codes")
    errors = coded.groupBy("label").agg(F.count(F.lit(1)).alias("_n"), F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return frames.with_group(coded, frames.staged(errors, "label-errors"), "label", "_n").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
