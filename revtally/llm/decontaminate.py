"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all benchmark items form one automaton whose states are
the word sequences that occur in some item.  Training texts stream through it:
after each word the automaton knows the longest match that ends there.  A match
is removed once it is ``min_words`` long, or once it covers a whole item that is
shorter than that.

Only items are held in memory, never documents.  Items are cut into shards of
about ``SHARD_WORDS`` words; the texts are read once for each shard, so that one
broadcast automaton stays within a known size however large a benchmark is.  With
more than one shard the texts are stored once, and each shard adds only its hits.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
``A-Z`` in lower case.  Null and empty texts have no words and no hits; items
without words are ignored, and an item without an id is matched but not named.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revtally.llm import frames

MIN_WORDS = 10
SHARD_WORDS = 500_000

_RANGES = "array<struct<start: int, stop: int>>"
_ARROW_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def normalised(text: bytes) -> bytes:
    """The text with lower-case ``A-Z`` and a space for every separator, of the same length."""
    return text.translate(_PLAIN)


class ItemAutomaton:
    """Finds where texts repeat ``min_words`` words of an item, or all words of a shorter item."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], min_words: int = MIN_WORDS):
        self.min_words = min_words
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for name, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in normalised(text).split()]
            if words:
                coded.append((name, words))
                last = 0
                for word in words:
                    last = self._extend(last, word)
        self.shortest = min([min_words, *(len(w) for _, w in coded)])
        self._name_windows(coded)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state`` and ``word``, split off a longer one if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _name_windows(self, coded: list[tuple[str | None, list[int]]]) -> None:
        """Notes the items of each window at the state that stands for it."""
        self.named: dict[tuple[int, int], set[str | None]] = {}
        for name, words in coded:
            size = min(len(words), self.min_words)
            for end, (state, length) in enumerate(self.matches(words), 1):
                if end >= size:
                    self.named.setdefault((self._suffix(state, size), size), set()).add(name)
        self.short_sizes = sorted({size for _, size in self.named if size < self.min_words})

    def _suffix(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, merged ranges of words that were hit, and the items that hit them."""
        words = normalised(text).split()
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        hits: list[tuple[int, int]] = []
        items: set[str | None] = set()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]])))
        runs = edges.reshape(-1, 2)
        for start, stop in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            for end, (state, length) in enumerate(self.matches(codes[start:stop].tolist()), start + 1):
                sizes = self.short_sizes[: bisect_right(self.short_sizes, length)]
                for size in [*sizes, self.min_words] if length >= self.min_words else sizes:
                    if found := self.named.get((self._suffix(state, size), size)):
                        items |= found
                        hits.append((end - size, end))
        return len(words), merged(hits), items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and out[-1][1] >= start:
            start, stop = out[-1][0], max(stop, out.pop()[1])
        out.append((start, stop))
    return out


def with_hits(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` packed by :func:`frames.carried`, with ``text``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are ranges of words (the end excluded) and ``items`` the ids, as
    strings, of the items of ``benchmark (item_id, text)`` that caused them.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    words = items.agg(F.coalesce(F.sum(F.size(F.split("text", " "))), F.lit(0))).first()[0]
    shards = 1 + words // SHARD_WORDS
    rows = frames.carried(docs, text=F.col("text"))
    if shards == 1:
        return _marked(rows, _automaton(items, min_words))
    rows = frames.staged(rows.withColumn("id", F.monotonically_increasing_id()), "texts")
    found = []
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard)
        marked = _marked(rows.select("id", "text"), _automaton(part, min_words)).drop("text")
        found.append(marked if shard == 0 else marked.where(F.size("hits") > 0))
    joined = F.pandas_udf(lambda hits: hits.map(_joined), _RANGES)
    every = lambda name: F.flatten(F.collect_list(name))
    texts = reduce(DataFrame.union, found).groupBy(F.col("id").alias("_id")).agg(
        F.max("n_words").alias("n_words"), joined(every("hits")).alias("hits"),
        F.array_sort(F.array_distinct(every("items"))).alias("items"),
    )
    return rows.join(texts, F.col("id") == F.col("_id")).drop("id", "_id")


def _automaton(items: DataFrame, min_words: int) -> ItemAutomaton:
    return ItemAutomaton([(r.item_id, r.text.encode()) for r in items.collect()], min_words)


def _joined(hits: Iterable[dict[str, int]]) -> list[dict[str, int]]:
    return [{"start": a, "stop": b} for a, b in merged((h["start"], h["stop"]) for h in hits)]


def _marked(rows: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """``rows`` with ``n_words``, ``hits`` and ``items`` of their ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(automaton)
    at = rows.columns.index("text")
    results = StructType.fromDDL(f"n_words bigint, hits {_RANGES}, items array<string>")
    schema = StructType([*rows.schema.fields, *results.fields])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value.search
        for batch in batches:
            found = [search((t.as_py() or "").encode()) for t in batch.column(at)]
            n_words, hits, items = zip(*found) if found else ((), (), ())
            ranges = [[{"start": a, "stop": b} for a, b in r] for r in hits]
            named = [sorted(names - {None}) for names in items]
            added = [pa.array(n_words, pa.int64()), pa.array(ranges, _ARROW_RANGES), pa.array(named, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return rows.mapInArrow(mark, schema)


def without_ranges(text: str, ranges: list) -> str:
    """``text`` without the words of ``ranges`` and what stands between them."""
    if not len(ranges):
        return text
    body = text.encode()
    plain = np.frombuffer(normalised(body), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], plain, [False]]))).reshape(-1, 2)
    kept, at = [], 0
    for r in ranges:
        kept.append(body[at : max(at, edges[r["start"], 0])])
        at = max(at, int(edges[r["stop"] - 1, 1]))
    return b"".join([*kept, body[at:]]).decode()


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every passage that repeats a benchmark item cut out of ``text``."""
    cut = F.pandas_udf(lambda texts, hits: texts.combine(hits, without_ranges), "string")
    rows = with_hits(docs, benchmark, min_words)
    names = docs.columns
    return frames.unpacked(rows.withColumn("text", cut("text", "hits")), "text").select(*[f"`{n}`" for n in names])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark hits of every document.

    Returns ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``.
    """
    docs = frames.table(spark, base_dir, "documents", "doc_id", "text")
    rows = with_hits(docs, frames.table(spark, base_dir, "benchmark", "item_id", "text"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["stop"] - h["start"])
    return rows.select(
        F.col(frames.ROW)["doc_id"].alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
