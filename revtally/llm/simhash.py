"""Near-duplicate documents by SimHash, searched with BK-trees.

1. :func:`with_fingerprint` gives each text 64 bits: a bit is set if it is set
   in over half the hashes of the text's word shingles.
2. :func:`near_links` links distinct fingerprints that differ in few bits.  The
   64 bits are cut into ``max_bits + 2`` blocks.  Two fingerprints within
   ``max_bits`` agree on at least two blocks, so they share a bucket for some
   pair of blocks.  Each bucket holds a BK-tree: a child's key is its Hamming
   distance to its parent, and a search at distance ``d`` follows only edges
   from ``d - max_bits`` to ``d + max_bits``.  Buckets above ``shard_size`` are
   cut into shards; each pair of shards meets in a task of its own.
3. :func:`near_groups` joins the links into groups.

Copies share a fingerprint and meet the search as one row.  A bucket returns at
most one link for each member, which is enough to keep its members connected.

A null or empty text has fingerprint 0 and is grouped like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames
from revtally.operators.graph import smallest_reachable

HASH_SEED = 42
SHARD_SIZE = 20_000
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint`` (bigint), without the text column unless ``keep_text``."""
    schema = docs.drop("fingerprint") if keep_text else docs.drop("fingerprint", text)
    names = schema.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            texts = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
            found = pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), found], [*names, "fingerprint"])

    return docs.drop("fingerprint").mapInArrow(add, schema.withColumn("fingerprint", F.lit(0).cast("bigint")).schema)


def _bits(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int64)


class BKForest:
    """One BK-tree for each group of distinct codes; groups are runs of equal ``group``."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        n = len(codes)
        self.codes = codes
        first = np.concatenate([[True], group[1:] != group[:-1]])
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        self.size = np.bincount(self.root, minlength=n)[self.root]
        at, rest = self.root.copy(), np.flatnonzero(~first)
        keys, children = [], []
        while len(rest):  # one level of all trees at a time
            key = at[rest] * 65 + _bits(codes[rest] ^ codes[at[rest]])
            edge, new, which = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(rest[new])
            at[rest] = rest[new][which]
            rest = np.delete(rest, new)
        key = np.concatenate([np.empty(0, np.int64), *keys])
        order = np.argsort(key, kind="stable")
        self.key = key[order]
        self.child = np.concatenate([np.empty(0, np.int64), *children])[order]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a member of its tree at most ``radius`` bits away."""
        node = self.root[queries]
        while len(queries):
            apart = _bits(self.codes[queries] ^ self.codes[node])
            near = apart <= radius
            yield queries[near], node[near]
            low = np.searchsorted(self.key, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.key, node * 65 + np.minimum(apart + radius, 64), side="right")
            many = high - low
            queries = np.repeat(queries, many)
            node = self.child[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after the groups of ``a`` and ``b`` became one, named by the smallest member."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        to = np.arange(len(label))
        np.minimum.at(to, high, low)
        while (to != to[to]).any():
            to = to[to]
        label = to[label]
    return label


def spanning_links(codes: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes of a group which chains of near codes connect."""
    order = np.lexsort((codes, group))
    codes, group = codes[order], group[order]
    fresh = np.concatenate([[True], (codes[1:] != codes[:-1]) | (group[1:] != group[:-1])])
    forest = BKForest(codes[fresh], group[fresh])
    label = np.arange(len(forest.codes))
    asking = np.flatnonzero(forest.size > 1)
    ends = np.cumsum(forest.size[asking]) // PAIRS_AT_ONCE
    for part in np.split(asking, np.flatnonzero(np.diff(ends)) + 1):
        for a, b in forest.within(part, radius):
            label = _merge(label, a, b)
    moved = np.flatnonzero(label != np.arange(len(label)))
    return forest.codes[moved], forest.codes[label[moved]]


def near_links(prints: DataFrame, max_bits: int = 3, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``(a, b)``: links between distinct values of ``fingerprint`` that connect all near ones."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    masks = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    members = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("bucket"))
    large = (
        members.groupBy(F.col("bucket").alias("_large")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > shard_size)
        .select("_large", F.ceil(F.col("_n") / shard_size).cast("int").alias("_shards"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_shards")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_shards") - 1), lambda x: F.xxhash64("bucket", F.least(own, x), F.greatest(own, x))
    )
    groups = members.join(large, F.col("bucket") == F.col("_large"), "left").select(
        F.explode(F.when(F.col("_shards").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket"), "fingerprint"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, codes in _whole_groups(batches):
            a, b = spanning_links(codes.view(np.uint64), bucket, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    ordered = groups.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(search, "a bigint, b bigint").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bucket, code)`` arrays of sorted batches, joined and cut so that no bucket is split."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append(tuple(c.to_numpy() for c in batch.columns))
        bucket = held[-1][0]
        if len(bucket) and sum(len(x) for x, _ in held) >= least and held[0][0][0] != bucket[-1]:
            bucket, codes = (np.concatenate(x) for x in zip(*held))
            cut = np.searchsorted(bucket, bucket[-1])
            yield bucket[:cut], codes[:cut]
            held = [(bucket[cut:], codes[cut:])]
    if sum(len(x) for x, _ in held):
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_groups(prints: DataFrame, max_bits: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """``(fingerprint, component_id)``: the smallest ``doc_id`` that chains of near fingerprints reach.

    ``prints`` is read several times, so it should be a stored table.
    """
    reached = smallest_reachable(near_links(prints, max_bits), "a", "b")
    firsts = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_first"))
    named = firsts.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group")
    ).checkpoint()
    smallest = named.groupBy(F.col("_group").alias("_g")).agg(F.min("_first").alias("component_id"))
    return named.join(smallest.checkpoint(), F.col("_group") == F.col("_g")).select("fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` cut to the row with the smallest ``doc_id`` of each near-duplicate group.

    Of rows that share that id, one stays.  Rows without an id come last.
    """
    rows = frames.staged(
        with_fingerprint(frames.carried(docs, text=F.col("text"), doc_id=F.col("doc_id")), shingle=shingle)
        .drop("text").withColumn("_at", F.monotonically_increasing_id()),
        "fingerprinted",
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_at")
    firsts = rows.groupBy("fingerprint").agg(F.min(order).alias("_first"))
    reached = smallest_reachable(near_links(rows, max_bits), "a", "b")
    kept = (
        firsts.join(reached, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("_first")["_at"].alias("_kept"))
    )
    return frames.unpacked(rows.join(kept, F.col("_at") == F.col("_kept"), "left_semi"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``(doc_id, fingerprint, component_id)``, the fingerprint in hex."""
    docs = frames.table(spark, base_dir, "documents", "doc_id", "text")
    prints = frames.staged(with_fingerprint(docs, keep_text=False), "fingerprints")
    groups = near_groups(prints).withColumnRenamed("fingerprint", "_f")
    return prints.join(groups, F.col("fingerprint") == F.col("_f")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
