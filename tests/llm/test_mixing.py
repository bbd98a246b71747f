"""Source targets, the slot schedule and the mixed texts."""

import random
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from revtally.llm import mixing


def _docs():
    rng = random.Random(8)
    rows = []
    for source, n in (("a", 300), ("b", 40), ("B", 60), ("z", 1), (None, 30), ("é", 20), ("none", 3)):
        for _ in range(n):
            size = 0 if source == "none" else rng.choice([1, 30, 200, 900])
            rows.append((len(rows), source, " ".join(f"w{rng.randrange(99)}" for _ in range(size)) + "\n"))
    rows += [(5, "a", None), (0, "a", rows[0][2]), (0, "a", rows[0][2]), (None, "b", "\t x  y\nz ")]
    return rows


def targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and level * weight[s] >= 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


def test_mix_meets_targets_and_reruns_agree(spark, scratch):
    rows = _docs()
    schema = "doc_id long, source string, text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    want = targets(sizes)
    got = mixing.document_mix(spark, scratch).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, len((t or "").split())) for i, _, t in rows)
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source_size, r.target] += r.taken
    assert sorted(round(t, 6) for _, t in taken) == sorted(round(t, 6) for t in want.values())
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    again = spark.createDataFrame(rows[::-1], schema).repartition(3)
    again.write.parquet(f"{scratch}/again/documents.parquet")
    assert Counter(got) == Counter(mixing.document_mix(spark, f"{scratch}/again").collect())


def test_mixed_texts_are_whole_and_spread(spark):
    rows = _docs()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("words", F.lit("own"))
    out = mixing.mixed_documents(docs).orderBy("slot", "place").collect()
    size = sum(len((t or "").split()) for _, _, t in rows)
    assert abs(sum(len(r.text.split()) for r in out) - 1.5 * size) < 10
    texts = defaultdict(list)
    for i, _, t in rows:
        texts[i].append(t or "")
    assert all(any(r.text in t for t in texts[r.doc_id]) for r in out)
    assert all(r.words == "own" for r in out)
    half = Counter(r.source for r in out if r.slot < out[-1].slot / 2)
    assert half["a"] and half["B"] and half["b"]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_a_long_text_is_cut_in_linear_time(spark):
    took = {}
    for size in (60_000, 600_000):
        text = " ".join(f"w{i}" for i in range(size))
        docs = spark.createDataFrame([(1, "a", text)], "doc_id long, source string, text string")
        start = time.monotonic()
        parts = mixing.mixed_documents(docs).select("slot", "text").collect()
        took[size] = time.monotonic() - start
        counts = Counter(int(w[1:]) for r in parts for w in r.text.split())
        assert len(counts) == size and sum(counts.values()) == 1.5 * size and max(counts.values()) == 2
    assert took[600_000] < 12 * took[60_000]
