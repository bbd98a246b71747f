"""SimHash fingerprints, BK-tree search and near-duplicate groups."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from revtally.llm import simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(codes, radius):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_matches_brute_force():
    texts = ["", "One", "one TWO", "a b c", "a b c a b c a b c", "Straße  ÄÖ x\ty\nz", "w " * 70_000 + "end of it"]
    for text in texts:
        assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == brute_fingerprint(text)


def test_spanning_links_connect_what_brute_force_connects():
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        codes.append(rng.choice(codes) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    codes = list(dict.fromkeys(codes))
    a, b = simhash.spanning_links(np.array(codes, np.uint64), np.zeros(len(codes), np.int64), 3)
    label = {c: c for c in codes}
    for x, y in zip(a.tolist(), b.tolist()):
        assert label[x] == x
        label[x] = y
    want = brute_groups(codes, 3)
    pairs = {(want[i], label[c]) for i, c in enumerate(codes)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({g for _, g in pairs})


def _rows():
    rng = random.Random(5)
    base = " ".join(f"w{rng.randrange(900)}" for _ in range(400))
    near = [base + f" extra{i}" for i in range(12)]
    other = [" ".join(f"v{rng.randrange(900)}" for _ in range(50)) for _ in range(6)]
    texts = [*near, *other, other[0], None, "", " \n", "short", base]
    return [(i + 1, t) for i, t in enumerate(texts)] + [(3, near[2]), (None, "short"), (None, None)]


def test_groups_match_brute_force_also_in_shards(spark):
    rows = _rows()
    codes = [brute_fingerprint(t) for _, t in rows]
    want = brute_groups(codes, 3)
    smallest = {}
    for (i, _), g in zip(rows, want):
        smallest[g] = min(i or 10**9, smallest.get(g, 10**9))
    prints = simhash.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), keep_text=False).cache()
    got = {r.fingerprint & (1 << 64) - 1: r.component_id for r in simhash.near_groups(prints).collect()}
    assert got == {c: smallest[g] for c, g in zip(codes, want)}
    whole, cut = simhash.near_links(prints), simhash.near_links(prints, shard_size=2)
    from revtally.operators.graph import smallest_reachable

    assert sorted(smallest_reachable(whole, "a", "b").collect()) == sorted(smallest_reachable(cut, "a", "b").collect())


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string").withColumn("fingerprint", F.lit("own"))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    groups = brute_groups([brute_fingerprint(t) for _, t in _rows()], 3)
    assert len(ids) == len(set(groups)) and ids[0] == 1
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0
