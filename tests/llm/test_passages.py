"""Passages that repeat from earlier documents."""

import hashlib
import random

import numpy as np
import pytest

from revtally.llm import passages


def brute(rows, window):
    first = {}
    order = lambda i: (i is None, i or 0)
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            w = tuple(words[k : k + window])
            first[w] = min(first.get(w, order(i)), order(i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < order(i):
                gone |= set(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def _rows():
    rng = random.Random(9)
    some = lambda n: [rng.choice("abcdefghijklmnopqé") * rng.randint(1, 3) for _ in range(n)]
    shared = [some(n) for n in (49, 50, 51, 80, 300)]
    rows = [(i, " ".join(some(rng.randint(0, 90)) + rng.choice(shared) + some(rng.randint(0, 60)))) for i in range(120)]
    rng.shuffle(rows)
    rows += [(7, " ".join(shared[4])), (None, " ".join(shared[3])), (None, " ".join(some(70))), (200, None), (201, ""), (202, "a\x0bb\x1cc")]
    return rows + rows[:3] + [(300 + i, "\n".join(shared[2])) for i in range(40)]


@pytest.mark.parametrize("at_once", [4_000_000, 200])
def test_job_matches_brute_force(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", at_once)
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = passages.deduplicated_passages(spark, scratch).collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows, 50)


def test_anchors_of_equal_windows_are_equal():
    codes = np.arange(200, dtype=np.uint64) % np.uint64(90)
    anchors = passages._anchors(codes, 50)
    assert len(anchors) == 151 and (anchors[:61] == anchors[90:]).all()
