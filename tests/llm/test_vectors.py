"""Vector codes and k-means over whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from revtally.llm import centroids, codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(n, width=64, seed=1):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(6)]
    rows = [(i, [float(np.float32(m + rng.gauss(0, 0.1))) for m in rng.choice(middles)], i % 3 or None) for i in range(n)]
    odd = [None, [], [0.1] * (width - 1), [0.1] * (width - 1) + [None], [math.nan] * width, [math.inf] * width]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 50, rows[0][1], 2), (n + 51, [-3.0] * width, 2)]


def usable(rows, scale, width=64):
    good = [r for r in rows if r[1] and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in good]


def apart(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def k_means(points, centres, rounds):
    assign = lambda: [min(range(len(centres)), key=lambda k: (apart(p, centres[k]), k)) for p in points]
    for _ in range(rounds):
        own = assign()
        for k in set(own):
            members = [p for p, o in zip(points, own) if o == k]
            centres[k] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centres


@pytest.mark.parametrize("size", [1, 5, 256])
def test_sliced_codebook_finds_the_nearest_entry(size):
    rng = np.random.default_rng(size)
    entries = rng.integers(-9, 9, (size, 4))
    parts = np.concatenate([rng.integers(-12, 12, (700, 4)), entries, [[10_000_000, 0, 0, -5_000_000]]])
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    best, error = codes.SlicedCodebook(entries).nearest(parts)
    assert (best == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()


def test_slices_leave_out_far_entries():
    entries = np.array([[0, 0], [5, 5], [5, -5], [6, 5]])
    found = codes.SlicedCodebook(entries).candidates(np.array([[5, 4], [0, 0]]), np.array([1, 4]))
    assert found.tolist() == [[False, True, False, True], [True, False, False, False]]


def test_codes_match_brute_force(spark, scratch):
    rows = made_up(400)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: r for r in codes.embedding_codes(spark, scratch).collect()}
    points = usable(rows, 1024)
    want, errors, books = {i: "" for i, _, _ in points}, {i: 0 for i, _, _ in points}, []
    for at in range(0, 64, 16):
        parts = [v[at : at + 16] for _, v, _ in points]
        own, book = k_means(parts, [p for p in parts[:256]], 4)
        books += book
        for (i, _, _), part, k in zip(points, parts, own):
            want[i] += f"{k:02x}"
            errors[i] += apart(part, book[k])
    by_label = {}
    for i, _, label in points:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for entry in books for x in entry).encode()).hexdigest()
    assert {i: (r.code, r.error, r.label_error, r.codebooks_sha256) for i, r in got.items()} == {
        i: (want[i], errors[i], by_label[label], digest) for i, _, label in points
    }


def test_bit_planes_give_dot_products():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-300, 300, (20, 64)), rng.integers(-70_000, 70_000, (7, 64))
    planes = centroids.bit_planes(a)
    assert (centroids.components(planes) == a).all()
    assert (centroids.dot_products(planes, centroids.bit_planes(b)) == a @ b.T).all()
    assert (centroids.squares(planes) == (a * a).sum(axis=1)).all()


def test_clusters_match_brute_force(spark, scratch):
    rows = made_up(300)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    points = usable(rows, 256)
    order = sorted(points, key=lambda p: hashlib.sha256(f"2:{p[0]}".encode()).hexdigest())
    own, centres = k_means([v for _, v, _ in points], [v for _, v, _ in order[:40]], 5)
    errors = [apart(v, centres[k]) for (_, v, _), k in zip(points, own)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    want = [
        (i, k, e, sum(x for x, o in zip(errors, own) if o == k), sum(errors), digests[k])
        for (i, _, _), k, e in zip(points, own, errors)
    ]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, scratch).collect())) == sorted(want)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [0.5] * 64, None), (2, [0.5] * 64, None)]])
def test_few_or_no_vectors(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    n = sum(v is not None for _, v, _ in rows)
    assert [r.code for r in codes.embedding_codes(spark, scratch).collect()] == ["00000000"] * n
    assert [r.cluster for r in centroids.embedding_clusters(spark, scratch).collect()] == [0] * n
