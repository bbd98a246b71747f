"""K-means over whole-number vectors by bit planes.

Bit ``j`` of all (up to 64) components of a vector forms its plane ``j``, one
64-bit word; the highest plane holds the signs.  The dot product of two vectors is
the sum, over all pairs of their planes, of the number of bits that both have set,
times the planes' weights.  With the vectors' own squares this gives exact squared
distances.  Vectors are packed into planes once and stored so; each round reads
only the planes.

Vectors are left out if they are null, have another number of components, or hold one
that is null, not finite, or too large (see ``vectors.COMPONENT_LIMIT``).  Repeated rows count
each time.  Of equally near centroids the smaller number wins.  With fewer vectors
than centroids, each vector starts one; without any the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames, vectors

SCALE = 256
WIDTH = 64
CENTROIDS = 40
ROUNDS = 5
SEED = 2
MEASURED_AT_ONCE = 1024
STORED_PLANES = vectors.COMPONENT_LIMIT.bit_length()  # the numbers' bits and one for the sign


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``[plane, row]`` words of a matrix of whole numbers, as many planes as its largest number needs."""
    values = values.astype(np.int64)
    most = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    bits = np.zeros((most, len(values), WIDTH), np.uint8)
    for plane in range(most):
        bits[plane, :, : values.shape[1]] = values >> plane & 1
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a set bit of each plane adds to its component."""
    value = np.int64(1) << np.arange(planes, dtype=np.int64)
    value[-1] = -value[-1]
    return value


def components(planes: np.ndarray) -> np.ndarray:
    """The numbers that :func:`bit_planes` packed."""
    bits = np.unpackbits(planes.astype("<u8")[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("p,prc->rc", weights(len(planes)), bits.astype(np.int64))


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``[row of a, row of b]`` dot products from bit planes."""
    total = np.zeros((a.shape[1], b.shape[1]), np.int64)
    for level in range(len(a) + len(b) - 1):  # pairs of planes that share a weight but for its sign
        count = np.zeros(total.shape, np.int16)
        for i in range(max(0, level - len(b) + 1), min(len(a), level + 1)):
            both = np.bitwise_count(a[i][:, None] & b[level - i][None, :])
            if (i == len(a) - 1) == (level - i == len(b) - 1):
                count += both
            else:
                count -= both
        total += count.astype(np.int64) << level
    return total


def squares(planes: np.ndarray) -> np.ndarray:
    """Each row's dot product with itself."""
    pairs = [(x & y, a * b) for x, a in zip(planes, weights(len(planes))) for y, b in zip(planes, weights(len(planes)))]
    return sum(np.bitwise_count(both) * weight for both, weight in pairs)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each row, and its squared distance."""
    centres = bit_planes(centroids)
    best, apart = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, planes.shape[1], MEASURED_AT_ONCE):
        part = planes[:, at : at + MEASURED_AT_ONCE]
        distance = squares(part)[:, None] - 2 * dot_products(part, centres) + squares(centres)
        best.append(distance.argmin(axis=1))
        apart.append(distance.min(axis=1))
    return np.concatenate(best), np.concatenate(apart)


def _stored(planes: np.ndarray) -> pa.Array:
    """One binary value a row, of ``STORED_PLANES`` words; the planes added repeat the signs."""
    more = np.repeat(planes[-1:], STORED_PLANES - len(planes), axis=0)
    return vectors.packed(np.concatenate([planes, more]).T).cast(pa.binary())


def _loaded(column: pa.Array) -> np.ndarray:
    """Planes from :func:`_stored`, without those that repeat the signs in every row."""
    planes = vectors.unpacked(column, "<u8", STORED_PLANES).T.copy()
    differ = np.flatnonzero((planes[1:] != planes[:-1]).any(axis=1))
    return planes[: (differ[-1] if len(differ) else -1) + 2]


def with_planes(df: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """``df`` with ``vector`` as packed bit planes of ``floor(scale * x)``, without vectors that cannot be used."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(vector)
            columns = list(batch.columns)
            columns[at] = _stored(bit_planes(vectors.unpacked(columns[at], "<i4", WIDTH)))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    whole = vectors.whole_vectors(df, vector, scale, WIDTH)
    return whole.mapInArrow(pack, whole.schema)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            planes = _loaded(batch.column(0))
            best = nearest(planes, centroids)[0]
            n += np.bincount(best, minlength=len(n))
            np.add.at(total, best, components(planes))
        used = np.flatnonzero(n)
        columns = [pa.array(used), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    partial = rows.select("planes").mapInArrow(sums, "cluster bigint, n bigint, sums array<bigint>")
    result = centroids.copy()
    for row in vectors.summed(partial, ["cluster"], WIDTH):
        result[row.cluster] = [x // row.n for x in row.total]
    return result


def with_cluster(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``rows`` with ``cluster`` and ``distance`` (squared) in place of ``planes``."""
    kept = rows.drop("planes")
    names = kept.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, apart = nearest(_loaded(batch.column("planes")), centroids)
            columns = [*(batch.column(c) for c in names), pa.array(best.astype(np.int32)), pa.array(apart)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "cluster", "distance"])

    schema = kept.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0).cast("bigint")).schema
    return rows.mapInArrow(assign, schema)


def clustered(
    df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", count: int = CENTROIDS, rounds: int = ROUNDS,
    order: Column | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """``df`` with ``cluster`` and ``distance`` in place of ``vector``, and the centroids.

    The first ``count`` vectors in ``order`` start the centroids: a hash of
    ``vec_id`` unless given.
    """
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col(vec_id).cast("string")), 256) if order is None else order
    carried = frames.carried(df, order=order, planes=F.col(vector))
    dropped = carried.withColumn(frames.ROW, F.col(frames.ROW).dropFields(vector))
    rows = frames.staged(with_planes(dropped, "planes"), "bit-planes")
    firsts = rows.orderBy(F.col("order").asc_nulls_last(), "planes").limit(count).select("planes").collect()
    centroids = np.zeros((0, WIDTH), np.int64)
    if firsts:
        centroids = components(_loaded(pa.array([r.planes for r in firsts])))
    for _ in range(rounds if firsts else 0):
        centroids = moved(rows, centroids)
    return frames.unpacked(with_cluster(rows.drop("order"), centroids), "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of all embeddings of 64 components.

    ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``;
    an inertia is the sum of distances.
    """
    rows, centroids = clustered(frames.table(spark, base_dir, "embeddings", "vec_id", "embedding"))
    rows = frames.staged(rows, "clusters")
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = spark.createDataFrame(
        [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return rows.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", *of_cluster.columns[1:])
