"""Near-duplicate detection with banded MinHash, without comparing all pairs.

1. Identical word sets are collapsed first, so a text repeated many times is
   signed and banded once.
2. Each distinct set gets ``bands * rows`` MinHash values: the minimum of
   ``xxhash64(word, i)`` over its words, computed as ordinary (code-generated)
   aggregates of a ``groupBy`` on the exploded words.
3. Each band's ``rows`` values are hashed into one bucket key.  Sets sharing a
   bucket in any band are candidates: two sets with Jaccard similarity J are
   candidates with probability ``1 - (1 - J**rows)**bands``; with 10 bands of
   8 rows that is 99.6% for J = 0.9, 4% for J = 0.5 and under 0.1% for
   J = 0.3.  Word sets keep their stop words, so common words often hold the
   minimum; long bands keep such unrelated sets out of shared buckets.
4. Candidates are verified with the exact Jaccard similarity of their sets,
   and only pairs above the threshold are kept.

Buckets hold similar sets only, so the pairs they emit are, up to the
verification, pairs the result must list anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 10
ROWS = 8
MIN_WORDS = 10
THRESHOLD = 0.7


def minhash_signatures(sets: DataFrame, set_id: str, words: str, n: int) -> DataFrame:
    """``(set_id, h0 .. h{n-1})``: MinHash values of each word set."""
    exploded = sets.select(set_id, F.explode(words).alias("_w"))
    aggs = [F.min(F.xxhash64(F.col("_w"), F.lit(i))).alias(f"h{i}") for i in range(n)]
    return exploded.groupBy(set_id).agg(*aggs)


def band_keys(signatures: DataFrame, set_id: str, bands: int, rows: int) -> DataFrame:
    """``(set_id, band, key)``: one bucket key per band."""
    entries = [
        F.struct(
            F.lit(b).alias("band"),
            F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"),
        )
        for b in range(bands)
    ]
    return signatures.select(set_id, F.explode(F.array(*entries)).alias("e")).select(
        set_id, "e.band", "e.key"
    )


def jaccard(a: str, b: str) -> F.Column:
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.array_union(F.col(a), F.col(b)))
    return inter / union


def similar_set_pairs(
    sets: DataFrame,
    set_id: str = "set_id",
    words: str = "words",
    bands: int = BANDS,
    rows: int = ROWS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``(set_a, set_b, similarity)`` for distinct sets with exact J >= threshold."""
    keys = band_keys(minhash_signatures(sets, set_id, words, bands * rows), set_id, bands, rows)
    a = keys.select(F.col(set_id).alias("set_a"), "band", "key")
    b = keys.select(F.col(set_id).alias("set_b"), "band", "key")
    candidates = (
        a.join(b, ["band", "key"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    )
    wa = sets.select(F.col(set_id).alias("set_a"), F.col(words).alias("wa"))
    wb = sets.select(F.col(set_id).alias("set_b"), F.col(words).alias("wb"))
    scored = candidates.join(wa, "set_a").join(wb, "set_b").select(
        "set_a", "set_b", jaccard("wa", "wb").alias("similarity")
    )
    return scored.where(F.col("similarity") >= threshold)


def near_duplicate_pairs(
    docs: DataFrame,
    doc_id: str,
    words: str,
    min_words: int = MIN_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``(id_a, id_b, similarity)`` for distinct documents with near-identical word sets.

    ``docs`` may hold several word sets per document (captures); a pair's
    similarity is the largest over them.  Sets smaller than ``min_words`` do
    not take part.
    """
    from revtally.session import shared_dir

    shared_dir(docs.sparkSession)
    sized = docs.select(doc_id, F.array_sort(F.col(words)).alias("words")).where(
        F.size("words") >= min_words
    )
    # The word sets feed the signatures, the verification and the id pairs;
    # checkpointing them once keeps the texts from being tokenized per branch.
    members = sized.select(doc_id, F.md5(F.array_join("words", " ")).alias("set_id"), "words").checkpoint(eager=True)
    sets = members.select("set_id", "words").dropDuplicates(["set_id"])
    ids = members.select(doc_id, "set_id").distinct()
    ia = ids.select(F.col(doc_id).alias("x"), F.col("set_id").alias("set_a"))
    ib = ids.select(F.col(doc_id).alias("y"), F.col("set_id").alias("set_b"))
    across = similar_set_pairs(sets, threshold=threshold).join(ia, "set_a").join(ib, "set_b")
    same = ia.join(ib, (F.col("set_a") == F.col("set_b")) & (F.col("x") < F.col("y"))).select("x", "y", F.lit(1.0).alias("similarity"))
    pairs = across.select("x", "y", "similarity").unionByName(same).where(F.col("x") != F.col("y"))
    return pairs.groupBy(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b")
    ).agg(F.max("similarity").alias("similarity"))
