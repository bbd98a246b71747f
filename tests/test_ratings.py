"""Rating buckets, item statistics and best-rated items on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from revtally.functions.formatting import py_float_text, report_field, tsv_line
from revtally.operators.ranking import by_count_then_word, top_k, top_k_with_ties
from revtally.operators.ratings import (
    bucket_by_rating,
    category_winners,
    global_tie_winners,
    in_categories,
    item_stats,
    min_support,
    with_metadata,
)
from revtally.operators.tokens import remove_stopwords, tokenize, word_counts

STOP = ["the"]

# Made-up reviews: item, rating, text.
REVIEWS = [
    ("A", 5.0, "Great album"),
    ("A", 5.0, "great\nsongs"),
    ("B", 5.0, "Great movie"),
    ("B", 5.0, None),
    ("C", 4.0, "Good game"),
    ("C", 5.0, "fun game"),
    ("D", 5.0, "fun"),
    ("E", 1.0, "Bad, bad toy"),
    ("E", 2.0, "the toy"),
    ("F", 3.0, "okay"),
    ("F", 4.5, "half star"),
    ("G", 4.0, "good"),
    ("G", 5.0, "the"),
]

# Made-up item metadata: item, title, categories.
META = [
    ("A", "Alpha", ["CDs & Vinyl", "CDs & Vinyl"]),
    ("B", None, ["Movies & TV"]),
    ("C", "Gamma", ["Video Games", "Toys & Games"]),
    ("D", "Delta", ["Video Games"]),
    ("E", "Eps", ["Toys & Games"]),
    ("G", "Tom &amp; Co", ["Toys & Games"]),
    ("H", "Eta", None),
]


def reviews(spark):
    return spark.createDataFrame(REVIEWS, "asin string, overall double, reviewText string")


def meta(spark):
    return spark.createDataFrame(META, "asin string, title string, categories array<string>")


def test_buckets_only_whole_stars(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 4.5, 0.0, None, 5.0, 3.0]], "overall double")
    assert sorted(r.bucket for r in bucket_by_rating(df).collect()) == [1, 3, 5]


def test_top_words_per_bucket(spark):
    bucketed = bucket_by_rating(reviews(spark))
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    counts = word_counts(remove_stopwords(tokenize(bucketed, "reviewText", keep=["bucket"]), stop), by=["bucket"])
    top = top_k(counts, 10, by_count_then_word(), by=["bucket"]).collect()
    per = {}
    for r in sorted(top, key=lambda r: (r.bucket, r.rnk)):
        per.setdefault(r.bucket, []).append((r.word, r.cnt))
    assert per == {
        1: [("bad", 2), ("toy", 1)],
        2: [("toy", 1)],
        3: [("okay", 1)],
        4: [("good", 2), ("game", 1)],
        5: [("fun", 2), ("great", 2), ("album", 1), ("game", 1), ("greatsongs", 1), ("movie", 1)],
    }


def _placed(spark, n=2):
    items = with_metadata(min_support(item_stats(reviews(spark)), n), meta(spark))
    return items, in_categories(items)


def test_best_rated_tie_scopes(spark):
    items, placed = _placed(spark)
    within = sorted((r.category, r.asin) for r in category_winners(placed).collect())
    assert within == [
        ("CDs & Vinyl", "A"),
        ("Movies & TV", "B"),
        ("Toys & Games", "C"),
        ("Toys & Games", "G"),
        ("Video Games", "C"),
    ]
    across = sorted((r.category, r.asin) for r in global_tie_winners(items, placed).collect())
    assert across == [
        ("CDs & Vinyl", "A"),
        ("CDs & Vinyl", "B"),
        ("Movies & TV", "A"),
        ("Movies & TV", "B"),
        ("Toys & Games", "C"),
        ("Toys & Games", "G"),
        ("Video Games", "C"),
        ("Video Games", "G"),
    ]
    assert set(within) <= set(across)


def test_null_rating_counts_but_does_not_average(spark):
    df = spark.createDataFrame([("X", 5.0), ("X", None)], "asin string, overall double")
    r = item_stats(df).first()
    assert (r.num, r.avg) == (2, 5.0)


def test_exact_ties_from_whole_ratings(spark):
    rows = [("P", 4.0)] * 14 + [("P", 5.0)] * 214 + [("Q", 4.0)] * 7 + [("Q", 5.0)] * 107
    stats = {r.asin: r.avg for r in item_stats(spark.createDataFrame(rows, "asin string, overall double")).collect()}
    assert stats["P"] == stats["Q"]


def test_python2_float_text(spark):
    df = spark.createDataFrame([(5.0,), (4.97,), (563 / 114,), (540 / 110,), (None,)], "v double")
    got = [r[0] for r in df.select(report_field("v", "float")).collect()]
    assert got == ["5.0", "4.97", "4.93859649123", "4.90909090909", "None"]
    line = df.limit(1).select(tsv_line(report_field(F.lit(None).cast("string")), py_float_text("v"))).first()[0]
    assert line == "None\t5.0"


def test_large_k_with_groups_keeps_session_settings(spark):
    rows = [(g, i % 1700, f"w{i:05}") for g in ("a", "b") for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, cnt int, word string")
    before = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", None)
    order = [F.col("cnt").desc(), F.col("word").asc()]
    got = {(r.g, r.rnk): r.word for r in top_k(df, 1500, order, by=["g"]).collect()}
    best = sorted((r for r in rows if r[0] == "a"), key=lambda r: (-r[1], r[2]))[:1500]
    assert got == {(g, i): r[2] for g in ("a", "b") for i, r in enumerate(best, 1)}
    tied = top_k_with_ties(df, 1500, order[:1], by=["g"]).where("g = 'b'").collect()
    counts = sorted((r[1] for r in rows if r[0] == "b"), reverse=True)
    assert len(tied) == sum(c >= counts[1499] for c in counts)
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", None) == before
