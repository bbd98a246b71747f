"""Rating statistics, metadata enrichment and best-rated items per category.

Item statistics are one ``groupBy("asin")`` with count and mean, so a hot
item (one may hold a tenth of all reviews) is folded by partial aggregation
before the shuffle.  Every later step (enrichment, category placement,
maxima, ties) works on the small table of qualifying items.

Category membership is exact: case, spaces and HTML entities matter, a name
repeated in an array counts once, and a null array matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The report categories, in report order.
REPORT_CATEGORIES = ("CDs & Vinyl", "Movies & TV", "Video Games", "Toys & Games")

# Whole-star ratings and their buckets.
STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)

MIN_REVIEWS = 100


def rating_bucket(rating: str | Column = "overall", values: Sequence[float] = STAR_VALUES) -> Column:
    """Star bucket of a rating: 1 to 5 for exactly 1.0 to 5.0, else null.

    The rating is compared as a double before any cast, so 4.5 lands in no
    bucket rather than in bucket 4.
    """
    col = F.col(rating) if isinstance(rating, str) else rating
    r = col.cast("double")
    return F.when(r.isin(*[float(v) for v in values]), r.cast("int"))


def bucket_by_rating(
    df: DataFrame, rating: str = "overall", values: Sequence[float] = STAR_VALUES
) -> DataFrame:
    """Rows with a whole-star rating, with ``bucket int`` added; others dropped."""
    r = F.col(rating).cast("double")
    return df.where(r.isin(*[float(v) for v in values])).withColumn("bucket", r.cast("int"))


def star_counts(rating: str = "overall") -> list[Column]:
    """Aggregates ``n_star1`` .. ``n_star5``: rows rated exactly 1.0 .. 5.0."""
    r = F.col(rating)
    return [
        F.count(F.when(r == float(s), F.lit(1))).alias(f"n_star{s}") for s in range(1, 6)
    ]


def review_counts(reviews: DataFrame) -> DataFrame:
    """Rows per item, nothing de-duplicated: ``(asin, num)``."""
    return reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("num"))


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """Mean of the non-null ratings per item, unrounded: ``(asin, avg)``."""
    return reviews.groupBy("asin").agg(F.avg("overall").alias("avg"))


def item_stats(reviews: DataFrame) -> DataFrame:
    """Count and mean rating per item in one aggregate: ``(asin, num, avg)``."""
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("num"), F.avg("overall").alias("avg")
    )


def min_support(stats: DataFrame, n: int = MIN_REVIEWS) -> DataFrame:
    """Items with at least ``n`` rows (the bound is inclusive)."""
    return stats.where(F.col("num") >= n)


def with_metadata(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """Inner join to every metadata row of the item.

    Items without metadata drop out and repeated metadata rows repeat the
    item.  Spark picks the join method from the sides' sizes (broadcast when
    one is small, sort-merge otherwise).
    """
    m = meta.select("asin", "title", "categories")
    return stats.join(m, "asin", "inner")


def wanted_array(categories: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in categories]).cast(T.ArrayType(T.StringType()))


def in_categories(items: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """One row per item row and wanted category it lists, with ``category`` added."""
    held = F.array_intersect(F.col("categories"), wanted_array(categories))
    return items.withColumn("category", F.explode(held))


def in_all_categories(items: DataFrame) -> DataFrame:
    """One row per item row and distinct category string it lists."""
    return items.withColumn("category", F.explode(F.array_compact(F.array_distinct("categories"))))


def category_membership(
    meta: DataFrame, categories: Sequence[str] | None = REPORT_CATEGORIES
) -> DataFrame:
    """Distinct ``(asin, category)``: the item lists the category in any metadata row.

    ``categories=None`` takes every category string found.
    """
    if categories is None:
        cats = F.array_compact(F.array_distinct("categories"))
    else:
        cats = F.array_intersect(F.col("categories"), wanted_array(categories))
    return meta.select("asin", F.explode(cats).alias("category")).distinct()


def best_scores(placed: DataFrame) -> DataFrame:
    """Best non-null average per category: ``(category, best_avg)``."""
    return placed.groupBy("category").agg(F.max("avg").alias("best_avg"))


def category_winners(placed: DataFrame, bounded_categories: bool = True) -> DataFrame:
    """Rows whose average equals their category's best exactly, ties kept.

    The maxima are one row per category.  With ``bounded_categories`` (a
    fixed list of wanted categories) they are broadcast; otherwise Spark
    chooses the join from their measured size.
    """
    best = best_scores(placed).where(F.col("best_avg").isNotNull())
    best = best.select(F.col("category").alias("_best_category"), "best_avg")
    if bounded_categories:
        best = F.broadcast(best)
    cond = [F.col("category") == F.col("_best_category"), F.col("avg") == F.col("best_avg")]
    return placed.join(best, cond, "inner").select("category", "asin", "title", "num", "avg")


def global_tie_winners(items: DataFrame, placed: DataFrame) -> DataFrame:
    """Under each category, every qualifying row of any category with its best average.

    This is how the legacy report matched ties: the best average of a
    category is looked up among all qualifying items, not only its members.
    The maxima (one per wanted category) are broadcast.
    """
    best = best_scores(placed).where(F.col("best_avg").isNotNull())
    best = F.broadcast(best.select(F.col("category").alias("_best_category"), "best_avg"))
    return items.join(best, F.col("avg") == F.col("best_avg"), "inner").select(
        F.col("_best_category").alias("category"), "asin", "title", "num", "avg"
    )


def sections_table(spark, sections: Sequence[tuple[str, str]]) -> DataFrame:
    """``(pos, category, label)`` for report sections in order."""
    rows = [(i + 1, c, lbl) for i, (c, lbl) in enumerate(sections)]
    return spark.createDataFrame(rows, "pos int, category string, label string")


def label_sections(winners: DataFrame, sections: DataFrame) -> DataFrame:
    """Stack winners under their section position and label.

    A category may appear in several sections; the sections table is a handful
    of rows and is broadcast.
    """
    return winners.join(F.broadcast(sections), "category", "inner")
