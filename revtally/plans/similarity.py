"""Near-duplicate reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import clean_text, token_array
from revtally.operators.similarity import near_duplicate_pairs
from revtally.plans import inputs


def review_word_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One word set (distinct tokens, stop words kept) per distinct review capture."""
    reviews = inputs.reviews(spark, base_dir, "review_id", "crawled_at", "reviewText")
    words = F.array_distinct(F.filter(token_array(clean_text("reviewText")), lambda t: t != ""))
    return reviews.select("review_id", "crawled_at", words.alias("words")).dropDuplicates(
        ["review_id", "crawled_at"]
    )


def near_duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct reviews whose word sets have Jaccard similarity of at least 0.7."""
    return near_duplicate_pairs(review_word_sets(spark, base_dir), "review_id", "words")
