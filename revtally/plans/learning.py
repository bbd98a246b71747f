"""Model jobs: predict a review's stars from its text, and cluster reviews into topics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.operators.learning import feature_tokens, fit_rating_model, fit_topics, median_class
from revtally.operators.ranking import top_k
from revtally.operators.ratings import rating_bucket
from revtally.operators.tokens import stopword_list
from revtally.plans import inputs
from revtally.session import stored

TEST_MODULUS = 5
TOPICS = 8
TOPIC_TERMS = 10


def _stop_list(spark: SparkSession, base_dir: str) -> list[str]:
    return stopword_list(inputs.stop_words(spark, base_dir))


def labelled_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct captures with a whole-star rating, their tokens and star label."""
    reviews = inputs.reviews(
        spark, base_dir, "review_id", "crawled_at", "overall", "reviewText", "summary"
    )
    stop = _stop_list(spark, base_dir)
    return (
        reviews.withColumn("bucket", rating_bucket("overall"))
        .where(F.col("bucket").isNotNull())
        .dropDuplicates(["review_id", "crawled_at"])
        .select(
            "review_id",
            "crawled_at",
            "bucket",
            feature_tokens("reviewText", "summary", stop).alias("tokens"),
        )
    )


def rating_from_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted stars for held-out captures (``review_id % 5 == 0``).

    The model sees only training captures' labels.  It predicts a
    distribution over the five stars, and the reported star is that
    distribution's median, the choice that minimises expected absolute error.
    """
    captures = labelled_captures(spark, base_dir)
    is_test = (F.col("review_id") % TEST_MODULUS) == 0
    train = captures.where(~is_test).withColumn("label", (F.col("bucket") - 1).cast("double"))
    test = captures.where(is_test).drop("bucket")
    model = fit_rating_model(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability"))
    return scored.select("review_id", "crawled_at", median_class(F.col("p")).cast("int").alias("predicted"))


def review_topic_clusters(
    spark: SparkSession, base_dir: str, k: int = TOPICS, terms: int = TOPIC_TERMS
) -> DataFrame:
    """Each distinct review capture's topic, with the topic's most frequent words.

    Returns ``(review_id, crawled_at, topic, topic_words)``; ``topic_words``
    lists the topic's ``terms`` most frequent kept words, a label for browsing.
    """
    reviews = inputs.reviews(spark, base_dir, "review_id", "crawled_at", "reviewText")
    stop = _stop_list(spark, base_dir)
    docs = reviews.dropDuplicates(["review_id", "crawled_at"]).select(
        "review_id", "crawled_at", feature_tokens("reviewText", None, stop).alias("tokens")
    )
    docs = stored(docs, "topic_tokens")  # each step of the model reads them again
    model = fit_topics(docs.where(F.size("tokens") > 0), k)
    assigned = model.transform(docs).select("review_id", "crawled_at", "topic", "tokens")
    counts = assigned.select("topic", F.explode("tokens").alias("word")).groupBy("topic", "word").count()
    top = top_k(counts.withColumnRenamed("count", "cnt"), terms, [F.col("cnt").desc(), F.col("word").asc()], by=["topic"])
    labels = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rnk", "word"))), lambda s: s["word"]).alias(
            "topic_words"
        )
    )
    return assigned.join(labels, "topic", "left").select(
        "review_id", "crawled_at", F.col("topic").cast("int"), "topic_words"
    )
