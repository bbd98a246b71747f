"""The review batch: best-rated report and per-rating word reports in one run.

The reviews are read once.  Each review gives one row for its item and one for
each of its words; one aggregate counts them all, and both reports are built
from that much smaller table.  The category report and the five per-rating
reports are written with ``mode("overwrite")`` below one output folder, and the
returned rows count the rows written.  A rerun after a stop, complete or not,
rewrites the same files: Spark's committer publishes a folder only when its job
succeeds, and the overwrite removes what an earlier run left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import token_array
from revtally.operators.ranking import by_count_then_word, top_k
from revtally.operators.ratings import (
    MIN_REVIEWS,
    REPORT_CATEGORIES,
    category_winners,
    in_categories,
    min_support,
    rating_bucket,
    with_metadata,
)
from revtally.operators.tokens import cleaned, remove_stopwords
from revtally.plans import inputs
from revtally.plans.best_rated import write_category_report
from revtally.plans.review_words import RATING_TOP_K, write_bucket_reports
from revtally.session import run_dir, shared_dir

REPORTS = ["best_rated", "words_1", "words_2", "words_3", "words_4", "words_5"]


def _item_and_word_counts(reviews: DataFrame) -> DataFrame:
    """``(bucket, key, cnt, avg)``: items with their mean rating (null bucket), and words per star bucket."""
    row = lambda bucket, key, rating: F.struct(
        bucket.cast("int").alias("bucket"), key.alias("key"), rating.cast("double").alias("rating")
    )
    bucket = rating_bucket("overall")
    words = F.filter(token_array(cleaned("reviewText")), lambda w: w != "")
    said = F.when(bucket.isNotNull(), F.transform(words, lambda w: row(bucket, w, F.lit(None))))
    item = F.array(row(F.lit(None), F.col("asin"), F.col("overall")))
    each = reviews.select(F.explode(F.when(said.isNull(), item).otherwise(F.concat(item, said))).alias("r"))
    return each.groupBy("r.bucket", "r.key").agg(F.count(F.lit(1)).alias("cnt"), F.avg("r.rating").alias("avg"))


def run_review_batch(
    spark: SparkSession,
    reviews: DataFrame,
    meta: DataFrame,
    stop: DataFrame,
    out_dir: str,
    k: int = RATING_TOP_K,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Write both report sets below ``out_dir``; return ``(report, lines)``."""
    shared_dir(spark)
    counted = _item_and_word_counts(reviews).checkpoint(eager=True)
    stats = counted.where("bucket IS NULL").select(F.col("key").alias("asin"), F.col("cnt").alias("num"), "avg")
    placed = in_categories(with_metadata(min_support(stats, min_reviews), meta), REPORT_CATEGORIES)
    winners = category_winners(placed).checkpoint(eager=True)
    write_category_report(winners, f"{out_dir}/best_rated")

    counts = counted.where("bucket IS NOT NULL").select("bucket", F.col("key").alias("word"), "cnt")
    top = top_k(remove_stopwords(counts, stop), k, by_count_then_word(), by=["bucket"]).checkpoint(eager=True)
    write_bucket_reports(top, f"{out_dir}/words")

    best_lines = winners.agg(F.count(F.lit(1)).alias("lines")).select(F.lit("best_rated").alias("report"), "lines")
    name = F.concat(F.lit("words_"), F.col("bucket").cast("string"))
    word_lines = top.groupBy(name.alias("report")).agg(F.count(F.lit(1)).alias("lines"))
    names = spark.createDataFrame([(r,) for r in REPORTS], "report string")
    written = best_lines.unionByName(word_lines)
    return names.join(written, "report", "left").select(
        "report", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def review_batch_entry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the review batch over the tables in ``base_dir``."""
    return run_review_batch(
        spark,
        inputs.reviews(spark, base_dir, "asin", "overall", "reviewText", spread=True),
        inputs.metadata(spark, base_dir, "asin", "title", "categories"),
        inputs.stop_words(spark, base_dir),
        out_dir or run_dir(spark, "review_batch"),
    )
