"""Structured Streaming versions of the review jobs.

Reviews arrive as parquet files in a folder and are read with
``spark.readStream`` (``maxFilesPerTrigger`` sets the batch size).  Each job
keeps its progress and aggregation state in a checkpoint folder, so a stopped
query restarted on the same checkpoint resumes without losing or re-counting
rows.

Results are published through ``foreachBatch`` into epoch folders
(``epoch=<batch id>``), each written with ``mode("overwrite")``.  A batch that
is re-run after a failure has the same id and rewrites the same folder, so
publishing is idempotent.  Two publication styles are used:

* an **upsert log** for keyed results in ``update`` mode: each epoch holds the
  keys that changed, and the current table is the latest row per key
  (:func:`current_table`);
* **snapshots** for results that must be recomputed from all state (top-k,
  best-rated): each epoch holds the whole published result, and the current
  one is the latest epoch (:func:`latest_snapshot`).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revtally.functions.dates import day_start_micros, review_day
from revtally.operators.ranking import by_count_then_word, top_k
from revtally.operators.ratings import (
    REPORT_CATEGORIES,
    bucket_by_rating,
    category_winners,
    in_categories,
    min_support,
    with_metadata,
)
from revtally.operators.tokens import remove_stopwords, tokenize, word_counts
from revtally.plans.sql_fragments import REVIEW_DAY
from revtally.sources.tables import REVIEWS_SCHEMA

RATING_TOP_K = 500
LATE_AFTER_DAYS = 30


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Reviews as a stream of parquet files, ``files_per_batch`` files per batch."""
    return (
        spark.readStream.schema(REVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch:010d}")

    return write


def start(df: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> StreamingQuery:
    """Start ``df`` over everything available, with ``publish`` as its batch sink."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    return writer.trigger(availableNow=True).start()


def run(df: DataFrame, publish, checkpoint: str, mode: str) -> None:
    """Process everything available, then stop."""
    start(df, publish, checkpoint, mode).awaitTermination()


def run_then_stop(df: DataFrame, publish, checkpoint: str, mode: str, batches: int) -> int:
    """Stop the query once ``batches`` batches are complete, or after all if there are fewer.

    The stop may fall inside a later batch; that batch is redone on restart.
    Returns the id of the last completed batch, -1 if there is none.
    """
    query = start(df, publish, checkpoint, mode)
    done = lambda: int((query.lastProgress or {"batchId": -1})["batchId"])
    try:
        while query.isActive and done() < batches - 1:
            time.sleep(0.1)
        if query.exception() is not None:
            raise query.exception()
        return done()
    finally:
        query.stop()


def current_table(spark: SparkSession, log_dir: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key over all epochs of an upsert log."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in (*keys, "epoch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The most recent epoch of a snapshot folder."""
    snaps = spark.read.parquet(snapshot_dir)
    last = snaps.agg(F.max("epoch")).first()[0]
    return snaps.where(F.col("epoch") == last).drop("epoch")


# Per-rating word counts ----------------------------------------------------


def word_counts_by_rating_stream(reviews: DataFrame, stop: DataFrame) -> DataFrame:
    """Running ``(bucket, word, cnt)`` of a review stream."""
    tokens = tokenize(bucket_by_rating(reviews), "reviewText", keep=["bucket"])
    return word_counts(remove_stopwords(tokens, stop), by=["bucket"])


def stream_word_counts_by_rating(
    spark: SparkSession, source_dir: str, stop: DataFrame, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    counts = word_counts_by_rating_stream(review_stream(spark, source_dir, files_per_batch), stop)
    run(counts, _epoch_writer(f"{work_dir}/log"), f"{work_dir}/checkpoint", "update")
    return current_table(spark, f"{work_dir}/log", ["bucket", "word"])


# Item statistics -----------------------------------------------------------


def item_stats_stream(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("num"), F.avg("overall").alias("avg"))


def stream_item_stats(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    stats = item_stats_stream(review_stream(spark, source_dir, files_per_batch))
    run(stats, _epoch_writer(f"{work_dir}/log"), f"{work_dir}/checkpoint", "update")
    return current_table(spark, f"{work_dir}/log", ["asin"])


# Daily review counts -------------------------------------------------------


def daily_counts_stream(reviews: DataFrame) -> DataFrame:
    """Counts and mean rating per review day; late rows keep updating their day."""
    days = reviews.withColumn("review_day", review_day()).where(F.col("review_day").isNotNull())
    return days.groupBy("review_day").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_rating")
    )


def stream_daily_review_counts(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    run(daily_counts_stream(review_stream(spark, source_dir, files_per_batch)), _epoch_writer(f"{work_dir}/log"), f"{work_dir}/checkpoint", "update")
    return current_table(spark, f"{work_dir}/log", ["review_day"])


def timely_daily_counts_stream(reviews: DataFrame, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Daily counts by review day without rows captured over ``max_days`` days after their day.

    Each row is judged by its own delay, so the result does not depend on how
    the stream is cut into batches.  The state holds one row per calendar day.
    """
    late = F.unix_micros("crawled_at") - day_start_micros(review_day()) > max_days * 86_400_000_000
    return daily_counts_stream(reviews.where(~late))


def stream_windowed_late_drop(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    run(timely_daily_counts_stream(review_stream(spark, source_dir, files_per_batch)), _epoch_writer(f"{work_dir}/log"), f"{work_dir}/checkpoint", "update")
    return current_table(spark, f"{work_dir}/log", ["review_day"])


# Capture de-duplication ------------------------------------------------------


def dedupe_stream(reviews: DataFrame) -> DataFrame:
    """The first row of each capture; later copies never pass.

    No watermark is set because a copy may arrive arbitrarily late, so the
    state holds every capture key seen; on a cluster it belongs in the RocksDB
    state store, which keeps it on local disk per state partition.
    """
    return reviews.dropDuplicates(["review_id", "crawled_at"])


def stream_dedupe_reviews(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    run(dedupe_stream(review_stream(spark, source_dir, files_per_batch)), _epoch_writer(f"{work_dir}/out"), f"{work_dir}/checkpoint", "append")
    return spark.read.parquet(f"{work_dir}/out").drop("epoch")


# Published top words with a restart -------------------------------------------


def _top_words_publisher(path: str, k: int):
    def publish(counts: DataFrame, epoch: int) -> None:
        top = top_k(counts, k, by_count_then_word(), by=["bucket"]).select("bucket", "word", "cnt", "rnk")
        top.write.mode("overwrite").parquet(f"{path}/epoch={epoch:010d}")

    return publish


def stream_top_words_with_restart(
    spark: SparkSession,
    source_dir: str,
    stop: DataFrame,
    work_dir: str,
    k: int = RATING_TOP_K,
    stop_after: int = 2,
    files_per_batch: int = 1,
) -> DataFrame:
    """Publish the per-bucket top k after each batch; stop midway, restart, finish.

    The counts run in ``complete`` mode, so each batch hands the publisher all
    current counts, from which it ranks the top k per bucket.
    """
    publish = _top_words_publisher(f"{work_dir}/published", k)
    checkpoint = f"{work_dir}/checkpoint"
    first = word_counts_by_rating_stream(review_stream(spark, source_dir, files_per_batch), stop)
    run_then_stop(first, publish, checkpoint, "complete", stop_after)
    again = word_counts_by_rating_stream(review_stream(spark, source_dir, files_per_batch), stop)
    run(again, publish, checkpoint, "complete")
    return latest_snapshot(spark, f"{work_dir}/published")


# Best-rated items kept current ---------------------------------------------------


def _best_rated_publisher(path: str, meta: DataFrame, min_reviews: int, categories):
    def publish(stats: DataFrame, epoch: int) -> None:
        winners = category_winners(in_categories(with_metadata(min_support(stats, min_reviews), meta), categories))
        winners.write.mode("overwrite").parquet(f"{path}/epoch={epoch:010d}")

    return publish


def stream_best_rated_updates(
    spark: SparkSession,
    source_dir: str,
    meta: DataFrame,
    work_dir: str,
    min_reviews: int = 100,
    categories: Sequence[str] = REPORT_CATEGORIES,
    files_per_batch: int = 1,
) -> DataFrame:
    """Replace the published best-rated items per category after each batch."""
    stats = item_stats_stream(review_stream(spark, source_dir, files_per_batch))
    publish = _best_rated_publisher(f"{work_dir}/published", meta, min_reviews, categories)
    run(stats, publish, f"{work_dir}/checkpoint", "complete")
    return latest_snapshot(spark, f"{work_dir}/published")


DAILY_REVIEW_COUNTS_SQL = f"""
SELECT review_day, count(*) AS n_reviews, avg(overall) AS avg_rating
FROM (SELECT {REVIEW_DAY} AS review_day, overall FROM reviews) WHERE review_day IS NOT NULL GROUP BY review_day
"""

TIMELY_DAILY_COUNTS_SQL = f"""
SELECT review_day, count(*) AS n_reviews, avg(overall) AS avg_rating
FROM (SELECT {REVIEW_DAY} AS review_day, crawled_at, overall FROM reviews)
WHERE epoch_us(crawled_at) - epoch_us(CAST(review_day AS TIMESTAMP)) <= {LATE_AFTER_DAYS} * 86400000000
GROUP BY review_day
"""

DEDUPE_CAPTURES_SQL = "SELECT DISTINCT review_id, crawled_at, asin, overall FROM reviews"
