"""Sessions of posts, kept current while posts arrive.

Posts of one reviewer less than ``DAY_MICROS`` apart follow each other in one
session.  All posts that a reviewer sends on one UTC day are that close, so a day
is never split.  Posts are therefore summed by reviewer, day and item first, and
sessions are joined from one row a day, however many posts a reviewer sends.

Each batch publishes the sums of its new posts, and all sessions of the reviewers
in it, in folders named after the batch.  A repeated batch replaces its own
folders.  A reviewer's sessions in the latest batch replace all earlier ones, so
that sessions which a late post joined into another disappear.  Every
``BATCHES_PER_BASE`` batches the sums so far and all sessions are written whole,
and readers need at most that many folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.sources.tables import REVIEW_POSTS_SCHEMA
from revtally.streaming.jobs import run, run_then_stop

DAY_MICROS = 86_400_000_000
BATCHES_PER_BASE = 20


def new_posts(posts: DataFrame) -> DataFrame:
    """Posts of a stream that no earlier batch delivered, for a query in update mode.

    Of deliveries in one batch the one with the lowest ``arrival_seq`` counts.  All
    rows of a batch carry its one timestamp, so a post whose first and last
    timestamps agree is new.  The state keeps every ``post_id``, as a delivery may be
    repeated at any time.
    """
    seen = posts.withColumn("batch_time", F.current_timestamp()).groupBy("post_id").agg(
        F.min_by(F.struct("reviewerID", "asin", "posted_at"), "arrival_seq").alias("post"),
        F.min("batch_time").alias("first_time"), F.max("batch_time").alias("last_time"),
    )
    return seen.where("first_time = last_time").select("post.*")


def daily_sums(posts: DataFrame) -> DataFrame:
    """``(reviewerID, day, asin, first, last, n)``, times in microseconds; posts without a reviewer or time are left out."""
    at = F.unix_micros("posted_at")
    known = posts.dropna(subset=["reviewerID", "posted_at"]).select(
        "reviewerID", F.floor(at / DAY_MICROS).alias("day"), "asin", at.alias("first"), at.alias("last"), F.lit(1).alias("n")
    )
    return _summed(known)


def _summed(sums: DataFrame) -> DataFrame:
    return sums.groupBy("reviewerID", "day", "asin").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def sessions(sums: DataFrame) -> DataFrame:
    """``(reviewerID, session_start, session_end, n_posts, n_items)`` from the result of :func:`daily_sums`."""
    days = sums.groupBy("reviewerID", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("reviewerID").orderBy("day")  # one row a day
    starts = F.col("first") - F.lag("last").over(in_order) >= DAY_MICROS
    numbered = days.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int")).withColumn("session", F.sum("starts").over(in_order))
    by_session = ["reviewerID", "session"]
    spans = numbered.groupBy(*by_session).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_posts"))
    items = sums.select("reviewerID", "day", "asin").join(numbered.select("reviewerID", "day", "session"), ["reviewerID", "day"])
    counts = items.groupBy(*by_session).agg(F.count_distinct("asin").alias("n_items"))
    return spans.join(counts, by_session).select(
        "reviewerID", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "n_posts", "n_items"
    )


def _folders(path: str, first: int, last: int) -> list[str]:
    return [f"{path}/epoch={epoch:010d}" for epoch in range(first, last + 1)]


def _publisher(path: str, per_base: int) -> Callable[[DataFrame, int], None]:
    def publish(posts: DataFrame, epoch: int) -> None:
        spark, base = posts.sparkSession, epoch % per_base == 0
        since = epoch - per_base if base else epoch - epoch % per_base
        earlier = _folders(f"{path}/sums", max(since, 0), epoch - 1)
        sums = daily_sums(posts)
        if base and epoch:
            sums = _summed(sums.union(spark.read.parquet(*earlier)))
        own = _folders(f"{path}/sums", epoch, epoch)
        sums.write.mode("overwrite").parquet(*own)
        known = spark.read.parquet(*own)
        if not base:
            known = spark.read.parquet(*earlier, *own).join(known.select("reviewerID").distinct(), "reviewerID", "left_semi")
        sessions(known).write.mode("overwrite").parquet(*_folders(f"{path}/sessions", epoch, epoch))

    return publish


def current_sessions(spark: SparkSession, path: str, per_base: int = BATCHES_PER_BASE) -> DataFrame:
    """All sessions as of the last batch published below ``path``."""
    published = spark.read.parquet(f"{path}/sessions")
    last = published.agg(F.max("epoch")).first()[0] or 0
    recent = published.where(F.col("epoch") >= last - last % per_base)
    latest = recent.groupBy("reviewerID").agg(F.max("epoch").alias("epoch"))
    return recent.join(latest, ["reviewerID", "epoch"], "left_semi").drop("epoch")


def stream_sessions(
    spark: SparkSession, source_dir: str, work_dir: str, stop_after: int | None = None, per_base: int = BATCHES_PER_BASE
) -> DataFrame:
    """Processes all files of posts in ``source_dir``, one a batch, and returns the sessions.

    With ``stop_after`` the stream is stopped after that many batches and started
    again, as after an outage.  A later call on the same ``work_dir`` goes on with
    the files that are new.
    """
    publish = _publisher(work_dir, per_base)
    posts = lambda: new_posts(spark.readStream.schema(REVIEW_POSTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir))
    if stop_after is not None:
        run_then_stop(posts(), publish, f"{work_dir}/checkpoint", "update", stop_after)
    run(posts(), publish, f"{work_dir}/checkpoint", "update")
    return current_sessions(spark, work_dir, per_base)


REVIEWER_SESSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (post_id) reviewerID, asin, posted_at FROM review_posts ORDER BY post_id, arrival_seq),
g AS (SELECT *, epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER w >= {DAY_MICROS} AS starts FROM p
      WINDOW w AS (PARTITION BY reviewerID ORDER BY posted_at)),
s AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY reviewerID ORDER BY posted_at) AS session FROM g)
SELECT reviewerID, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS n_posts,
       count(DISTINCT asin) AS n_items
FROM s GROUP BY reviewerID, session
"""
