"""Item statistics of a review stream, corrected when a later capture replaces a review.

For each review the capture that counts is stored.  A later one makes two
corrections, one taking back the old rating and one adding the new; copies and
earlier captures make none.  Each batch publishes the captures that count for its
reviews, and its corrections summed by item, in folders named after the batch, so
that a repeated batch replaces its own.  Every ``BATCHES_PER_BASE`` batches the
captures and the sums so far are folded into one table each, and readers need at
most that many folders.

A batch looks its reviews up in one pass over the stored captures, so its cost
grows with them; their texts are not stored.  Ratings are added and taken back as
doubles, which is exact for half stars.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.streaming.jobs import review_stream, run, run_then_stop

BATCHES_PER_BASE = 20


def captures_stream(reviews: DataFrame) -> DataFrame:
    """``(review_id, capture)`` of a stream of reviews; captures sort by their time.  NaN ratings count as null."""
    overall = F.nanvl("overall", F.lit(None).cast("double")).alias("overall")
    return reviews.select("review_id", F.struct(F.unix_micros("crawled_at").alias("captured"), "asin", overall).alias("capture"))


def _replaced(captures: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``(review_id, latest, before, arrived)`` for the reviews of a batch and those stored ``earlier``.

    ``latest`` is the capture that counts now, ``before`` the one that counted until
    this batch, and ``arrived`` tells whether the batch holds the review.
    """
    none = F.lit(None).cast(captures.schema["capture"].dataType)
    rows = captures.select("review_id", F.col("capture").alias("latest"), none.alias("before"), F.lit(True).alias("arrived"))
    if earlier is not None:
        rows = rows.union(earlier.select("review_id", "latest", F.col("latest").alias("before"), F.lit(False).alias("arrived")))
    return rows.groupBy("review_id").agg(*[F.max(c).alias(c) for c in ("latest", "before", "arrived")])


def _corrections(replaced: DataFrame) -> DataFrame:
    """``(asin, num, rated, total)`` changes to item sums: the old capture taken back, the new one added."""
    changed = replaced.where(~F.col("latest").eqNullSafe(F.col("before")))
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(c).alias("capture")) for sign, c in ((-1, "before"), (1, "latest"))])
    changes = changed.select(F.inline(signed)).where("capture IS NOT NULL").select("sign", "capture.asin", "capture.overall")
    return changes.select(
        "asin",
        F.col("sign").cast("bigint").alias("num"),
        F.when(F.col("overall").isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("rated"),
        (F.col("sign") * F.coalesce("overall", F.lit(0.0))).alias("total"),
    )


def _folders(path: str, first: int, last: int) -> list[str]:
    return [f"{path}/epoch={epoch:010d}" for epoch in range(first, last + 1)]


def _publisher(path: str, per_base: int) -> Callable[[DataFrame, int], None]:
    def publish(changes: DataFrame, epoch: int) -> None:
        if epoch and epoch % per_base == 0:
            changes = changes.union(changes.sparkSession.read.parquet(*_folders(path, epoch - per_base, epoch - 1)))
        sums = changes.groupBy("asin").agg(*[F.sum(c).alias(c) for c in ("num", "rated", "total")])
        sums.write.mode("overwrite").parquet(_folders(path, epoch, epoch)[0])

    return publish


def _corrector(path: str, per_base: int) -> Callable[[DataFrame, int], None]:
    """Stores the captures of a batch below ``path`` and publishes the corrections they make."""
    publish = _publisher(f"{path}/corrections", per_base)

    def correct(captures: DataFrame, epoch: int) -> None:
        spark, base = captures.sparkSession, epoch % per_base == 0
        since = max(epoch - per_base, 0) if base else epoch - epoch % per_base
        earlier = spark.read.parquet(*_folders(f"{path}/captures", since, epoch - 1)) if epoch else None
        replaced = _replaced(captures, earlier)
        own = _folders(f"{path}/captures", epoch, epoch)[0]
        (replaced if base else replaced.where("arrived")).write.mode("overwrite").parquet(own)
        publish(_corrections(spark.read.parquet(own)), epoch)

    return correct


def current_item_stats(spark: SparkSession, path: str, per_base: int = BATCHES_PER_BASE) -> DataFrame:
    """``(asin, num, avg)`` from the corrections published below ``path``."""
    last = spark.read.parquet(path).agg(F.max("epoch")).first()[0]
    changes = spark.read.parquet(*_folders(path, last - last % per_base, last))
    sums = changes.groupBy("asin").agg(*[F.sum(c).alias(c) for c in ("num", "rated", "total")])
    return sums.where(F.col("num") > 0).select(
        "asin", "num", F.when(F.col("rated") > 0, F.col("total") / F.col("rated")).alias("avg")
    )


def stream_corrected_item_stats(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    stop_after: int | None = None,
    per_base: int = BATCHES_PER_BASE,
    files_per_batch: int = 1,
) -> DataFrame:
    """Processes all reviews of ``source_dir`` and returns the item statistics.

    With ``stop_after`` the stream is stopped after that many batches and started
    again, as after an outage.  A later call on the same ``work_dir`` goes on
    with the files that are new.
    """
    correct = _corrector(work_dir, per_base)
    captures = lambda: captures_stream(review_stream(spark, source_dir, files_per_batch))
    checkpoint = f"{work_dir}/checkpoint"
    if stop_after is not None:
        run_then_stop(captures(), correct, checkpoint, "append", stop_after)
    run(captures(), correct, checkpoint, "append")
    return current_item_stats(spark, f"{work_dir}/corrections", per_base)


CORRECTED_ITEM_STATS_SQL = """
WITH latest AS (SELECT DISTINCT ON (review_id) review_id, asin, overall FROM reviews ORDER BY review_id, crawled_at DESC)
SELECT asin, count(*) AS num, avg(overall) AS avg FROM latest GROUP BY asin
"""
