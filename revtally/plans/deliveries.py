"""Review deliveries: validation, de-duplication, upserts and lateness.

Review exports are re-sent (exact copies of a capture), re-captured later with
edits (same ``review_id``, later ``crawled_at``) and sometimes malformed.  A
capture is identified by ``(review_id, crawled_at)``; rows equal in these are
copies of one capture.

Jobs here write tables as well as returning rows.  Writes go to folders the
caller names or to fresh folders below the session's checkpoint folder, use
``mode("overwrite")`` so that reruns replace their own output, and are
committed by Spark's output committer (a ``_SUCCESS`` marker per folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from revtally.functions.dates import day_start_micros, review_day
from revtally.plans import inputs
from revtally.plans.sql_fragments import REVIEW_DAY
from revtally.session import run_dir
from revtally.sources.tables import SCHEMAS, read_declared

LATE_AFTER_DAYS = 30
UPSERT_BATCHES = 4


def check_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing rule, or null when the row is valid.

    Rules in order: ``rating`` (null or outside 1.0 to 5.0; half stars pass),
    ``day`` (no readable review day), ``text`` (null text; empty is valid).
    """
    r = F.col("overall")
    reason = (
        F.when(r.isNull() | (r < 1.0) | (r > 5.0), F.lit("rating"))
        .when(review_day().isNull(), F.lit("day"))
        .when(F.col("reviewText").isNull(), F.lit("text"))
    )
    return reviews.withColumn("reason", reason)


def validate_reviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split reviews into a clean table and a quarantine table with reasons.

    The reviews are read with the declared schema (a type mismatch fails the
    job before any row is read), checked once and kept for both writes.  The
    returned rows are read back from the two written tables, so they show
    exactly what was stored: ``(review_id, crawled_at, valid, reason)``.
    """
    out = out_dir or run_dir(spark, "validate_reviews")
    checked = check_reviews(read_declared(spark, base_dir, "reviews")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        columns = [f.name for f in SCHEMAS["reviews"].fields]
        checked.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(
            f"{out}/clean"
        )
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine"
        )
    finally:
        checked.unpersist()
    clean = spark.read.parquet(f"{out}/clean").select(
        "review_id", "crawled_at", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    quarantine = spark.read.parquet(f"{out}/quarantine").select(
        "review_id", "crawled_at", F.lit(False).alias("valid"), "reason"
    )
    return clean.unionByName(quarantine)


def dedupe_captures(reviews: DataFrame) -> DataFrame:
    """One row per capture with all its columns and ``n_copies``.

    Copies of a capture are equal in every column, so any row of a group
    stands for it; one aggregate yields both the row and its copy count.
    """
    key = ["review_id", "crawled_at"]
    others = [c for c in reviews.columns if c not in key]
    return reviews.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_copies"), *[F.first(c).alias(c) for c in others]
    )


def dedupe_review_deliveries(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each capture once and return ``(review_id, crawled_at, n_copies)``."""
    out = out_dir or run_dir(spark, "dedupe_review_deliveries")
    reviews = inputs.reviews(spark, base_dir)
    deduped = dedupe_captures(reviews)
    deduped.select(*reviews.columns, "n_copies").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("review_id", "crawled_at", "n_copies")


def late_review_report(
    spark: SparkSession, base_dir: str, after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Captures that arrived more than ``after_days`` days after their review day."""
    reviews = inputs.reviews(
        spark, base_dir, "review_id", "crawled_at", "unixReviewTime", "reviewTime"
    )
    day = review_day()
    lag = F.unix_micros("crawled_at") - day_start_micros(day)
    return (
        reviews.select("review_id", "crawled_at", day.alias("review_day"), lag.alias("_lag"))
        .where(F.col("review_day").isNotNull() & (F.col("_lag") > F.lit(after_days * 86_400_000_000)))
        .select(
            "review_id",
            "crawled_at",
            "review_day",
            F.floor(F.col("_lag") / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
        )
        .distinct()
    )


def metadata_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with several metadata rows: rows, and distinct versions among them.

    Versions are counted in two aggregates (distinct full rows, then per
    item), which treat nulls as equal and compare arrays element by element.
    """
    meta = inputs.metadata(spark, base_dir)
    versions = meta.groupBy(*meta.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("asin")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


# Current-reviews upsert ---------------------------------------------------

_CURRENT_COLUMNS = ["review_id", "crawled_at", "asin", "overall", "reviewText"]


def merge_captures(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of captures into the current table keyed by ``review_id``.

    The table keeps, per review id, the latest capture's fields and the set of
    capture times seen (``captures``).  A batch row replaces the stored one
    only when it is strictly later; the capture sets are unioned.  Merging a
    batch twice therefore changes nothing.
    """
    latest = batch.groupBy("review_id").agg(
        F.max_by(F.struct(*_CURRENT_COLUMNS[1:]), F.col("crawled_at")).alias("b"),
        F.array_distinct(F.collect_list("crawled_at")).alias("b_caps"),
    )
    if current is None:
        return latest.select(
            "review_id", *[F.col(f"b.{c}").alias(c) for c in _CURRENT_COLUMNS[1:]], F.col("b_caps").alias("captures")
        )
    cur = current.select(
        "review_id", F.struct(*_CURRENT_COLUMNS[1:]).alias("s"), F.col("captures").alias("s_caps")
    )
    joined = cur.join(latest, "review_id", "full_outer")
    take_batch = F.col("s").isNull() | (
        F.col("b").isNotNull() & (F.col("b.crawled_at") > F.col("s.crawled_at"))
    )
    row = F.when(take_batch, F.col("b")).otherwise(F.col("s"))
    empty = F.array().cast("array<timestamp>")
    caps = F.array_union(F.coalesce("s_caps", empty), F.coalesce("b_caps", empty))
    return joined.select(
        "review_id", *[row[c].alias(c) for c in _CURRENT_COLUMNS[1:]], caps.alias("captures")
    )


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def capture_batches(reviews: DataFrame, n: int) -> list[DataFrame]:
    """Cut the reviews into ``n`` batches by ``crawled_at`` (in time order).

    Cut points are approximate quantiles of the capture time, computed by one
    distributed aggregate; only the ``n - 1`` cut points reach the driver.
    """
    t = F.unix_micros("crawled_at")
    if n <= 1:
        return [reviews]
    qs = [i / n for i in range(1, n)]
    cuts = reviews.agg(F.percentile_approx(t, qs, 10000).alias("q")).first()["q"] or []
    bounds = [None, *cuts, None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= lo)
        if hi is not None:
            cond = cond & (t < hi)
        batches.append(reviews.where(cond))
    return batches


def run_upsert(spark: SparkSession, captures: DataFrame, table_dir: str, n_batches: int = UPSERT_BATCHES) -> DataFrame:
    """Merge the captures that the table below ``table_dir`` has not seen, in time order.

    Version ``v=i`` holds the table after its ``i``-th merge.  A run starts from
    the last committed version and merges the captures missing there, so a run
    stopped between batches is completed by the next, new deliveries (late ones
    too) are picked up, and a run without news writes nothing.
    """
    version = lambda i: f"{table_dir}/v={i:05d}"
    done = 0
    while _committed(spark, version(done)):
        done += 1
    current = spark.read.parquet(version(done - 1)) if done else None
    if current is not None:
        seen = current.select("review_id", F.explode("captures").alias("crawled_at"))
        captures = captures.join(seen, ["review_id", "crawled_at"], "left_anti")
        if captures.isEmpty():
            return current
    for i, batch in enumerate(capture_batches(captures, n_batches), done):
        merge_captures(current, batch).write.mode("overwrite").parquet(version(i))
        current = spark.read.parquet(version(i))
    return current


def current_reviews_upsert(
    spark: SparkSession, base_dir: str, n_batches: int = UPSERT_BATCHES, out_dir: str | None = None
) -> DataFrame:
    """The current-reviews table after merging all captures in time-ordered batches."""
    reviews = inputs.reviews(spark, base_dir, *_CURRENT_COLUMNS)
    table = run_upsert(spark, reviews, out_dir or run_dir(spark, "current_reviews"), n_batches)
    return table.select(*_CURRENT_COLUMNS, F.size("captures").cast("bigint").alias("n_captures"))


VALIDATE_REVIEWS_SQL = f"""
SELECT review_id, crawled_at, reason IS NULL AS valid, reason FROM (
  SELECT review_id, crawled_at,
         CASE WHEN overall IS NULL OR overall < 1 OR overall > 5 THEN 'rating'
              WHEN {REVIEW_DAY} IS NULL THEN 'day'
              WHEN reviewText IS NULL THEN 'text' END AS reason
  FROM reviews)
"""

DEDUPE_REVIEW_DELIVERIES_SQL = (
    "SELECT review_id, crawled_at, count(*) AS n_copies FROM reviews GROUP BY review_id, crawled_at"
)

LATE_REVIEW_REPORT_SQL = f"""
SELECT DISTINCT review_id, crawled_at, review_day,
       CAST(floor((epoch_us(crawled_at) - epoch_us(CAST(review_day AS TIMESTAMP))) / 86400000000) AS INTEGER) AS lag_days
FROM (SELECT review_id, crawled_at, {REVIEW_DAY} AS review_day FROM reviews)
WHERE review_day IS NOT NULL
  AND epoch_us(crawled_at) - epoch_us(CAST(review_day AS TIMESTAMP)) > {LATE_AFTER_DAYS} * 86400000000
"""

METADATA_CONFLICTS_SQL = """
WITH v AS (SELECT asin, title, categories, brand, price, sales_rank, description, im_url, count(*) AS n
           FROM product_meta GROUP BY ALL)
SELECT asin, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM v GROUP BY asin HAVING sum(n) > 1
"""

CURRENT_REVIEWS_UPSERT_SQL = """
WITH caps AS (SELECT review_id, count(DISTINCT crawled_at) AS n_captures FROM reviews GROUP BY review_id),
latest AS (SELECT DISTINCT ON (review_id) review_id, crawled_at, asin, overall, reviewText FROM reviews
           ORDER BY review_id, crawled_at DESC)
SELECT l.review_id, l.crawled_at, l.asin, l.overall, l.reviewText, c.n_captures FROM latest l JOIN caps c USING (review_id)
"""
