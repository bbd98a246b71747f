"""Reviewer jobs: how long reviewers stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.functions.dates import review_day
from revtally.plans import inputs
from revtally.plans.sql_fragments import REVIEW_DAY


def active_months(reviews: DataFrame) -> DataFrame:
    """``(reviewerID, first, months)``: each reviewer's first month and all active ones, counted from year 0.

    The months are kept as bits of 64-bit words, merged by bitwise OR before the
    shuffle, so that a task sends a row or two for each of its reviewers.
    """
    days = reviews.select("reviewerID", review_day().alias("day")).where(F.col("day").isNotNull())
    month = F.year("day") * 12 + F.month("day") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(month, F.lit(64)))
    words = days.groupBy("reviewerID", F.floor(month / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    in_word = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit("bits", b) == 1)
    months = F.transform(in_word, lambda b: b + F.col("word") * 64)
    merged = words.select("reviewerID", months.alias("months")).groupBy("reviewerID").agg(
        F.flatten(F.collect_list("months")).alias("months")
    )
    return merged.select("reviewerID", F.array_min("months").alias("first"), "months")


def retention(reviews: DataFrame) -> DataFrame:
    """``(cohort, months_since, n_active, cohort_size, retention)`` by the month of the first review day.

    Rows without a readable review day are left out.  A month in which no
    reviewer of the cohort was active has no row.
    """
    since = active_months(reviews).select("first", F.explode("months").alias("month"))
    active = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_since", "n_active", "cohort_size", (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def reviewer_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many reviewers are active in the months after their first review, by starting month."""
    return retention(inputs.reviews(spark, base_dir, "reviewerID", "unixReviewTime", "reviewTime"))


REVIEWER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT reviewerID, CAST(date_trunc('month', {REVIEW_DAY}) AS DATE) AS month FROM reviews
                WHERE {REVIEW_DAY} IS NOT NULL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY reviewerID) AS cohort FROM months),
active AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_active
           FROM cohorts GROUP BY ALL)
SELECT cohort, months_since, n_active, max(n_active) OVER (PARTITION BY cohort) AS cohort_size,
       n_active / max(n_active) OVER (PARTITION BY cohort) AS retention
FROM active
"""
