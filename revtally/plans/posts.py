"""Jobs over deliveries to the review form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.operators.ordered import sums_so_far
from revtally.plans import inputs
from revtally.sources.tables import read_table

DAY_MICROS = 86_400_000_000
BURST_POSTS = 3


def bursts(posts: DataFrame, least: int = BURST_POSTS) -> DataFrame:
    """Reviewers with ``least`` or more posts on one item within 24 hours.

    ``posts (reviewerID, asin, posted_at)`` has one row per post.  Posts are
    counted per instant first.  The instants of a pair are then dealt by UTC day,
    each also to the day before, so that any 24 hours lie within one group and a
    pair with very many posts is spread over its days.
    """
    at = F.unix_micros("posted_at")
    instants = posts.groupBy("reviewerID", "asin", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    day = F.floor(F.col("at") / DAY_MICROS)
    dealt = instants.select("*", day.alias("own_day"), F.explode(F.array(day, day - 1)).alias("day"))
    following = Window.partitionBy("reviewerID", "asin", "day").orderBy("at").rangeBetween(0, DAY_MICROS - 1)
    counted = dealt.withColumn("in_day", F.sum("n").over(following)).where(F.col("day") == F.col("own_day"))
    largest = counted.groupBy("reviewerID", "asin").agg(
        F.sum("n").alias("n_posts"), F.max(F.struct("in_day", (-F.col("at")).alias("before"))).alias("top")
    )
    return largest.where(F.col("top.in_day") >= least).select(
        "reviewerID", "asin", "n_posts", F.col("top.in_day").alias("max_in_day"),
        F.timestamp_micros(-F.col("top.before")).alias("burst_start"),
    )


def reviewer_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts among all posts, a sign of spam; of repeated deliveries the first counts."""
    return bursts(_first_deliveries(spark, base_dir, "reviewerID", "asin", "posted_at"))


def _first_deliveries(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    rows = read_table(spark, base_dir, "review_posts", ["arrival_seq", "post_id", *columns])
    first = rows.groupBy("post_id").agg(F.min_by(F.struct(*columns), "arrival_seq").alias("p"))
    return first.select("post_id", "p.*")


def ratings_seen(posts: DataFrame, captures: DataFrame) -> DataFrame:
    """What an item's page showed when each post was sent: ``(post_id, asin, overall, n_seen, avg_seen)``.

    ``captures (review_id, asin, overall, crawled_at)`` are the states of the
    reviews.  A capture adds its rating to its item, and the next one of the same
    review takes it back, so that sums along time give what was shown at each
    moment.  They run day by day, which spreads an item with very many posts.
    """
    states = captures.dropDuplicates(["review_id", "crawled_at"])
    following = Window.partitionBy("review_id").orderBy("crawled_at")
    until = states.withColumn("until", F.lead("crawled_at").over(following)).where("overall IS NOT NULL")
    change = lambda at, sign: F.struct(
        F.col(at).alias("at"), F.lit(sign).cast("bigint").alias("n"), (F.col("overall") * sign).alias("stars")
    )
    changes = until.select("asin", F.inline(F.array(change("crawled_at", 1), change("until", -1)))).where("at IS NOT NULL")
    post = F.struct("post_id", "overall")
    asked = posts.select(
        "asin", F.col("posted_at").alias("at"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("stars"), post.alias("post")
    )
    rows = changes.withColumn("post", F.lit(None).cast(asked.schema["post"].dataType)).unionByName(asked)
    rows = rows.withColumn("asks", F.col("post").isNotNull())  # changes of the same moment come first
    day = F.floor(F.unix_micros("at") / DAY_MICROS)
    seen = sums_so_far(rows, ["n", "stars"], "asin", day, ["at", "asks"]).where("asks")
    mean = F.when(F.col("n") > 0, F.col("stars") / F.col("n"))
    return seen.select("post.post_id", "asin", "post.overall", F.col("n").alias("n_seen"), mean.alias("avg_seen"))


def rating_seen_before_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean rating that each post's item showed at that moment, to study whether earlier stars sway later reviewers."""
    posts = _first_deliveries(spark, base_dir, "asin", "overall", "posted_at")
    return ratings_seen(posts, inputs.reviews(spark, base_dir, "review_id", "asin", "overall", "crawled_at"))


REVIEWER_BURSTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (post_id) post_id, reviewerID, asin, posted_at FROM review_posts
           ORDER BY post_id, arrival_seq),
c AS (SELECT *, count(*) OVER (PARTITION BY reviewerID, asin ORDER BY epoch_us(posted_at)
                               RANGE BETWEEN CURRENT ROW AND {DAY_MICROS - 1} FOLLOWING) AS n FROM p),
m AS (SELECT reviewerID, asin, count(*) AS n_posts, max(n) AS max_in_day FROM c GROUP BY reviewerID, asin)
SELECT reviewerID, asin, any_value(n_posts) AS n_posts, any_value(max_in_day) AS max_in_day, min(posted_at) AS burst_start
FROM c JOIN m USING (reviewerID, asin) WHERE n = max_in_day AND max_in_day >= {BURST_POSTS} GROUP BY reviewerID, asin
"""

RATINGS_SEEN_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM review_posts ORDER BY post_id, arrival_seq),
c AS (SELECT DISTINCT ON (review_id, crawled_at) review_id, crawled_at, asin, overall FROM reviews),
s AS (SELECT *, lead(crawled_at) OVER (PARTITION BY review_id ORDER BY crawled_at) AS until FROM c)
SELECT post_id, p.asin, any_value(p.overall) AS overall, count(s.overall) AS n_seen, avg(s.overall) AS avg_seen
FROM p LEFT JOIN s ON s.asin = p.asin AND s.crawled_at <= posted_at AND (until IS NULL OR until > posted_at)
GROUP BY post_id, p.asin
"""
