"""Review word jobs: word counts and rankings over review texts.

Each whole ``reviewText`` is one text (a line break inside it is deleted like
any other non-letter, joining its neighbours).  Ratings are put in star
buckets before tokenizing, and every job counts all reviews in one scan: the
bucket is a grouping key, not a loop over five filtered scans.

Plan of :func:`top_words_by_rating`: one review scan of ``overall`` and
``reviewText`` with the bucket filter pushed to parquet, ``Generate``,
broadcast anti join with the stop words, partial count on (bucket, word), one
hash exchange, final count, partial ``WindowGroupLimit`` (k rows per bucket
per task), window exchange on bucket, final ``WindowGroupLimit``.  Rating 5
holds most tokens, but after counting it is one vocabulary, and the partial
limit keeps each task's share of it to k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import clean_text, join_lines, token_array, token_count, token_key
from revtally.operators.ranking import by_count_then_word, top_k
from revtally.operators.ratings import (
    MIN_REVIEWS,
    REPORT_CATEGORIES,
    bucket_by_rating,
    category_membership,
    review_counts,
)
from revtally.operators.tokens import bigrams, remove_stopwords, tokenize, word_counts
from revtally.plans import inputs
from revtally.plans.corpus import stop_share
from revtally.plans.inputs import spread_narrow
from revtally.plans.sql_fragments import BUCKET, CLEAN, REPORT_CATEGORIES as CATS_SQL
from revtally.plans.sql_fragments import STOP, tokens_of
from revtally.session import run_dir, shared_dir
from revtally.sinks.reports import read_grouped, word_count_line, write_grouped

RATING_TOP_K = 500
REVIEW_TOP_K = 2000
TRACKED_WORDS = 100_000
SUMMARY_TOP_K = 100
CATEGORY_TOP_K = 200
ITEM_TOP_K = 20
BIGRAM_TOP_K = 200
LIFT_MIN_COUNT = 100


def _bucketed(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return bucket_by_rating(inputs.reviews(spark, base_dir, "overall", *columns, spread=True))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review's text in the normal form: ``(review_id, clean)``."""
    reviews = inputs.reviews(spark, base_dir, "review_id", "reviewText")
    return reviews.select("review_id", clean_text("reviewText").alias("clean"))


def review_tokens_without_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept token occurrence of every review: ``(review_id, word)``."""
    reviews = inputs.reviews(spark, base_dir, "review_id", "reviewText")
    tokens = tokenize(reviews, "reviewText", keep=["review_id"])
    return remove_stopwords(tokens, inputs.stop_words(spark, base_dir))


def rating_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with a whole-star rating: ``(review_id, bucket, reviewText)``."""
    return _bucketed(spark, base_dir, "review_id", "reviewText").select(
        "review_id", "bucket", "reviewText"
    )


def bucket_word_counts(spark: SparkSession, base_dir: str, text: str = "reviewText") -> DataFrame:
    """``(bucket, word, cnt)`` over the kept tokens of whole-star reviews."""
    reviews = _bucketed(spark, base_dir, text)
    kept = remove_stopwords(tokenize(reviews, text, keep=["bucket"]), inputs.stop_words(spark, base_dir))
    return word_counts(kept, by=["bucket"])


def word_counts_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every kept word per star bucket, uncut."""
    return bucket_word_counts(spark, base_dir)


def top_words_by_rating_frame(
    spark: SparkSession, base_dir: str, k: int = RATING_TOP_K, text: str = "reviewText"
) -> DataFrame:
    counts = bucket_word_counts(spark, base_dir, text)
    return top_k(counts, k, by_count_then_word(), by=["bucket"]).select(
        "bucket", "word", "cnt", "rnk"
    )


def write_bucket_reports(top: DataFrame, path: str) -> None:
    """One ``bucket=N`` sub-folder per bucket, ``word TAB count`` lines in rank order."""
    write_grouped(top, path, word_count_line(), "bucket", ["rnk"], bounded=True)


def top_words_by_rating(
    spark: SparkSession, base_dir: str, k: int = RATING_TOP_K, out_dir: str | None = None
) -> DataFrame:
    """The k most frequent kept words per star bucket, written as one report per bucket."""
    top = top_words_by_rating_frame(spark, base_dir, k).checkpoint(eager=True)
    write_bucket_reports(top, out_dir or run_dir(spark, "top_words_by_rating"))
    return top


def bucket_tsv_sink(
    spark: SparkSession, base_dir: str, k: int = RATING_TOP_K, out_dir: str | None = None
) -> DataFrame:
    """Write the per-bucket reports and read them back as ``(bucket, pos, line)``."""
    path = out_dir or run_dir(spark, "bucket_tsv_sink")
    write_bucket_reports(top_words_by_rating_frame(spark, base_dir, k).checkpoint(eager=True), path)
    return read_grouped(spark, path, "bucket")


def review_text_top_words(spark: SparkSession, base_dir: str, k: int = REVIEW_TOP_K) -> DataFrame:
    """The k most frequent kept words over all review texts, any rating."""
    reviews = inputs.reviews(spark, base_dir, "reviewText", spread=True)
    kept = remove_stopwords(tokenize(reviews, "reviewText"), inputs.stop_words(spark, base_dir))
    return top_k(word_counts(kept), k, by_count_then_word())


def _review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = inputs.reviews(spark, base_dir, "reviewText", spread=True)
    return remove_stopwords(tokenize(reviews, "reviewText"), inputs.stop_words(spark, base_dir))


def sketched_top_words(tokens: DataFrame, k: int, tracked: int = TRACKED_WORDS) -> DataFrame:
    """``(word, cnt_est)``: at most ``k`` frequent words of ``tokens (word)``, from one pass.

    Every task keeps a sketch of at most ``tracked`` words, whatever the
    vocabulary, and only sketches are shuffled.  With the default, estimates
    are off by less than 1 in 10,000 tokens.
    """
    top = tokens.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").alias("cnt_est"))


def approx_top_words(spark: SparkSession, base_dir: str, k: int = REVIEW_TOP_K) -> DataFrame:
    """About the k most frequent kept review words with their estimated counts."""
    return sketched_top_words(_review_tokens(spark, base_dir), k)


def heavy_hitters(spark: SparkSession, base_dir: str, k: int = REVIEW_TOP_K) -> DataFrame:
    """The sketch's top k beside the true one: ``(word, cnt_est, cnt, rnk)``.

    ``cnt_est`` is null for words that the sketch misses, ``rnk`` for words that
    are not truly among the top k.
    """
    shared_dir(spark)
    tokens = _review_tokens(spark, base_dir)
    counts = word_counts(tokens).join(sketched_top_words(tokens, k), "word", "left").checkpoint(eager=True)
    top = top_k(counts, k, by_count_then_word()).select("word", "cnt_est", "cnt", "rnk")
    others = counts.where(F.col("cnt_est").isNotNull()).join(top.select("word"), "word", "left_anti")
    return top.unionByName(others.select("word", "cnt_est", "cnt", F.lit(None).cast("int").alias("rnk")))


def summary_top_words(spark: SparkSession, base_dir: str, k: int = SUMMARY_TOP_K) -> DataFrame:
    """The k most frequent kept words of review headlines per star bucket."""
    return top_words_by_rating_frame(spark, base_dir, k, text="summary")


def top_words_per_category(
    spark: SparkSession, base_dir: str, k: int = CATEGORY_TOP_K
) -> DataFrame:
    """The k most frequent kept review words per report category.

    Words are counted per item first, so the join to category membership
    carries one row per (item, word) rather than per token, and a hot item's
    reviews are folded before they meet the join.
    """
    reviews = inputs.reviews(spark, base_dir, "asin", "reviewText", spread=True)
    stop = inputs.stop_words(spark, base_dir)
    per_item = word_counts(remove_stopwords(tokenize(reviews, "reviewText", keep=["asin"]), stop), by=["asin"])
    members = category_membership(inputs.metadata(spark, base_dir, "asin", "categories"))
    per_cat = per_item.join(members, "asin").groupBy("category", "word").agg(
        F.sum("cnt").alias("cnt")
    )
    return top_k(per_cat, k, by_count_then_word(), by=["category"]).select(
        "category", "word", "cnt", "rnk"
    )


def top_words_per_item(
    spark: SparkSession, base_dir: str, k: int = ITEM_TOP_K, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """The k most frequent kept words of each item with at least ``min_reviews`` rows."""
    reviews = inputs.reviews(spark, base_dir, "asin", "reviewText", spread=True)
    qualifying = review_counts(inputs.reviews(spark, base_dir, "asin")).where(
        F.col("num") >= min_reviews
    )
    stop = inputs.stop_words(spark, base_dir)
    counts = word_counts(
        remove_stopwords(tokenize(reviews, "reviewText", keep=["asin"]), stop), by=["asin"]
    )
    # The cut comes first, so that an item brings at most k words to the join.
    best = top_k(counts, k, by_count_then_word(), by=["asin"])
    return best.join(qualifying.select("asin"), "asin", "left_semi").select("asin", "word", "cnt", "rnk")


def document_frequency_by_rating(
    spark: SparkSession, base_dir: str, k: int = RATING_TOP_K
) -> DataFrame:
    """Per bucket, the k kept words found in the most review rows.

    Each row contributes each distinct word once (``array_distinct`` inside
    the row), so no row id and no extra shuffle is needed.
    """
    reviews = _bucketed(spark, base_dir, "reviewText")
    words = reviews.select(
        "bucket", F.explode(F.array_distinct(token_array(clean_text("reviewText")))).alias("word")
    ).where(F.col("word") != "")
    kept = remove_stopwords(words, inputs.stop_words(spark, base_dir))
    counts = kept.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("n_reviews"))
    return top_k(counts, k, [F.col("n_reviews").desc(), F.col("word").asc()], by=["bucket"]).select(
        "bucket", "word", "n_reviews", "rnk"
    )


def top_bigrams_by_rating(spark: SparkSession, base_dir: str, k: int = BIGRAM_TOP_K) -> DataFrame:
    """Per bucket, the k most frequent pairs of consecutive kept tokens."""
    reviews = _bucketed(spark, base_dir, "reviewText")
    pairs = bigrams(reviews, "reviewText", inputs.stop_words(spark, base_dir), keep=["bucket"])
    counts = pairs.groupBy("bucket", "bigram").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, k, [F.col("cnt").desc(), F.col("bigram").asc()], by=["bucket"]).select(
        "bucket", "bigram", "cnt", "rnk"
    )


def word_rating_lift(
    spark: SparkSession, base_dir: str, min_count: int = LIFT_MIN_COUNT
) -> DataFrame:
    """Mean star bucket over the occurrences of each kept word seen at least ``min_count`` times."""
    reviews = _bucketed(spark, base_dir, "reviewText")
    kept = remove_stopwords(
        tokenize(reviews, "reviewText", keep=["bucket"]), inputs.stop_words(spark, base_dir)
    )
    return (
        kept.groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("bucket").alias("mean_rating"))
        .where(F.col("cnt") >= min_count)
    )


def vocabulary_size_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bucket: review rows, kept tokens and distinct kept words."""
    reviews = _bucketed(spark, base_dir, "reviewText")
    per_bucket = reviews.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_reviews"))
    kept = remove_stopwords(
        tokenize(reviews, "reviewText", keep=["bucket"]), inputs.stop_words(spark, base_dir)
    )
    sizes = kept.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count_distinct("word").alias("n_words")
    )
    return per_bucket.join(sizes, "bucket", "left").select(
        "bucket",
        "n_reviews",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
    )


def approx_vocabulary_size_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct kept words per bucket (HyperLogLog++, 1% relative error).

    Each task keeps one sketch per bucket and only sketches are shuffled.
    """
    reviews = _bucketed(spark, base_dir, "reviewText")
    kept = remove_stopwords(
        tokenize(reviews, "reviewText", keep=["bucket"]), inputs.stop_words(spark, base_dir)
    )
    return kept.groupBy("bucket").agg(
        F.approx_count_distinct("word", rsd=0.01).cast("bigint").alias("n_words_est")
    )


def _review_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = _bucketed(spark, base_dir, "reviewText")
    return reviews.select("bucket", token_count(clean_text("reviewText")).alias("n_tok"))


def review_length_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bucket: reviews, mean and largest token count, reviews without tokens."""
    return _review_lengths(spark, base_dir).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("n_tok").alias("mean_tokens"),
        F.max("n_tok").cast("bigint").alias("max_tokens"),
        F.count(F.when(F.col("n_tok") == 0, F.lit(1))).alias("n_empty"),
    )


def review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of review length per bucket.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    accuracy 10,000 the rank error is at most 1/10,000 of the bucket's rows,
    and the answers are always observed lengths.
    """
    q = F.percentile_approx("n_tok", [0.5, 0.9, 0.99], 10000)
    return _review_lengths(spark, base_dir).groupBy("bucket").agg(q.alias("q")).select(
        "bucket",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def stopword_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of tokens the stop-word list removes, per text source."""
    stop = inputs.stop_words(spark, base_dir, distinct=True)
    corpus = spread_narrow(inputs.corpus(spark, base_dir, "corpus", "value").where(F.col("corpus").isin("novels", "quotes")))
    corpus_tokens = tokenize(
        corpus.withColumnRenamed("corpus", "source"), "value", keep=["source"], split_lines=True
    )
    review_tokens = tokenize(
        inputs.reviews(spark, base_dir, "reviewText", spread=True).withColumn("source", F.lit("reviews")),
        "reviewText",
        keep=["source"],
    )
    shares = stop_share(corpus_tokens.unionByName(review_tokens), stop, "source")
    sources = spark.createDataFrame([("novels",), ("quotes",), ("reviews",)], "source string")
    return sources.join(shares, "source", "left").select(
        "source",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_stop", F.lit(0)).cast("bigint").alias("n_stop"),
        "share",
    )


def duplicate_review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts (as their token sequence) posted under two or more review ids.

    The distinct counts are planned as two-stage aggregations keyed by
    (text, id), so a text repeated very often is spread over many tasks.
    """
    reviews = inputs.reviews(spark, base_dir, "review_id", "asin", "reviewerID", "reviewText", spread=True)
    keyed = reviews.select(
        token_key(clean_text("reviewText")).alias("text_key"), "review_id", "asin", "reviewerID"
    ).where(F.col("text_key") != "")
    return (
        keyed.groupBy("text_key")
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.count_distinct("asin").alias("n_items"),
            F.count_distinct("reviewerID").alias("n_reviewers"),
        )
        .where(F.col("n_reviews") >= 2)
    )


def _kept_counts_sql(table: str, keep: str, text: str, extra_where: str = "") -> str:
    return (
        f"WITH {STOP}, tokens AS ({tokens_of(table, text, keep=keep)}) "
        f"SELECT {keep}, word, count(*) AS cnt FROM tokens WHERE word <> '' "
        f"AND word NOT IN (SELECT word FROM stop) {extra_where} GROUP BY {keep}, word"
    )


_BUCKETED = f"(SELECT {BUCKET} AS bucket, * FROM reviews) b"

NORMALIZE_TEXT_SQL = f"SELECT review_id, {CLEAN.format(text='reviewText')} AS clean FROM reviews"

REMOVE_STOPWORDS_SQL = f"""
WITH {STOP}, tokens AS ({tokens_of('reviews', 'reviewText', keep='review_id')})
SELECT review_id, word FROM tokens WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
"""

RATING_BUCKETS_SQL = f"SELECT review_id, bucket, reviewText FROM {_BUCKETED} WHERE bucket IS NOT NULL"

WORD_COUNTS_BY_RATING_SQL = _kept_counts_sql(
    f"{_BUCKETED} WHERE bucket IS NOT NULL", "bucket", "reviewText"
)

TOP_WORDS_BY_RATING_SQL = f"""
SELECT bucket, word, cnt,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM ({WORD_COUNTS_BY_RATING_SQL}) QUALIFY rnk <= {RATING_TOP_K}
"""

BUCKET_TSV_SINK_SQL = f"""
SELECT bucket, rnk AS pos, word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({TOP_WORDS_BY_RATING_SQL})
"""

REVIEW_TEXT_TOP_WORDS_SQL = f"""
WITH {STOP}, tokens AS ({tokens_of('reviews', 'reviewText')}),
counts AS (SELECT word, count(*) AS cnt FROM tokens WHERE word <> ''
           AND word NOT IN (SELECT word FROM stop) GROUP BY word)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {REVIEW_TOP_K}
"""


SUMMARY_TOP_WORDS_SQL = f"""
SELECT bucket, word, cnt,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM ({_kept_counts_sql(f"{_BUCKETED} WHERE bucket IS NOT NULL", "bucket", "summary")})
QUALIFY rnk <= {SUMMARY_TOP_K}
"""

TOP_WORDS_PER_CATEGORY_SQL = f"""
WITH {STOP},
members AS (SELECT DISTINCT asin, c AS category FROM (SELECT asin, unnest(categories) AS c FROM product_meta)
            WHERE c IN {CATS_SQL}),
tokens AS ({tokens_of('reviews', 'reviewText', keep='asin')}),
counts AS (SELECT m.category, t.word, count(*) AS cnt FROM tokens t JOIN members m USING (asin)
           WHERE t.word <> '' AND t.word NOT IN (SELECT word FROM stop) GROUP BY m.category, t.word)
SELECT category, word, cnt,
       CAST(row_number() OVER (PARTITION BY category ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {CATEGORY_TOP_K}
"""

TOP_WORDS_PER_ITEM_SQL = f"""
WITH {STOP},
items AS (SELECT asin FROM reviews GROUP BY asin HAVING count(*) >= {MIN_REVIEWS}),
tokens AS ({tokens_of('reviews', 'reviewText', keep='asin')}),
counts AS (SELECT asin, word, count(*) AS cnt FROM tokens WHERE word <> ''
           AND word NOT IN (SELECT word FROM stop) AND asin IN (SELECT asin FROM items)
           GROUP BY asin, word)
SELECT asin, word, cnt,
       CAST(row_number() OVER (PARTITION BY asin ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {ITEM_TOP_K}
"""

DOCUMENT_FREQUENCY_BY_RATING_SQL = f"""
WITH {STOP},
rows_ AS (SELECT bucket, list_distinct(string_split({CLEAN.format(text='reviewText')}, ' ')) AS ws
          FROM {_BUCKETED} WHERE bucket IS NOT NULL),
words AS (SELECT bucket, unnest(ws) AS word FROM rows_),
counts AS (SELECT bucket, word, count(*) AS n_reviews FROM words WHERE word <> ''
           AND word NOT IN (SELECT word FROM stop) GROUP BY bucket, word)
SELECT bucket, word, n_reviews,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY n_reviews DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {RATING_TOP_K}
"""

TOP_BIGRAMS_BY_RATING_SQL = f"""
WITH {STOP},
stoplist AS (SELECT list(word) AS sl FROM stop),
rows_ AS (SELECT bucket, list_filter(string_split({CLEAN.format(text='reviewText')}, ' '),
                 lambda x: x <> '' AND NOT list_contains(sl, x)) AS ts
          FROM {_BUCKETED}, stoplist WHERE bucket IS NOT NULL),
pairs AS (SELECT bucket, unnest(list_transform(range(1, len(ts)), lambda i: ts[i] || ' ' || ts[i + 1])) AS bigram
          FROM rows_ WHERE len(ts) >= 2),
counts AS (SELECT bucket, bigram, count(*) AS cnt FROM pairs GROUP BY bucket, bigram)
SELECT bucket, bigram, cnt,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY cnt DESC, bigram) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {BIGRAM_TOP_K}
"""

WORD_RATING_LIFT_SQL = f"""
WITH {STOP}, tokens AS ({tokens_of(f"{_BUCKETED} WHERE bucket IS NOT NULL", 'reviewText', keep='bucket')})
SELECT word, count(*) AS cnt, avg(bucket) AS mean_rating FROM tokens
WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
GROUP BY word HAVING count(*) >= {LIFT_MIN_COUNT}
"""

VOCABULARY_SIZE_BY_RATING_SQL = f"""
WITH {STOP},
per_bucket AS (SELECT bucket, count(*) AS n_reviews FROM {_BUCKETED} WHERE bucket IS NOT NULL GROUP BY bucket),
tokens AS ({tokens_of(f"{_BUCKETED} WHERE bucket IS NOT NULL", 'reviewText', keep='bucket')}),
sizes AS (SELECT bucket, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM tokens
          WHERE word <> '' AND word NOT IN (SELECT word FROM stop) GROUP BY bucket)
SELECT p.bucket, p.n_reviews, coalesce(s.n_tokens, 0) AS n_tokens, coalesce(s.n_words, 0) AS n_words
FROM per_bucket p LEFT JOIN sizes s USING (bucket)
"""

_LENGTHS = f"""
SELECT bucket, CAST(len(list_filter(string_split(coalesce({CLEAN.format(text='reviewText')}, ''), ' '),
                lambda x: x <> '')) AS BIGINT) AS n_tok
FROM {_BUCKETED} WHERE bucket IS NOT NULL
"""

REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT bucket, count(*) AS n_reviews, avg(n_tok) AS mean_tokens, max(n_tok) AS max_tokens,
       count(*) FILTER (WHERE n_tok = 0) AS n_empty
FROM ({_LENGTHS}) GROUP BY bucket
"""

STOPWORD_COVERAGE_SQL = f"""
WITH {STOP},
toks AS (
  SELECT corpus AS source, unnest(string_split(lower(regexp_replace(regexp_replace(value,
         '\\r\\n|\\r|\\n', ' ', 'g'), '[^A-Za-z ]', '', 'g')), ' ')) AS word FROM corpus_lines
  UNION ALL
  SELECT 'reviews' AS source, unnest(string_split({CLEAN.format(text='reviewText')}, ' ')) AS word FROM reviews
),
agg AS (SELECT source, count(*) AS n_tokens, count(*) FILTER (WHERE word IN (SELECT word FROM stop)) AS n_stop
        FROM toks WHERE word <> '' GROUP BY source),
sources AS (SELECT 'novels' AS source UNION SELECT 'quotes' UNION SELECT 'reviews'
            UNION SELECT DISTINCT corpus FROM corpus_lines)
SELECT s.source, coalesce(a.n_tokens, 0) AS n_tokens, coalesce(a.n_stop, 0) AS n_stop,
       CASE WHEN coalesce(a.n_tokens, 0) > 0 THEN a.n_stop / a.n_tokens END AS share
FROM sources s LEFT JOIN agg a USING (source)
"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""
WITH k AS (
  SELECT regexp_replace(trim({CLEAN.format(text='reviewText')}), ' +', ' ', 'g') AS text_key,
         review_id, asin, reviewerID FROM reviews
)
SELECT text_key, count(DISTINCT review_id) AS n_reviews, count(DISTINCT asin) AS n_items,
       count(DISTINCT reviewerID) AS n_reviewers
FROM k WHERE text_key <> '' GROUP BY text_key HAVING count(DISTINCT review_id) >= 2
"""
