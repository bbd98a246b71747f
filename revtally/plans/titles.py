"""Titles of other items that reviews mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import clean_text, token_key
from revtally.operators.phrases import mentions
from revtally.plans import inputs
from revtally.plans.sql_fragments import CLEAN


def titles_mentioned_in_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which other items' titles the reviews of an item mention: ``(asin, phrase, n_reviews, n_titled)``.

    Titles are compared as cleaned tokens and need two of them; titles with the
    same tokens are one phrase.  An item's own titles are left out.
    """
    titles = inputs.metadata(spark, base_dir, "asin", "title").select("asin", token_key(clean_text("title")).alias("phrase"))
    titles = titles.where(F.contains("phrase", F.lit(" "))).distinct()
    titled = titles.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_titled"))
    reviews = inputs.reviews(spark, base_dir, "review_id", "asin", "reviewText", spread=True)
    texts = reviews.select("review_id", "asin", token_key(clean_text("reviewText")).alias("text"))
    # Dealt out before they are counted: tasks that search texts then hold no table of all mentions they find.
    mentioned = mentions(texts, titled.select("phrase")).repartition("asin", "phrase")
    found = mentioned.distinct().groupBy("asin", "phrase").agg(F.count(F.lit(1)).alias("n_reviews"))
    others = found.join(titles, ["asin", "phrase"], "left_anti")
    return others.join(titled, "phrase").select("asin", "phrase", "n_reviews", "n_titled")


_KEY = "trim(regexp_replace({clean}, ' +', ' ', 'g'))"

TITLES_MENTIONED_SQL = f"""
WITH t AS (SELECT DISTINCT asin, {_KEY.format(clean=CLEAN.format(text='title'))} AS phrase FROM product_meta),
p AS (SELECT phrase, count(*) AS n_titled FROM t WHERE phrase LIKE '% %' GROUP BY phrase),
r AS (SELECT asin, review_id, ' ' || {_KEY.format(clean=CLEAN.format(text='reviewText'))} || ' ' AS text FROM reviews)
SELECT asin, phrase, count(DISTINCT review_id) AS n_reviews, any_value(n_titled) AS n_titled
FROM r JOIN p ON contains(text, ' ' || phrase || ' ') ANTI JOIN t USING (asin, phrase)
GROUP BY asin, phrase
"""
