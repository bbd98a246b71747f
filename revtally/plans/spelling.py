"""Review word counts that typing errors don't split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtally.operators.spelling import LEAST_LETTERS, RATIO, merge_misspellings
from revtally.operators.tokens import tokenize, word_counts
from revtally.plans import inputs
from revtally.plans.sql_fragments import STOP, tokens_of
from revtally.session import stored


def misspelling_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review words with rare misspellings added to the frequent word they stand for."""
    reviews = inputs.reviews(spark, base_dir, "reviewText", spread=True)
    counts = stored(word_counts(tokenize(reviews, "reviewText")), "review-words")
    return merge_misspellings(counts, inputs.stop_words(spark, base_dir))


MISSPELLING_MERGE_SQL = f"""
WITH RECURSIVE {STOP},
counts AS (SELECT word, count(*) AS cnt FROM ({tokens_of('reviews', 'reviewText')}) WHERE word <> '' GROUP BY word),
near AS (SELECT w.word, v.word AS better FROM counts w JOIN counts v
         ON v.cnt >= {RATIO} * w.cnt AND abs(length(v.word) - length(w.word)) <= 1 AND levenshtein(v.word, w.word) = 1
         WHERE length(w.word) >= {LEAST_LETTERS} AND w.word NOT IN (SELECT word FROM stop)
         QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY v.cnt DESC, v.word) = 1),
chain(word, main_word) AS (SELECT word, word FROM counts UNION ALL
                           SELECT c.word, n.better FROM chain c JOIN near n ON n.word = c.main_word),
ends AS (SELECT * FROM chain WHERE main_word NOT IN (SELECT word FROM near) AND main_word NOT IN (SELECT word FROM stop))
SELECT word, cnt, main_word, CAST(sum(cnt) OVER (PARTITION BY main_word) AS BIGINT) AS main_cnt
FROM ends JOIN counts USING (word)
"""
