"""Word counts of quotes by the decade of the titles they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import LINE_BREAK
from revtally.operators.ordered import last_so_far
from revtally.operators.ranking import by_count_then_word, top_k
from revtally.operators.tokens import remove_stopwords, tokenize, word_counts
from revtally.plans import inputs
from revtally.plans.sql_fragments import CLEAN, STOP

DECADE_TOP_K = 500
LINES_PER_CHUNK = 50_000

# A title line: "# Title (1984)", white space after it ignored.
HEADER = r"(?s)^# .*\(([0-9]{4})\)\s*\z"


def lines_with_decade(values: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """``(decade, line)``: the lines below a title, without titles and lines above the first.

    ``values (file_name, line_no, line_id, value)`` is read by line number in
    each file; a value may hold several lines, a title among them.
    """
    lines = values.select(
        "file_name", "line_no", "line_id", F.posexplode(F.split("value", LINE_BREAK)).alias("part", "line")
    )
    year = F.regexp_extract("line", HEADER, 1)
    titled = lines.withColumn("title_year", F.when(year != "", year.cast("int")))
    chunk = F.floor(F.col("line_no") / lines_per_chunk)
    below = last_so_far(titled, "title_year", "file_name", chunk, ["line_no", "line_id", "part"], "year")
    return below.where(F.col("title_year").isNull() & F.col("year").isNotNull()).select(
        (F.col("year") - F.col("year") % 10).alias("decade"), "line"
    )


def quote_words_by_decade(spark: SparkSession, base_dir: str, k: int = DECADE_TOP_K) -> DataFrame:
    """The ``k`` most frequent non-stop words of the quotes from each decade: ``(decade, word, cnt, rnk)``."""
    values = inputs.corpus(spark, base_dir, "corpus", "file_name", "line_no", "line_id", "value")
    lines = lines_with_decade(values.where(F.col("corpus") == "quotes"))
    words = remove_stopwords(tokenize(lines, "line", keep=["decade"]), inputs.stop_words(spark, base_dir))
    counts = word_counts(words, by=["decade"])
    return top_k(counts, k, by_count_then_word(), by=["decade"]).select("decade", "word", "cnt", "rnk")


QUOTE_WORDS_BY_DECADE_SQL = f"""
WITH {STOP},
parts AS (SELECT file_name, line_no, line_id, string_split_regex(value, '\\r\\n|\\r|\\n') AS l
          FROM corpus_lines WHERE corpus = 'quotes'),
lines AS (SELECT file_name, line_no, line_id, generate_subscripts(l, 1) AS part, unnest(l) AS line FROM parts),
titled AS (SELECT *, CAST(nullif(regexp_extract(line, '^# .*\\(([0-9]{{4}})\\)\\s*$', 1, 's'), '') AS INTEGER) AS title
           FROM lines),
below AS (SELECT *, last_value(title IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no, line_id, part) AS year
          FROM titled),
words AS (SELECT year - year % 10 AS decade, unnest(string_split({CLEAN.format(text='line')}, ' ')) AS word
          FROM below WHERE title IS NULL AND year IS NOT NULL),
counts AS (SELECT decade, word, count(*) AS cnt FROM words WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
           GROUP BY decade, word)
SELECT decade, word, cnt, CAST(row_number() OVER (PARTITION BY decade ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {DECADE_TOP_K}
"""
