"""Corpus word jobs: the most frequent non-stop words of text corpora.

A corpus is a table of lines (``corpus_lines``: corpus, file, line number and
text).  A stored value may itself hold several lines joined by line breaks;
a line break always separates words here, so values are cut at CRLF, CR and
LF (turned into spaces) before cleaning.

Plan of :func:`corpus_top_words`: parquet scan of ``value`` only, ``Generate``
(explode of the token array), broadcast anti join with the stop words,
partial count, one hash exchange on ``word``, final count, and
``TakeOrderedAndProject`` for the top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import clean_text, join_lines, token_count
from revtally.operators.ranking import by_count_then_word, global_rank, top_k
from revtally.operators.tokens import flag_stopwords, remove_stopwords, tokenize, word_counts
from revtally.plans import inputs
from revtally.plans.inputs import spread_narrow
from revtally.plans.sql_fragments import STOP, tokens_of
from revtally.session import run_dir
from revtally.sinks.published import latest_version, publish
from revtally.sinks.reports import audit_output, read_ranked, word_count_line, write_ranked

TOP_K = 2000


def corpus_tokens(lines: DataFrame, keep=(), with_pos: bool = False) -> DataFrame:
    """Tokens of corpus values, line breaks separating words."""
    return tokenize(lines, "value", keep=keep, split_lines=True, with_pos=with_pos)


def corpus_word_counts(lines: DataFrame, stop: DataFrame, by=()) -> DataFrame:
    """``(*by, word, cnt)`` over the non-stop tokens of all lines."""
    kept = remove_stopwords(corpus_tokens(lines, keep=by), stop)
    return word_counts(kept, by=by)


def top_corpus_words(lines: DataFrame, stop: DataFrame, k: int = TOP_K, by=()) -> DataFrame:
    """The k most frequent non-stop words (per ``by`` group), ranked."""
    counts = corpus_word_counts(lines, stop, by=by)
    return top_k(counts, k, by_count_then_word(), by=by)


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence of every corpus line: ``(line_id, pos, word)``.

    ``pos`` counts the tokens of the stored value, its lines in order.  Stop
    words are kept.
    """
    lines = inputs.corpus(spark, base_dir, "line_id", "value")
    return corpus_tokens(lines, keep=["line_id"], with_pos=True)


def corpus_word_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every non-stop word over all corpus lines, uncut."""
    lines = spread_narrow(inputs.corpus(spark, base_dir, "value"))
    return corpus_word_counts(lines, inputs.stop_words(spark, base_dir))


def sorted_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counted vocabulary with ``pos``: its place in ascending word order.

    Word order is the tie-break of every ranked report.  The vocabulary is
    unbounded, so positions come from :func:`global_rank` rather than a
    window over one partition.
    """
    counts = corpus_word_count_table(spark, base_dir)
    ranked = global_rank(counts, [F.col("word").asc()], "pos")
    return ranked.select("word", "cnt", "pos")


def corpus_top_words_frame(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    lines = spread_narrow(inputs.corpus(spark, base_dir, "value"))
    return top_corpus_words(lines, inputs.stop_words(spark, base_dir), k)


def write_word_report(top: DataFrame, path: str) -> None:
    """``word TAB count`` lines in rank order, no header, replacing ``path``."""
    write_ranked(top, path, word_count_line(), ["rnk"], bounded=True)


def corpus_top_words(
    spark: SparkSession, base_dir: str, k: int = TOP_K, out_dir: str | None = None
) -> DataFrame:
    """The k most frequent non-stop words over all corpus lines, as a report.

    Returns ``(word, cnt, rnk)`` and writes the ranked report to ``out_dir``
    (a fresh folder below the session's checkpoint folder by default).  The
    k rows are checkpointed once so that the report and the returned rows come
    from one computation.
    """
    top = corpus_top_words_frame(spark, base_dir, k).checkpoint(eager=True)
    write_word_report(top, out_dir or run_dir(spark, "corpus_top_words"))
    return top


def per_corpus_top_words(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent non-stop words of each corpus, all corpora in one job."""
    lines = spread_narrow(inputs.corpus(spark, base_dir, "corpus", "value"))
    top = top_corpus_words(lines, inputs.stop_words(spark, base_dir), k, by=["corpus"])
    return top.select("corpus", "word", "cnt", "rnk")


def ranked_tsv_sink(
    spark: SparkSession, base_dir: str, k: int = TOP_K, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus top words as a ranked report and read it back as ``(pos, line)``."""
    path = out_dir or run_dir(spark, "ranked_tsv_sink")
    top = corpus_top_words_frame(spark, base_dir, k)
    write_word_report(top, path)
    return read_ranked(spark, path)


def publish_corpus_report(spark: SparkSession, base_dir: str, corpus: str, path: str, k: int = TOP_K) -> str:
    """Replaces the report published at ``path`` by the top words of one corpus; returns its version folder."""
    lines = inputs.corpus(spark, base_dir, "corpus", "value").where(F.col("corpus") == corpus)
    top = top_corpus_words(lines, inputs.stop_words(spark, base_dir), k)
    return publish(spark, path, lambda folder: write_word_report(top, folder))


def published_report(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, line)`` of the report that readers find at ``path``."""
    return read_ranked(spark, latest_version(spark, path))


def output_audit(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Files and lines of the folder the corpus top-words report was written to."""
    path = run_dir(spark, "output_audit")
    write_word_report(corpus_top_words_frame(spark, base_dir, k), path)
    return audit_output(spark, path)


def corpus_line_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per corpus: rows, files, blank rows, tokens (stop words kept), longest value."""
    lines = spread_narrow(inputs.corpus(spark, base_dir, "corpus", "file_name", "value"))
    n_tok = token_count(clean_text(join_lines(F.col("value"))))
    return lines.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.when(F.col("value").rlike(r"(?U)^\s*$"), F.lit(1))).alias("n_blank"),
        F.sum(n_tok).cast("bigint").alias("n_tokens"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
    )


def stop_share(tokens: DataFrame, stop: DataFrame, by: str) -> DataFrame:
    """``(by, n_tokens, n_stop, share)`` over token rows carrying ``by``."""
    flagged = flag_stopwords(tokens, stop)
    return flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count(F.when(F.col("is_stop"), F.lit(1))).alias("n_stop"),
    ).withColumn(
        "share",
        F.when(F.col("n_tokens") > 0, F.col("n_stop") / F.col("n_tokens")),
    )


CORPUS_TOP_WORDS_SQL = f"""
WITH {STOP},
tokens AS ({tokens_of('corpus_lines', 'value', lines=True)}),
counts AS (
  SELECT word, count(*) AS cnt FROM tokens
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
  GROUP BY word
)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {TOP_K}
"""

CORPUS_WORD_COUNTS_SQL = f"""
WITH {STOP},
tokens AS ({tokens_of('corpus_lines', 'value', lines=True)})
SELECT word, count(*) AS cnt FROM tokens
WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
GROUP BY word
"""

SORTED_VOCABULARY_SQL = f"""
WITH counts AS ({CORPUS_WORD_COUNTS_SQL})
SELECT word, cnt, CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS pos FROM counts
"""

PER_CORPUS_TOP_WORDS_SQL = f"""
WITH {STOP},
tokens AS ({tokens_of('corpus_lines', 'value', keep='corpus', lines=True)}),
counts AS (
  SELECT corpus, word, count(*) AS cnt FROM tokens
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop)
  GROUP BY corpus, word
)
SELECT corpus, word, cnt,
       CAST(row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= {TOP_K}
"""

TOKENIZE_CORPUS_SQL = """
WITH t AS (
  SELECT line_id, list_filter(string_split(lower(regexp_replace(regexp_replace(value,
         '\\r\\n|\\r|\\n', ' ', 'g'), '[^A-Za-z ]', '', 'g')), ' '), lambda x: x <> '') AS l
  FROM corpus_lines
)
SELECT line_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS word FROM t
"""

RANKED_TSV_SINK_SQL = f"""
SELECT rnk AS pos, word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({CORPUS_TOP_WORDS_SQL})
"""

OUTPUT_AUDIT_LINES_SQL = f"""
SELECT count(*) AS n_lines FROM ({CORPUS_TOP_WORDS_SQL})
"""

CORPUS_LINE_PROFILE_SQL = """
SELECT corpus, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(*) FILTER (WHERE regexp_full_match(value, '\\s*')) AS n_blank,
       CAST(sum(len(list_filter(string_split(lower(regexp_replace(regexp_replace(value,
           '\\r\\n|\\r|\\n', ' ', 'g'), '[^A-Za-z ]', '', 'g')), ' '), lambda x: x <> ''))) AS BIGINT) AS n_tokens,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM corpus_lines GROUP BY corpus
"""
