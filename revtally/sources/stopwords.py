"""The stop-word table.

A stop-word file has one entry per line.  Entries are stripped of outer ASCII
white space only: case and inner characters stay, so ``The`` or ``don't`` are
kept as written and can never match a cleaned token, which holds lower-case
letters only.  Blank entries are dropped and repeats collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.text import strip_ascii_space


def stopword_table(raw: DataFrame, column: str = "word", distinct: bool = True) -> DataFrame:
    """Stripped, non-blank entries of ``raw[column]`` as ``(word)``.

    ``distinct=False`` keeps repeated entries, which an anti join ignores
    anyway; it saves the shuffle that de-duplication costs.
    """
    entries = raw.select(strip_ascii_space(column).alias("word")).where(
        F.col("word").isNotNull() & (F.col("word") != "")
    )
    return entries.distinct() if distinct else entries


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from a text file, one entry per line."""
    return stopword_table(spark.read.text(path), "value")
