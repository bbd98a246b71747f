"""Tokens, stop-word removal and word counts.

A token row is ``(*keep, word)``: one row per token occurrence.  Counting is a
``groupBy`` with Spark's partial (map-side) aggregation, so a hot word costs
one partial row per task, not one shuffled row per occurrence.

Stop-word removal is a left anti join against the stop-word table.  No
broadcast hint is given: Spark broadcasts the table when its estimated or, with
AQE, measured size is below ``spark.sql.autoBroadcastJoinThreshold``, and
shuffles both sides otherwise, so an unexpectedly large list still works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.functions.text import clean_text, join_lines, token_array


def cleaned(text: str | Column, split_lines: bool = False) -> Column:
    """The normal form of a text; ``split_lines`` makes line breaks separate words."""
    col = F.col(text) if isinstance(text, str) else text
    return clean_text(join_lines(col) if split_lines else col)


def tokenize(
    df: DataFrame,
    text: str,
    keep: Sequence[str | Column] = (),
    *,
    split_lines: bool = False,
    with_pos: bool = False,
) -> DataFrame:
    """One row per token of ``df[text]``: ``(*keep, [pos,] word)``.

    ``pos`` is the 1-based position of the token among the row's tokens.  Null,
    empty and blank texts give no rows.
    """
    arr = token_array(cleaned(text, split_lines))
    if with_pos:
        exploded = df.select(*keep, F.posexplode(arr).alias("pos", "word"))
        exploded = exploded.withColumn("pos", (F.col("pos") + 1).cast("int"))
    else:
        exploded = df.select(*keep, F.explode(arr).alias("word"))
    return exploded.where(F.col("word") != "")


def remove_stopwords(tokens: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Drop token rows whose word equals a stop word exactly."""
    stop_words = stop.select(F.col("word").alias(column))
    return tokens.join(stop_words, on=column, how="left_anti").select(*tokens.columns)


def flag_stopwords(tokens: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Add ``is_stop``: whether the token equals a stop word."""
    marks = stop.select(F.col("word").alias(column), F.lit(True).alias("is_stop"))
    joined = tokens.join(marks, on=column, how="left").select(*tokens.columns, "is_stop")
    return joined.withColumn(
        "is_stop", F.coalesce(F.col("is_stop"), F.lit(False))
    )


def word_counts(tokens: DataFrame, by: Sequence[str] = (), column: str = "word") -> DataFrame:
    """Occurrences per word (and group): ``(*by, word, cnt)``."""
    return tokens.groupBy(*by, column).agg(F.count(F.lit(1)).alias("cnt"))


def stopword_list(stop: DataFrame) -> list[str]:
    """The distinct stop words as a sorted Python list: one short file that does not grow with the data."""
    return sorted(r["word"] for r in stop.select("word").distinct().collect())


def kept_token_array(
    df: DataFrame, text: str, stop_words: list[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Per row, ``(*keep, tokens)``: the non-stop tokens of ``df[text]`` in order."""
    arr = token_array(cleaned(text))
    kept = F.filter(arr, lambda t: (t != "") & ~t.isin(stop_words))
    return df.select(*keep, F.coalesce(kept, F.array().cast("array<string>")).alias("tokens"))


def bigrams(
    df: DataFrame,
    text: str,
    stop: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per pair of consecutive non-stop tokens: ``(*keep, bigram)``.

    Stop words are removed first, so a pair may span them; no pair spans two
    rows.  The list is applied inside each row's token array, so no shuffle
    happens before counting.
    """
    arrays = kept_token_array(df, text, stopword_list(stop), keep)
    n = F.size("tokens")
    pairs = F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(
            F.slice("tokens", 1, n - 1),
            F.slice("tokens", 2, n - 1),
            lambda a, b: F.concat_ws(" ", a, b),
        )
    )
    return arrays.select(*keep, F.explode(pairs).alias("bigram"))
