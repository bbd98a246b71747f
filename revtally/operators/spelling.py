"""Rare misspellings of frequent words.

A word is corrected to a far more frequent one that differs by one inserted,
deleted or replaced letter.  Pairs are found by equal keys instead of comparing
all words: each word is hashed whole, with each letter left out, and with each
letter blanked.  Two words are one edit apart if one without a letter equals the
other, or if both are equal with the same letter blanked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.operators.tokens import remove_stopwords
from revtally.session import stored

RATIO = 100
LEAST_LETTERS = 5


def _keys(whole: str, shortened: str) -> Column:
    """Hashes of ``word``: whole, without one letter, and with one letter blanked; the first two marked as given."""
    word = F.col("word")
    before = lambda i: F.substr(word, F.lit(1), i - 1)
    after = lambda i: F.substr(word, i + 1)
    places = F.sequence(F.lit(1), F.length(word))
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(F.concat(F.lit(whole), word))),
        F.transform(places, lambda i: F.xxhash64(F.concat(F.lit(shortened), before(i), after(i)))),
        F.transform(places, lambda i: F.xxhash64(F.concat(before(i), F.lit("?"), after(i)))),
    ))


def corrections(counts: DataFrame, stop: DataFrame, ratio: int = RATIO, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, main_word)`` for each misspelling in ``counts (word, cnt)``.

    A word of ``least_letters`` or more that is no stop word is corrected to a
    word at most one letter apart with ``ratio`` times its count: to the most
    frequent one, then the alphabetically first.  Corrections are followed to a
    word that has none.
    """
    frequent = counts.where(F.col("cnt") >= ratio)
    most, longest = frequent.agg(F.max("cnt"), F.max(F.length("word"))).first()
    rare = counts.where(
        (F.col("cnt") * ratio <= (most or 0)) & F.length("word").between(least_letters, (longest or 0) + 1)
    )
    asking = remove_stopwords(rare, stop).select("word", "cnt", F.explode(_keys("longer:", "shorter:")).alias("key"))
    known = frequent.select(
        F.col("word").alias("better"), F.col("cnt").alias("better_cnt"), F.explode(_keys("shorter:", "longer:")).alias("key")
    )
    near = asking.join(known, "key").where(
        (F.col("better_cnt") >= F.col("cnt") * ratio) & (F.levenshtein("word", "better") == 1)
    )
    best = near.groupBy("word").agg(F.min(F.struct(-F.col("better_cnt"), "better"))["better"].alias("main_word"))
    found = stored(best, "corrections")
    onward = found.select(F.col("word").alias("main_word"), F.col("main_word").alias("next"))
    while most and (most := most // ratio) >= ratio:  # each correction leads to a count ``ratio`` times as high
        found = found.join(onward, "main_word", "left").select("word", F.coalesce("next", "main_word").alias("main_word"))
    return found


def merge_misspellings(counts: DataFrame, stop: DataFrame, ratio: int = RATIO, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, cnt, main_word, main_cnt)``: each word with the one it counts for, and that one's sum.

    Words that count for a stop word are left out.  ``counts`` is read several times.
    """
    named = counts.join(corrections(counts, stop, ratio, least_letters), "word", "left").select(
        "word", "cnt", F.coalesce("main_word", "word").alias("main_word")
    )
    kept = remove_stopwords(named, stop, "main_word")
    totals = kept.groupBy("main_word").agg(F.sum("cnt").alias("main_cnt"))
    return kept.join(totals, "main_word").select("word", "cnt", "main_word", "main_cnt")
