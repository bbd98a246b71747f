"""Phrases mentioned in texts.

Every phrase is looked up by one run of up to ``WIDEST`` neighbouring tokens: of
its runs, the one that the fewest texts hold.  Only texts with that run are then
searched for the whole phrase, so that neither all pairs of texts and phrases are
compared nor every run of tokens of every length.  Pairs of tokens alone would not
do: phrases of common words share their pairs with far more texts than mention them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.session import stored

WIDEST = 4


def _runs(df: DataFrame, text: str, key: str) -> DataFrame:
    """``(key, width, run)``: hashes of all runs of 2 to ``WIDEST`` neighbouring tokens in ``text``, tokens joined by single spaces."""
    tokens = F.split(text, " ")
    names = [f"t{i}" for i in range(1, WIDEST + 1)]
    starts = F.arrays_zip(*[F.slice(tokens, i, F.size(tokens)) for i in range(1, WIDEST + 1)])
    at = df.select(key, F.inline(starts)).toDF(key, *names)
    runs = [
        F.when(F.col(names[width - 1]).isNotNull(), F.struct(F.lit(width).alias("width"), F.xxhash64(*names[:width]).alias("run")))
        for width in range(2, WIDEST + 1)
    ]
    return at.select(key, F.inline(F.array(*runs))).where("run IS NOT NULL")


def mentions(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rows of ``texts (text, ...)`` with each ``phrase`` of ``phrases (phrase)`` that they hold, without ``text``.

    Both are tokens joined by single spaces.  Phrases are distinct and have two
    tokens or more; a phrase may lie inside another.  Repeated texts are looked
    up once.  A null text holds nothing.  The hashes of the phrases' runs, some
    three numbers a phrase, are sent to every executor.
    """
    width = F.least(F.size(F.split("phrase", " ")), F.lit(WIDEST))
    parts = _runs(phrases, "phrase", "phrase").where(F.col("width") == width).select("phrase", "run").distinct()
    held = _runs(texts.select("text", F.xxhash64("text").alias("of")), "text", "of").select("of", "run")
    held = stored(held.join(F.broadcast(parts.select("run").distinct()), "run", "left_semi").distinct(), "runs")

    # A run that no text holds rules its phrase out.
    found = parts.join(held.groupBy("run").agg(F.count(F.lit(1)).alias("n")), "run", "left")
    rarest = found.groupBy("phrase").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run")).alias("rarest"))
    anchors = rarest.where("rarest.n > 0").select("phrase", F.col("rarest.run").alias("run"))
    likely = held.join(anchors, "run").select("of", "phrase")

    spaced = lambda c: F.concat(F.lit(" "), c, F.lit(" "))
    rows = texts.withColumn("_hash", F.xxhash64("text"))
    both = rows.join(likely, (F.col("_hash") == F.col("of")) & F.contains(spaced(F.col("text")), spaced(F.col("phrase"))))
    return both.drop("_hash", "of", "text")
