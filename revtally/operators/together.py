"""Items that share reviewers, without all pairs of a prolific reviewer in one task.

Two items score the sum of ``1 / d`` over their common reviewers, ``d`` being the
number of items a reviewer has, so that prolific reviewers weigh little.

* A reviewer of ``d`` items makes ``d * (d - 1) / 2`` pairs of weight ``1 / d``.  For
  each item the reviewers with the most items are left out for as long as their
  weights together stay within half of ``slack``.  No score can lose more than
  ``slack`` by that, and the reviewers with the most pairs mostly drop out.
* The items that a reviewer has left are dealt into blocks.  Each pair of blocks
  meets under a join key of its own, so that no key has more than two blocks of
  rows, however many items one reviewer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.operators.ranking import top_k
from revtally.session import stored

BLOCK = 256


def _weighty(edges: DataFrame, slack: float) -> DataFrame:
    """``edges (asin, reviewerID, d)`` without reviewers that may be left out of an item's scores."""
    level = F.floor(F.log2("d")).cast("int")
    weights = edges.groupBy("asin", level.alias("level")).agg(F.sum(1 / F.col("d")).alias("weight"))
    from_top = Window.partitionBy("asin").orderBy(F.desc("level"))  # a few rows: one for each power of two
    light = weights.withColumn("so_far", F.sum("weight").over(from_top)).where(F.col("so_far") <= slack / 2)
    cuts = light.groupBy("asin").agg(F.min("level").alias("cut"))
    return edges.join(cuts, "asin", "left").where(F.col("cut").isNull() | (level < F.col("cut"))).drop("cut")


def _meeting(edges: DataFrame, block: int) -> DataFrame:
    """``(asin, other_asin, d)`` for each reviewer of two items, ``asin`` the smaller one."""
    sizes = edges.groupBy("reviewerID").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = (
        edges.join(sizes.where("blocks > 1"), "reviewerID", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("asin"), F.col("blocks")).cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("reviewerID", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "asin", "d")
    )
    others = dealt.select("reviewerID", "low", "high", F.col("own").alias("other_own"), F.col("asin").alias("other_asin"))
    # Items of one block meet under the key of that block alone.
    once = (F.col("own") == F.col("other_own")) == (F.col("low") == F.col("high"))
    return (
        dealt.join(others, ["reviewerID", "low", "high"])
        .where((F.col("asin") < F.col("other_asin")) & once)
        .select("asin", "other_asin", "d")
    )


def reviewed_together(reviews: DataFrame, k: int = 10, slack: float = 0.01, block: int = BLOCK) -> DataFrame:
    """``(asin, other_asin, score)``: for each item the ``k`` others that share the most reviewer weight.

    ``reviews (asin, reviewerID)`` may repeat rows; rows without an item or a
    reviewer link nothing.  Scores are at most ``slack`` too low.  Equal scores
    are cut by ``other_asin``.
    """
    edges = stored(reviews.select("asin", "reviewerID").dropna().distinct(), "item-reviewers")
    degrees = edges.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("d")).where("d > 1")
    kept = stored(_weighty(edges.join(degrees, "reviewerID"), slack), "weighty-item-reviewers")
    scores = _meeting(kept, block).groupBy("asin", "other_asin").agg(F.sum(1 / F.col("d")).alias("score"))
    ways = F.array(F.struct("asin", "other_asin"), F.struct(F.col("other_asin").alias("asin"), F.col("asin").alias("other_asin")))
    both = scores.select(F.explode(ways).alias("way"), "score").select("way.*", "score")
    return top_k(both, k, [F.desc("score"), F.asc("other_asin")], by=["asin"]).drop("rnk")
