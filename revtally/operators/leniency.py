"""Item scores corrected for how generous or harsh each reviewer is.

A rating is modelled as ``mean + item offset + reviewer offset``.  The offsets
minimise the squared error over all ratings plus ``penalty`` times the squares of
all offsets, which pulls items and reviewers with few ratings towards zero.

With the item offsets known, each reviewer's offset is a plain average, so the
reviewers drop out and one linear system over the items is left.  Conjugate
gradients solve it.  Item vectors are columns of a table, and one product with the
system's matrix is two joins: item values are summed for each reviewer, then the
reviewers' shares for each item.  The ratings are folded once to one row for each
item and reviewer.  Only three sums a step reach the driver.

In each row of the matrix the diagonal exceeds the sum of the others by at least
``penalty``.  No offset can therefore be off by more than the largest residual
divided by ``penalty``, which tells when to stop, whatever the number of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.session import stored

PENALTY = 5.0
TOLERANCE = 1e-4


def _spread(pairs: DataFrame, per_reviewer: DataFrame) -> DataFrame:
    """``(asin, back)``: each item's sum of its reviewers' ``share``, once for each rating."""
    shares = pairs.select("asin", "reviewerID", "n").join(per_reviewer, "reviewerID")
    return shares.groupBy("asin").agg(F.sum(F.col("n") * F.col("share")).alias("back"))


def adjusted_ratings(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``(asin, n_ratings, avg_rating, adj_rating)`` for each item with a rating.

    ``reviews (asin, reviewerID, overall)`` has a row for each rating; repeated
    rows count each time.  Rows without a rating, an item or a reviewer are left
    out.  ``adj_rating`` is within ``tolerance`` of the exact solution.
    """
    pairs = stored(
        reviews.select("asin", "reviewerID", "overall").dropna()
        .groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("total")),
        "rating-pairs",
    )
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    weight = F.sum("n") + penalty
    over = F.sum("total") - mean * F.sum("n")
    start = _spread(pairs, pairs.groupBy("reviewerID").agg((over / weight).alias("share")))
    items = pairs.groupBy("asin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    scaled = F.col("rest") / (F.col("n") + penalty)
    state = stored(
        items.join(start, "asin")
        .select("asin", "n", "total", F.lit(0.0).alias("offset"), (F.col("total") - mean * F.col("n") - F.col("back")).alias("rest"))
        .withColumn("step", scaled),
        "item-offsets",
    )
    largest, before = state.agg(F.max(F.abs("rest")), F.sum(F.col("rest") * scaled)).first()
    while largest and largest > tolerance * penalty:
        moves = pairs.join(state.select("asin", "step"), "asin")
        shares = moves.groupBy("reviewerID").agg((F.sum(F.col("n") * F.col("step")) / weight).alias("share"))
        product = (F.col("n") + penalty) * F.col("step") - F.col("back")
        state = stored(state.join(_spread(pairs, shares), "asin").withColumn("product", product).drop("back"), "item-offsets")
        length = before / state.agg(F.sum(F.col("step") * F.col("product"))).first()[0]
        state = state.select(
            "asin", "n", "total", (F.col("offset") + length * F.col("step")).alias("offset"),
            (F.col("rest") - length * F.col("product")).alias("rest"), "step",
        )
        largest, now = state.agg(F.max(F.abs("rest")), F.sum(F.col("rest") * scaled)).first()
        state = state.withColumn("step", scaled + now / before * F.col("step"))
        before = now
    return state.select(
        "asin", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"),
        (mean + F.col("offset")).alias("adj_rating"),
    )
