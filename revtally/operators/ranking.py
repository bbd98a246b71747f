"""Sorting, top-k and ranks.

* :func:`top_k` without groups keeps ``orderBy(...).limit(k)`` adjacent, which
  Spark plans as ``TakeOrderedAndProject``: every task keeps its own k best
  rows and only those reach the final merge.
* :func:`top_k` with groups filters ``row_number() <= k`` over a window, which
  Spark plans with a partial ``WindowGroupLimit`` before the window exchange,
  so each task ships at most k rows per group however skewed the groups are.
  Spark plans no partial limit for k above 1,000.  Groups are then first cut to
  their k best rows in each of ``SHARES`` parts, so that no task ranks a whole group.
* :func:`global_rank` numbers all rows of an unbounded DataFrame without
  putting them in one task: rows are range-partitioned and sorted within
  partitions, each partition counts its rows, and partition offsets (one row
  per partition) are added to the positions within partitions.

Ties are cut by an explicit second key (word ascending), so results never
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a checkpointed partition are numbered with monotonically_increasing_id,
# which keeps the partition index in the bits above this shift.
_ID_SHIFT = 33

# The largest k for which Spark limits groups before the shuffle, and the parts of a group above it.
PARTIAL_LIMIT = 1000
SHARES = 64


def by_count_then_word(count: str = "cnt", word: str = "word") -> list[Column]:
    """The report order: count descending, then word ascending."""
    return [F.col(count).desc(), F.col(word).asc()]


def _best_of_shares(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str], rank: Column) -> DataFrame:
    """Rows among the first ``k`` of their share of a group, which all of the group's first ``k`` are."""
    if k <= PARTIAL_LIMIT:
        return df
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES))
    within = Window.partitionBy(*by, "_share").orderBy(*order)
    ranked = df.withColumn("_share", share).withColumn("_in_share", rank.over(within))
    return ranked.where(F.col("_in_share") <= k).drop("_share", "_in_share")


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank_col: str = "rnk",
) -> DataFrame:
    """The first ``k`` rows in ``order`` (per group of ``by``), numbered 1..k.

    The cut falls exactly at k, even inside a tie; fewer rows give all.
    """
    if not by:
        best = df.orderBy(*order).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    df = _best_of_shares(df, k, order, by, F.row_number())
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_with_ties(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str],
    rank_col: str = "rnk",
) -> DataFrame:
    """Rows whose rank (1 + rows strictly before) within their group is at most k."""
    df = _best_of_shares(df, k, order, by, F.rank())
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rnk",
    ties: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number every row of ``df`` in ``order`` across the whole DataFrame.

    Without ``ties`` the result is a row number (1, 2, ... with no gaps).
    With ``ties`` (the sort-key columns) rows equal in them share the rank of
    the first of them, as SQL ``rank()`` does.  The range-partitioned rows
    are checkpointed to the session's checkpoint folder so that partition
    indexes and positions stay fixed if a task is re-run.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    from revtally.session import shared_dir

    shared_dir(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ID_SHIFT)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (local + F.col("_off") + 1).cast("int")
    )
    if ties:
        firsts = numbered.groupBy(*ties).agg(F.min(rank_col).alias("_first"))
        firsts = firsts.select(*[F.col(c).alias(f"_tie_{c}") for c in ties], "_first")
        cond = [F.col(c).eqNullSafe(F.col(f"_tie_{c}")) for c in ties]
        keep = [c for c in numbered.columns if c != rank_col]
        numbered = numbered.join(firsts, cond, "inner").select(
            *keep, F.col("_first").cast("int").alias(rank_col)
        )
    return numbered.drop("_pid", "_mid", "_off")
