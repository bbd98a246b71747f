"""Values carried and summed along ordered rows of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_so_far(df: DataFrame, value: str, by: str, chunk: Column, order: Sequence[str], out: str) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` up to this row, within its ``by`` group.

    Two levels keep a large group out of one task.  ``chunk`` is a coarser form of
    ``order`` (it never falls as ``order`` rises).  Within a chunk the value is
    carried along the rows.  Across chunks, one row for each of them hands on the
    value that it ends with.
    """
    rows = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(by, "_chunk").orderBy(*order)
    earlier = Window.partitionBy("_by").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = rows.groupBy(F.col(by).alias("_by"), F.col("_chunk").alias("_of")).agg(F.max_by(value, place).alias("_end"))
    handed = ends.select("_by", "_of", F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
    return (
        rows.withColumn("_own", F.last(value, ignorenulls=True).over(within))
        .join(handed, F.col(by).eqNullSafe(F.col("_by")) & F.col("_chunk").eqNullSafe(F.col("_of")))
        .withColumn(out, F.coalesce("_own", "_handed"))
        .drop("_chunk", "_own", "_by", "_of", "_handed")
    )


def sums_so_far(df: DataFrame, values: Sequence[str], by: str, chunk: Column, order: Sequence[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum up to this row, within its ``by`` group.

    Works in the same two levels as :func:`last_so_far`: sums within a chunk,
    and one row for each chunk with the sums of those before it.
    """
    rows = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_by").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col(by).alias("_by"), F.col("_chunk").alias("_of")).agg(*[F.sum(v).alias(v) for v in values])
    before = totals.select("_by", "_of", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    own = rows.withColumns({v: F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    joined = own.join(before, F.col(by).eqNullSafe(F.col("_by")) & F.col("_chunk").eqNullSafe(F.col("_of")))
    summed = joined.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values})
    return summed.select(*df.columns)
