"""DataFrame helpers shared by the corpus operators.

* :func:`carried` packs all input columns into one struct, so that working
  columns never clash with the caller's; :func:`unpacked` restores them.  An
  input column that has the name of a result column is replaced by it.
* :func:`staged` writes a table to the shared work folder and reads it back,
  which cuts lineage and survives the loss of executors.
* :func:`with_group` joins rows to their group, however large one group is.
* :func:`running_total` sums over all earlier rows of a group in two levels,
  so that a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.session import run_dir

ROW = "_row"


def table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """A table of ``base_dir``, cut to ``columns``."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def carried(df: DataFrame, **columns: Column) -> DataFrame:
    """``(_row struct<all columns>, columns...)``."""
    return df.select(
        F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(ROW), *[v.alias(k) for k, v in columns.items()]
    )


def unpacked(df: DataFrame, *results: str) -> DataFrame:
    """The columns packed by :func:`carried`, then ``results`` in place of inputs of those names."""
    taken = {r.lower() for r in results}
    names = [f.name for f in df.schema[ROW].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col(ROW)[c].alias(c) for c in names], *results)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to, and read from, a fresh folder of the shared work folder."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per ``key`` with its number of rows.

    Groups above a thousandth of all rows are fewer than a thousand.  They are
    broadcast, so that no task gets all rows of one.  Equal nulls meet.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    named = groups.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    large, small = named.where(F.col(size) * 1000 > total), named.where(F.col(size) * 1000 <= total)
    hot = rows.join(F.broadcast(large), same)
    rest = rows.join(F.broadcast(large.select("_key")), same, "left_anti").join(small, same)
    return hot.union(rest).drop("_key")


def running_total(
    df: DataFrame, value: str, by: Sequence[str], chunk: str, order: Sequence[str | Column], out: str
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same ``by`` before this one.

    ``chunk`` is a coarser form of ``order`` (it never falls as ``order``
    rises).  Rows are summed within their chunk, and one row per chunk carries
    the sum of the chunks before it.
    """
    upto = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*by, chunk).agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(*by).orderBy(chunk).rowsBetween(*upto))
    totals = totals.select(*[F.col(c).alias(f"_b_{c}") for c in (*by, chunk)], F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(*by, chunk).orderBy(*order).rowsBetween(*upto))
    same = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in (*by, chunk)]
    return (
        df.withColumn("_within", F.coalesce(within, F.lit(0)))
        .join(totals, same)
        .withColumn(out, F.col("_within") + F.col("_before"))
        .drop("_within", "_before", *[f"_b_{c}" for c in (*by, chunk)])
    )
