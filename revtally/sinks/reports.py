"""Tab-separated text reports and their read-back.

Reports are written with Spark's text writer, never through the driver:

* a ranked report is range-partitioned on its rank and sorted within
  partitions, so part files ``part-00000``, ``part-00001``, ... hold
  consecutive rank ranges and reading files in name order gives rank order;
* a per-group report writes one sub-folder per group (``bucket=3/``) with the
  same ordering inside each group;
* a report whose size the query fixes (a top-k list) is written by one task
  as one sorted file, skipping the range-partitioning sample and shuffle.

Writes use ``mode("overwrite")``: a rerun replaces the folder's former
content, and Spark's commit protocol leaves no partial files from a stopped
run visible.  The CSV writer is not used because it quotes and trims fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.functions.formatting import report_field, tsv_line
from revtally.operators.ranking import global_rank


def word_count_line(word: str = "word", count: str = "cnt") -> Column:
    """``word TAB count`` in decimal."""
    return tsv_line(report_field(word), report_field(count, "int"))


def write_ranked(
    df: DataFrame,
    path: str,
    line: Column,
    order: Sequence[str | Column],
    partitions: int | None = None,
    bounded: bool = False,
) -> None:
    """Write ``line`` for each row in ``order``, no header, replacing ``path``.

    ``bounded`` marks a result whose size is fixed by its query (a top-k list):
    it is written as one sorted file, with no sampling job and no shuffle.
    Otherwise rows are range-partitioned so that many tasks write in parallel.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = df.select(*order_cols, line.alias("value"))
    if bounded:
        rows = rows.coalesce(1)
    else:
        n = partitions or df.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartitionByRange(n, *order_cols)
    rows.sortWithinPartitions(*order_cols).select("value").write.mode("overwrite").text(path)


def write_grouped(
    df: DataFrame,
    path: str,
    line: Column,
    group: str,
    order: Sequence[str | Column],
    partitions: int | None = None,
    bounded: bool = False,
) -> None:
    """One sub-folder ``<group>=<value>`` per group, lines in ``order`` within it.

    ``bounded`` (k rows per group) writes from one task without a shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = df.select(F.col(group), *order_cols, line.alias("value"))
    if bounded:
        rows = rows.coalesce(1)
    else:
        n = partitions or df.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartitionByRange(n, F.col(group), *order_cols)
    (
        rows.sortWithinPartitions(F.col(group), *order_cols)
        .select(group, "value")
        .write.mode("overwrite")
        .partitionBy(group)
        .text(path)
    )


def _lines_in_file_order(lines: DataFrame) -> DataFrame:
    """Lines of a report folder with a sort key that follows file order.

    The key is (file path, block start, row id): part files sort by name,
    splits of one file by offset, and rows of one split by their position.
    """
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def read_ranked(spark: SparkSession, path: str) -> DataFrame:
    """A written report as ``(pos, line)``, pos numbering lines in file order."""
    lines = _lines_in_file_order(spark.read.text(path))
    ranked = global_rank(lines, [F.col("_file"), F.col("_block"), F.col("_row")], "pos")
    return ranked.select("pos", "line")


def read_records(spark: SparkSession, path: str, last_line: str) -> DataFrame:
    """Like :func:`read_ranked` for records whose fields may hold line breaks.

    A record ends with the line that matches ``last_line``.  No record spans
    files, so lines are joined within their file.
    """
    lines = _lines_in_file_order(spark.read.option("lineSep", "\n").text(path))
    earlier = Window.partitionBy("_file").orderBy("_block", "_row").rowsBetween(Window.unboundedPreceding, -1)
    numbered = lines.withColumn("_n", F.coalesce(F.count_if(F.col("line").rlike(last_line)).over(earlier), F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("_block", "_row", "line")))
    records = numbered.groupBy("_file", "_n").agg(F.array_join(parts["line"], "\n").alias("line"))
    return global_rank(records, [F.col("_file"), F.col("_n")], "pos").select("pos", "line")


def read_grouped(spark: SparkSession, path: str, group: str) -> DataFrame:
    """A per-group report as ``(group, pos, line)``; pos restarts in each group.

    The group comes from the sub-folder name.  Each group holds a bounded
    report (a top-k list), so lines are numbered with a window per group.
    """
    lines = spark.read.text(path).select(
        F.col(group).cast("int").alias(group),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    w = Window.partitionBy(group).orderBy("_file", "_block", "_row")
    return lines.select(group, F.row_number().over(w).alias("pos"), "line")


def audit_output(spark: SparkSession, path: str) -> DataFrame:
    """Files holding at least one line, and all lines, below ``path``.

    Hidden and marker files (names starting with ``.`` or ``_``) are not read
    by Spark and so not counted; empty files hold no line and are not seen.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
    )
