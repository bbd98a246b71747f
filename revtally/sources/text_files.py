"""Plain-text and gzip line scans.

``spark.read.text`` splits large files across tasks and ends lines at CRLF,
CR or LF, decompressing by file extension.  Gzip files cannot be split, so a
folder of a few large ``.gz`` files arrives in a few tasks; :func:`read_lines`
can spread the lines round-robin before CPU-heavy work.

Some corpora hold plain text under names that end in a codec suffix (a
``.list.gz`` name for an uncompressed list, say).  Hadoop always picks the
codec from the name, so such folders are read with ``raw=True``, which goes
through :mod:`revtally.sources.byte_ranges`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.sources.byte_ranges import RANGE_BYTES, ByteRangeText


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().toString().rstrip("/")


def _relative(file_path, folder_uri: str):
    """Path of a file relative to the scanned folder, both given as escaped URIs."""
    folder_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", folder_uri)
    pattern = "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(folder_path.lstrip("/")) + "/(.*)$"
    name = F.regexp_extract(file_path, pattern, 1)
    # A plus sign stands for itself in a path, but for a space where url_decode expects a form.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    raw: bool = False,
    spread: int | None = None,
) -> DataFrame:
    """One row per line of every file below ``path``: ``(file_name, text)``.

    ``file_name`` is the file's path relative to ``path``.  Lines end at CRLF,
    CR or LF; a final terminator opens no extra line, and an empty file gives
    no line.  ``raw=True`` reads every file as plain text, ignoring codec suffixes.
    ``spread`` repartitions the lines round-robin into that many partitions,
    for unsplittable inputs such as gzip; ``0`` picks the session's default
    parallelism.
    """
    if raw:
        lines = read_byte_ranges(spark, path).select("file_name", "text")
    else:
        folder = _qualified(spark, path)
        lines = (
            spark.read.option("recursiveFileLookup", "true")
            .text(path)
            .select(_relative(F.col("_metadata.file_path"), folder).alias("file_name"), F.col("value").alias("text"))
        )
    if spread is not None:
        n = spread or spark.sparkContext.defaultParallelism
        lines = lines.repartition(n)
    return lines


def read_byte_ranges(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines of all files below ``path`` as plain text: ``(file_name, start_byte, text)``.

    Files are cut into ranges of ``range_bytes``, which changes no row.
    """
    spark.dataSource.register(ByteRangeText)
    return spark.read.format(ByteRangeText.name()).option("rangeBytes", range_bytes).load(path)


def read_gzip_lines(spark: SparkSession, path: str, spread: int | None = 0) -> DataFrame:
    """Lines of gzip-compressed text files, spread over the cluster.

    Each ``.gz`` file is decompressed by one task, so the lines are
    repartitioned round-robin (by default into the session's parallelism)
    before any further work.
    """
    return read_lines(spark, path, raw=False, spread=spread)
