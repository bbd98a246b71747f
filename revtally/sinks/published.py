"""Published results that readers always find whole.

Each run writes a new version folder below the published path.  Spark adds the
marker ``_SUCCESS`` to a folder only after all of its files are in place, and
readers take the newest folder that has it.  Until then they find the version
before, also when a run stops midway.  Whoever began to read an older version can
finish, because none is changed or removed; old ones may be deleted by hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

_PREFIX = "version="


def _versions(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """The numbers of all versions, and of the complete ones."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = jvm_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    numbers = sorted(int(n[len(_PREFIX) :]) for n in names if n.startswith(_PREFIX))
    return numbers, [n for n in numbers if fs.exists(jvm_path(f"{path}/{_PREFIX}{n:08d}/_SUCCESS"))]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, or null if nothing was published."""
    complete = _versions(spark, path)[1]
    return f"{path}/{_PREFIX}{complete[-1]:08d}" if complete else None


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Publishes what ``write`` puts into the folder it is given, in one Spark write; returns that folder."""
    folder = f"{path}/{_PREFIX}{max(_versions(spark, path)[0], default=0) + 1:08d}"
    write(folder)
    return folder
