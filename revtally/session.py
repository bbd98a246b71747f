"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster.  AQE coalesces the many small
# shuffle partitions of aggregated word counts, splits skewed join partitions
# (one item may hold a large share of all reviews) and turns sort-merge joins
# into broadcast joins only when the measured size of a side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Keeps the state of streaming jobs on local disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage.  Only when the session names none, as in
    a local test session, a fresh local folder is created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="revtally-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/revtally/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back.

    This cuts lineage, survives lost executors, and gives later joins measured
    sizes to plan with.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
