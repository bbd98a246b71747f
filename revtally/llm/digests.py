"""Exact de-duplication against a stored index of text digests.

The index is a Parquet table of ``(digest, keep_id, delivery)``, bucketed and
sorted by digest.  A new delivery is folded to one row per digest, and a
sort-merge anti join drops the digests that the index holds.  The index side of
that join is read bucket by bucket and never shuffled.  What is left is appended.

Texts are equal when they are identical after each run of ASCII white space
became one space.  A null text counts as empty.  Of equal texts in a delivery the
row with the smallest id stays, rows without an id last; of rows that share that
id, one stays.  An empty delivery adds nothing.  A delivery that is added again,
after a lost run for instance, keeps the same texts and adds nothing twice.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames
from revtally.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text (32 bytes) with runs of white space made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """The index stored below ``path``, created on first use.

    ``buckets`` holds for a new index only (as many as shuffle partitions, if
    not given); a stored one keeps its number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        try:
            buckets = spark.read.parquet(f"{path}/layout").first()[0]
        except AnalysisException:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/layout")
        self.table = "digests_" + hashlib.md5(path.encode()).hexdigest()
        place = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def read(self) -> DataFrame:
        """``(digest, keep_id, delivery)``, one row per text seen so far."""
        return self.spark.table(self.table)

    def add(self, texts: DataFrame, delivery: str) -> None:
        """Appends the digests of ``texts(digest, doc_id)`` that the index lacks."""
        firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        new = firsts.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id", F.lit(delivery).alias("delivery")).write.insertInto(self.table)


def keep_new(docs: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """``docs`` cut to texts that no earlier delivery held, each once; adds them to the index."""
    rows = frames.staged(
        frames.carried(docs, doc_id=F.col("doc_id"), digest=text_digest("text"), _at=F.monotonically_increasing_id()),
        "digested",
    )
    index.add(rows, delivery)
    own = index.read().where(F.col("delivery") == delivery).select("digest")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_at")
    kept = rows.groupBy("digest").agg(F.min(order)["_at"].alias("_at")).join(own, "digest", "left_semi")
    return frames.unpacked(rows.join(kept.select("_at"), "_at", "left_semi"))


def document_copies(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """Every document with the one that stays for its text.

    ``(doc_id, keep_id, group_size, kept, text_sha256)``.  The documents reach
    the index in two deliveries, smaller ids first.
    """
    docs = frames.table(spark, base_dir, "documents", "doc_id", "text")
    texts = frames.staged(docs.select("doc_id", text_digest("text").alias("digest")), "digests")
    index = DigestIndex(spark, index_dir or run_dir(spark, "digest-index"))
    half = texts.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    late = F.coalesce(F.col("doc_id") > F.lit(half), F.lit(False))
    index.add(texts.where(~late), "smaller ids")
    index.add(texts.where(late), "larger ids")
    sizes = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = frames.staged(sizes.join(index.read().drop("delivery"), "digest"), "digest-groups")
    return frames.with_group(texts, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


DOCUMENT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
