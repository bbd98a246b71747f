"""Exact de-duplication against a stored digest index."""

import hashlib
import re

import duckdb
from pyspark.sql import functions as F

from revtally.llm import digests


def brute(rows):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    return sorted(
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in texts.items()
    )


def test_documents_keep_the_smallest_id_of_each_text(spark, scratch):
    texts = ["a  b", "a\tb", "a b ", None, "", " ", "\n", "ä b", "long " * 50_000, "a \x0b\r\nb"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, "copied text") for i in range(900)] + [(-5, "a b")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, digests.document_copies(spark, scratch).collect())) == brute(rows)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert digests.document_copies(spark, scratch).collect() == []


def test_deliveries_meet_the_stored_index(spark, scratch):
    schema = "doc_id long, text string, digest int"
    index = digests.DigestIndex(spark, f"{scratch}/index", buckets=4)
    first = spark.createDataFrame([(3, "x", 1), (2, "x", 2), (2, "x", 3), (None, "y", 4), (None, None, 5)], schema)
    second = spark.createDataFrame([(1, "x", 1), (7, "z", 2), (8, "", 3), (9, "z ", 4)], schema)
    kept = lambda docs, name: sorted((r.doc_id or 0, r.text) for r in digests.keep_new(docs, index, name).collect())
    assert digests.keep_new(first.limit(0), index, "none").columns == first.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in digests.keep_new(first, index, "one").collect()) == [(0, ""), (0, "y"), (2, "x")]
    assert kept(second, "two") == [(7, "z"), (9, "z ")]
    assert kept(second, "two") == [(7, "z"), (9, "z ")]  # as after a lost run
    spark.sql(f"DROP TABLE {index.table}")  # another session knows only the files
    index = digests.DigestIndex(spark, f"{scratch}/index")
    assert index.read().count() == index.read().select("digest").distinct().count() == 5
    assert kept(second, "three") == []


def test_anti_join_reads_the_index_without_a_shuffle(spark, scratch):
    index = digests.DigestIndex(spark, f"{scratch}/index", buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = spark.range(50).select(F.col("id").alias("doc_id"), digests.text_digest(F.col("id").cast("string")).alias("digest"))
    index.add(texts, "one")
    new = texts.groupBy("digest").count().join(index.read().select("digest").hint("merge"), "digest", "left_anti")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_documents_match_duckdb_statement(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    want = con.sql(digests.DOCUMENT_COPIES_SQL)
    got = digests.document_copies(spark, sf001)
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(want.fetchall())
