"""Plans, upserts, graph components, near-duplicates and streaming on small inputs."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import functions as F

from revtally.operators.graph import connected_components
from revtally.operators.similarity import near_duplicate_pairs
from revtally.plans import best_rated, corpus, deliveries, review_words
from revtally.streaming import jobs
from tests.helpers import bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, sf001):
    top = review_words.top_words_by_rating_frame(spark, sf001)
    plan = _plan(top)
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    text = top._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [In(overall, [1.0,2.0,3.0,4.0,5.0])]" in text
    assert "ReadSchema: struct<reviewText:string,overall:double>" in text
    q1 = corpus.corpus_top_words_frame(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(q1)


def test_best_rated_reads_reviews_once(spark, sf001):
    df = best_rated.best_rated_frame(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan


def test_upsert_is_idempotent_and_resumes(spark, scratch):
    rows = [
        (1, "2020-01-01 00:00:00", "A", 4.0, "first"),
        (1, "2020-03-01 00:00:00", "A", 5.0, "UPDATE"),
        (1, "2020-01-01 00:00:00", "A", 4.0, "first"),
        (2, "2020-02-01 00:00:00", "B", 3.0, "only"),
    ]
    df = spark.createDataFrame(rows, "review_id long, crawled_at string, asin string, overall double, reviewText string")
    df = df.withColumn("crawled_at", F.to_timestamp("crawled_at"))
    late_first = df.where(F.col("crawled_at") >= "2020-02-15")
    early = df.where(F.col("crawled_at") < "2020-02-15")
    merged = deliveries.merge_captures(deliveries.merge_captures(None, late_first), early)
    again = deliveries.merge_captures(merged, early)
    for table in (merged, again):
        got = {r.review_id: (r.reviewText, len(r.captures)) for r in table.collect()}
        assert got == {1: ("UPDATE", 2), 2: ("only", 1)}
    path = f"{scratch}/upsert"
    first = deliveries.run_upsert(spark, early, path)
    assert first.count() == 2
    resumed = deliveries.run_upsert(spark, df, path)
    assert {r.review_id: r.reviewText for r in resumed.collect()} == {1: "UPDATE", 2: "only"}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_reviewer = {}
    for r, a in edges:
        by_reviewer.setdefault(r, []).append(a)
        find(a)
    for items in by_reviewer.values():
        for a in items[1:]:
            ra, rb = find(items[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {a: min(x for x in parent if find(x) == find(a)) for a in parent}
    return {a: (c, sum(1 for x in comps.values() if x == c)) for a, c in comps.items()}


def test_components_match_union_find(spark):
    # A chain of items linked one reviewer at a time, a star, and a loner.
    edges = [(f"r{i}", f"i{i:02d}") for i in range(12)] + [(f"r{i}", f"i{i + 1:02d}") for i in range(11)]
    edges += [("hub", f"s{j}") for j in range(5)] + [("solo", "z")] + [("hub", "s0")]
    df = spark.createDataFrame(edges, "reviewerID string, asin string")
    got = {r.asin: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(30)]
    docs = [
        (1, base),
        (2, base[:29] + ["x"]),
        (3, base),
        (4, [f"v{i}" for i in range(30)]),
        (5, base[:20] + [f"u{i}" for i in range(10)]),
        (6, ["a", "b"]),
        (2, base[:28] + ["x", "y"]),
    ]
    df = spark.createDataFrame(docs, "review_id long, words array<string>")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df, "review_id", "words").collect()}
    best = {}
    for (i, a), (j, b) in itertools.combinations(docs, 2):
        if i == j or len(set(a)) < 10 or len(set(b)) < 10:
            continue
        sim = len(set(a) & set(b)) / len(set(a) | set(b))
        if sim >= 0.7:
            key = (min(i, j), max(i, j))
            best[key] = max(best.get(key, 0.0), sim)
    assert got.keys() == best.keys()
    for key, sim in best.items():
        assert abs(got[key] - sim) < 1e-12


def test_stream_counts_equal_batch_counts_after_restart(spark, sf001, scratch):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    source = f"{scratch}/source"
    for i in range(3):
        reviews.where(F.col("review_id") % 3 == i).coalesce(1).write.mode("append").parquet(source)
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet").select(F.trim("word").alias("word")).where("word <> ''")
    work = f"{scratch}/work"
    first = jobs.word_counts_by_rating_stream(jobs.review_stream(spark, source), stop)
    jobs.run_then_stop(first, jobs._epoch_writer(f"{work}/log"), f"{work}/checkpoint", "update", batches=1)
    again = jobs.word_counts_by_rating_stream(jobs.review_stream(spark, source), stop)
    jobs.run(again, jobs._epoch_writer(f"{work}/log"), f"{work}/checkpoint", "update")
    streamed = jobs.current_table(spark, f"{work}/log", ["bucket", "word"]).select("bucket", "word", "cnt")
    from revtally.operators.ratings import bucket_by_rating
    from revtally.operators.tokens import remove_stopwords, tokenize, word_counts

    batch = word_counts(remove_stopwords(tokenize(bucket_by_rating(reviews), "reviewText", keep=["bucket"]), stop), by=["bucket"])
    assert bag(streamed.collect()) == bag(batch.collect())
    assert os.path.isdir(f"{work}/checkpoint".replace("file:", ""))


def test_review_batch_rerun_rewrites_the_same_reports(spark, sf001, scratch):
    from revtally.plans.batch import review_batch_entry

    out = f"{scratch}/batch"
    def written():
        best = spark.read.text(f"{out}/best_rated").collect()
        words = spark.read.text(f"{out}/words").collect()
        return bag(best), bag(words)

    first = sorted(review_batch_entry(spark, sf001, out_dir=out).collect())
    lines_first = written()
    second = sorted(review_batch_entry(spark, sf001, out_dir=out).collect())
    lines_second = written()
    assert first == second and lines_first == lines_second
    assert [r.report for r in first] == ["best_rated", "words_1", "words_2", "words_3", "words_4", "words_5"]
    assert all(r.lines == 500 for r in first if r.report.startswith("words_"))


def test_validation_tables_partition_the_input(spark, sf001, scratch):
    out = f"{scratch}/validated"
    result = deliveries.validate_reviews(spark, sf001, out_dir=out)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{sf001}/reviews.parquet").count()
    assert clean.count() + quarantine.count() == total == result.count()
    assert "reason" not in clean.columns and "reason" in quarantine.columns
    assert quarantine.where(F.col("reason").isNull()).count() == 0
