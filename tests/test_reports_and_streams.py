"""Reports with line breaks, resumed upserts, late rows of streams, bursts and word sketches.  All rows are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from revtally.plans import batch, best_rated, deliveries, posts, review_words
from revtally.sinks.reports import read_records
from revtally.streaming import jobs
from tests.helpers import bag

REVIEW = "review_id long, crawled_at timestamp, asin string, overall double, reviewText string"


def test_titles_with_line_breaks_are_one_record(spark, scratch):
    titles = {"A": "one\ntwo", "B": "cr\rlf\r\n", "C": None, "D": "\n\ttab 5\n"}
    reviews = spark.createDataFrame([(a, 5.0, "good book") for a in titles for _ in range(2)], "asin string, overall double, reviewText string")
    meta = spark.createDataFrame([(a, t, ["Movies & TV"]) for a, t in titles.items()], "asin string, title string, categories array<string>")
    stop = spark.createDataFrame([("a",)], "word string")
    rows = batch.run_review_batch(spark, reviews, meta, stop, scratch, min_reviews=2).collect()
    assert {r.report: r.lines for r in rows} == {"best_rated": 4, "words_5": 2} | {f"words_{b}": 0 for b in range(1, 5)}
    lines = read_records(spark, f"{scratch}/best_rated", best_rated.REPORT_LINE_END).orderBy("pos").collect()
    assert [r.line for r in lines] == [f"Movies & TV\t{t}\t2\t5.0" for t in titles.values()]


def test_upsert_equals_a_fresh_run_after_stop_rerun_and_late_deliveries(spark, scratch):
    at = datetime(2020, 1, 1)
    rows = [(i % 40, at + timedelta(days=i * 7 % 100), "A", 5.0, str(i * 7 % 100)) for i in range(200)]
    part = lambda keep: spark.createDataFrame([r for k, r in enumerate(rows) if keep(k)], REVIEW)
    table = lambda df: bag([(*r[:5], len(r.captures)) for r in df.collect()])
    fresh = table(deliveries.run_upsert(spark, part(lambda k: True), f"{scratch}/fresh"))
    for batches in (1, 3):
        path = f"{scratch}/kept{batches}"
        deliveries.run_upsert(spark, part(lambda k: k % 3 == 0), path, batches)
        assert table(deliveries.run_upsert(spark, part(lambda k: True), path, batches)) == fresh
        assert table(deliveries.run_upsert(spark, part(lambda k: True), path, 2)) == fresh


def test_late_rows_are_dropped_by_their_own_delay(spark):
    day = datetime(2020, 1, 1)
    rows = [(1, 0), (2, 30), (3, 31), (4, 400)]
    df = spark.createDataFrame([(i, day + timedelta(days=d), 5.0, 1577836800, None) for i, d in rows],
                               "review_id long, crawled_at timestamp, overall double, unixReviewTime long, reviewTime string")
    assert [tuple(r) for r in jobs.timely_daily_counts_stream(df).collect()] == [(day.date(), 2, 5.0)]


def test_bursts_match_brute_force(spark):
    start = datetime(2020, 1, 1, 20)
    hours = [0, 0, 5, 23, 24, 47, 48, 49, 49, 200]
    rows = [("r", "a", start + timedelta(hours=h)) for h in hours] + [("r", "b", start), ("q", "a", start), ("r", "b", start)]
    got = posts.bursts(spark.createDataFrame(rows, "reviewerID string, asin string, posted_at timestamp")).collect()
    best = max((sum(h <= o < h + 24 for o in hours), -h) for h in hours)
    assert [tuple(r) for r in got] == [("r", "a", len(hours), best[0], start - timedelta(hours=best[1]))]


def test_sketch_keeps_its_error_bound_with_few_tracked_words(spark):
    tokens = spark.range(200_000).select(F.concat(F.lit("w"), F.floor(F.pow(F.rand(5), 4) * 20_000)).alias("word")).checkpoint()
    true = {r.word: r["count"] for r in tokens.groupBy("word").count().collect()}
    got = {r.word: r.cnt_est for r in review_words.sketched_top_words(tokens.repartition(5), 50, 4096).collect()}
    error = 200_000 * 3.5 / 4096
    edge = sorted(true.values())[-50]
    assert len(got) == 50 and all(abs(n - true[w]) <= error for w, n in got.items())
    assert all(w in got for w, n in true.items() if n > edge + 2 * error)
    assert all(true[w] >= edge - 2 * error for w in got)


def test_heavy_hitters_name_the_true_top_words(spark, sf001):
    rows = review_words.heavy_hitters(spark, sf001).collect()
    tokens = sum(r.cnt for r in review_words._review_tokens(spark, sf001).groupBy("word").agg(F.count("*").alias("cnt")).collect())
    assert sorted(r.rnk for r in rows if r.rnk) == list(range(1, 2001))
    assert all(abs(r.cnt_est - r.cnt) <= 1e-4 * tokens for r in rows if r.cnt_est is not None)
