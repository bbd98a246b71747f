"""Merged misspellings, corrected stream statistics and published reports.  All rows are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from revtally.operators.spelling import merge_misspellings
from revtally.plans import corpus
from revtally.session import stored
from revtally.sinks.published import latest_version, publish
from revtally.sinks.reports import read_ranked
from revtally.streaming import corrections
from tests.helpers import bag


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters} | {x + c + y[1:] for x, y in cuts if y for c in letters}
    return b in near - {a}


def brute_merge(counts, stop, ratio):
    def better(w):
        if len(w) < 5 or w in stop:
            return None
        found = [v for v in counts if counts[v] >= ratio * counts[w] and one_edit(w, v)]
        return min(found, key=lambda v: (-counts[v], v), default=None)

    main = {}
    for w in counts:
        main[w] = w
        while better(main[w]):
            main[w] = better(main[w])
    total = Counter()
    for w, m in main.items():
        total[m] += counts[w]
    return [(w, c, main[w], total[main[w]]) for w, c in counts.items() if main[w] not in stop]


def test_misspellings_match_brute_force(spark):
    rng = random.Random(5)
    counts = {"letter": 100_000, "latter": 990, "lattes": 9, "later": 100_000, "which": 5000, "whihc": 3, "whic": 50, "whiich": 1, "aaaaa": 7}
    counts |= {"aaaa": 700, "aaaaaa": 700, "tiny": 1, "tinyx": 1, "x" * 300: 1, "x" * 301: 250}
    for _ in range(300):
        counts["".join(rng.choice("ab") for _ in range(rng.randint(3, 8)))] = int(10 ** rng.uniform(0, 5))
    stop = {"which", "other"}
    df = stored(spark.createDataFrame(list(counts.items()), "word string, cnt long"), "test-counts")
    words = spark.createDataFrame([(w,) for w in stop], "word string")
    for ratio in (100, 10):
        assert bag(merge_misspellings(df, words, ratio).collect()) == bag(brute_merge(counts, stop, ratio))
    assert merge_misspellings(df.limit(0), words).collect() == []


REVIEW = "review_id long, asin string, overall double, crawled_at timestamp"


def captures(seed, n=400):
    rng, start = random.Random(seed), datetime(2015, 1, 1)
    rows = []
    for _ in range(n):
        review, hour = rng.randrange(60), rng.randrange(40)
        own = random.Random(review * 100 + hour)  # copies of a capture are equal
        rows.append((review, f"i{own.randrange(8)}", own.choice([None, 0.0, 0.5, 4.5, 5.0]), start + timedelta(hours=hour)))
    return rows


def recount(rows):
    latest = {}
    for review, asin, overall, at in rows:
        if review not in latest or at > latest[review][0]:
            latest[review] = (at, asin, overall)
    found = {}
    for _, asin, overall in latest.values():
        found.setdefault(asin, []).append(overall)
    rated = {a: [x for x in v if x is not None] for a, v in found.items()}
    return bag([(a, len(v), sum(rated[a]) / len(rated[a]) if rated[a] else None) for a, v in found.items()])


@pytest.mark.parametrize("seed,stop_after,per_base", [(1, None, 20), (2, 2, 3)])
def test_corrected_statistics_equal_a_recount(spark, scratch, seed, stop_after, per_base):
    from revtally.sources.tables import REVIEWS_SCHEMA

    def deliver(rows, files):
        df = spark.createDataFrame(rows, REVIEW)
        full = df.selectExpr(*[c if c in df.columns else f"CAST(NULL AS {t.dataType.simpleString()}) AS {c}" for c, t in zip(REVIEWS_SCHEMA.names, REVIEWS_SCHEMA)])
        full.repartition(files).write.mode("append").parquet(f"{scratch}/in")

    first, second = captures(seed), captures(seed + 10, 50)
    deliver(first, 7)
    run = lambda: corrections.stream_corrected_item_stats(spark, f"{scratch}/in", f"{scratch}/work", stop_after, per_base)
    assert bag(run().collect()) == recount(first)
    deliver(second, 2)
    assert bag(run().collect()) == recount(first + second)
    # The last batch published again, as after a failure between publishing and commit.
    epochs = [d for d in os.listdir(f"{scratch}/work/corrections".removeprefix("file:")) if d.startswith("epoch=")]
    last = max(int(d[6:]) for d in epochs)
    again = spark.read.parquet(f"{scratch}/work/corrections/epoch={last:010d}")
    if last % per_base:
        corrections._publisher(f"{scratch}/work/corrections", per_base)(stored(again, "again"), last)
    assert bag(corrections.current_item_stats(spark, f"{scratch}/work/corrections", per_base).collect()) == recount(first + second)


def test_batches_store_their_own_reviews_and_may_repeat(spark, scratch):
    rows, per_base = captures(5), 3
    correct = corrections._corrector(scratch, per_base)
    for epoch in range(5):
        batch, so_far = rows[epoch * 20 : epoch * 20 + 20], rows[: epoch * 20 + 20]
        for _ in range(2):
            correct(corrections.captures_stream(spark.createDataFrame(batch, REVIEW)), epoch)
            assert bag(corrections.current_item_stats(spark, f"{scratch}/corrections", per_base).collect()) == recount(so_far)
        found = spark.read.parquet(f"{scratch}/captures/epoch={epoch:010d}").select("review_id").collect()
        assert sorted(r.review_id for r in found) == sorted({r[0] for r in (batch if epoch % per_base else so_far)})


def test_readers_find_whole_reports(spark, scratch):
    lines = [(i, "novels", f"sea ship {'sea ' * i}") for i in range(5)] + [(9, "quotes", "love war love")]
    spark.createDataFrame(lines, "line_id long, corpus string, value string").write.parquet(f"{scratch}/corpus_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    path = f"{scratch}/published"
    found = lambda: [r.line for r in corpus.published_report(spark, path).orderBy("pos").collect()]
    assert latest_version(spark, path) is None
    first = corpus.publish_corpus_report(spark, scratch, "novels", path)
    old, reader = found(), spark.read.text(first)
    assert old == ["sea\t15", "ship\t5"]

    def stopped(folder):  # as a killed run leaves it: some lines, no marker
        spark.createDataFrame([("love\t2",)], "value string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(folder)

    partial = publish(spark, path, stopped)
    assert partial != first and found() == old
    assert corpus.publish_corpus_report(spark, scratch, "quotes", path) not in (first, partial)
    assert found() == ["love\t2", "war\t1"]
    assert sorted(r.value for r in reader.collect()) == sorted(old)
    assert read_ranked(spark, first).count() == 2
