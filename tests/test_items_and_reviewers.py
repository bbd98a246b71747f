"""Corrected ratings, recommendations, quote decades and reviewer cohorts."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revtally.operators import leniency, together
from revtally.operators.ordered import last_so_far
from revtally.plans import items, quotes, reviewers
from tests.helpers import bag


def solved(rows, penalty=5.0):
    """The dense solution: one unknown for each item and reviewer."""
    rows = [r for r in rows if None not in r]
    names = sorted({("item", a) for a, _, _ in rows} | {("reviewer", u) for _, u, _ in rows})
    at = {n: i for i, n in enumerate(names)}
    mean = sum(r for _, _, r in rows) / len(rows)
    left, right = np.eye(len(names)) * penalty, np.zeros(len(names))
    for a, u, r in rows:
        ends = [at["item", a], at["reviewer", u]]
        right[ends] += r - mean
        left[np.ix_(ends, ends)] += 1
    offsets = np.linalg.solve(left, right)
    return {a: mean + offsets[at["item", a]] for kind, a in names if kind == "item"}


def made_up_ratings(seed=7):
    rng = random.Random(seed)
    rows = [(f"i{min(rng.randrange(60), rng.randrange(60))}", f"u{rng.randrange(25)}", rng.randrange(1, 11) / 2) for _ in range(900)]
    hot = [("i0", f"u{rng.randrange(400)}", float(rng.randrange(4, 6))) for _ in range(2000)]
    busy = [(f"i{i}", "u0", 1.0) for i in range(60)]
    return rows + hot + busy + [("alone", "only", 5.0), ("i1", "u1", None), (None, "u1", 3.0), ("i1", None, 3.0)]


@pytest.mark.parametrize("shift", [0.0, 100.0])
def test_adjusted_ratings_match_the_dense_solution(spark, shift):
    rows = made_up_ratings()
    moved = [(a, u, r if r is None else r + shift) for a, u, r in rows]
    got = {r.asin: r for r in leniency.adjusted_ratings(spark.createDataFrame(moved, "asin string, reviewerID string, overall double")).collect()}
    want = solved(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[a].adj_rating - shift - want[a]) < 1e-4 for a in want)
    own = [r for a, u, r in rows if a == "i1" and u and r is not None]
    assert got["i1"].n_ratings == len(own) and got["i1"].avg_rating == pytest.approx(shift + sum(own) / len(own))


@pytest.mark.parametrize("rows,want", [([], []), ([("a", "u", 4.0), ("b", "u", 4.0)], [("a", 4.0), ("b", 4.0)])])
def test_adjusted_ratings_without_differences(spark, rows, want):
    got = leniency.adjusted_ratings(spark.createDataFrame(rows, "asin string, reviewerID string, overall double"))
    assert sorted((r.asin, r.adj_rating) for r in got.collect()) == want


def test_leniency_job_on_a_whole_table(spark, sf001, duck001):
    rows = duck001.sql("SELECT asin, reviewerID, overall FROM reviews").fetchall()
    got = {r.asin: r.adj_rating for r in items.leniency_adjusted_ratings(spark, sf001).collect()}
    want = solved(rows)
    assert got.keys() == want.keys() and all(abs(got[a] / want[a] - 1) < 1e-4 for a in want)


def brute_scores(rows):
    """All items, and the matrix of their scores with each other."""
    pairs = {r for r in rows if None not in r}
    names, users = sorted({a for a, _ in pairs}), sorted({u for _, u in pairs})
    has = np.zeros((len(users), len(names)))
    at, row = {a: i for i, a in enumerate(names)}, {u: i for i, u in enumerate(users)}
    for a, u in pairs:
        has[row[u], at[a]] = 1
    scores = (has / has.sum(axis=1, keepdims=True)).T @ has
    np.fill_diagonal(scores, 0)
    return names, scores


def check_together(got, names, scores, k, slack):
    at = {a: i for i, a in enumerate(names)}
    found = defaultdict(dict)
    for r in got:
        found[r.asin][at[r.other_asin]] = r.score
    for a, true in zip(names, scores):
        others, edge = list(found[a]), np.sort(true)[-k] if len(true) >= k else 0
        assert np.allclose(list(found[a].values()), true[others], atol=slack + 1e-9, rtol=0)
        assert set(np.flatnonzero(true > edge + 2 * slack + 1e-9)) <= set(others) and len(others) <= k
        assert (true[others] > 0).all() and (true[others] >= edge - 2 * slack - 1e-9).all()
        assert len(others) == k or (true > 2 * slack).sum() <= len(others)


@pytest.mark.parametrize("slack", [0.0, 0.01])
def test_items_reviewed_together_match_brute_force(spark, slack):
    rng = random.Random(11)
    rows = [(f"i{rng.randrange(300)}", f"u{rng.randrange(500)}") for _ in range(3000)]
    rows += [(f"i{i}", "reads-much") for i in range(5000 if slack else 700)]  # more items than fit a block
    rows += [("i1", f"one-{i}") for i in range(500)] + [("i1", None), (None, "u1"), ("lonely", "one")] + rows[:50]
    df = spark.createDataFrame(rows, "asin string, reviewerID string")
    check_together(together.reviewed_together(df, slack=slack).collect(), *brute_scores(rows), 10, slack)


def test_prolific_reviewers_make_few_pairs(spark):
    rows = [(f"i{i}", "reads-much") for i in range(2000)]
    edges = spark.createDataFrame(rows, "asin string, reviewerID string").withColumn("d", F.lit(2000))
    assert together._weighty(edges, 0.01).count() == 0
    assert together._weighty(edges, 0.0).count() == 2000
    assert together._meeting(edges.limit(900), 64).count() == 900 * 899 // 2


def test_also_reviewed_job_on_a_whole_table(spark, sf001, duck001):
    rows = duck001.sql("SELECT asin, reviewerID FROM reviews").fetchall()
    check_together(items.also_reviewed_items(spark, sf001).collect(), *brute_scores(rows), 10, 0.01)


def test_last_value_is_carried_across_chunks(spark):
    rng = random.Random(2)
    rows = [(g, i, rng.choice([None] * 9 + [i])) for g in (None, "a", "b") for i in range(200)]
    got = last_so_far(spark.createDataFrame(rows, "g string, i int, v int"), "v", "g", F.floor(F.col("i") / 7), ["i"], "last")
    want, last = [], {}
    for g, i, v in rows:
        last[g] = v if v is not None else last.get(g)
        want.append((g, i, v, last[g]))
    assert bag(got.collect()) == bag(want)


def test_titles_reach_lines_of_later_chunks_and_values(spark):
    values = [
        ("f", 1, 1, "above all titles"), ("f", 2, 2, "# One (1984) \t"), ("f", 3, 3, "a"), ("f", 9, 4, "b\r\n# Two (2001)\nc"),
        ("f", 30, 6, "e"), ("f", 30, 5, "# Three (1999)"), ("f", 31, 7, "# no year (99)"), ("f", 32, 8, " # Four (1950)"),
        ("g", 1, 9, "other file"), ("g", 2, 10, "# (0007)"), ("g", 3, 11, ""),
    ]
    df = spark.createDataFrame(values, "file_name string, line_no long, line_id long, value string").repartition(3)
    want = [(1980, "a"), (1980, "b"), (2000, "c"), (1990, "e"), (1990, "# no year (99)"), (1990, " # Four (1950)"), (0, "")]
    for chunk in (1, 4, 1000):
        assert bag(quotes.lines_with_decade(df, chunk).collect()) == bag(want)


def test_retention_counts_each_reviewer_once_a_month(spark):
    day = lambda y, m, d: int(datetime.datetime(y, m, d, tzinfo=datetime.timezone.utc).timestamp())
    rows = [
        ("a", day(2003, 1, 31), None), ("a", day(2003, 2, 1), None), ("a", day(2003, 2, 28), "1 1, 1990"), ("a", day(2016, 12, 1), None),
        ("b", None, "01 5, 2003"), ("b", None, "01 5, 2003"), ("b", None, "unreadable"), ("c", None, None), ("d", day(1969, 12, 31), None),
    ]
    got = reviewers.retention(spark.createDataFrame(rows, "reviewerID string, unixReviewTime long, reviewTime string"))
    start = datetime.date(2003, 1, 1)
    assert bag(got.collect()) == bag([
        (start, 0, 2, 2, 1.0), (start, 1, 1, 2, 0.5), (start, 167, 1, 2, 0.5), (datetime.date(1969, 12, 1), 0, 1, 1, 1.0),
    ])
