from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from revtally.sources.tables import REVIEW_POSTS_SCHEMA
from revtally.streaming.sessions import stream_sessions
from tests.helpers import bag

DAY = timedelta(days=1)


def deliveries(seed, n=300):
    """Made-up posts, late ones and repeated deliveries with other contents among them."""
    rng, start = random.Random(seed), datetime(1969, 12, 20)
    rows = []
    for seq in range(n):
        at = start + timedelta(hours=6 * rng.randrange(160), microseconds=rng.choice([-1, 0, 0, 1]))
        post = rng.randrange(seq) if seq and rng.random() < 0.1 else seq
        rows.append((seq, post, rng.choice("aaaabB"[: 1 + seq % 6]) + str(seq % 3), f"i{rng.randrange(9)}", 5.0, at))
    return rows


def by_hand(rows):
    posts = {}
    for _, post, reviewer, asin, _, at in rows:
        posts.setdefault(post, (reviewer, at, asin))
    found = []
    for reviewer, at, asin in sorted(posts.values()):
        if found and found[-1][0] == reviewer and at - found[-1][2] < DAY:
            found[-1][2:] = [at, found[-1][3] + 1, found[-1][4] | {asin}]
        else:
            found.append([reviewer, at, at, 1, {asin}])
    return bag([(*s[:4], len(s[4])) for s in found])


@pytest.mark.parametrize("seed,cuts,stop_after,per_base", [(1, (40, 50, 200, 210, 300), None, 20), (2, (100, 101, 150, 220, 299), 2, 2)])
def test_sessions_do_not_depend_on_batches(spark, scratch, seed, cuts, stop_after, per_base):
    rows = deliveries(seed)
    run = lambda: stream_sessions(spark, f"{scratch}/in", f"{scratch}/work", stop_after, per_base)
    deliver = lambda part: spark.createDataFrame(part, REVIEW_POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for start, end in zip((0, *cuts[:-1]), cuts):
        deliver(rows[start:end])
    assert bag(run().collect()) == by_hand(rows[: cuts[-1]])
    deliver([*rows[: 5], (300, 300, "a0", "i1", None, datetime(1970, 1, 5, 12))])
    assert bag(run().collect()) == by_hand([*rows[: cuts[-1]], (300, 300, "a0", "i1", None, datetime(1970, 1, 5, 12))])
