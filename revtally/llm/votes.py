"""A two-class vote model, estimated without labels.

Labelers vote for (1) or against (0) an item, or abstain (null).
Expectation-maximisation over the counts of all vote patterns estimates how
often true and false items get each vote.  R labelers have at most 3**R
patterns, whatever the number of items, so that only those counts reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """What is known before any vote.

    ``true`` is the usual share of true items.  ``against_false`` and
    ``against_true`` are how often a labeler that votes is against a false and a
    true item, each with the weight of its evidence as a multiple of all items.
    Without them, two classes say neither which is which nor that one kind of
    fault is no class of its own.

    ``alarms`` holds the same for labelers that only ever vote against: how often
    such a vote is right, and the weight of that as a multiple of the labeler's
    own votes.  Beside such a vote, votes for the item do not count: that it lacks
    other faults does not excuse the one found.  The share of true items then
    stays as expected, so that a rare fault counts like a common one.
    """

    true: float
    against_false: tuple[float, float]
    against_true: tuple[float, float]
    alarms: tuple[float, float] | None = None


@dataclass(frozen=True)
class VoteModel:
    """``against[c][r]``: how often labeler r, when it votes, is against items of class c (0 false, 1 true).

    ``alarms[i]`` is how often a vote of the i-th labeler after those is right.
    """

    true: float
    against: tuple[tuple[float, ...], tuple[float, ...]]
    alarms: tuple[float, ...] = ()


def fit(votes: DataFrame, labelers: int, expected: Expectation, alarms: int = 0, rounds: int = 50) -> VoteModel:
    """The model of column ``votes`` over all rows; an empty table gives what is expected.

    ``votes`` has ``labelers`` votes, then those of ``alarms`` labelers that only vote against.
    """
    counts = [(r.votes, r["n"]) for r in votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()]
    total = sum(n for _, n in counts)
    priors = [(p, weight * total + 1) for p, weight in (expected.against_false, expected.against_true)]
    right, sureness = expected.alarms or (0.5, 1)
    model = VoteModel(expected.true, tuple((p,) * labelers for p, _ in priors), (right,) * alarms)
    for _ in range(rounds):
        sure = [(v, n, probability(model, v)) for v, n in counts]
        against = []
        for true, (prior, weight) in enumerate(priors):
            held = [(v, n * (p if true else 1 - p)) for v, n, p in sure]
            against.append(tuple(
                (prior * weight + sum(n for v, n in held if v[r] == 0))
                / (weight + sum(n for v, n in held if v[r] is not None))
                for r in range(labelers)
            ))
        found = []
        for r in range(labelers, labelers + alarms):
            own = sum(n for v, n, _ in sure if v[r] == 0)
            agreed = sum(n * (1 - p) for v, n, p in sure if v[r] == 0)
            found.append((right * (sureness * own + 1) + agreed) / (sureness * own + 1 + own))
        share = expected.true if alarms else (sum(n * p for _, n, p in sure) + expected.true) / (total + 1)
        model = VoteModel(share, tuple(against), tuple(found))
    return model


def _weights(model: VoteModel) -> tuple[float, list[tuple[float, float]]]:
    """Log odds of being true: the prior's, and each labeler's for a vote against and for."""
    false, true = model.against
    return math.log(model.true / (1 - model.true)), [
        *((math.log(t / f), math.log((1 - t) / (1 - f))) for f, t in zip(false, true)),
        *((math.log((1 - right) / right), 0.0) for right in model.alarms),
    ]


def probability(model: VoteModel, votes: Sequence[int | None]) -> float:
    odds, weights = _weights(model)
    counted = (0,) if 0 in votes[len(weights) - len(model.alarms) :] else (0, 1)
    odds += sum(w[v] for w, v in zip(weights, votes) if v in counted)
    return 1 / (1 + math.exp(-odds))


def posterior(model: VoteModel, votes: str = "votes") -> Column:
    """The probability that an item with these votes is true, as a column."""
    odds, weights = _weights(model)
    total, quiet = F.lit(odds), F.lit(True)
    for r in range(len(weights) - len(model.alarms), len(weights)):
        quiet = quiet & F.get(votes, F.lit(r)).isNull()
    for r, (against, for_it) in enumerate(weights):
        vote = F.get(votes, F.lit(r))
        total = total + F.when(vote == 0, against).when((vote == 1) & quiet, for_it).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
