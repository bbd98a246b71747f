"""Phrases looked up in texts."""

from __future__ import annotations

import random

from revtally.operators import phrases as operator
from revtally.operators.phrases import mentions
from revtally.session import stored


def test_mentions_match_brute_force(spark):
    rng = random.Random(6)
    some = lambda low, high: " ".join(rng.choice("abcde") for _ in range(rng.randint(low, high)))
    phrases = sorted({some(2, 6) for _ in range(80)} | {"a a", "a a a", "x y", "a x"})
    texts = [(i, some(1, 30)) for i in range(200)] + [(300, None), (301, ""), (302, "a"), (303, "a a"), (304, "ab a b")]
    texts += [(400 + i, "a b c d e") for i in range(50)]
    got = mentions(spark.createDataFrame(texts, "id int, text string"), spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    want = sorted((i, p) for i, t in texts for p in phrases if t and f" {p} " in f" {t} ")
    assert got.columns == ["id", "phrase"] and sorted(map(tuple, got.collect())) == want


def test_texts_with_only_pieces_of_a_phrase_are_not_searched(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(operator, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    texts = [(i, "a b x b c x c d x d e") for i in range(20)] + [(20, "x a b c d e")]
    phrases = [("a b c d e",), ("b c d",)]
    got = mentions(spark.createDataFrame(texts, "id int, text string"), spark.createDataFrame(phrases, "phrase string"))
    assert sorted(map(tuple, got.collect())) == [(20, "a b c d e"), (20, "b c d")]
    assert kept[0].count() == 3  # "a b c d", "b c d e" and "b c d" of the last text
