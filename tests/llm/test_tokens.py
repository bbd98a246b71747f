"""Word piece counts."""

import random

from revtally.llm.tokens import PieceCounter, token_counts


def greedy(word, pieces):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), None)
        if size is None:
            return None
        word, n = word[size:], n + 1
    return n


def test_counts_match_greedy_search():
    rng = random.Random(1)
    some = lambda n: bytes(rng.choice(b"abc") for _ in range(rng.randint(1, n)))
    for _ in range(60):
        pieces = {some(6) for _ in range(rng.randint(1, 25))} | {b" " + some(3) for _ in range(6)} | {b" "}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = b" " + some(14)
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_documents(spark):
    rows = [(1, "ab a\tabb"), (2, None), (3, ""), (None, "x ab"), (4, "ab " * 5000)]
    docs = spark.createDataFrame([(t, i, "own") for i, t in rows], "text string, doc_id long, n_words string")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts(docs, [b" a", b" ab", b"b"]).collect()}
    assert got == {1: (3, 4, 0), 2: (0, 0, 0), 3: (0, 0, 0), None: (2, 2, 1), 4: (5000, 5000, 0)}
    assert token_counts(docs.limit(0), [b"a"]).count() == 0
