"""Benchmark passages found by the suffix automaton."""

import hashlib
import random
import re

import pytest

from revtally.llm import decontaminate
from revtally.llm.decontaminate import ItemAutomaton


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute(text, items):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(found) - size + 1):
            if size and tuple(found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(found), len(hit), {str(n) for n in names if n is not None}


def _tables():
    rng = random.Random(4)
    some = lambda n, k: " ".join(rng.choice("a b C dé ß1 f".split()[:k]) for _ in range(n))
    items = [(i, some(rng.randint(8, 40), 4)) for i in range(20)]
    items += [(30, "a, b - C"), (31, "f"), (32, None), (33, " ?! "), (None, some(12, 6)), (3, some(15, 5)), (3, items[3][1])]
    texts = [some(rng.randint(0, 120), rng.randint(2, 6)) for _ in range(60)] + [None, "", "A\tb\nc", items[5][1] + "!"]
    return [(i, t) for i, t in enumerate(texts)], items


def test_automaton_matches_brute_force():
    docs, items = _tables()
    automaton = ItemAutomaton([(n, t.encode()) for n, t in items if t])
    for _, text in docs:
        n, hits, names = automaton.search((text or "").encode())
        assert (n, sum(b - a for a, b in hits), {str(x) for x in names if x is not None}) == brute(text, items)


def test_spans_are_cut_and_the_rest_stays(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before,\n{item.upper()}! After"), (2, "clean  text"), (3, None), (4, item), (5, "one two three")]
    docs = spark.createDataFrame([(t, i, "own") for i, t in docs], "text string, doc_id long, hits string")
    benchmark = spark.createDataFrame([(9, item), (8, "Six, seven")], "item_id long, text string")
    for words_in_shard in (500_000, 4):
        monkeypatch.setattr(decontaminate, "SHARD_WORDS", words_in_shard)
        clean = decontaminate.remove_benchmark_text(docs, benchmark)
        assert clean.columns == docs.columns
        texts = {r.doc_id: r.text for r in clean.collect()}
        assert texts == {1: "Before,\n! After", 2: "clean  text", 3: None, 4: "", 5: "one two three"}
    assert decontaminate.remove_benchmark_text(docs.limit(0), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("words_in_shard", [500_000, 90])
def test_job_matches_brute_force(spark, scratch, monkeypatch, words_in_shard):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", words_in_shard)
    docs, items = _tables()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = dict(docs)
    found = decontaminate.contaminated_documents(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        n, hit, names = brute(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(r)[1:] == (n, hit, len(names), digest, hit > 0)
