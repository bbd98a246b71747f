"""The corpus pipeline on documents whose fate is known.  All texts and addresses are made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline


def _text(rng, n):
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    return " ".join(word() for _ in range(n)) + "."


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(21)
    clean = {i: _text(rng, rng.randint(60, 200)) for i in range(40)}
    item, base = _text(rng, 30), _text(rng, 900)
    docs = clean | {
        50: _text(rng, 5),  # too short
        51: _text(rng, 80).replace(" ", "$$$ "),
        60: base, 61: base, 62: base + " end",  # copies, exact and near
        70: f"{clean[0][:-1]} {item[:-1]} {clean[1]}",
        80: f"{_text(rng, 70)} write to jo.doe@example.org today {_text(rng, 30)}",
        90: None, 91: "",
    }
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    out = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "text", "lang", "source", "n_chars", "slot", "place"} == set(out.columns)
    parts = defaultdict(set)
    for r in out.collect():
        parts[r.doc_id].add(r.text)
    copies = parts.keys() & {60, 61, 62}
    assert len(copies) == 1 and parts.keys() - copies == {*clean, 70, 80}
    for i, text in clean.items():
        assert all(part in text for part in parts[i])
    words = {i: {w for part in found for w in part.split()} for i, found in parts.items()}
    assert all(words[i] == set(text.split()) for i, text in clean.items())
    assert words[70] == {*clean[0][:-1].split(), *clean[1].split()}
    assert "write" in words[80] and not any("@" in w for w in words[80])
