"""Document measures, the vote model and the quality verdict."""

import random
import re

from pyspark.sql import functions as F

from revtally.llm import quality, votes


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


def _word(rng):
    return "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))


def _texts():
    rng = random.Random(2)
    clean = [" ".join(_word(rng) for _ in range(rng.randint(60, 200))) + "." for _ in range(60)]
    part = " ".join(_word(rng) for _ in range(11))
    odd = [
        None, "", " \n\t", "one", f"{part}\n{part} x {part}", "a " * 100, "a b " * 30 + "é\x0b\x1fß", "x\n x\nx\n\nx ",
        f"{part} {part[:-1]} {part}", "\U0001f600 " * 9, " lead and trail ",
    ]
    junk = [t.upper().replace(" ", "!! ") for t in clean[:5]] + [t.replace(" ", "*** ") for t in clean[5:9]]
    return clean, odd, junk


def test_measures_match_brute_force(spark):
    clean, odd, junk = _texts()
    docs = spark.createDataFrame(list(enumerate(clean + odd + junk)), "doc_id long, text string")
    got = quality.with_votes(docs).select("_row.text", *[f"_m.{m}" for m in quality.MEASURES]).collect()
    for text, *found in got:
        assert tuple(found) == measures(text), text


def test_good_documents_stay_and_junk_goes(spark):
    clean, odd, junk = _texts()
    docs = spark.createDataFrame(
        [(i, t, "own") for i, t in enumerate(clean + odd + junk)], "doc_id long, text string, votes string"
    )
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(clean)))
    assert quality.keep_good(docs.where(F.lit(False))).count() == 0


def test_one_clear_fault_decides_however_rare_it_is(spark):
    rng = random.Random(4)
    clean = [" ".join(_word(rng) for _ in range(60)) + "." for _ in range(500)]
    for faulty in (5, 50):  # 1% and 10% of the rows, made up for the test
        texts = [t.replace(" ", "$$$ ") for t in clean[:faulty]] + clean[faulty:]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == list(range(faulty, len(texts)))


GOOD = [1] * 7 + [None] * 7


def doubted(*rules, alarm=False):
    """The votes on a text that these rules vote against, with or without their alarms."""
    return [0 if r in rules else 1 for r in range(7)] + [0 if alarm and r in rules else None for r in range(7)]


def fitted(spark, rows):
    return quality.fit(spark.createDataFrame([(v,) for v in rows], "votes array<int>"))


def test_other_faults_do_not_hide_a_rare_one(spark):
    rare = doubted(2, alarm=True)
    for common in (doubted(0, alarm=True), doubted(0, 1, 3, 4, 5, 6, alarm=True)):
        for clean in (0, 100, 9_000):
            model = fitted(spark, [rare] + [common] * 999 + [GOOD] * clean + [[None] * 14])
            assert max(votes.probability(model, v) for v in (rare, common)) < 0.5
            assert min(votes.probability(model, v) for v in (GOOD, [None] * 14)) > 0.5


def test_one_doubt_is_outvoted_but_not_two(spark):
    model = fitted(spark, [GOOD] * 900 + [doubted(2)] * 10 + [doubted(2, alarm=True)] * 30 + [doubted(5, alarm=True)] * 30)
    assert votes.probability(model, doubted(2)) > 0.5 > votes.probability(model, doubted(2, 5))


def test_estimated_accuracy_changes_the_verdict(spark):
    doubtful = doubted(3)
    unproven = fitted(spark, [GOOD] * 700 + [doubted(5, alarm=True)] * 300)
    reliable = fitted(spark, [GOOD] * 700 + [doubted(3, alarm=True)] * 300)
    assert votes.probability(unproven, doubtful) > 0.5 > votes.probability(reliable, doubtful)


def test_registered_verdict(spark, scratch):
    clean, odd, junk = _texts()
    texts = clean + odd + junk
    # Made-up text with a few symbols too many: one doubt, which the other rules outvote.
    texts.append(" ".join(w + "#" * (i % 14 == 0) for i, w in enumerate(clean[0].split())))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in quality.document_quality(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = measures(text)
        assert tuple(rows[i])[1:6] == found
        assert rows[i].base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert rows[i].kept == (i < len(clean) or i == len(texts) - 1)


def test_posterior_column_matches_the_model(spark):
    rows = [doubted(0, alarm=True)] * 3 + [doubted(1, 4)] * 2 + [GOOD] * 50 + [[None] * 14]
    df = spark.createDataFrame([(v,) for v in rows], "votes array<int>")
    model = quality.fit(df)
    for v, p in df.select("votes", votes.posterior(model)).collect():
        assert abs(p - votes.probability(model, v)) < 1e-12
