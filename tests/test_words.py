"""Cleaning, tokens, stop words and word ranking on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from revtally.functions.text import clean_text, token_count, token_key
from revtally.operators.ranking import by_count_then_word, global_rank, top_k
from revtally.operators.tokens import bigrams, remove_stopwords, tokenize, word_counts
from revtally.plans.corpus import top_corpus_words
from revtally.sources.stopwords import stopword_table

# The stop words used by these tests: a few common English words.
STOP = ["the", "a", "well", "and", "its"]

LINES = [
    "The cat's hat, the CAT!",
    "well-known  dog\tdays",
    "Café 1990s &amp; Kelvin",
    "",
    "We'll see: dog cat hat",
    None,
]


def stop_df(spark, words=STOP):
    return spark.createDataFrame([(w,) for w in words], "word string")


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")


def test_clean_deletes_before_lowercasing(spark):
    df = spark.createDataFrame(
        [("Kelvin İstanbul",), ("a-b\tc\nd",), (None,), ("",), ("  two  spaces ",)], "t string"
    )
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == ["elvin stanbul", "abcd", None, "", "  two  spaces "]


def test_clean_is_idempotent_and_ascii(spark):
    df = spark.createDataFrame([(s,) for s in LINES if s is not None], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select(clean_text("c").alias("c2"), "c")
    for r in twice.collect():
        assert r.c == r.c2
        assert all(ch == " " or "a" <= ch <= "z" for ch in r.c)


def test_tokens_positions_and_empties(spark):
    toks = tokenize(lines_df(spark), "value", keep=["line_id"], with_pos=True, split_lines=True)
    got = {(r.line_id, r.pos): r.word for r in toks.collect()}
    assert got[(0, 1)] == "the" and got[(0, 2)] == "cats" and got[(0, 5)] == "cat"
    assert [got[(1, i)] for i in (1, 2)] == ["wellknown", "dogdays"]
    assert [got[(2, i)] for i in (1, 2, 3, 4)] == ["caf", "s", "amp", "elvin"]
    assert not any(k[0] in (3, 5) for k in got)


def test_line_breaks_separate_words_only_when_asked(spark):
    df = spark.createDataFrame([(1, "great\r\nsongs\rand\nmore")], "line_id long, value string")
    split = [r.word for r in tokenize(df, "value", split_lines=True).collect()]
    joined = [r.word for r in tokenize(df, "value").collect()]
    assert split == ["great", "songs", "and", "more"]
    assert joined == ["greatsongsandmore"]


def test_token_count_and_key(spark):
    df = spark.createDataFrame([(" a  b c ",), ("",), ("   ",), (None,)], "t string")
    got = df.select(token_count("t").alias("n"), token_key("t").alias("k")).collect()
    assert [r.n for r in got] == [3, 0, 0, 0]
    assert got[0].k == "a b c"


def test_stopword_table_strips_ascii_space_only(spark):
    # Raw stop-word file lines with outer white space, capitals, repeats and blanks.
    raw = spark.createDataFrame(
        [("the",), (" its ",), ("its",), ("The",), ("",), ("  ",), ("yourselves\r\r",), ("and\t",)],
        "word string",
    )
    got = sorted(r.word for r in stopword_table(raw).collect())
    assert got == ["The", "and", "its", "the", "yourselves"]


def test_corpus_top_words_cut_inside_tie(spark):
    top = top_corpus_words(lines_df(spark), stop_df(spark), k=3).collect()
    assert [(r.word, r.cnt, r.rnk) for r in top] == [("cat", 2, 1), ("hat", 2, 2), ("amp", 1, 3)]
    full = top_corpus_words(lines_df(spark), stop_df(spark), k=100).collect()
    assert [r.word for r in full] == [
        "cat", "hat", "amp", "caf", "cats", "dog", "dogdays", "elvin", "s", "see", "wellknown",
    ]


def test_top_k_is_prefix_of_larger_k(spark):
    counts = word_counts(remove_stopwords(tokenize(lines_df(spark), "value"), stop_df(spark)))
    small = [r.word for r in top_k(counts, 4, by_count_then_word()).collect()]
    large = [r.word for r in top_k(counts, 8, by_count_then_word()).collect()]
    assert large[:4] == small


def test_counts_sum_to_kept_tokens(spark):
    kept = remove_stopwords(tokenize(lines_df(spark), "value", split_lines=True), stop_df(spark))
    total = word_counts(kept).agg(F.sum("cnt")).first()[0]
    assert total == kept.count()


def test_global_rank_matches_window_rank(spark):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate([5, 4.5, 5, None, 3, 4.5, 4.5, None, 1])]
    df = spark.createDataFrame(rows, "id int, avg double")
    ranked = {r.id: r.rnk for r in global_rank(df, [F.col("avg").desc_nulls_last()], ties=["avg"], partitions=3).collect()}
    assert ranked == {0: 1, 2: 1, 1: 3, 5: 3, 6: 3, 4: 6, 8: 7, 3: 8, 7: 8}
    numbered = global_rank(df, [F.col("id").asc()], "pos", partitions=4).collect()
    assert sorted((r.id, r.pos) for r in numbered) == [(i, i + 1) for i in range(9)]


def test_bigrams_skip_stop_words_inside_a_review(spark):
    df = spark.createDataFrame([(5, "the great and the good album"), (5, "album great")], "bucket int, t string")
    got = sorted(r.bigram for r in bigrams(df, "t", stop_df(spark), keep=["bucket"]).collect())
    assert got == ["album great", "good album", "great good"]


def test_report_numbers_keep_twelve_digits(spark):
    from revtally.functions.formatting import py_float_text

    texts = {
        5.0: "5.0", 4.97: "4.97", 540 / 110: "4.90909090909", 0.0005: "0.0005", 0.00001: "1e-05", 1.25e-7: "1.25e-07", 0.0: "0.0",
        -0.5: "-0.5", 100.0: "100.0", 1e11: "100000000000.0", 1e12: "1e+12", 12345678.9: "12345678.9", 10.10: "10.1",
    }
    df = spark.createDataFrame([(x,) for x in [*texts, None]], "x double")
    assert {r.x: r.t for r in df.select("x", py_float_text("x").alias("t")).collect()} == texts | {None: None}
