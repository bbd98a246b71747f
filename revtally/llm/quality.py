"""Document quality by weak supervision.

Each rule looks at one property of a text and votes for it (1), against it (0)
or abstains (null).  Beside it, an alarm votes only where the property is far out
of range.  Expectation-maximisation over the counts of all vote patterns estimates
how often good and bad documents get each vote, and how often an alarm is right.
The posterior probability of being good then decides.  A borderline property can
thus be outvoted by the others, two or three of them cannot, and how many it takes
depends on how reliable those rules prove to be.  An alarm is never outvoted,
however rare its fault is among the documents.

A null text has no words.  The verdict on an empty table is an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm import frames, votes

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8  # words in a window that counts as repeated
RULES = 7
# Nine of ten documents are good.  Rules doubt three of ten bad ones and one of twenty good ones; alarms are all but always right.
EXPECTED = votes.Expectation(0.9, (0.3, 0.1), (0.05, 0.5), alarms=(0.999, 100))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _of(name: str) -> Column:
    return F.col("_m")[name]


def _share(name: str, of: str = "n_words") -> Column:
    return _of(name) / F.greatest(_of(of), F.lit(1))


def _outside(value: Column, low: float | None, high: float | None) -> Column:
    below = F.lit(False) if low is None else value < low
    return below if high is None else below | (value > high)


def _votes() -> list[Column]:
    """The votes of all rules, then of their alarms, over the measures of a text in ``_m``."""
    # Each property with the ranges outside of which a text is not clearly good, is doubtful, and sets off the alarm.
    rules = [
        (_of("n_words"), (50, None), (30, None), (20, None)),
        (_share("word_chars"), (3.5, 8), (3, 10), (2.5, 12)),
        (_share("n_symbols"), (None, 0.02), (None, 0.05), (None, 0.1)),
        (_share("n_repeat_words"), (None, 0.15), (None, 0.2), (None, 0.3)),
        (_share("n_dup_lines", "n_lines"), (None, 0.2), (None, 0.35), (None, 0.5)),
        (_share("n_capitals", "word_chars"), (None, 0.15), (None, 0.25), (None, 0.4)),
        (_share("n_exclamations"), (None, 0.05), (None, 0.15), (None, 0.3)),
    ]
    votes_ = [F.when(_outside(x, *doubtful), 0).when(~_outside(x, *good), 1) for x, good, doubtful, _ in rules]
    return votes_ + [F.when(_outside(x, *alarm), 0) for x, _, _, alarm in rules]


def with_votes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed by :func:`frames.carried`, with the struct ``_m`` of measures and the array ``votes``."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = frames.carried(docs, body=body)
    words = F.array_remove(F.split("body", SPACE + "+", -1), "")
    rows = rows.withColumn("codes", F.transform(words, lambda w: F.xxhash64(w)))
    later = [lambda i, k=k: F.get("codes", i + k) for k in range(1, WINDOW)]
    windows = F.transform(
        F.slice("codes", 1, F.greatest(F.size("codes") - WINDOW + 1, F.lit(0))),
        lambda c, i: F.xxhash64(c, *[at(i) for at in later]),
    )
    rows = rows.withColumn("windows", windows)
    # Sorted by hash, equal windows are neighbours; most texts have none and skip the sort.
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked))
    again = F.filter(
        "ranked",
        lambda x, k: F.coalesce(x["h"] == F.get("ranked", k - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("ranked", k + 1)["h"], F.lit(False)),
    )
    rows = rows.withColumn("starts", F.array_sort(F.transform(again, lambda x: x["i"])))
    covered = F.transform(
        "starts", lambda s, k: F.least(F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))
    )
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("lines", lines)
    measures = {
        "n_words": F.size("codes"),
        "word_chars": F.length("body") - F.regexp_count("body", F.lit(SPACE)),
        "n_symbols": F.regexp_count("body", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("body", F.lit("[A-Z]")),
        "n_exclamations": F.regexp_count("body", F.lit("!")),
    }
    measured = F.struct(*[v.cast("bigint").alias(k) for k, v in measures.items()])
    rows = rows.select(frames.ROW, measured.alias("_m"))
    return rows.withColumn("votes", F.array(*_votes()))


def fit(rows: DataFrame) -> votes.VoteModel:
    """The vote model of all ``rows``."""
    return votes.fit(rows, RULES, EXPECTED, alarms=RULES)


def _base_failed() -> Column:
    return (_of("n_words") < 20) | (100 * _of("n_repeat_words") > 30 * _of("n_words"))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base checks and are good with probability ``least`` or more.

    Texts are measured twice, which costs less than storing them between the two readings.
    """
    rows = with_votes(docs)
    quality = votes.posterior(fit(frames.staged(rows.select("votes"), "votes")))
    # The row number keeps Spark from moving the filter below the measures, which it would repeat for each rule.
    numbered = rows.withColumn("_at", F.monotonically_increasing_id())
    return frames.unpacked(numbered.where((F.col("_at") >= 0) & ~_base_failed() & (quality >= least)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, quality)``.
    """
    docs = frames.table(spark, base_dir, "documents", "doc_id", "text")
    voted = with_votes(docs).select(F.col(frames.ROW)["doc_id"].alias("doc_id"), "_m", "votes")
    rows = frames.staged(voted, "votes")
    quality = votes.posterior(fit(rows))
    return rows.select(
        "doc_id", *[_of(m).alias(m) for m in MEASURES], _base_failed().alias("base_failed"),
        (~_base_failed() & (quality >= 0.5)).alias("kept"), quality.alias("quality"),
    )
