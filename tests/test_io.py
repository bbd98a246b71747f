"""Text, gzip and JSON sources; report sinks and their read-back."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from revtally.plans.best_rated import write_category_report
from revtally.sinks.reports import audit_output, read_grouped, read_ranked, word_count_line, write_grouped, write_ranked
from revtally.sources.collections import conform_metadata, conform_reviews, read_collection
from revtally.sources.text_files import read_gzip_lines, read_lines


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(path: str, data: bytes, compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if compress else open
    with opener(path, "wb") as fh:
        fh.write(data)


def test_line_endings_raw_and_text(spark, scratch):
    root = _local(scratch)
    _write(f"{root}/a/one.txt", b"a\r\nb\rc\nd\n\nlast\r\n")
    _write(f"{root}/a/sub/two.list.gz", b"plain text\nnot gzip\n")
    raw = sorted((r.file_name, r.text) for r in read_lines(spark, f"{scratch}/a", raw=True).collect())
    assert raw == sorted(
        [("one.txt", t) for t in ["a", "b", "c", "d", "", "last"]]
        + [("sub/two.list.gz", "plain text"), ("sub/two.list.gz", "not gzip")]
    )
    text = sorted(r.text for r in read_lines(spark, f"{scratch}/a/one.txt").collect())
    assert text == sorted(["a", "b", "c", "d", "", "last"])


def test_gzip_lines_are_spread(spark, scratch):
    root = _local(scratch)
    _write(f"{root}/g/x.txt.gz", b"x y\nz\n" * 50, compress=True)
    lines = read_gzip_lines(spark, f"{scratch}/g", spread=4)
    assert lines.rdd.getNumPartitions() == 4
    assert lines.where(F.col("text") == "x y").count() == 50
    assert {r.file_name for r in lines.collect()} == {"x.txt.gz"}


def test_json_reviews_with_whole_ratings_infer_bigint_then_cast(spark, scratch):
    root = _local(scratch)
    # Made-up review documents: whole ratings without a decimal point, a missing text.
    _write(
        f"{root}/j/part.json",
        b'{"review_id": 1, "asin": "A", "overall": 5, "reviewText": "q\\"uote\\\\ \\u00e9\\nx"}\n'
        b'{"review_id": 2, "asin": "B", "overall": 3}\n',
    )
    raw = read_collection(spark, f"{scratch}/j", "json")
    assert dict(raw.dtypes)["overall"] == "bigint"
    rows = sorted(conform_reviews(raw).collect())
    assert rows[0].overall == 5.0 and rows[0].reviewText == 'q"uote\\ é\nx'
    assert rows[1].reviewText is None and rows[1].reviewerID is None


def test_json_metadata_nested_categories_flatten(spark, scratch):
    root = _local(scratch)
    _write(
        f"{root}/m/part.json",
        b'{"asin": "A", "categories": [["Toys & Games", "Puzzles"]]}\n'
        b'{"asin": "B", "categories": [[]]}\n'
        b'{"asin": "C"}\n',
    )
    rows = {r.asin: r.categories for r in conform_metadata(read_collection(spark, f"{scratch}/m", "json")).collect()}
    assert rows == {"A": ["Toys & Games", "Puzzles"], "B": [], "C": None}


def test_ranked_report_round_trip_and_rerun(spark, scratch):
    rows = [(f"w{i:04d}", 1000 - i, i + 1) for i in range(300)]
    top = spark.createDataFrame(rows, "word string, cnt long, rnk int")
    path = f"{scratch}/ranked"
    for _ in range(2):
        write_ranked(top, path, word_count_line(), ["rnk"], partitions=4)
    back = read_ranked(spark, path).orderBy("pos").collect()
    assert [r.line for r in back] == [f"{w}\t{c}" for w, c, _ in rows]
    assert [r.pos for r in back] == list(range(1, 301))
    audit = audit_output(spark, path).first()
    assert audit.n_lines == 300 and audit.n_files >= 1


def test_grouped_report_keeps_rank_order(spark, scratch):
    rows = [(b, f"w{b}{i:03d}", 100 - i, i + 1) for b in (1, 5) for i in range(40)]
    top = spark.createDataFrame(rows, "bucket int, word string, cnt long, rnk int")
    path = f"{scratch}/grouped"
    write_grouped(top, path, word_count_line(), "bucket", ["rnk"], partitions=3)
    back = read_grouped(spark, path, "bucket").collect()
    for b in (1, 5):
        lines = [r.line for r in sorted((r for r in back if r.bucket == b), key=lambda r: r.pos)]
        assert lines == [f"w{b}{i:03d}\t{100 - i}" for i in range(40)]
    assert {r.bucket for r in back} == {1, 5}


def test_category_report_prints_none_and_keeps_tabs(spark, scratch):
    # Made-up winners: a null title and a title holding a tab.
    winners = spark.createDataFrame(
        [("Movies & TV", "B", None, 228, 4.5), ("CDs & Vinyl", "A", "Tom\t&amp; Co", 114, 563 / 114)],
        "category string, asin string, title string, num long, avg double",
    )
    path = f"{scratch}/report"
    write_category_report(winners, path)
    with open(_local(path) + "/" + sorted(p for p in os.listdir(_local(path)) if p.startswith("part-") and os.path.getsize(_local(path) + "/" + p))[0], "rb") as fh:
        first = fh.read().split(b"\n")[0]
    assert first == "CDs & Vinyl\tTom\t&amp; Co\t114\t4.93859649123".encode()
    lines = [r.line for r in read_ranked(spark, path).orderBy("pos").collect()]
    assert lines == ["CDs & Vinyl\tTom\t&amp; Co\t114\t4.93859649123", "Movies & TV\tNone\t228\t4.5"]
