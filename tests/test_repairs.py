"""Long chains, odd file names, null categories and shared folders."""

import random
from types import SimpleNamespace

import pytest

from revtally.operators.graph import connected_components
from revtally.operators.ratings import category_membership
from revtally.session import shared_dir
from revtally.sources.text_files import read_lines


def test_long_chain_with_mixed_ids_is_one_component(spark):
    ids = [f"i{k:04d}" for k in range(1000)]
    random.Random(1).shuffle(ids)
    rows = [(a, f"r{k}") for k, pair in enumerate(zip(ids, ids[1:])) for a in pair] + [("zz", None)]
    got = connected_components(spark.createDataFrame(rows, "asin string, reviewerID string")).collect()
    assert len(got) == 1001 and {(r.component, r["size"]) for r in got} == {("i0000", 1000), ("zz", 1)}


@pytest.mark.parametrize("raw", [False, True])
def test_file_names_keep_plus_and_percent(spark, tmp_path, raw):
    names = ["a+b.txt", "e%20f.txt", "c d.txt"]
    for name in names:
        (tmp_path / name).write_text("x\n")
    assert sorted(r.file_name for r in read_lines(spark, str(tmp_path), raw=raw).collect()) == sorted(names)


def test_null_category_is_no_category(spark):
    meta = spark.createDataFrame([("a", ["x", None, "x"]), ("b", None)], "asin string, categories array<string>")
    assert [tuple(r) for r in category_membership(meta, None).collect()] == [("a", "x")]


def test_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: conf, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))
