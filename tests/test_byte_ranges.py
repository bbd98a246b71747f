"""Plain-text files read in byte ranges.  All files are made up."""

from __future__ import annotations

import io
import os
import random

import pytest

from revtally.sources import byte_ranges
from revtally.sources.text_files import read_byte_ranges, read_lines

ODD = "a\r\nb\rc\n\n\r\r\nä€\U0001f600 d\t \r\n\nlast".encode()


def brute(data: bytes):
    """Lines of a whole file, found byte by byte."""
    lines, start, at = [], 0, 0
    while at < len(data):
        if data[at] in b"\r\n":
            lines.append((start, data[start:at]))
            at += data[at : at + 2] == b"\r\n"
            start = at + 1
        at += 1
    return lines + [(start, data[start:])] * (start < len(data))


@pytest.mark.parametrize("data", [b"", b"\n", b"\r\n", b"\r", b"x", ODD, ODD + b"\r", ODD + b"\r\n"])
def test_a_cut_at_any_byte_gives_the_same_lines(data):
    want = brute(data)
    for block in (1, 2, 3, 100):
        for cut in range(len(data) + 1):
            parts = [(0, cut), (cut, len(data))] if cut else [(0, len(data))]
            assert [x for a, b in parts for x in byte_ranges.lines_between(io.BytesIO(data), a, b, block)] == want
        ones = [x for a in range(len(data)) for x in byte_ranges.lines_between(io.BytesIO(data), a, a + 1, block)]
        assert ones == want


@pytest.mark.parametrize("size", [1, 7, 1000, 1 << 20])
def test_folders_of_odd_names(spark, tmp_path, size):
    rng = random.Random(size)
    folder = tmp_path / "a b%20c+%"
    names = ["plain.txt", "not packed.list.gz", "deep/er/x%41.bz2", "_hidden", ".dot", "empty"]
    files = {n: b"".join(rng.choice([b"\n", b"\r", b"\r\n", b"ab c", "é".encode()]) for _ in range(60)) for n in names}
    files["empty"] = b""
    for name, data in files.items():
        os.makedirs((folder / name).parent, exist_ok=True)
        (folder / name).write_bytes(data)
    want = sorted((n, at, line.decode()) for n, data in files.items() for at, line in brute(data))
    assert sorted(map(tuple, read_byte_ranges(spark, str(folder), size).collect())) == want
    assert sorted(map(tuple, read_lines(spark, f"file:{folder}", raw=True).collect())) == sorted((n, t) for n, _, t in want)


def test_large_files_are_cut_and_small_ones_share_a_task(tmp_path):
    for name, size in {"a": 10, "b": 20, "c": 250, "d": 5}.items():
        (tmp_path / name).write_bytes(b"x" * size)
    tasks = byte_ranges.ByteRangeReader(str(tmp_path), 100).partitions()
    assert [t.ranges for t in tasks] == [[("a", 0, 10), ("b", 0, 20)], [("c", 0, 100)], [("c", 100, 200)], [("c", 200, 250), ("d", 0, 5)]]


def test_many_small_ranges_share_tasks(tmp_path):
    for name, size in {"a": 3_000_000, "b": 10}.items():
        (tmp_path / name).write_bytes(b"some line\n" * (size // 10))
    reader = byte_ranges.ByteRangeReader(str(tmp_path), 100)
    tasks = reader.partitions()
    assert 100 < len(tasks) <= byte_ranges.TASKS + 2
    starts = [at for t in tasks for b in reader.read(t) for at, n in zip(b["start_byte"].to_pylist(), b["file_name"].to_pylist()) if n == "a"]
    assert starts == list(range(0, 3_000_000, 10))


def test_a_range_is_read_without_the_rest_of_its_file():
    class Counted(io.BytesIO):
        total = 0

        def read(self, size=-1):
            data = super().read(size)
            self.total += len(data)
            return data

    file = Counted(b"some line\n" * 1_000_000)
    assert len(list(byte_ranges.lines_between(file, 50_000, 60_000))) == 1000
    assert file.total < 20_000
