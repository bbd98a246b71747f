"""Plain-text files read in byte ranges, whatever their names end in.

Spark's text reader picks a codec by a file's name and reads a compressed file in
one task.  Corpora also hold plain text under such names (a ``.list.gz`` that was
never compressed, say).  This source reads all files below a folder as plain text
and cuts large ones into ranges::

    spark.dataSource.register(ByteRangeText)
    spark.read.format("byte_range_text").option("rangeBytes", 1 << 26).load(folder)

A line belongs to the range that holds its first byte; its task reads on to the
line's end.  A task takes one range or a run of small files; small ranges share
tasks, so that their number does not grow with that of the ranges.  A task needs
memory for one block and the longest line.

The folder is listed and read with ``pyarrow.fs``, which knows local paths and
``hdfs``, ``s3`` and ``gs`` addresses.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RANGE_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
BEYOND_BYTES = 4 << 10
TASKS = 200
LINE_END = re.compile(rb"\r\n|\r|\n")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    address = re.fullmatch(r"([A-Za-z][A-Za-z0-9+.-]+):(.*)", path, re.S)
    if address is None:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if address[1] == "file":
        return fs.LocalFileSystem(), "/" + address[2].strip("/")
    return fs.FileSystem.from_uri(f"{address[1]}:{quote(address[2], safe='/:@')}")


def lines_between(file, start: int, end: int, block: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """``(first byte, line)`` of the lines of a seekable file that begin from ``start`` up to ``end``.

    Lines end at CRLF, CR or LF.  Nothing follows the last line end of a file.
    """
    at = max(start - 1, 0)  # the byte before shows whether a line begins at ``start``
    file.seek(at)
    first = 0 if start == 0 else None
    held: list[bytes] = []
    while data := file.read(min(block, max(end - at, BEYOND_BYTES))):
        while data.endswith(b"\r") and (more := file.read(1)):  # an LF may belong to this CR
            data += more
        done = 0
        for found in LINE_END.finditer(data):
            if first is not None:
                yield first, b"".join([*held, data[done : found.start()]])
            held, done, first = [], found.end(), at + found.end()
            if first >= end:
                return
        if first is not None:
            held.append(data[done:])
        at += len(data)
        if first is None and at >= end:
            return
    if first is not None and first < at:
        yield first, b"".join(held)


class FileRanges(InputPartition):
    """Parts of files that one task reads, range by range: ``(file name, start, end)``."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


class ByteRangeReader(DataSourceReader):
    def __init__(self, path: str, range_bytes: int):
        self.path = path
        self.range_bytes = range_bytes

    def partitions(self) -> list[FileRanges]:
        """Parts of ``range_bytes``, or of several such ranges where there would be over ``TASKS`` tasks.

        Small files share a task up to that size.
        """
        system, root = located(self.path)
        infos = [i for i in system.get_file_info(fs.FileSelector(root, recursive=True)) if i.type == fs.FileType.File]
        share = min(sum(i.size for i in infos) // TASKS, RANGE_BYTES)
        part = self.range_bytes * max(1, -(-share // self.range_bytes))
        tasks, held, size = [], [], 0
        for info in sorted(infos, key=lambda i: i.path):
            name = info.path[len(root.rstrip("/")) + 1 :]
            for start in range(0, info.size, part):
                end = min(start + part, info.size)
                if held and size + end - start > part:
                    tasks.append(FileRanges(held))
                    held, size = [], 0
                held.append((name, start, end))
                size += end - start
        return [*tasks, FileRanges(held)]

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        system, root = located(self.path)
        names, starts, texts, size = [], [], [], 0

        def batch() -> pa.RecordBatch:
            columns = [pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(texts, pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["file_name", "start_byte", "text"])

        for name, start, end in partition.ranges:
            with system.open_input_file(f"{root.rstrip('/')}/{name}") as file:
                cuts = range(start, end, self.range_bytes)
                for first, line in (x for cut in cuts for x in lines_between(file, cut, min(cut + self.range_bytes, end))):
                    names.append(name)
                    starts.append(first)
                    texts.append(line.decode("utf-8", "replace"))
                    size += len(line) + 64
                    if size > BLOCK_BYTES:
                        yield batch()
                        names, starts, texts, size = [], [], [], 0
        yield batch()


class ByteRangeText(DataSource):
    """``(file_name, start_byte, text)``: one row for each line; ``file_name`` is relative to the folder."""

    @classmethod
    def name(cls) -> str:
        return "byte_range_text"

    def schema(self) -> str:
        return "file_name string, start_byte bigint, text string"

    def reader(self, schema) -> ByteRangeReader:
        return ByteRangeReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))
