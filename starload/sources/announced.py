"""Announced files read straight from the place where they landed, remote or not."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILES_PER_TASK = 16
BATCH_BYTES = 4 << 20

LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _line_batches(place: fs.FileSystem, path: str, name: str) -> Iterator[pa.RecordBatch]:
    """The lines of one file, a few megabytes at a time."""
    def batch(first: int, lines: list[str | None]) -> pa.RecordBatch:
        return pa.record_batch([[name] * len(lines), range(first, first + len(lines)), lines], schema=LINES)

    if place.get_file_info(path).type != fs.FileType.File:
        yield pa.record_batch([[name], [None], [None]], schema=LINES)
        return
    yield batch(0, [None])
    with place.open_input_stream(path) as raw:
        first, lines, size = 1, [], 0
        for line in io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n"):
            lines.append(line.removesuffix("\n"))
            size += len(line)
            if size >= BATCH_BYTES:
                yield batch(first, lines)
                first, lines, size = first + len(lines), [], 0
        yield batch(first, lines)


def read_announced_lines(file_names: DataFrame, base_uri: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the named files below ``base_uri``.

    ``file_names`` has one column.  The names travel to the tasks, which open
    the files themselves: nothing is listed or copied first, other files in
    the folder are never opened, and a lost task reads its own files again.
    Every file that exists also gives a row with number 0 and no line, and a
    file that doesn't exist gives one row without a number, so missing and
    empty files stay visible.  Lines end at a newline; a carriage return stays
    part of its line.  A file is read by one task as a stream.

    ``base_uri`` is a local path or a URI that Arrow can open, such as
    ``hdfs://``, ``s3://`` or ``gs://``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(base_uri)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                yield from _line_batches(place, f"{root.rstrip('/')}/{name}", name)

    names = file_names.filter(F.col(file_names.columns[0]).isNotNull()).distinct()
    tasks = -(-names.count() // FILES_PER_TASK) or 1
    return names.repartition(tasks).mapInArrow(read, "file_name string, line_no long, line string")
