"""Uploaded CSV files held as one text each: their lines as feature values."""

from __future__ import annotations

import csv
import io
import json
import math
import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BATCH = 1000


def landed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) of every '.csv' file in a landing folder."""
    files = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def _finite(cell: str) -> float:
    try:
        return float(cell) if "_" not in cell else math.nan
    except ValueError:
        return math.nan


def _rows(content: str | None) -> Iterator[list[str]]:
    """Cells of every line that isn't blank, the header first."""
    csv.field_size_limit(sys.maxsize)
    lines = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    return (row for row in csv.reader(lines) if len(row) > 1 or "".join(row).strip())


def _places(header: list[str]) -> dict[str, int]:
    """Where each column is; of equal names the first counts."""
    return {name: i for i, name in reversed(list(enumerate(header)))}


def _numbers(row: list[str], wanted: list[int]) -> list[float] | None:
    """The wanted cells of a line, or None unless all are finite numbers."""
    cells = [_finite(row[i]) if i < len(row) else math.nan for i in wanted]
    return cells if all(map(math.isfinite, cells)) else None


def file_lines(files: DataFrame, required: Sequence[str], key: str, first_only: bool = False) -> DataFrame:
    """One row per data line of each file in `files` (key, content): the key,
    status, n_lines, row_no from 1, and `cells`, the line's required values.

    Columns are found by exact header name in any order.  `status` is 'empty'
    without a header, 'missing_column' when a required name is absent, else
    'read'.  `cells` is null unless all are finite numbers.  A file without
    lines to show has one row with row_no 0.  With `first_only`, lines after
    the first are counted but not returned.
    """
    def read(content: str | None) -> tuple[str, int, Iterator[tuple[int, list[float] | None]]]:
        rows = _rows(content)
        header = next(rows, None)
        n, nothing = sum(1 for _ in rows), iter([(0, None)])
        if header is None:
            return "empty", 0, nothing
        places = _places(header)
        if not places.keys() >= set(required):
            return "missing_column", n, nothing
        wanted = [places[name] for name in required]
        lines = ((i, _numbers(row, wanted)) for i, row in enumerate(_rows(content)) if i)
        return "read", n, (islice(lines, 1) if first_only else lines) if n else nothing

    kind = files.schema[key].dataType.simpleString()
    types = [("status", pa.string()), ("n_lines", pa.int64()), ("row_no", pa.int32()), ("cells", pa.list_(pa.float64()))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, content in enumerate(batch["content"]):
                status, n, lines = read(content.as_py())
                while some := list(islice(lines, LINES_PER_BATCH)):
                    rows = [(status, n, i, cells) for i, cells in some]
                    columns = [pa.array(values, t) for values, (_, t) in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([batch[key].take(pa.array([at] * len(rows))), *columns],
                                                     names=[key, *[name for name, _ in types]])

    return files.select(key, "content").mapInArrow(
        parse, f"`{key}` {kind}, status string, n_lines long, row_no int, cells array<double>")


def file_records(files: DataFrame, required: Sequence[str], key: str, reserved: Sequence[str] = ()) -> DataFrame:
    """One row per data line of each file in `files` (key, content) that has
    the required columns: the key, row_no from 1, `record` and `cells`.

    `record` is a JSON object of the line's own non-empty cells under their
    header names, numbers where they read as finite ones; a column without a
    name is called `_c` and its position, of equal names the first counts, and
    `reserved` names are left out.  `cells` is as in `file_lines`.
    """
    kind = files.schema[key].dataType.simpleString()

    def lines(content: str | None) -> Iterator[tuple[int, str, list[float] | None]]:
        rows = _rows(content)
        header = next(rows, [])
        places = _places(header)
        if not places.keys() >= set(required):
            return
        wanted = [places[name] for name in required]
        named = _places([name if name.strip() else f"_c{i}" for i, name in enumerate(header)])
        shown = [(name, i) for name, i in named.items() if name not in reserved]
        for row_no, row in enumerate(rows, 1):
            record = {name: value if math.isfinite(value := _finite(row[i])) else row[i] for name, i in shown if i < len(row) and row[i]}
            yield row_no, json.dumps(record, ensure_ascii=False), _numbers(row, wanted)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, content in enumerate(batch["content"]):
                found = lines(content.as_py())
                while some := list(islice(found, LINES_PER_BATCH)):
                    numbers, records, cells = zip(*some)
                    yield pa.RecordBatch.from_arrays(
                        [batch[key].take(pa.array([at] * len(some))), pa.array(numbers, pa.int32()), pa.array(records, pa.string()), pa.array(cells, pa.list_(pa.float64()))],
                        names=[key, "row_no", "record", "cells"])

    return files.select(key, "content").mapInArrow(parse, f"`{key}` {kind}, row_no int, record string, cells array<double>")
