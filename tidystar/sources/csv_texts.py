"""CSV files given as whole texts: records, columns by header, and what is wrong with a file.

Landed files differ in column order, line ends, quoting and extra columns, and some are broken.
Each text is parsed by one task, record by record, so files are read in parallel and one bad file
stops nothing.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystar.session import ship_package

UNREADABLE, MISSING_COLUMNS = "unreadable", "missing_columns"
_CHUNK_ROWS = 5_000


class UnreadableFile(ValueError):
    """A text without a header, with an unclosed quote or with a record longer than its header."""


def read_records(text: str) -> Iterator[list[str]]:
    """The header and the records of a CSV text; empty lines are skipped."""
    csv.field_size_limit(sys.maxsize)
    lines = io.StringIO(text.removeprefix("﻿"), newline="\n")
    end = "\0end of file\0"            # swallowed by the last field if its quote never closes

    def until_end() -> Iterator[str]:
        for line in lines:
            yield line if line.endswith("\n") else line + "\n"
        yield end

    width = None
    try:
        for record in csv.reader(until_end()):
            if record == [end]:
                if width is None:
                    raise UnreadableFile("no header")
                return
            if not record:
                continue
            width = width or len(record)
            if len(record) > width:
                raise UnreadableFile(f"a record has {len(record)} fields, the header {width}")
            yield record
    except csv.Error as error:
        raise UnreadableFile(str(error)) from error
    raise UnreadableFile("a quote is never closed")


def _parse_files(required: Sequence[str]):
    """Tasks' work: the rows of each file, then one row with the verdict on it."""
    columns = ["file_name", "status", "missing_columns", "fields"]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, text in zip(frame["file_name"], frame["content"]):
                status = missing = None
                rows: list[list] = []
                try:
                    records = read_records(text or "")
                    header = next(records)
                    absent = sorted(set(required) - set(header))
                    if absent:
                        status, missing = MISSING_COLUMNS, ", ".join(absent)
                    places = [header.index(c) if c in header else len(header) for c in required]
                    for record in records:
                        rows.append([name, None, None, [
                            record[i] if i < len(record) else None for i in places]])
                        if len(rows) == _CHUNK_ROWS:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                except UnreadableFile:
                    status, missing = UNREADABLE, None
                rows.append([name, status, missing, None])
                yield pd.DataFrame(rows, columns=columns)
    return parse


def parse_csv_texts(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """The ``fields`` of every record, in the order of ``required``, and one verdict per file.

    ``files`` has ``file_name`` and ``content``.  Columns are matched by exact header name and
    others are ignored; fields missing at the end of a record are null.  A row without
    ``fields`` closes each file: its ``status`` is null, ``unreadable`` or ``missing_columns``, and
    ``missing_columns`` names the latter.  Rows of a file with a status are incomplete.
    """
    ship_package(files.sparkSession)
    return files.select("file_name", "content").mapInPandas(
        _parse_files(required),
        "file_name string, status string, missing_columns string, fields array<string>")


def read_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a landing folder as (file_name, content)."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
