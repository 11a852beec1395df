"""Delivered CSV files, given as whole texts, turned into landed lines.

Commas part fields and a line feed, a carriage return or both end a record. A field that begins with a double quote
runs to its closing quote, so it may hold commas and line breaks; two quotes in it stand for one. Other quotes are
text. Lines that are empty or hold only spaces are no records. One leading byte-order mark is dropped.

A file is one value of its table and is read in one go; its records leave in batches.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.schemas import BRONZE_WIDTH, LANDED_FILES, SCORE_RECORDS
from riskmart.session import ship_package

BATCH_RECORDS = 20_000
FIELD_CHARS = (1 << 31) - 1


def records(content: str) -> Iterator[list[str]]:
    """The fields of every record, the header first."""
    csv.field_size_limit(FIELD_CHARS)
    last = ""

    def lines() -> Iterator[str]:
        nonlocal last
        for last in io.StringIO(content.removeprefix("﻿"), newline=""):
            yield last

    reader, read = csv.reader(lines()), 0
    for fields in reader:
        alone, read = reader.line_num == read + 1, reader.line_num
        if not alone or last.strip(" \r\n"):
            yield fields


def _landed_line(fields: list[str]) -> list[str | None]:
    """Eight fields, null where empty or missing, and what follows them."""
    first = [field or None for field in fields[:BRONZE_WIDTH]]
    return [*first, *[None] * (BRONZE_WIDTH - len(first)), ",".join(fields[BRONZE_WIDTH:]) if len(fields) > BRONZE_WIDTH else None]


def _read(data: bool) -> Callable:
    """Data records as landed lines, or only the names in the header of each file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id"), batch.column("content")):
                found, at = records(content.as_py() or ""), 1
                header = next(found, [])
                if not data:
                    yield pa.record_batch([pa.array([file_id.as_py()], pa.int64()), pa.array([",".join(n.replace(",", " ") for n in header)])],
                                          ["landing_id", "header_line"])
                    continue
                while rows := [_landed_line(fields) for fields in islice(found, BATCH_RECORDS)]:
                    columns = [pa.array([file_id.as_py()] * len(rows), pa.int64()), pa.array(range(at, at + len(rows)), pa.int64()),
                               *(pa.array(column, pa.string()) for column in zip(*rows))]
                    yield pa.record_batch(columns, names=SCORE_RECORDS.names)
                    at += len(rows)
    return run


def landed_lines(csv_files: DataFrame) -> DataFrame:
    """One row for each data record of every file: the file's id, the record's number from 1 and its fields by position.

    Text stays as written. Empty and missing fields are null; ``overflow`` is null unless there are more than eight.
    """
    ship_package(csv_files.sparkSession)
    return csv_files.select("file_id", "content").mapInArrow(_read(data=True), SCORE_RECORDS)


def landed_headers(csv_files: DataFrame) -> DataFrame:
    """One row for each file, as a landing; ``header_line`` has the names without quotes and with spaces for commas in them."""
    ship_package(csv_files.sparkSession)
    names = csv_files.select("file_id", "content").mapInArrow(_read(data=False), "landing_id long, header_line string")
    return (csv_files.select(F.col("file_id").alias("landing_id"), "file_name", "exported_at", "landed_at").join(names, "landing_id")
            .select(*LANDED_FILES.names))
