"""Read and write individually named CSV files in a flat directory, which Spark's readers and writers cannot handle.

File names come from the data: they may start with a dot or contain colons and wildcards, and there may be millions of
them. Tasks therefore open the files directly, on any file system pyarrow supports, and stream them in constant memory.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from swapbars import filesystem
from swapbars.session import SHUFFLE_PARTITIONS

IS_WRITABLE = r"file_name NOT RLIKE r'[/\x00]' AND octet_length(file_name) <= 255"

_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_no": pa.int64(),
        "text": pa.string(),
        "n_cells": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 4096


def needs_quotes(text: str) -> str:
    """Return a SQL predicate that checks whether a string needs quoting in CSV."""
    return rf"""{text} RLIKE r'[",\r\n]'"""


def as_cell(text: str) -> str:
    """Return SQL that formats a string as a CSV field, quoting only when needed. Null becomes an empty field."""
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return f"if({needs_quotes(text)}, {quoted}, coalesce({text}, ''))"


class PlainFiles:
    """Reader and writer for the top-level files of a directory, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        filesystem.make_dirs(spark, folder)
        self._uri = filesystem.to_qualified_uri(spark, folder).replace(
            "s3a://", "s3://", 1
        )
        self._n_tasks = int(spark.conf.get(SHUFFLE_PARTITIONS))

    def names(self, spark: SparkSession) -> DataFrame:
        """List the ``file_name`` of every CSV file."""
        return spark.range(0, 1, 1, 1).mapInArrow(self._list, "file_name STRING")

    def read(self, file_names: DataFrame, titles: Sequence[str] = ()) -> DataFrame:
        """Read each record of the given files, with its ``row_no``, raw ``text`` and field count ``n_cells``.

        Record 0 holds the column names in ``header``. In other records, ``cells`` holds the values of the columns named
        in ``titles``, with null for empty or missing values. Missing files and blank lines are skipped.
        """
        repartitioned = file_names.select("file_name").repartition(
            self._n_tasks, "file_name"
        )
        return repartitioned.mapInArrow(
            partial(self._read, titles), from_arrow_schema(_RECORD_SCHEMA)
        )

    def write(self, records: DataFrame, sort_cols: Sequence[str]) -> None:
        """Overwrite each target file with the ``text`` of its records, leaving other files untouched.

        If a header record sets ``n_carried``, that many leading rows of the existing file are copied verbatim after it.

        Each file is written to a hidden temporary file and atomically renamed, so a failure leaves the original intact.
        The records must not be computed from the target files, because a retried task has to write the same output.
        """
        by_file = records.repartition(self._n_tasks, "file_name").sortWithinPartitions(
            "file_name", *sort_cols
        )
        fields = (
            name
            for name in ("file_name", "text", "n_carried")
            if name in records.columns
        )
        by_file.select(*fields).mapInArrow(self._write, "file_name STRING").collect()

    def _list(self, _: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        csv_files = (
            info
            for info in file_system.get_file_info(fs.FileSelector(folder))
            if info.is_file and info.extension == "csv"
        )
        return (
            pa.record_batch({"file_name": [info.base_name for info in chunk]})
            for chunk in batched(csv_files, 1000)
        )

    def _read(
        self, titles: Sequence[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        names = (name for batch in batches for name in batch["file_name"].to_pylist())
        rows = (
            (name, *row)
            for name in names
            for row in _select_columns(
                _records(file_system, f"{folder}/{name}"), titles
            )
        )
        return (
            pa.record_batch(list(zip(*chunk)), _RECORD_SCHEMA)
            for chunk in batched(rows, _ROWS_PER_BATCH)
        )

    def _write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, records in groupby(rows, key=itemgetter(0)):
            temp_path = f"{folder}/.{uuid4().hex}.draft"
            stream = file_system.open_output_stream(temp_path)
            try:
                with stream:
                    for chunk in batched(
                        _render_file_content(file_system, f"{folder}/{name}", records),
                        _ROWS_PER_BATCH,
                    ):
                        stream.write("".join(f"{text}\n" for text in chunk).encode())
            except BaseException:
                file_system.delete_file(temp_path)
                raise
            file_system.move(temp_path, f"{folder}/{name}")
        yield from ()


def _render_file_content(
    file_system: fs.FileSystem, path: str, records: Iterable[tuple]
) -> Iterator[str]:
    """Yield each record's text, followed by any rows copied from the existing file.

    Copied rows keep their positions, so retries are idempotent.
    """
    for _, text, *n_carried in records:
        yield text
        if any(n_carried):
            yield from (
                existing_text
                for existing_text, _ in islice(
                    _records(file_system, path), 1, 1 + n_carried[0]
                )
            )


def _select_columns(
    records: Iterable[tuple[str, list[str]]], titles: Sequence[str]
) -> Iterator[tuple]:
    col_indices: list[int] = []
    for row_no, (text, cells) in enumerate(records):
        if row_no:
            selected = [
                cells[index] or None if 0 <= index < len(cells) else None
                for index in col_indices
            ]
            yield row_no, text, len(cells), None, selected
        else:
            col_indices = [
                cells.index(col_name) if col_name in cells else -1
                for col_name in titles
            ]
            yield row_no, text, len(cells), cells, None


def _records(file_system: fs.FileSystem, path: str) -> Iterator[tuple[str, list[str]]]:
    """Yield the raw text and parsed fields of each CSV record. Records may be multiline."""
    if not file_system.get_file_info(path).is_file:
        return
    line_buffer: list[str] = []

    def buffer_line(line: str) -> str:
        line_buffer.append(line)
        return line

    with io.TextIOWrapper(
        file_system.open_input_file(path), "utf-8-sig", newline=""
    ) as lines:
        for cells in csv.reader(map(buffer_line, lines)):
            if cells:
                yield "".join(line_buffer).rstrip("\r\n"), cells
            line_buffer.clear()
