"""List, read and write CSV datasets with many small partitions directly from tasks, on a mounted file system.

On such file systems, Hadoop spawns a process for every file and directory it creates, and the Spark driver commits
files serially and holds every file status in memory during reads. With one directory per series, this overhead far
exceeds the cost of processing the rows.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import TextIO
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from swapbars import filesystem
from swapbars.scale.scratch import scratch_scope, stage_and_measure
from swapbars.scale.spreading import repartition_by_range

_ROWS_PER_BATCH = 4096
_ENTRY_SCHEMA = pa.schema({"file_path": pa.string(), "is_folder": pa.bool_()})
_LINE_COUNT_SCHEMA = pa.schema({"file_path": pa.string(), "n_lines": pa.int64()})
# The characters Spark escapes in partition directory names, and the hidden file names its readers skip.
_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), *b"\"#%'*/:=?\\\x7f{[]^")}
_IS_HIDDEN = r"file_path RLIKE r'(/\.[^/]*|/_[^/=]*|\._COPYING_)\z'"


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted file system. Use Spark's readers and writers otherwise."""
    return filesystem.to_qualified_uri(spark, path).startswith("file:")


def write(
    lines: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str]
) -> None:
    """Write each row's ``text`` to ordered part files under ``<partition_col>=<value>``, each starting with ``header``.

    The dataset is committed atomically, with a ``_SUCCESS`` marker. The path must not already exist.
    """
    spark = lines.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    temp_dir = filesystem.TemporaryFolder(
        spark, f"file:{os.path.dirname(_to_local_path(spark, path))}", ".draft"
    )
    try:
        with scratch_scope():
            staged, n_rows = stage_and_measure(
                lines.select(partition_col, *sort_cols, "header", "text"), "count(*)"
            )
            # Partition values share long prefixes, so sorting by their hash is much faster.
            ordered = repartition_by_range(
                staged, n_rows, F.xxhash64(partition_col), partition_col, *sort_cols
            ).select(partition_col, "header", "text")
            ordered.mapInArrow(
                partial(
                    _write_parts,
                    f"{_to_local_path(spark, temp_dir.path)}/files/{partition_col}=",
                ),
                "n INT",
            ).collect()
        filesystem.write_text_atomic(spark, f"{temp_dir.path}/files/_SUCCESS")
        filesystem.rename(spark, f"{temp_dir.path}/files", path)
    finally:
        temp_dir.remove()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``file_path`` of every data file under a directory, as of the time of the call."""
    folders = spark.sql("SELECT ? AS file_path", [_to_local_path(spark, path)])
    n_folders = 1
    files_by_depth = []
    while n_folders:
        listing = _flat_map_paths(folders, _list_entries, _ENTRY_SCHEMA).where(
            f"NOT {_IS_HIDDEN}"
        )
        entries, n_folders = stage_and_measure(listing, "count_if(is_folder)")
        folders = entries.where("is_folder")
        files_by_depth.append(entries.where("NOT is_folder").select("file_path"))
    return reduce(DataFrame.union, files_by_depth)


def read_lines(files: DataFrame, group_col: str, header_start: str) -> DataFrame:
    """Read each non-empty, non-header ``line_text``, with its file's columns except the path and ``group_col``.

    ``line_no`` starts at 1 per ``group_col`` value and continues across files in name order. Line counts for all but
    the last file of each group are computed first, so lines are numbered as they are read and need no shuffle.
    """
    split = partial(_lines, header_start)
    window = Window.partitionBy(group_col).orderBy(
        F.length("file_path"), F.substring_index("file_path", "/", -1), "file_path"
    )
    non_final_files = files.withColumn("_next", F.lead("file_path").over(window)).where(
        "_next IS NOT NULL"
    )
    line_counts = _flat_map_paths(
        non_final_files,
        lambda path: [(path, sum(1 for _ in _read_file_items(split, path)))],
        _LINE_COUNT_SCHEMA,
    )
    offset = F.sum("n_lines").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_offsets = files.join(line_counts, "file_path", "left").withColumn(
        "first_no", F.coalesce(offset, F.lit(0)) + 1
    )
    schema = (
        StructType([*files.drop("file_path", group_col).schema])
        .add("line_no", "long")
        .add("line_text", "string")
    )
    return _repartition_by_path(with_offsets.drop("n_lines", group_col)).mapInArrow(
        partial(_read_numbered_lines, split), schema
    )


def read_records(files: DataFrame) -> DataFrame:
    """Read the ``cells`` of each CSV record, with its ``file_path`` and index (``place``). Records may be multiline."""
    schema = pa.schema(
        {"file_path": pa.string(), "place": pa.int64(), "cells": pa.list_(pa.string())}
    )
    return _flat_map_paths(files, partial(_read_file_items, _records), schema)


def _to_local_path(spark: SparkSession, path: str) -> str:
    return unquote(urlsplit(filesystem.to_qualified_uri(spark, path)).path)


def _flat_map_paths(
    paths: DataFrame, func: Callable[[str], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["file_path"].to_pylist()
            for row in func(path)
        )
        return (
            pa.record_batch(list(zip(*chunk)), schema)
            for chunk in batched(rows, _ROWS_PER_BATCH)
        )

    return _repartition_by_path(paths.select("file_path")).mapInArrow(
        map_partition, from_arrow_schema(schema)
    )


def _repartition_by_path(paths: DataFrame) -> DataFrame:
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _read_numbered_lines(
    split: Callable[[TextIO], Iterable[str]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_offsets = enumerate(
            zip(batch["file_path"].to_pylist(), batch["first_no"].to_pylist())
        )
        lines = (
            (file_idx, first_no + line_idx, text)
            for file_idx, (path, first_no) in file_offsets
            for _, line_idx, text in _read_file_items(split, path)
        )
        passthrough_cols = batch.drop_columns(["file_path", "first_no"])
        for chunk in batched(lines, _ROWS_PER_BATCH):
            file_indices, line_nos, texts = map(pa.array, zip(*chunk))
            yield passthrough_cols.take(file_indices).append_column(
                "line_no", line_nos
            ).append_column("line_text", texts)


def _list_entries(path: str) -> Iterator[tuple[str, bool]]:
    try:
        with os.scandir(path) as entries:
            yield from ((entry.path, entry.is_dir()) for entry in entries)
    except NotADirectoryError:
        yield path, False


def _read_file_items(
    split: Callable[[TextIO], Iterable[object]], path: str
) -> Iterator[tuple]:
    with open(path, encoding="utf-8-sig", errors="replace", newline="") as file:
        yield from ((path, index, item) for index, item in enumerate(split(file)))


def _lines(header_start: str, file: TextIO) -> Iterator[str]:
    return filter(
        None,
        (line.rstrip("\r\n") for line in file if not line.startswith(header_start)),
    )


def _records(file: TextIO) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(file))


def _write_parts(
    prefix: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each part to a temporary file and then rename it, so task retries and speculative execution are safe."""
    part_name = f"part-{TaskContext.get().partitionId():05}.csv"
    temp_name = f".{uuid4().hex}"
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_numpy(zero_copy_only=False) for col in batch.columns))
    )
    for (partition_value, header), lines in groupby(rows, key=itemgetter(0, 1)):
        os.makedirs(
            folder := prefix + partition_value.translate(_ESCAPES), exist_ok=True
        )
        with open(f"{folder}/{temp_name}", "w", encoding="utf-8", newline="") as file:
            file.write(f"{header}\n")
            file.writelines(f"{text}\n" for _, _, text in lines)
        os.rename(f"{folder}/{temp_name}", f"{folder}/{part_name}")
    yield from ()
