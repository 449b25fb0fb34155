"""Pack integer keys and values into compressed arrays for shuffling, with one row per producer and shard.

One row per n-gram would be several times the size of the text. In packed form, an n-gram takes about five bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from swapbars.llm import arrays

PACKED_SCHEMA = "shard long, keys binary, values binary"

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "keys": pa.binary(), "values": pa.binary()}
)
_MERGE_SIZE = 1 << 20

Entries = tuple[np.ndarray, np.ndarray]


def deal(keys: np.ndarray, values: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack ascending keys and their values into one ``PACKED_SCHEMA`` row per shard. Both arrays may be 1-D or 2-D."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    keys, values, shards = (
        keys.take(order, axis=0),
        values.take(order, axis=0),
        shards[order],
    )
    rows = [
        {
            "shard": int(shards[start]),
            "keys": _compress_keys(keys[start:stop]),
            "values": _compress(values[start:stop].T),
        }
        for start, stop in pairwise(arrays.find_run_offsets(shards))
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def hash_partition(
    keys: np.ndarray, values: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Assign entries to shards by key hash and pack them with ``deal``."""
    hashes = np.uint64(0)
    for column in np.atleast_2d(keys.T):
        hashes = arrays.mix64(hashes + column.view(np.uint64))
    return deal(keys, values, hashes % np.uint64(n_shards))


def entries(row: dict) -> Entries:
    """Decompress the keys and values of one packed row."""
    keys = _decompress_keys(row["keys"])
    values = _decompress(row["values"])
    return keys, values if len(values) == len(keys) else values.reshape(-1, len(keys)).T


def sum_entries(chunks: Iterable[Entries]) -> Entries:
    """Sum the values by key. Memory use scales with the number of distinct keys, not the number of chunks."""
    buffer, n_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_pending += len(chunk[0])
        if n_pending > max(_MERGE_SIZE, len(buffer[0][0])):
            buffer, n_pending = [_merge_entries(buffer)], 0
    return (
        _merge_entries(buffer)
        if buffer
        else (np.empty(0, np.int64), np.empty(0, np.int64))
    )


def sum_shards(packed_df: DataFrame) -> DataFrame:
    """Return one ``PACKED_SCHEMA`` row per shard, with the values summed by key."""

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(
            arrays.iter_rows(batches), itemgetter("shard")
        ):
            keys, sums = sum_entries(map(entries, shard_rows))
            yield deal(keys, sums, np.full(len(keys), shard))

    return (
        packed_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_shards, PACKED_SCHEMA)
    )


def unpack(packed_df: DataFrame, *column_names: str) -> DataFrame:
    """Expand packed rows into one row per key, with the named long columns: the key first, then the values."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in map(entries, arrays.iter_rows(batches)):
            yield pa.record_batch(
                [keys, *values.reshape(len(keys), -1).T], list(column_names)
            )

    return packed_df.mapInArrow(
        unpack_batches, ", ".join(f"{name} long" for name in column_names)
    )


def _merge_entries(chunks: list[Entries]) -> Entries:
    return arrays.sum_by_key(*map(np.concatenate, zip(*chunks)))


def _compress_keys(keys: np.ndarray) -> bytes:
    """Encode the column count, followed by the compressed columns. The first is sorted, so it is delta-encoded."""
    columns = keys.reshape(len(keys), -1).T.copy()
    columns[0] = np.diff(columns[0], prepend=0)
    return bytes([len(columns)]) + _compress(columns)


def _decompress_keys(blob: bytes) -> np.ndarray:
    deltas, *other_columns = _decompress(blob[1:]).reshape(blob[0], -1)
    return (
        np.stack([np.cumsum(deltas), *other_columns], axis=1)
        if other_columns
        else np.cumsum(deltas)
    )


def _compress(values: np.ndarray) -> bytes:
    """Compress integers after grouping their bytes by significance, so the mostly zero high bytes take little space."""
    byte_planes = np.ascontiguousarray(values, "<i8").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress(blob: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(8, -1)
    return np.stack(list(byte_planes), axis=1).view("<i8").ravel()
