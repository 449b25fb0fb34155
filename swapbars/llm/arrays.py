"""NumPy utilities for processing a single Arrow batch within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer to uint64 values, so that each output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(31))) * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integers, preserving order and ties. A key is an integer or a row of non-negative integers."""
    if keys.ndim == 1:
        return keys
    codes = keys[:, 0]
    for column in keys.T[1:]:
        if (int(codes.max(initial=0)) + 1) * (
            int(column.max(initial=0)) + 1
        ) >= 1 << 63:
            codes, column = (
                np.unique(values, return_inverse=True)[1] for values in (codes, column)
            )
        codes = codes * (column.max(initial=0) + 1) + column
    return codes


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    codes = encode_sort_keys(keys)
    order = np.argsort(codes, kind="stable")
    starts = find_run_offsets(codes[order])[:-1]
    return keys.take(order[starts], axis=0), np.add.reduceat(values[order], starts)


def count_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``value_counts``, but for rows of non-negative integers."""
    codes = encode_sort_keys(rows)
    order = np.argsort(codes)
    offsets = find_run_offsets(codes[order])
    return rows.take(order[offsets[:-1]], axis=0), np.diff(offsets)


def search_sorted_keys(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the position of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[positions] == query_keys, positions, -1)


def take_or_default(
    values: np.ndarray, positions: np.ndarray, default: float
) -> np.ndarray:
    """Return the values at the positions from ``search_sorted_keys``, using ``default`` for keys not found."""
    return (
        np.where(positions >= 0, values[positions], default)
        if len(values)
        else np.full(len(positions), default)
    )


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive segments into slices of at most ``max_size`` elements. A larger segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of about ``max_bytes`` bytes to keep intermediate arrays small. Texts are never split."""
    return (
        texts[block_slice]
        for block_slice in iter_bounded_slices(
            to_bytes_and_offsets(texts)[1], max_bytes
        )
    )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_text_blocks``, but for record batches with a ``text`` column."""
    for batch in batches:
        for block_slice in iter_bounded_slices(
            to_bytes_and_offsets(batch["text"])[1], max_bytes
        ):
            yield batch[block_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time. Intended for rows that contain entire arrays."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer keys so that no group spans two batches. The caller must limit group size."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(*(batch[key].to_numpy() for key in keys))[
            -2
        ]
        if last_group_start or (
            buffered and any(buffered[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
