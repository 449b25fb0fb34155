"""Executor-side routines for repeat detection: split texts into pieces and scan an enhanced suffix array.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the smallest hash among its fixed-size
substrings, so equal windows have equal anchors regardless of position. A piece is a run of overlapping windows that
share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from swapbars.llm import arrays, words

PIECES_SCHEMA = "anchor long, piece long, key long, start long, size long, copies long"
REPEATED_PARTS_SCHEMA = "anchor long, piece long, offsets array<long>, reach long"
# Rows with a null ``place`` are completed intervals with their length. The rest are nodes left on their block's stack.
SCANNED_SCHEMA = (
    "block long, place long, first long, last long, common long, before long"
)

# Sentinel for the preceding byte, used when it differs between suffixes or a suffix is at the start of a text.
LEFT_DIVERSE = -1

# A suffix array range: (first rank, last rank, longest common prefix (LCP) with the previous range, preceding byte).
Node = tuple[int, int, int, int]

_SENTINEL_NODE: Node = (-1, -1, 0, LEFT_DIVERSE)
_WINDOW_BATCH_SIZE = 1 << 16
_SCAN_BLOCK_BYTES = 1 << 19
_SCANNED_ARROW_TYPE = pa.struct(
    {field.split()[0]: pa.int64() for field in SCANNED_SCHEMA.split(",")}
)


def iter_maximal_intervals(
    nodes: Iterable[Node], stack: list[Node]
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal repeats in a suffix array as ``(first rank, last rank, length)``.

    The stack holds the open nodes of the LCP interval tree. Two nodes merge when their LCP is at least as long as the
    LCPs with their neighbours. If it is strictly longer, they cover all occurrences of a right-maximal string, which is
    yielded unless every occurrence has the same preceding byte.

    ``nodes`` may be any contiguous range of the array. The remaining stack then replaces it when scanning a larger one.
    """
    for node in nodes:
        next_lcp = node[2]
        while len(stack) > 1 and next_lcp <= stack[-1][2] >= stack[-2][2]:
            _, last, length, popped_prev_byte = stack.pop()
            first, _, prev_lcp, prev_byte = stack[-1]
            prev_byte = prev_byte if prev_byte == popped_prev_byte else LEFT_DIVERSE
            stack[-1] = first, last, prev_lcp, prev_byte
            if prev_byte == LEFT_DIVERSE and next_lcp < length > prev_lcp:
                yield first, last, length
        stack.append(node)


def cut_pieces(
    batches: Iterator[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Split ``key, start, copies, text`` rows into ``PIECES_SCHEMA`` rows. ``piece`` is a hash of the piece's bytes."""
    for batch in batches:
        data, bounds = arrays.to_bytes_and_offsets(batch["text"])
        keys, base_offsets, copies = (
            batch[name].to_numpy() for name in ("key", "start", "copies")
        )
        edges = np.sort(np.concatenate([bounds, bounds - window + 1]))
        for chunk_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
            hashes = _hash_windows(
                data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window - 1],
                anchor_size,
            )
            anchors = _sliding_argmin(hashes, window - anchor_size + 1)
            chunk_edges = edges[
                slice(
                    *np.searchsorted(edges, [chunk_start, chunk_start + len(anchors)])
                )
            ]
            split_points = np.union1d(
                arrays.find_run_offsets(anchors), chunk_edges - chunk_start
            )
            starts = split_points[:-1]
            sizes = np.diff(split_points) + window - 1
            rows = np.searchsorted(bounds, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + sizes <= bounds[rows + 1]
            starts = starts[in_bounds]
            sizes = sizes[in_bounds]
            rows = rows[in_bounds]
            yield pa.record_batch(
                {
                    "anchor": hashes[anchors[starts]].view(np.int64),
                    "piece": _hash_pieces(hashes, anchor_size, starts, sizes).view(
                        np.int64
                    ),
                    "key": keys[rows],
                    "start": base_offsets[rows] + chunk_start + starts - bounds[rows],
                    "size": sizes,
                    "copies": copies[rows],
                }
            )


def scan_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``REPEATED_PARTS_SCHEMA`` rows for distinct ``anchor, piece, copies, text`` rows sorted by anchor.

    ``offsets`` are the start offsets of a piece's maximal repeats. All of them span the anchor, so together they cover
    the whole range from the first offset up to ``reach``.
    """
    for batch in arrays.rebatch_by_group(batches, "anchor"):
        group_bounds = arrays.find_run_offsets(batch["anchor"].to_numpy())
        for block in arrays.iter_bounded_slices(
            arrays.to_bytes_and_offsets(batch["text"])[1][group_bounds],
            _SCAN_BLOCK_BYTES,
        ):
            yield _scan_block(
                batch[group_bounds[block.start] : group_bounds[block.stop]], window
            )


def scan_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan blocks of nodes into ``SCANNED_SCHEMA`` rows.

    The nodes are either suffixes or the remaining stacks of smaller blocks, and must be in suffix array order.
    """
    columns = ["block", "first", "last", "common", "before"]
    nodes = (
        row
        for batch in batches
        for row in zip(*batch.select(columns).to_pydict().values())
    )

    def iter_rows() -> Iterator[tuple]:
        for block, block_rows in groupby(nodes, itemgetter(0)):
            stack: list[Node] = []
            for interval in iter_maximal_intervals(
                (row[1:] for row in block_rows), stack
            ):
                yield block, None, *interval, LEFT_DIVERSE
            yield from ((block, position, *node) for position, node in enumerate(stack))

    return (
        pa.RecordBatch.from_struct_array(pa.array(chunk, _SCANNED_ARROW_TYPE))
        for chunk in batched(iter_rows(), 10_000)
    )


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def _iter_leaf_nodes(
    suffixes: Iterable[tuple[int, bytes, int, int]], window: int
) -> Iterator[Node]:
    """Yield leaf nodes for sorted suffixes given as ``(rank, bytes, preceding byte, copies)``.

    An LCP shorter than ``window`` counts as 0. A suffix with multiple copies is yielded twice so it counts as a repeat.
    """
    previous = b""
    for rank, suffix, prev_byte, copies in suffixes:
        yield rank, rank, (
            common_prefix_length(suffix, previous)
            if suffix[:window] == previous[:window]
            else 0
        ), prev_byte
        if copies > 1:
            yield rank, rank, len(suffix), prev_byte
        previous = suffix


def _scan_block(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, bounds = arrays.to_bytes_and_offsets(pieces["text"])
    n_windows = np.diff(bounds) - window + 1
    starts, piece_idx = arrays.concat_ranges(
        bounds[:-1], n_windows
    ), arrays.lengths_to_segment_ids(n_windows)
    copies = pieces["copies"].to_numpy()[piece_idx]
    prev_bytes = data[starts - 1].astype(np.int16)
    prev_bytes[arrays.lengths_to_offsets(n_windows)[:-1]] = LEFT_DIVERSE

    # Bucket the suffixes by their first window. A bucket with a single suffix, or whose suffixes all have the same
    # preceding byte, is a subtree without a maximal repeat and does not need sorting.
    buckets, bucket_hashes = pd.factorize(_hash_windows(data, window)[starts])
    sample_prev_byte = np.empty(len(bucket_hashes), np.int16)
    is_left_diverse = np.zeros(len(bucket_hashes), bool)
    sample_prev_byte[buckets] = prev_bytes
    is_left_diverse[
        buckets[
            (prev_bytes != sample_prev_byte[buckets]) | (prev_bytes == LEFT_DIVERSE)
        ]
    ] = True
    candidates = np.flatnonzero(
        (is_left_diverse & (np.bincount(buckets, copies) > 1))[buckets]
    )
    starts, piece_idx, content = (
        starts[candidates],
        piece_idx[candidates],
        data.tobytes(),
    )

    texts = (
        content[start:stop]
        for start, stop in zip(starts.tolist(), bounds[piece_idx + 1].tolist())
    )
    suffix_array = sorted(
        zip(
            texts,
            prev_bytes[candidates].tolist(),
            copies[candidates].tolist(),
            range(len(candidates)),
        )
    )
    leaves = _iter_leaf_nodes(
        ((rank, *suffix[:3]) for rank, suffix in enumerate(suffix_array)), window
    )
    first, last, length = (
        np.array(
            list(iter_maximal_intervals(chain(leaves, [_SENTINEL_NODE]), [])), np.int64
        )
        .reshape(-1, 3)
        .T
    )

    occurrences = np.array([suffix[3] for suffix in suffix_array], np.int64)[
        arrays.concat_ranges(first, last - first + 1)
    ]
    longest = np.zeros(len(candidates), np.int64)
    np.maximum.at(longest, occurrences, np.repeat(length, last - first + 1))
    piece_idx, offsets, longest = (
        piece_idx[longest > 0],
        (starts - bounds[piece_idx])[longest > 0],
        longest[longest > 0],
    )
    piece_bounds = arrays.find_run_offsets(piece_idx)
    return (
        pieces.select(["anchor", "piece"])
        .take(piece_idx[piece_bounds[:-1]])
        .append_column("offsets", arrays.to_list_array(offsets, piece_bounds))
        .append_column(
            "reach", pa.array(np.maximum.reduceat(offsets + longest, piece_bounds[:-1]))
        )
    )


def _hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` bytes by repeatedly combining hashes of half the width."""
    hashes = arrays.mix64(words.sliding_uint64(data)[: len(data) - 7].copy())
    width = 8
    while width < size:
        step = min(width, size - width)
        combined = hashes[:-step] * np.uint64(
            pow(int(arrays.HASH_MULTIPLIER), width + 1, 1 << 64)
        )
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``size`` values, comparing high bits only."""
    index_mask = np.uint64((1 << 24) - 1)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & index_mask).view(np.int64)


def _hash_pieces(
    hashes: np.ndarray, width: int, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each piece by combining the hashes of the ``width``-byte substrings that tile it."""
    n_tiles = -(-sizes // width)
    offsets = np.minimum(
        arrays.concat_ranges(0, n_tiles) * width, np.repeat(sizes - width, n_tiles)
    )
    tile_hashes = arrays.mix64(
        hashes[np.repeat(starts, n_tiles) + offsets] + offsets.astype(np.uint64)
    )
    return np.add.reduceat(tile_hashes, arrays.lengths_to_offsets(n_tiles)[:-1])
