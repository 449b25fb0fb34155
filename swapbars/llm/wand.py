"""Batched block-max WAND search over an in-memory inverted index.

Entries have integer ids, and all posting lists are split into blocks at the same id boundaries. A query can only reach
the threshold in a block where the sum of its terms' block maxima does, so cursors are opened only in those blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from swapbars.llm import arrays

_ENTRIES_PER_BLOCK = 4
_CELLS_AT_ONCE = 1 << 20

Index = dict[str, np.ndarray]


def build_index(terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray) -> Index:
    """Build an inverted index from postings given as term ids, entry ids and integer impacts (score contributions)."""
    keys = terms.astype(np.int64) << 32 | entries
    order = np.argsort(keys)
    terms = terms[order]
    entries = entries[order]
    impacts = impacts[order]
    blocks = entries // _ENTRIES_PER_BLOCK
    bounds = arrays.find_run_offsets(terms, blocks)
    return {
        "keys": keys[order],
        "entries": entries,
        "impacts": impacts,
        "block_bounds": bounds,
        "block_numbers": blocks[bounds[:-1]],
        "block_maxima": np.maximum.reduceat(impacts, bounds[:-1]).astype(np.float64),
        "term_bounds": arrays.lengths_to_offsets(np.bincount(terms[bounds[:-1]])),
    }


def search(
    index: Index, queries: np.ndarray, terms: np.ndarray, threshold: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query, entry, score)`` for every match that scores at least ``threshold``.

    The input (query, term) pairs must be distinct and sorted by query.
    """
    n_blocks = int(index["block_numbers"].max()) + 1
    first_blocks = index["term_bounds"][terms]
    n_term_blocks = np.diff(index["term_bounds"])[terms]
    query_bounds = arrays.find_run_offsets(queries)
    block_offsets = arrays.lengths_to_offsets(n_term_blocks)[query_bounds]
    for chunk in arrays.iter_bounded_slices(
        block_offsets + n_blocks * np.arange(len(query_bounds)), _CELLS_AT_ONCE
    ):
        rows = slice(query_bounds[chunk.start], query_bounds[chunk.stop])
        blocks = arrays.concat_ranges(first_blocks[rows], n_term_blocks[rows])
        cells = (
            arrays.lengths_to_segment_ids(
                np.diff(block_offsets[chunk.start : chunk.stop + 1])
            )
            * n_blocks
        )
        cells += index["block_numbers"][blocks]
        is_candidate = (np.bincount(cells, index["block_maxima"][blocks]) >= threshold)[
            cells
        ]
        for cell, entry, score in _run_wand(
            index, cells[is_candidate], blocks[is_candidate], threshold
        ):
            yield int(
                queries[query_bounds[chunk.start + cell // n_blocks]]
            ), entry, score


def _run_wand(
    index: Index, cells: np.ndarray, blocks: np.ndarray, threshold: int
) -> Iterator[tuple]:
    """Run WAND on all candidate (query, block) cells in lockstep, with one cursor per element of ``blocks``."""
    cursors = index["block_bounds"][blocks]
    while len(cursors):
        order = np.argsort(cells << 32 | index["entries"][cursors])
        cells = cells[order]
        blocks = blocks[order]
        cursors = cursors[order]
        entries = index["entries"][cursors]
        bounds = arrays.find_run_offsets(cells)
        starts, sizes = bounds[:-1], np.diff(bounds)

        # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
        cumulative_max = arrays.lengths_to_offsets(
            index["block_maxima"][blocks].astype(np.int64)
        )
        pivot_idx = (
            np.searchsorted(cumulative_max, cumulative_max[starts] + threshold) - 1
        )
        has_pivot = pivot_idx < bounds[1:]
        pivots = entries[np.where(has_pivot, pivot_idx, starts)]

        # Score the pivot once no cursor is behind it. Until then, advance the lagging cursors to it.
        is_aligned = has_pivot & (entries[starts] == pivots)
        scores = np.add.reduceat(
            index["impacts"][cursors] * (entries == np.repeat(pivots, sizes)), starts
        )
        hits = is_aligned & (scores >= threshold)
        yield from zip(
            cells[starts][hits].tolist(), pivots[hits].tolist(), scores[hits].tolist()
        )

        skip_distances = np.maximum(np.repeat(pivots + is_aligned, sizes) - entries, 0)
        active = np.flatnonzero(np.repeat(has_pivot, sizes))
        cursors = np.searchsorted(
            index["keys"], index["keys"][cursors[active]] + skip_distances[active]
        )
        in_block = cursors < index["block_bounds"][blocks[active] + 1]
        cells = cells[active[in_block]]
        blocks = blocks[active[in_block]]
        cursors = cursors[in_block]
