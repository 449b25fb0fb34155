"""Build shingle sets and their bottom-k sketches, and compare two bounded blocks of them within a task."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from swapbars.llm import arrays, words

SKETCH_SCHEMA = "key long, doc_id long, copies long, n_shingles long, fingerprint binary, sketch array<long>"

_PADDING = np.iinfo(np.int64).max
_MAX_MATRIX_CELLS = 1 << 22
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines near duplicates as texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lowercased; a shorter text is a single shingle.
    A sketch holds the ``sketch_size`` smallest hashes of a text's shingles. For a pair exactly at the threshold, the
    false negative rate of the sketch comparison is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def least_matches(self) -> np.ndarray:
        """Return the minimum number of shared values a pair needs to be a candidate, indexed by union sketch size.

        A union sketch that is not full contains the entire union. A full one is a random sample of the union, and the
        variance of its match count is at most that of a binomial distribution.
        """
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        full_sketch_cutoff = sum(cdf <= self.miss_rate for cdf in accumulate(pmf))
        return np.clip(
            (np.arange(size + 1) * self.percent + 99) // 100,
            1,
            max(full_sketch_cutoff, 1),
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        data, offsets = arrays.to_bytes_and_offsets(texts)
        word_hashes, word_offsets = words.hash_words(
            words.ascii_lower(data), offsets, words.non_whitespace_mask(data)
        )
        n_words = np.diff(word_offsets)
        n_padding = np.where(
            n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0
        )
        padded_hashes = np.insert(
            word_hashes, np.repeat(word_offsets[1:], n_padding), 0
        )
        shingles, _, counts = words.hash_shingles(
            padded_hashes,
            arrays.lengths_to_offsets(n_words + n_padding),
            self.shingle_words,
        )
        sorted_shingles = (
            np.sort(shingles[start:stop].view(np.int64))
            for start, stop in pairwise(arrays.lengths_to_offsets(counts))
        )
        return [
            np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
            for values in sorted_shingles
        ]

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``key, doc_id, copies, text`` to ``SKETCH_SCHEMA``. The fingerprint is a 128-bit hash of the full set."""
        for block in arrays.iter_row_blocks(batches):
            shingle_sets = self.shingle_sets(block["text"])
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "doc_id": block["doc_id"],
                    "copies": block["copies"],
                    "n_shingles": [len(values) for values in shingle_sets],
                    "fingerprint": [
                        hashlib.sha256(values).digest()[:16] for values in shingle_sets
                    ],
                    "sketch": pa.array(
                        [values[: self.sketch_size] for values in shingle_sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    def estimate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows whose sketch has a candidate match within their tile."""
        min_matches = self.least_matches()
        for batch in arrays.rebatch_by_group(batches, "tile"):
            candidate_masks = [
                self._has_partner(tile, min_matches) for tile in _iter_tiles(batch)
            ]
            yield batch.select(["tile", "side", "key"]).filter(
                np.concatenate(candidate_masks)
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare full shingle sets and yield edges ``a, b`` of a spanning forest per tile, rather than all pairs."""
        for batch in arrays.rebatch_by_group(batches, "tile"):
            keys = batch["key"].to_numpy()
            roots = np.concatenate(
                [
                    tile["key"].to_numpy()[self._roots(tile)]
                    for tile in _iter_tiles(batch)
                ]
            )
            yield pa.record_batch({"a": keys[keys != roots], "b": roots[keys != roots]})

    def _has_partner(self, tile: pa.RecordBatch, min_matches: np.ndarray) -> np.ndarray:
        left, right = _split_tile(tile)
        sizes = tile["n_shingles"].to_numpy()
        labels = tile["label"].to_numpy()
        values, lengths = _flatten_lists(tile["sketch"])
        # Skip pairs that are already connected, differ too much in size, or share the posting list of a smaller hash.
        rows, columns = np.nonzero(
            (labels[left, None] != labels[right])
            & (100 * sizes[left, None] >= self.percent * sizes[right])
            & (100 * sizes[right] >= self.percent * sizes[left, None])
            & (_intersection_sizes(*_flatten_lists(tile["earlier"]), left, right) == 0)
            & (
                _intersection_sizes(values, lengths, left, right)
                >= min_matches[lengths[left], None]
            )
        )
        sketches = np.full((len(tile), self.sketch_size), _PADDING)
        sketches[
            arrays.lengths_to_segment_ids(lengths), arrays.concat_ranges(0, lengths)
        ] = values
        pairs = np.stack([rows + left.start, columns + right.start], axis=1)
        has_match = np.zeros(len(tile), bool)
        n_batches = math.ceil(len(pairs) / _PAIR_BATCH_SIZE)
        for batch_index in range(n_batches):
            pair_batch = pairs[batch_index::n_batches]
            pair_batch = pair_batch[~has_match[pair_batch].all(axis=1)]
            matches, union_size = count_sketch_matches(
                sketches[pair_batch[:, 0]], sketches[pair_batch[:, 1]]
            )
            has_match[pair_batch[matches >= min_matches[union_size]]] = True
        return has_match

    def _roots(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return, for each row of a tile, the smallest row index in its connected component."""
        left, right = _split_tile(tile)
        shingle_sets = [
            values
            for block in arrays.iter_text_blocks(tile["text"])
            for values in self.shingle_sets(block)
        ]
        sizes = np.array([len(values) for values in shingle_sets])
        n_shared = _intersection_sizes(np.concatenate(shingle_sets), sizes, left, right)
        rows, columns = np.nonzero(
            100 * n_shared
            >= self.percent * (sizes[left, None] + sizes[right] - n_shared)
        )
        roots = np.arange(len(tile))
        edges = np.stack([rows + left.start, columns + right.start])
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
        return roots


def count_sketch_matches(
    left_sketches: np.ndarray, right_sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of padded sketches, return the shared and total counts among the k smallest values of their union.

    The ratio estimates the Jaccard similarity of the full sets.
    """
    merged = np.sort(np.concatenate([left_sketches, right_sketches], axis=1))
    is_valid = merged != _PADDING
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_bottom_k = is_valid & (
        np.cumsum(~is_duplicate, axis=1) <= left_sketches.shape[1]
    )
    return (in_bottom_k & is_duplicate).sum(axis=1), (in_bottom_k & ~is_duplicate).sum(
        axis=1
    )


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:stop]
        for start, stop in pairwise(arrays.find_run_offsets(batch["tile"].to_numpy()))
    )


def _split_tile(tile: pa.RecordBatch) -> tuple[slice, slice]:
    """Return the slices of a tile's left and right blocks. A single block is compared with itself."""
    offsets = arrays.find_run_offsets(tile["side"].to_numpy())
    return slice(0, offsets[1]), slice(offsets[-2], len(tile))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def _intersection_sizes(
    values: np.ndarray, lengths: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the values each left set shares with each right set other than itself, via an incidence matrix product."""
    codes = pd.factorize(values)[0]
    is_shared_code = np.bincount(codes) > 1
    shared_mask = is_shared_code[codes]
    set_ids = arrays.lengths_to_segment_ids(lengths)[shared_mask]
    columns = (np.cumsum(is_shared_code) - 1)[codes[shared_mask]]
    overlaps = np.zeros((len(lengths[left]), len(lengths[right])), np.int64)
    n_columns = is_shared_code.sum()
    chunk_width = max(_MAX_MATRIX_CELLS // len(lengths), 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(lengths), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
