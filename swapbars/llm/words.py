"""What a word is, as a SQL expression and as 64-bit hashes of a block of texts."""

from __future__ import annotations

import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from swapbars.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# What CRC-32 does to its register for each byte value.
_CRC32_TABLE = np.array(
    [zlib.crc32(bytes([value])) ^ zlib.crc32(bytes(1)) for value in range(256)],
    np.uint32,
)
_LONG_SPAN_BYTES = 48


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lowercase_ascii_column(text: Column) -> Column:
    """The text with A to Z in lower case, and all other letters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a ``WORD``."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes are digits, small letters or beyond ASCII."""
    return (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def find_word_spans(
    in_word: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of marked bytes. No run crosses one of the texts' bounds."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    return starts, np.flatnonzero(in_word & ~joined[1:]) + 1 - starts


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one integer; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same in every task."""
    loads = sliding_uint64(data)
    hashes = (loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    ) * HASH_MULTIPLIER
    longer = np.flatnonzero(lengths > 8)
    n_parts = (lengths[longer] - 1) // 8
    span = np.repeat(longer, n_parts)
    skipped = 8 * concat_ranges(1, n_parts)
    parts = (
        loads[starts[span] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    placed = mix64(parts + skipped.astype(np.uint64) * HASH_MULTIPLIER)
    hashes[longer] += np.add.reduceat(placed, lengths_to_offsets(n_parts)[:-1])
    return mix64(hashes)


def update_crc32(
    checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """``zlib.crc32(span, checksum)`` for each span of bytes. All short spans advance together, byte by byte."""
    sizes = np.where(lengths > _LONG_SPAN_BYTES, 0, lengths).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    registers = ~checksums[order]
    places = starts[order]
    for step, n_done in enumerate(np.cumsum(np.bincount(sizes))[:-1]):
        going = registers[n_done:]
        going[:] = _CRC32_TABLE.take(
            going.astype(np.uint8) ^ data[step:].take(places[n_done:])
        ) ^ (going >> 8)
    continued = np.empty_like(checksums)
    continued[order] = ~registers
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        continued[span] = zlib.crc32(
            data[starts[span] : starts[span] + lengths[span]], checksums[span]
        )
    return continued


def hash_words(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and the texts' bounds among them."""
    starts, lengths = find_word_spans(in_word, bounds)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, bounds)


def hash_shingles(
    words: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ``size`` consecutive words of one text: their hashes, their starts, and their number by text."""
    n_windows = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = concat_ranges(bounds[:-1], n_windows)
    hashes = words
    for step in range(1, size):
        hashes = hashes[:-1] * HASH_MULTIPLIER + words[step:]
    return mix64(hashes[starts]), starts, n_windows
