"""Re-Pair compression of a shard's token ids, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from swapbars.llm import arrays

_RULES_PER_PASS = 4096
_HASH_SLOT_BITS = 18
# Storing a rule takes two symbols and a length, so less frequent pairs would not save space.
_MIN_PAIR_COUNT = 5
_MIN_SAVING_RATIO = 0.01


def choose_symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if it leaves enough symbols for a full pass of rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals + _RULES_PER_PASS <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and its production rules. Symbols below ``n_terminals`` are token ids.

    Nonterminal ``n_terminals + i`` expands to the two earlier symbols in ``rules[i]``, and ultimately to
    ``expansion_lengths[i]`` token ids.
    """

    n_terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        offsets = arrays.lengths_to_offsets(self._lengths()[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        return self._expand(
            self.sequence[first:last], offsets[first:last] - start, stop - start
        )

    def decode_all(self) -> np.ndarray:
        """Decode all token ids. Each rule is expanded once and then copied to each occurrence in the sequence."""
        offsets = arrays.lengths_to_offsets(self._lengths())
        expansions = self._expand(
            np.arange(len(offsets) - 1), offsets[:-1], offsets[-1]
        )
        return (
            arrays.to_list_array(expansions, offsets)
            .take(self.sequence)
            .flatten()
            .to_numpy()
        )

    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.expansion_lengths]
        )

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Expand each symbol at its offset and return the token ids at positions ``[0, size)``."""
        token_ids = np.empty(size, "<u4")
        lengths = self._lengths()
        while len(symbols):
            in_range = (offsets < size) & (offsets + lengths[symbols] > 0)
            is_terminal = symbols < self.n_terminals
            token_ids[offsets[in_range & is_terminal]] = symbols[in_range & is_terminal]
            left, right = self.rules[
                symbols[in_range & ~is_terminal] - self.n_terminals
            ].T
            offsets = offsets[in_range & ~is_terminal]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return token_ids


def compress(token_ids: np.ndarray, n_terminals: int) -> Grammar:
    """Compress token ids by repeatedly replacing the most frequent adjacent pairs with new symbols.

    Each pass replaces thousands of pairs, preferring the more frequent one where two overlap. Compression stops when
    the symbol space is exhausted or a pass shrinks the sequence by less than ``_MIN_SAVING_RATIO``.
    """
    sequence = token_ids.astype(choose_symbol_dtype(n_terminals))
    rules = np.empty((0, 2), sequence.dtype)
    lengths = np.ones(n_terminals, "<u4")
    while len(sequence) > 1 and (
        n_free_symbols := np.iinfo(sequence.dtype).max + 1 - len(lengths)
    ):
        previous_length = len(sequence)
        sequence, pairs = _replace_pairs(sequence, len(lengths), n_free_symbols)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]])
        if previous_length - len(sequence) < _MIN_SAVING_RATIO * previous_length:
            break
    return Grammar(n_terminals, rules, lengths[n_terminals:], sequence)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass, returning the shortened sequence and the pairs assigned to symbols starting at ``next_symbol``."""
    pairs = np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.itemsize,
    ).copy()
    distinct_pairs, counts = arrays.value_counts(pairs)
    frequent_indexes = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    candidates = distinct_pairs[
        frequent_indexes[
            np.argsort(counts[frequent_indexes], kind="stable")[-_RULES_PER_PASS:]
        ]
    ]
    ranks = _lookup_pair_ranks(pairs, candidates)
    positions = _select_non_overlapping(ranks)
    ranks = ranks.take(positions).astype(np.intp)

    selected_ranks = np.flatnonzero(np.bincount(ranks) >= _MIN_PAIR_COUNT)[
        -max_new_rules:
    ]
    rank_to_symbol = np.zeros(len(candidates) + 1, sequence.dtype)
    rank_to_symbol[selected_ranks] = next_symbol + np.arange(len(selected_ranks))
    symbols = rank_to_symbol.take(ranks)
    positions = positions[symbols > 0]
    symbols = symbols[symbols > 0]

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = symbols
    keep_mask[1:][positions] = False
    return replaced.compress(keep_mask), candidates[selected_ranks - 1].view(
        sequence.dtype
    ).reshape(-1, 2)


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each pair in ``candidates``, or 0 if it is not found.

    The lookup uses a hash table without probing. A candidate evicted by a collision is deferred to the next pass.
    """
    bit_width = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(int(arrays.HASH_MULTIPLIER) >> (64 - bit_width))
    table = np.zeros(1 << _HASH_SLOT_BITS, np.uint16)
    np.maximum.at(
        table,
        (candidates * multiplier) >> (bit_width - _HASH_SLOT_BITS),
        np.arange(1, len(candidates) + 1, dtype=np.uint16),
    )
    slot_keys = np.concatenate([np.zeros(1, candidates.dtype), candidates]).take(table)
    slots = ((pairs * multiplier) >> (bit_width - _HASH_SLOT_BITS)).astype(np.intp)
    return table.take(slots) * (slot_keys.take(slots) == pairs)


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Select non-adjacent positions with nonzero rank: first the local maxima, then the local maxima of the rest."""
    # The lowest bit breaks ties within a run of one symbol in favour of alternating positions.
    priority = np.pad(ranks << 1, 1)
    priority[1::2] |= priority[1::2] > 0
    selected = np.zeros(len(priority), bool)
    for _ in range(2):
        selected[1:-1] |= (priority[1:-1] > priority[:-2]) & (
            priority[1:-1] > priority[2:]
        )
        priority[1:-1] *= ~(selected[:-2] | selected[2:])
    return np.flatnonzero(selected[1:-1])
