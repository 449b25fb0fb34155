"""Encode batches of text with a pretrained tokenizer, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from swapbars.llm import arrays, words

_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A space followed by Latin, Greek or Cyrillic letters, which the pre-tokenizer regex would not split further.
_PLAIN_WORD_PATTERN = r"^ [A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-ҁ]+$"
_BYTE_LEVEL_SPACE = "Ġ"
# ASCII up to this character contains only whitespace, control characters and the most common punctuation.
_LAST_PUNCTUATION_CHAR = "/"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read the JSON definition from a ``tokenizers`` library file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    A plain byte-level BPE tokenizer never merges across word boundaries, so texts are split there and each part's ids
    are cached, up to a fixed memory limit. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _respects_word_boundaries(json.loads(tokenizer_json))
        self._without_pattern = Tokenizer(self._tokenizer.model)
        self._without_pattern.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._opens_word = np.zeros(self.n_ids, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_BYTE_LEVEL_SPACE)
            ]
        ] = True
        self._known = pa.table(
            {"part": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
        data, bounds = arrays.to_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        parts = arrays.to_binary_array(data, split_points).dictionary_encode()
        part_ids = self._ids_of(parts.dictionary.cast(pa.string())).take(parts.indices)
        id_bounds = part_ids.offsets.to_numpy()[
            np.searchsorted(split_points, bounds)
        ].astype(np.int64)
        return (
            np.insert(part_ids.flatten().to_numpy(), id_bounds[1:], end_id),
            np.diff(id_bounds) + 1,
        )

    def _ids_of(self, unique_parts: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._known["part"], value_set=unique_parts)
        cache_hits = positions.drop_null().to_numpy()
        is_miss = np.ones(len(unique_parts), bool)
        is_miss[cache_hits] = False
        cache_misses = np.flatnonzero(is_miss)
        is_plain = pc.match_substring_regex(
            unique_parts.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_idx = cache_misses[is_plain]
        other_idx = cache_misses[~is_plain]
        new_ids = pa.concat_arrays(
            [
                self._ask_in_rows(unique_parts.take(plain_idx)),
                self._ask_each(unique_parts.take(other_idx)),
            ]
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes < _MEMORY_BYTES:
            new_entries = pa.table(
                {
                    "part": unique_parts.take(np.append(plain_idx, other_idx)),
                    "ids": new_ids,
                }
            )
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([cache_hits, plain_idx, other_idx])))

    def _ask_each(self, parts: pa.Array) -> pa.ListArray:
        return pa.array(
            [_encode_text(self._tokenizer, part) for part in parts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )

    def _ask_in_rows(self, plain_words: pa.Array) -> pa.ListArray:
        """Encode many plain words per tokenizer call, which halves the cost.

        Falls back to one call per word unless every word's leading space still starts a token.
        """
        if self._cuts_at_words:
            batches = batched(
                plain_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
            ids = np.fromiter(
                chain.from_iterable(
                    _encode_text(self._without_pattern, "".join(batch))
                    for batch in batches
                ),
                np.uint32,
            )
            starts = np.flatnonzero(self._opens_word[ids])
            if len(starts) == len(plain_words):
                return arrays.to_list_array(ids, np.append(starts, len(ids)))
        return self._ask_each(plain_words)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _respects_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or min(token["content"]) <= _LAST_PUNCTUATION_CHAR
            for token in config.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets that no token spans: whitespace after non-whitespace, or punctuation after a letter."""
    in_word = words.non_whitespace_mask(data)
    is_non_space = data > 0x20
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & ~in_word[1:]) | (
        is_letter[:-1] & (data[1:] <= ord(_LAST_PUNCTUATION_CHAR))
    )
    return is_boundary
