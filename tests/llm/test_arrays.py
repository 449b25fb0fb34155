"""Tests for the array helpers against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from swapbars.llm import arrays, packed, words
from tests.llm.corpora import split_words

quick_settings = settings(max_examples=100, deadline=None, database=None)
LONGS = st.integers(-(2**63), 2**63 - 1)


@quick_settings
@given(st.lists(st.none() | st.text("aab\0é \n\t ", max_size=60), max_size=8))
def test_word_hashes_match_iff_words_match(texts):
    data, offsets = arrays.to_bytes_and_offsets(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    hashes, word_offsets = words.hash_words(
        data, offsets, words.non_whitespace_mask(data)
    )
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(word_offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


@quick_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_group(batches, "key")
    ]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert all(batch[-1] != next_batch[0] for batch, next_batch in pairwise(rebatched))


@quick_settings
@given(
    st.lists(
        st.dictionaries(LONGS | st.integers(0, 3), st.integers(0, 2**40)), max_size=4
    )
)
def test_hash_partitioning_preserves_sums_per_key(partial_counts):
    partitioned = [
        packed.hash_partition(
            *np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T, 3
        )
        for counts in partial_counts
    ]
    keys, sums = packed.sum_entries(map(packed.entries, arrays.iter_rows(partitioned)))
    expected = Counter()
    for counts in partial_counts:
        expected.update(counts)
    assert list(zip(keys, sums)) == sorted(expected.items())
