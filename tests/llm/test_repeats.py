"""Check removed spans and maximal repeats against brute-force substring enumeration."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import batched, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swapbars.llm import queries
from swapbars.llm.repeats import find_maximal_repeats, remove_repeats
from swapbars.llm.suffixes import LEFT_DIVERSE, iter_maximal_intervals
from swapbars.session import temporary_settings
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, random_text


def reference_removed_spans(rows: list[tuple], min_bytes: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[i : i + min_bytes]
        for content in contents
        for i in range(len(content) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if window_counts[content[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(content),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def reference_maximal_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    occurrences = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        content = (text or "").encode()
        for start in range(len(content)):
            for stop in range(start + min_bytes, len(content) + 1):
                left_context = content[max(start - 1, 0) : start] or row_index
                right_context = content[stop : stop + 1] or row_index
                occurrences[content[start:stop]].append(
                    ((doc_id, start), left_context, right_context)
                )
    candidates = (
        (len(substring), *zip(*matches)) for substring, matches in occurrences.items()
    )
    return sorted(
        (length, sorted(positions))
        for length, positions, left, right in candidates
        if len({*left}) > 1 < len({*right})
    )


def collect_removed_spans(docs_df, **options) -> list[tuple]:
    rows = to_dicts(remove_repeats(docs_df, **options))
    spans = ([tuple(span.values()) for span in row["spans"]] for row in rows)
    return sort_rows(
        (row["doc_id"], row["n_bytes"], doc_spans, row["kept_bytes"])
        for row, doc_spans in zip(rows, spans)
    )


def collect_maximal_repeats(docs_df, min_bytes: int, max_pieces: int) -> list[tuple]:
    groups = defaultdict(list)
    for repeat_id, length, *position in to_sorted_tuples(
        find_maximal_repeats(docs_df, min_bytes, max_pieces).occurrences()
    ):
        groups[repeat_id, length].append(tuple(position))
    return sorted((length, positions) for (_, length), positions in groups.items())


@pytest.fixture(scope="module")
def patchwork() -> list[tuple]:
    """Build texts from overlapping slices of one small-alphabet string, plus periodic texts and a duplicate row."""
    rng = random.Random(13)
    base_text = "".join(rng.choices("abé", k=150))
    slices = [
        base_text[(start := rng.randrange(150)) : start + rng.randrange(60)]
        for _ in range(90)
    ]
    texts = ["".join(slices[i : i + 3]) for i in range(0, 90, 3)]
    rows = list(
        enumerate([*texts, "x" * 60, "y" * 24, "z" * 25, "pq" * 30, texts[0], None, ""])
    )
    return [*rows, rows[3]]


@pytest.mark.parametrize("max_pieces", [8000, 2])
def test_removed_spans_match_reference(spark, patchwork, max_pieces):
    assert collect_removed_spans(
        documents(spark, patchwork), min_bytes=24, max_pieces=max_pieces
    ) == reference_removed_spans(patchwork, 24)


@pytest.mark.parametrize("max_pieces", [8000, 2])
def test_finds_all_maximal_repeats_and_occurrences(spark, patchwork, max_pieces):
    expected = reference_maximal_repeats(patchwork, 24)
    assert len(expected) > 100
    assert (
        collect_maximal_repeats(documents(spark, patchwork), 24, max_pieces) == expected
    )


def test_suffixes_with_common_prefix_can_span_tasks_and_blocks(spark):
    endings = ["".join(letters) for letters in product("ab", repeat=6)]
    rows = [
        (n, f"{n % 7}one opening that every document has{endings[n // 2]}")
        for n in range(2 * len(endings))
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_maximal_repeats(
            documents(spark, rows), 24, 16
        ) == reference_maximal_repeats(rows, 24)


def test_long_periodic_text_has_repeat_of_every_length(spark):
    # Materializing all suffixes of this text would take 20 GB.
    size = 200_000
    repeats = find_maximal_repeats(documents(spark, [(1, "x" * size)]))
    counts_df = repeats.groups.selectExpr("length", "last - first + 1 AS n_places")
    assert to_sorted_tuples(counts_df) == [
        (length, size - length + 1) for length in range(200, size)
    ]
    assert to_sorted_tuples(
        repeats.occurrences(f"length = {size - 2}"), "doc_id", "start"
    ) == [(1, 0), (1, 1), (1, 2)]


def test_near_duplicates_diverging_after_many_shared_segments(spark):
    rng = random.Random(15)
    original = "".join(rng.choices("abcd", k=330))
    excerpts = [original[start : start + 9] for start in range(322)]
    near_duplicates = [
        f"{original[:i]}!{original[i + 1 :]}"
        for i in (15, 16, 17, 150, 263, 264, 265, 320)
    ]
    rows = list(enumerate([original, original, *excerpts, *near_duplicates]))
    assert collect_maximal_repeats(
        documents(spark, rows), 8, 8000
    ) == reference_maximal_repeats(rows, 8)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(LEFT_DIVERSE, 1)), max_size=60),
    st.integers(1, 30),
)
def test_blockwise_scan_matches_single_pass_with_bounded_stacks(entries, block_size):
    nodes = [
        (rank, rank, *entry) for rank, entry in enumerate([(0, 0), *entries, (0, 0)])
    ]
    intervals, residual_nodes = [], []
    for block in batched(nodes, block_size):
        intervals += iter_maximal_intervals(block, stack := [])
        residual_nodes += stack
        assert len(stack) <= 2 * len({lcp for _, _, lcp, _ in block}) + 1
    assert sorted([*intervals, *iter_maximal_intervals(residual_nodes, [])]) == sorted(
        iter_maximal_intervals(nodes, [])
    )


def test_edge_case_rows_and_minimum_length_repeats(spark):
    rng = random.Random(14)
    at_threshold = random_text(rng, 60)[:200]
    too_short = random_text(rng, 60)[:199]
    split_text = random_text(rng, 40)
    long_text = random_text(rng, 40_000)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short}6",
        f"7{too_short}8",
    ]
    texts += [split_text, split_text[:150], split_text[150:], None, ""]
    rows = [
        *enumerate(texts),
        (20, long_text + long_text[60_000:140_000]),
        (None, at_threshold),
        (0, "same id, other text"),
    ]
    result = collect_removed_spans(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert result == reference_removed_spans(rows, 200)
    assert [doc_id for doc_id, _, spans, _ in result if spans] == [None, 0, 1, 20]


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    assert find_maximal_repeats(documents(spark, [])).occurrences().isEmpty()


def test_small_table_digests_match_reference(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    ]
    assert to_sorted_tuples(queries.without_repeats(spark, small_tables)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_removed_spans(rows, 200)
    ]
