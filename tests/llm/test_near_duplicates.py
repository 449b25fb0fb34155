"""Tests that near-duplicate groups match a brute-force comparison of all document pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from swapbars.llm import queries
from swapbars.llm.components import connected_components
from swapbars.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from swapbars.llm.sketches import SimilarityConfig, count_sketch_matches
from tests.chains import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, random_text, split_words


def brute_force_groups(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        size = min(similarity.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(size))))

    shingle_sets, groups = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and groups[a] != groups[b]
            and 100 * min_size >= similarity.percent * max_size
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= similarity.percent * (
                min_size + max_size - intersection_size
            ):
                groups = [
                    groups[a] if group == groups[b] else group for group in groups
                ]
    min_id_by_group = dict(
        sorted(
            ((group, row[0]) for group, row in zip(groups, rows) if row[0] is not None),
            reverse=True,
        )
    )
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min_id_by_group.get(group),
            doc_id == min_id_by_group.get(group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Generate a large group near the threshold, a chain of cumulative edits, and short or boilerplate-heavy texts."""
    rng = random.Random(10)
    base, chain_text, boilerplate = (
        random_text(rng, 200),
        random_text(rng, 150),
        random_text(rng, 100),
    )
    texts = [
        base,
        *(apply_random_edits(rng, base, rng.randrange(9)) for _ in range(120)),
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(40)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(4, 25))}" for _ in range(80)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 40)]
    texts += [" ".join(base.split()[:size]) for size in range(1, 30, 2)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(SimilarityConfig(3, 85), 768), (SimilarityConfig(), 25)],
)
def test_borderline_and_chained_groups_match_brute_force(
    spark, tangled, similarity, block_size
):
    expected = brute_force_groups(tangled, similarity)
    assert 20 < sum(kept for *_, kept in expected) < len(tangled) - 100
    assert (
        to_sorted_tuples(
            find_near_duplicates(documents(spark, tangled), similarity, block_size)
        )
        == expected
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_grouped(spark):
    long_text = random_text(random.Random(11), 200_000)
    similarity = SimilarityConfig(3, 85)
    shingle_counts = [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    boundary_texts = [
        " ".join(f"{letter}{n}" for n in range(size + 2))
        for letter, size in shingle_counts
    ]
    rows = [
        *enumerate(boundary_texts),
        (4, None),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Hi\tYOU"),
        (9, "hi you"),
        (10, "É"),
    ]
    rows += [
        (11, "é"),
        (12, long_text),
        (13, f"{long_text} more"),
        (14, "twice"),
        (14, "twice"),
        (15, "hi you"),
    ]
    rows += [(15, "another text"), (None, "hi you"), (None, "alone"), (4, None)]
    docs_df = documents(spark, rows)
    groups = to_sorted_tuples(find_near_duplicates(docs_df, similarity))
    assert groups == brute_force_groups(rows, similarity)
    assert [doc_id for doc_id, *_, kept in groups if not kept] == [None, 1, 9, 13, 15]

    deduplicated_df = drop_near_duplicates(docs_df, similarity)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
        12,
        14,
        15,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_table_groups_match_brute_force(spark, sample_tables, sample_documents):
    expected = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in sample_documents],
        SimilarityConfig(3, 85),
    )
    assert (
        to_sorted_tuples(queries.near_duplicate_groups(spark, sample_tables))
        == expected
    )


def test_sketch_estimate_uses_only_bottom_k_values_of_the_union():
    matches, sizes = count_sketch_matches(
        np.array([[1, 3, 5, 9]]), np.array([[2, 3, 5, 9]])
    )
    assert (matches.tolist(), sizes.tolist()) == ([2], [4])


def test_each_long_path_forms_one_component_regardless_of_node_order(spark):
    shuffled_nodes = random.Random(12).sample(range(1000, 1300), 300)
    edges_df = frame(
        spark,
        "a LONG, b LONG",
        [
            *pairwise(range(300)),
            *pairwise(shuffled_nodes),
            (7, 7),
            (1, 0),
            (5000, 5000),
        ],
    )
    assert to_sorted_tuples(connected_components(edges_df)) == [
        (root + n, root) for root in (0, 1000) for n in range(1, 300)
    ]
