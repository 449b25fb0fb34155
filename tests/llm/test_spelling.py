"""Check that the gram index finds exactly the word pairs at edit distance 1. All misspellings are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from swapbars.llm.spelling import group_spelling_variants, extract_words
from swapbars.llm.variable_grams import (
    GramIndexConfig,
    max_affected_grams,
    decompose,
    find_frequent_grams,
    find_one_edit_pairs,
)
from tests.chains import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, read_sample_rows


def generate_single_edits(word: str, alphabet) -> set[str]:
    splits = [
        (word[:i], word[i + n_deleted :])
        for i in range(len(word) + 1)
        for n_deleted in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def reference_letter_runs(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(words, min_length: int = 6, min_count: int = 5) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def vocabulary(spark, words):
    return frame(spark, "word STRING", [(word,) for word in words])


def test_frequent_substrings_yield_longer_grams_than_rare_ones(spark):
    words = ["nation", "motion", "action", "potion", "quartz"]
    frequent_grams = find_frequent_grams(
        vocabulary(spark, words), 30, GramIndexConfig(max_frequency=3)
    )
    assert frequent_grams == {
        "t": 5,
        "i": 4,
        "o": 6,
        "n": 5,
        "ti": 4,
        "io": 4,
        "on": 4,
        "tio": 4,
        "ion": 4,
        "tion": 4,
    }
    grams = decompose("xtionoz", frequent_grams, 3)
    assert (
        grams == [(0, "x"), (1, "tio"), (2, "ion"), (4, "no"), (6, "z")]
        and max_affected_grams(grams) == 2
    )
    assert (
        len(
            find_frequent_grams(
                vocabulary(spark, words),
                30,
                GramIndexConfig(2, max_frequency=0, max_dictionary=15),
            )
        )
        <= 15
    )


@given(st.text("abc", min_size=2, max_size=12), st.lists(st.text("abc", max_size=6)))
def test_single_edit_respects_affected_gram_bound_and_preserves_a_gram(
    word, frequent_texts
):
    frequent_grams = {
        text[start:stop]: 1
        for text in frequent_texts
        for start in range(len(text))
        for stop in range(start + 1, len(text) + 1)
    }
    grams = decompose(word, frequent_grams, len(word) // 2)
    for variant in generate_single_edits(word, "abcd"):
        variant_grams, shift = decompose(variant, frequent_grams, len(word) // 2), len(
            variant
        ) - len(word)
        affected_starts = [
            start
            for start, text in grams
            if (start, text) not in variant_grams
            and (start + shift, text) not in variant_grams
        ]
        assert len(affected_starts) <= max_affected_grams(grams) < len(grams)


@pytest.mark.parametrize(
    "index",
    [
        GramIndexConfig(),
        GramIndexConfig(3, 2, tile_size=5),
        GramIndexConfig(max_dictionary=50),
    ],
)
def test_one_edit_pairs_match_brute_force(spark, index):
    rng, alphabet = random.Random(31), "ab😀é\n"
    words = {
        "".join(rng.choices(alphabet, [9, 5, 2, 1, 1], k=rng.randint(1, 14)))
        for _ in range(1500)
    }
    words |= {
        rng.choice(sorted(generate_single_edits(word, alphabet)))
        for word in sorted(words)
    } - {""}
    words |= {"aaaaa" + "".join(suffix) for suffix in product(alphabet, repeat=4)}
    words |= {
        "😀" * 70 + "".join(suffix)
        for size in range(4)
        for suffix in product("a😀\n", repeat=size)
    }
    pairs = find_one_edit_pairs(vocabulary(spark, [*words, "", None]), index).collect()
    expected = [
        [word, variant]
        for word in words
        for variant in generate_single_edits(word, alphabet) & words
        if word < variant
    ]
    assert sorted(sorted([left.word, right.word]) for left, right in pairs) == sorted(
        expected
    )


def test_variant_grouping_handles_ties_thresholds_and_transitive_forms(spark):
    counts = {
        "colour": 5,
        "colours": 25,
        "colourz": 25,
        "coloursy": 125,
        "xcoloursy": 625,
        "xcoloursyy": 3124,
    }
    words = [
        *Counter({**counts, "colous": 4, "color": 900, "lonely": 5}).elements(),
        *[None, ""] * 5,
    ]
    assert to_sorted_tuples(group_spelling_variants(vocabulary(spark, words))) == [
        ("colour", "colours", "xcoloursy", 5, 2, 25),
        ("colours", "coloursy", "xcoloursy", 25, 3, 125),
        ("coloursy", "xcoloursy", "xcoloursy", 125, 2, 625),
        ("colourz", None, "colourz", 25, 2, None),
        ("lonely", None, "lonely", 5, 0, None),
        ("xcoloursy", None, "xcoloursy", 625, 2, None),
        ("xcoloursyy", None, "xcoloursyy", 3124, 1, None),
    ]
    with pytest.raises(ValueError, match="min_ratio"):
        group_spelling_variants(vocabulary(spark, words), min_ratio=1)


def test_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(32).choices("abcdé", k=100_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCOLES, Écoles; écoles3ÉcoleS"),
        *[(3, f"{long_word} Écoles")] * 5,
        (4, long_word[1:]),
    ]
    actual = to_sorted_tuples(
        group_spelling_variants(extract_words(documents(spark, rows)), min_count=1),
        "word",
        "form",
        "n",
    )
    assert actual == sorted(
        [
            (long_word, None, 5),
            (long_word[1:], long_word, 1),
            ("Écoles", None, 8),
            ("écoles", "Écoles", 1),
        ]
    )
    assert group_spelling_variants(extract_words(documents(spark, []))).isEmpty()


def test_sample_tables_match_reference(spark, plain_or_odd_tables):
    words = (
        word
        for (text,) in read_sample_rows(plain_or_odd_tables, "documents", "text")
        for word in reference_letter_runs(text)
    )
    variants_df = group_spelling_variants(
        extract_words(spark.read.parquet(f"{plain_or_odd_tables}/documents.parquet"))
    )
    assert to_sorted_tuples(variants_df) == reference_variants(words)
