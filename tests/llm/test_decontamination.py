"""Tests that retrieval has full recall above its threshold and that leak detection reports no false positives."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from swapbars.llm import queries, wand
from swapbars.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    split_question_answer,
    compute_bm25_postings,
)
from tests.chains import frame
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import documents, random_text

ITEM_SCHEMA = "item_id LONG, question STRING, answer STRING"


def get_leaked_items(result_df) -> dict:
    return {
        row["doc_id"]: [leak["item_id"] for leak in row["leaks"]]
        for row in to_dicts(result_df)
        if row["contaminated"]
    }


def count_shared_words(part: str, text: str) -> int:
    words = part.split()
    ngram_size = min(4, len(words))
    match_starts = [
        start
        for start in range(len(words) - ngram_size + 1)
        if f" {' '.join(words[start : start + ngram_size])} " in f" {text} "
    ]
    return len(
        {start + offset for start in match_starts for offset in range(ngram_size)}
    )


@pytest.mark.parametrize("threshold", [1, 60, 150, 10_000])
def test_wand_search_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "_CELLS_AT_ONCE", 2000)
    rng = np.random.default_rng(15)
    impacts = rng.integers(1, 40, (50, 70)) * (
        rng.random((50, 70)) < np.linspace(0.9, 0.1, 50)[:, None]
    )
    query_term_mask = rng.random((200, 50)) < 0.15
    index = wand.build_index(*np.nonzero(impacts), impacts[impacts > 0])
    scores = query_term_mask @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        sorted(wand.search(index, *np.nonzero(query_term_mask), threshold)) == expected
    )


@pytest.mark.parametrize("max_index_words", [1_000_000, 300])
def test_detects_copies_at_any_offset_without_false_positives(spark, max_index_words):
    # The benchmark items and their perturbed copies are synthetic.
    rng = random.Random(16)
    items = [
        (n, random_text(rng, size), random_text(rng, size // 4))
        for n, size in enumerate([24, 200, 8, 30, 40, *[20] * 15])
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    perturbed_words = item_texts[4].split()
    perturbed_words[::9] = random_text(rng, len(perturbed_words[::9])).split()
    cases = {
        100: (item_texts[1], [1]),
        101: (item_texts[2].upper().replace(" ", ", “"), [2]),
        102: (" ".join(perturbed_words), [4]),
        103: (f"{item_texts[3]} {random_text(rng, 150_000)} {item_texts[0]}", [0, 3]),
        104: (items[3][1], [3]),
        105: (" ".join(reversed(item_texts[0].split())), []),
        106: (items[3][2], []),
        107: (items[2][1], []),
    }
    rows = [
        (n, f"{random_text(rng, n)} {item_texts[0]} {random_text(rng, n % 7)}")
        for n in range(100)
    ]
    rows += [
        (doc_id, f"{random_text(rng, 50)} {text} {random_text(rng, 50)}")
        for doc_id, (text, _) in cases.items()
    ]
    result_df = find_leaks(
        documents(spark, rows),
        frame(spark, ITEM_SCHEMA, items),
        DecontaminationConfig(max_index_words=max_index_words),
    )
    assert get_leaked_items(result_df) == dict.fromkeys(range(100), [0]) | {
        n: ids for n, (_, ids) in cases.items() if ids
    }


def test_partial_copy_detection_matches_brute_force_at_every_offset(spark):
    # The benchmark items and their excerpts are synthetic.
    rng = random.Random(23)
    items = [
        (0, random_text(rng, 100), random_text(rng, 28)),
        (1, random_text(rng, 90), "yes"),
    ]
    excerpts = []
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        for start in range(len(words)):
            excerpts += [words[start : start + size] for size in (11, 12, 13, 20)]
            excerpts.append(
                words[start : start + 4]
                + words[start + 35 : start + 39]
                + words[start + 70 : start + 74]
            )
            excerpts.append([*words[start : start + 11], "yes"])
    texts = [
        f"{random_text(rng, rng.randrange(150))} {' '.join(excerpt)} {random_text(rng, 40)}"
        for excerpt in excerpts
    ]

    expected = {
        doc_id: item_ids
        for doc_id, text in enumerate(texts)
        if (
            item_ids := [
                item_id
                for item_id, *parts in items
                if sum(count_shared_words(part, text) for part in parts) >= 12
            ]
        )
    }
    assert 0 < len(expected) < len(texts)
    assert (
        get_leaked_items(
            find_leaks(
                documents(spark, enumerate(texts)), frame(spark, ITEM_SCHEMA, items)
            )
        )
        == expected
    )


def test_thresholds_do_not_miss_leaks_of_short_or_repetitive_items(spark):
    # The benchmark items are synthetic and use a very small vocabulary.
    rng = random.Random(26)

    def make_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=n_words))

    def has_leaked(parts: list[str], text: str) -> bool:
        shared_counts = [count_shared_words(part, text) for part in parts]
        return sum(shared_counts) >= 12 or all(
            n / len(part.split()) >= 0.6
            for n, part in zip(shared_counts, parts)
            if part
        )

    items = [
        (
            n,
            make_repetitive_text(rng.choice([1, 2, 3, 5, 9, 15, 30])),
            make_repetitive_text(rng.choice([0, 1, 2, 3, 7])),
        )
        for n in range(60)
    ]
    texts = [make_repetitive_text(rng.randrange(40)) for _ in range(300)]
    leaks_per_doc = (
        [item_id for item_id, *parts in items if has_leaked(parts, text)]
        for text in texts
    )
    expected = {
        doc_id: item_ids for doc_id, item_ids in enumerate(leaks_per_doc) if item_ids
    }
    assert (
        get_leaked_items(
            find_leaks(
                documents(spark, enumerate(texts)), frame(spark, ITEM_SCHEMA, items)
            )
        )
        == expected
    )


def test_posting_weights_match_bm25(spark):
    items = [
        (0, "a b a b a c", "a b"),
        (1, "a b d", "yes"),
        (2, "b d e f g h i j k l", "yes"),
    ]
    item_term_freqs = [
        Counter(term for part in parts for term in [*pairwise(part.split())] or [part])
        for _, *parts in items
    ]
    doc_freqs = Counter(term for term_freqs in item_term_freqs for term in term_freqs)
    mean_length = sum(map(Counter.total, item_term_freqs)) / 3

    def compute_weight(term, term_freqs: Counter) -> float:
        idf = math.log(1 + (3 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * term_freqs[term]
            * 2.2
            / (
                term_freqs[term]
                + 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
            )
        )

    rows = (
        compute_bm25_postings(frame(spark, ITEM_SCHEMA, items))
        .orderBy("item_id")
        .collect()
    )
    for row, term_freqs in zip(rows, item_term_freqs, strict=True):
        assert sorted(posting.weight for posting in row.postings) == pytest.approx(
            sorted(compute_weight(term, term_freqs) for term in term_freqs)
        )
    # Six words of the last question form five bigrams. With the answer, the minimum score uses both shared terms.
    assert rows[2].threshold == pytest.approx(
        2 * compute_weight("yes", item_term_freqs[2])
        + 4 * compute_weight(("k", "l"), item_term_freqs[2])
    )


def test_only_retrieved_candidates_are_reported_as_leaks(spark):
    # The benchmark item is synthetic.
    words = random_text(random.Random(27), 60).split()
    docs_df = documents(spark, [(size, " ".join(words[:size])) for size in (12, 60)])
    items_df = frame(spark, ITEM_SCHEMA, [(0, " ".join(words), None)])
    for min_score, expected in ((1, {12, 60}), (3, {60}), (1000, set())):
        assert (
            get_leaked_items(
                find_leaks(
                    docs_df, items_df, DecontaminationConfig(min_score=min_score)
                )
            ).keys()
            == expected
        )


def test_handles_null_empty_duplicate_and_cjk_inputs(spark):
    question = "Which river runs through the old capital"
    cjk_text = "哪条河流经古都"
    rows = [
        (None, question),
        (1, None),
        (2, ""),
        (3, f"请问{cjk_text}呢"),
        (4, question),
        (4, question),
        (5, "river"),
    ]
    items = [
        (7, question, None),
        (7, question, None),
        (None, question, ""),
        (8, None, None),
        (9, None, cjk_text),
    ]
    docs_df = documents(spark, rows)
    result_df = find_leaks(docs_df, frame(spark, ITEM_SCHEMA, items))
    assert result_df.count() == len(rows) and get_leaked_items(result_df) == {
        None: [None, 7],
        3: [9],
        4: [None, 7],
    }
    assert tuple(result_df.filter("doc_id = 3").first().leaks[0]) == (9, 1.0, None, 1.0)
    clean_df = drop_contaminated(docs_df, frame(spark, ITEM_SCHEMA, items))
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,), (5,)]
    assert to_sorted_tuples(
        find_leaks(docs_df, frame(spark, ITEM_SCHEMA, [])), "kept"
    ) == [(True,)] * len(rows)
    assert find_leaks(documents(spark, []), frame(spark, ITEM_SCHEMA, items)).isEmpty()


def test_splits_question_and_answer_at_last_question_mark_or_by_length(spark):
    items_df = frame(
        spark,
        "item_id LONG, text STRING",
        enumerate(["A? B?\nC", "a b c d e f?", "one", "", None]),
    )
    expected = [
        (0, "A? B?", "\nC"),
        (1, "a b c d", "e f?"),
        (2, "one", ""),
        (3, "", ""),
        (4, None, None),
    ]
    assert to_sorted_tuples(split_question_answer(items_df)) == expected


def test_flags_sample_documents_iff_they_contain_benchmark_text(
    spark, sample_tables, sample_documents
):
    items = sorted(
        pq.read_table(f"{sample_tables}/benchmark.parquet").to_pylist(),
        key=lambda item: item["item_id"],
    )
    expected = {
        row["doc_id"]: item_ids
        for row in sample_documents
        if (
            item_ids := [
                item["item_id"]
                for item in items
                if item["text"].casefold() in row["text"].casefold()
            ]
        )
    }
    assert (
        expected
        and get_leaked_items(queries.benchmark_leaks(spark, sample_tables)) == expected
    )
