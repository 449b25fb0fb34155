"""Tests that the sharded model matches a reference model and the filter uses per-language quantile thresholds."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from swapbars.llm import arrays, packed, queries
from swapbars.llm.frames import read_table
from swapbars.llm.kneser_ney import train_trigram_model
from swapbars.llm.perplexity import filter_by_perplexity, train_held_out_models
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, random_text, split_words

BOUNDARY = "<the boundary>"
UNKNOWN = "<an unknown word>"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], min_count: int = 2) -> None:
        word_counts = Counter(word for text in texts for word in split_words(text))
        self.vocabulary = {
            word for word, n in word_counts.items() if n >= min_count
        } | {BOUNDARY, UNKNOWN}
        self.n_unknown = len(set(word_counts) - self.vocabulary) + 1
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        for context_length in (2, 1, 0):
            n = Counter(counts.values())
            ratio = (
                n[1] / (n[1] + 2 * n[2]) if all(n[k] for k in (1, 2, 3, 4)) else None
            )
            estimated_discounts = (
                [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
                if ratio
                else [0]
            )
            self.discounts[context_length] = (
                [0, *estimated_discounts]
                if min(estimated_discounts) > 0
                else [0, 0.5, 1, 1.5]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_word_counts.values()),
                sum(
                    self.discounts[len(context)][min(count, 3)]
                    for count in next_word_counts.values()
                ),
            )
            for context, next_word_counts in self.followers.items()
        }

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            word if word in self.vocabulary else UNKNOWN for word in split_words(text)
        ]
        padded = [BOUNDARY, BOUNDARY, *words, BOUNDARY] if words else []
        return list(zip(padded, padded[1:], padded[2:]))

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / len(self.vocabulary)
        )
        next_word_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram) - 1]
        count, (total, discount_mass) = next_word_counts.get(
            ngram[-1], 0
        ), self.totals.get(ngram[:-1], (0, 0))
        return (
            (count - discounts[min(count, 3)] + discount_mass * lower_order_prob)
            / total
            if next_word_counts
            else lower_order_prob
        )

    def bits_per_word(self, text: str) -> float:
        probabilities = (
            self.chance(ngram) / (self.n_unknown if ngram[2] == UNKNOWN else 1)
            for ngram in self.trigrams(text)
        )
        return -statistics.fmean(map(math.log2, probabilities))


def skewed_texts(rng: random.Random, n_texts: int) -> list[str]:
    """Generate texts in which a single word accounts for about a third of all tokens."""
    sizes = (rng.randint(1, 60) for _ in range(n_texts))
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(size))
        for size in sizes
    ]


@pytest.fixture(scope="module")
def trusted() -> list[str | None]:
    return [*skewed_texts(random.Random(17), 150), None, ""]


@pytest.fixture(scope="module")
def model(spark, trusted):
    return train_trigram_model(documents(spark, enumerate(trusted)), shard_words=300)


def test_reference_model_probabilities_sum_to_one(trusted):
    reference_model = ReferenceKneserNeyModel(trusted)
    for context in [(BOUNDARY, BOUNDARY), ("w1", "w1"), ("w9", UNKNOWN)]:
        assert sum(
            reference_model.chance((*context, word))
            for word in reference_model.vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(("waves", "task_bytes"), [(1, 1 << 30), (2, 100)])
def test_scores_match_reference_regardless_of_join_partitioning(
    spark, trusted, model, waves, task_bytes
):
    texts = [*skewed_texts(random.Random(18), 60), "never seen", *trusted[:5]]
    reference_model = ReferenceKneserNeyModel(trusted)
    keyed_df = documents(spark, enumerate(texts)).selectExpr("doc_id AS key", "text")
    scores = dict(to_sorted_tuples(model.score(keyed_df, waves, task_bytes)))
    assert scores == pytest.approx(
        {n: reference_model.bits_per_word(text) for n, text in enumerate(texts)},
        abs=1e-6,
    )


def test_held_out_models_exclude_scored_text_and_its_duplicates_from_training(
    spark, trusted
):
    docs_df = documents(spark, enumerate([*trusted, *trusted[:20]])).selectExpr(
        "doc_id AS key", "text"
    )
    rows = to_sorted_tuples(
        docs_df.filter("text != ''").selectExpr(
            "key", "text", "pmod(xxhash64(text), 2) AS fold"
        )
    )
    reference_models = [
        ReferenceKneserNeyModel(
            [text for _, text, fold in rows if fold != held_out_fold]
        )
        for held_out_fold in range(2)
    ]
    expected = {
        key: reference_models[fold].bits_per_word(text) for key, text, fold in rows
    }
    assert dict(
        to_sorted_tuples(train_held_out_models(docs_df).score(docs_df))
    ) == pytest.approx(expected, abs=1e-6)


def test_frequent_word_is_distributed_across_shards(model):
    assert model.shares.max() < 0.25


@pytest.mark.parametrize(("min_count", "n_broadcast"), [(2, 0), (2, 20), (9, 1000)])
def test_vocabulary_depends_on_min_count_not_broadcast_size(
    spark, trusted, min_count, n_broadcast
):
    texts = [*trusted[:150], *skewed_texts(random.Random(20), 30)]
    reference_model = ReferenceKneserNeyModel(trusted, min_count)
    model = train_trigram_model(
        documents(spark, enumerate(trusted)), min_count, n_broadcast
    )
    scores = to_sorted_tuples(
        model.score(
            documents(spark, enumerate(texts)).selectExpr("doc_id AS key", "text"),
            waves=1,
        )
    )
    assert [bits for _, bits in scores] == pytest.approx(
        list(map(reference_model.bits_per_word, texts)), abs=1e-6
    )
    assert len(model.common.value["head"]) <= n_broadcast


def test_trigrams_with_large_ids_are_counted_and_packed_exactly():
    trigrams = np.random.default_rng(21).choice(
        [0, 1, 1 << 21, (1 << 21) + 1, 1 << 32, 1 << 40], (2000, 3)
    )
    keys, counts = arrays.count_unique_rows(trigrams)
    keys, counts = packed.sum_entries(
        map(packed.entries, packed.hash_partition(keys, counts, 5).to_pylist())
    )
    assert list(zip(map(tuple, keys), counts)) == sorted(
        Counter(map(tuple, trigrams)).items()
    )


def test_filter_uses_per_language_thresholds_and_handles_edge_cases(spark, model):
    rng = random.Random(19)
    rows = [(n, f"{'w1 ' * 20}{random_text(rng, n)}", "plain") for n in range(10)]
    rows += [(n, f"{'w1 ' * 20}{random_text(rng, 2 * n)}", None) for n in range(10, 20)]
    rows += [
        (20, "w1 w2", "tied"),
        (20, "w1 w2", "tied"),
        (21, "w1 w2", "tied"),
        (None, "w1 " * 2_000_000, "long"),
    ]
    rows += [(30, None, "plain"), (31, " ", "mute")]
    results = to_dicts(filter_by_perplexity(documents(spark, rows), model, 0.7))
    assert sorted(row["doc_id"] for row in results if not row["kept"]) == [
        7,
        8,
        9,
        17,
        18,
        19,
        30,
        31,
    ]
    assert sorted(row["doc_id"] for row in results if row["perplexity"] is None) == [
        30,
        31,
    ]
    assert len(results) == len(rows)


def test_handles_empty_scoring_or_training_input(spark, model):
    assert filter_by_perplexity(documents(spark, []), model).isEmpty()
    empty_model = train_trigram_model(documents(spark, []))
    result_df = filter_by_perplexity(
        documents(spark, [(1, "a"), (2, "b c")]), empty_model
    )
    assert to_sorted_tuples(result_df, "perplexity", "kept") == [(2.0, True)] * 2


def test_query_results_match_reference_models(spark, plain_or_odd_tables):
    docs_df, labels_df = (
        read_table(spark, plain_or_odd_tables, name) for name in ("documents", "labels")
    )
    trusted_ids = {
        row["doc_id"]
        for row in to_dicts(labels_df)
        if row["quality"] == 1 and row["toxic"] != 1
    } - {None}
    rows = to_sorted_tuples(
        docs_df.selectExpr(
            "doc_id", "lang", "text", "pmod(xxhash64(coalesce(text, '')), 2) AS fold"
        )
    )
    training_rows = [
        (text, fold) for doc_id, _, text, fold in rows if doc_id in trusted_ids
    ]
    reference_models = [
        ReferenceKneserNeyModel(
            [text for text, fold in training_rows if fold != held_out_fold]
        )
        for held_out_fold in range(2)
    ]
    scores = [
        reference_models[fold].bits_per_word(text) if split_words(text) else None
        for *_, text, fold in rows
    ]

    def compute_threshold(lang: str | None) -> float:
        sorted_scores = sorted(
            bits
            for row, bits in zip(rows, scores)
            if row[1] == lang and bits is not None
        )
        return (
            math.ceil(sorted_scores[math.ceil(9 * len(sorted_scores) / 10) - 1] * 1024)
            / 1024
        )

    expected = sort_rows(
        (
            doc_id,
            lang,
            bits is not None and bits <= compute_threshold(lang),
            bits and 2**bits,
        )
        for (doc_id, lang, *_), bits in zip(rows, scores)
    )
    actual = to_sorted_tuples(
        queries.perplexity_verdicts(spark, plain_or_odd_tables),
        "doc_id",
        "lang",
        "kept",
        "perplexity",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    actual_perplexities, expected_perplexities = (
        np.array([row[3] for row in table], float) for table in (actual, expected)
    )
    np.testing.assert_allclose(
        actual_perplexities, expected_perplexities, rtol=1e-5, equal_nan=True
    )


def test_filter_drops_mostly_low_quality_sample_documents(
    spark, sample_tables, sample_documents, sample_labels
):
    result_df = queries.perplexity_verdicts(spark, sample_tables)
    kept_by_doc, perplexities = (
        dict(to_sorted_tuples(result_df, "doc_id", column))
        for column in ("kept", "perplexity")
    )
    unseen_prose_kept = [
        kept_by_doc[doc_id]
        for doc_id, label in sample_labels.items()
        if label["quality"] and label["toxic"]
    ]
    low_quality_kept = [
        kept_by_doc[doc_id]
        for doc_id, label in sample_labels.items()
        if not label["quality"]
    ]
    assert len(kept_by_doc) == len(sample_documents)
    assert (
        statistics.fmean(unseen_prose_kept) > 0.95
        and statistics.fmean(low_quality_kept) < 0.4
    )

    high_quality_scores = [
        (label["toxic"], perplexities[doc_id])
        for doc_id, label in sample_labels.items()
        if label["quality"]
    ]
    training_median, unseen_median = (
        statistics.median(
            score for toxic, score in high_quality_scores if toxic == flag
        )
        for flag in (0, 1)
    )
    assert 0.5 < training_median / unseen_median < 2
