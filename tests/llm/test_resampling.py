"""Check resampling weights, scores and ranks against a pure-Python reference that uses a full sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from swapbars.llm import queries
from swapbars.llm.resampling import HashedNgramFeaturizer, importance_resample
from swapbars.llm.selection import select_kth_key
from tests.chains import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, random_text, read_sample_rows


def reference_sample(
    rows, target_texts, percent=25, min_words=20, max_ngram_size=2, n_buckets=10_000
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            words[i : i + size]
            for size in range(1, max_ngram_size + 1)
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_ngrams(text))
        for corpus in ([text for _, text in rows], target_texts)
    )
    smoothed_totals = (
        source_counts.total() + n_buckets,
        target_counts.total() + n_buckets,
    )
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * smoothed_totals[0]
                / ((source_counts[b] + 1) * smoothed_totals[1])
            )
        )
        for b in range(n_buckets)
    ]
    eligible, ineligible = [], []
    for doc_id, text in rows:
        doc_buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            len(doc_buckets), 1
        )
        hash_bits = int(
            hashlib.sha256(b"7" if doc_id is None else b"7:%d" % doc_id).hexdigest()[
                :8
            ],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((hash_bits + 0.5) / 2**32))
        )
        (eligible if len(tokenize(text)) >= min_words else ineligible).append(
            (doc_id, len(doc_buckets), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, -row[1]))
    sample_size = percent * len(eligible) // 100
    return sort_rows(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    )


def texts(spark, values):
    return frame(spark, "text STRING", [(value,) for value in values])


@pytest.mark.parametrize("n_pivots", [1, 32])
def test_quickselect_matches_full_sort(spark, n_pivots):
    rng = random.Random(33)
    keys = [
        [rng.randint(-5, 5), rng.randint(-(2**63), 2**63 - 1)] for _ in range(80)
    ] + [[0, 0]] * 40
    keys_df = frame(spark, "key ARRAY<LONG>", [(key,) for key in keys])
    first_tied_rank = sorted(keys).index([0, 0]) + 1
    for k in (
        1,
        first_tied_rank - 1,
        first_tied_rank,
        first_tied_rank + 39,
        first_tied_rank + 40,
        len(keys),
    ):
        assert select_kth_key(keys_df, k, n_pivots) == sorted(keys)[k - 1]
    with pytest.raises(IndexError):
        select_kth_key(keys_df, len(keys) + 1)


def test_sample_tables_match_reference(spark, plain_or_odd_tables):
    rows = read_sample_rows(plain_or_odd_tables, "documents", "doc_id", "text")
    expected = reference_sample(
        rows,
        [
            text
            for (text,) in read_sample_rows(plain_or_odd_tables, "benchmark", "text")
        ],
    )
    assert (
        to_sorted_tuples(queries.resampled_documents(spark, plain_or_odd_tables))
        == expected
    )


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_edge_case_rows_and_tied_scores(spark, percent):
    rng = random.Random(34)
    rows = (
        [(n, "the same words") for n in range(400)]
        + [(7, "the same words")] * 200
        + [(None, "É-é A_b😀 1")] * 2
    )
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (-4, "too short"),
        (-5, random_text(rng, 200_000)),
    ]
    target_texts = [None, "", "THE same É", random_text(rng, 50)]
    actual = to_sorted_tuples(
        importance_resample(
            documents(spark, rows),
            texts(spark, target_texts),
            percent,
            3,
            features=HashedNgramFeaturizer(3, 97),
        )
    )
    assert actual == reference_sample(rows, target_texts, percent, 3, 3, 97)
    assert len({score for *_, score, _ in actual}) < 400


def test_documents_similar_to_target_are_sampled_more_often(spark):
    rng = random.Random(35)
    target_alphabet = "la mé io"
    rows = [
        (n, random_text(rng, 40) if n % 4 else random_text(rng, 40, target_alphabet))
        for n in range(400)
    ]
    sampled_df = importance_resample(
        documents(spark, rows),
        texts(spark, [random_text(rng, 20_000, target_alphabet)]),
    ).filter("rank IS NOT NULL")
    assert (
        sum(doc_id % 4 == 0 for (doc_id,) in to_sorted_tuples(sampled_df, "doc_id"))
        > 60
    )


def test_empty_tables(spark):
    assert importance_resample(documents(spark, []), texts(spark, ["a"])).isEmpty()
    rows = [(1, "a b"), (2, "c")]
    assert to_sorted_tuples(
        importance_resample(documents(spark, rows), texts(spark, []), 50, 1)
    ) == reference_sample(rows, [], 50, 1)
