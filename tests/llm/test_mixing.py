"""Tests that source mixing meets its targets and samples documents in hash order."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from swapbars.llm import mixing, queries
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import documents, split_words


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Cap each target at three times its source size and redistribute the excess until all targets fit."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (budget - sum(capped.values()))
            * uncapped_weights[source]
            / sum(uncapped_weights.values())
            for source in uncapped_weights
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sample_table_mix_matches_sort_based_reference(
    spark, sample_tables, sample_documents
):
    sizes = Counter()
    for row in sample_documents:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(
        sizes,
        {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))},
        sizes.total(),
    )
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    sampling_hashes = dict(
        to_sorted_tuples(
            docs_df.select(
                "doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("draw")
            )
        )
    )

    rows_by_source = defaultdict(list)
    for row in sorted(
        to_dicts(queries.source_mix(spark, sample_tables)),
        key=lambda row: sampling_hashes[row["doc_id"]] % 2**64,
    ):
        rows_by_source[row["source"]].append(row)
    assert sum(map(len, rows_by_source.values())) == len(sample_documents)
    for source, rows in rows_by_source.items():
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        cumulative_sizes = accumulate([row["size"] for row in rows] * 3, initial=0)
        assert sum(row["taken"] for row in rows) == min(
            cumulative_sizes, key=lambda n_words: abs(n_words - targets[source])
        )
        assert [row["copies"] for row in rows] == sorted(
            (row["copies"] for row in rows), reverse=True
        )


def test_iteratively_redistributes_excess_budget_from_small_sources(spark):
    sizes = {"Z": 400, "a": 10, "b": 0, "é": 45, "😀": 900, None: 130}
    rows = [
        (n, "w " * 5, None, source)
        for source, size in sizes.items()
        for n in range(size // 5)
    ]
    rows += [(None, None, None, "b"), (1, "", None, "b"), (1, " \n", None, None)]
    plan_df = mixing.plan_mix(documents(spark, rows), mixing.cyclic_weights(1, 2, 3))
    expected = reference_targets(
        sizes, dict(zip(sizes, [1, 2, 3, 1, 2, 3])), sum(sizes.values())
    )
    totals = to_sorted_tuples(
        plan_df.groupBy("source", "target").agg(
            F.sum("taken"), F.max("copies"), F.count("*")
        )
    )
    assert {source: target for source, target, *_ in totals} == pytest.approx(expected)
    assert all(
        abs(taken - target) <= 2.5 and copies <= 3
        for _, target, taken, copies, _ in totals
    )
    assert sum(row[-1] for row in totals) == len(rows)


def test_smaller_budgets_select_subsets_and_mix_matches_plan(spark, either_strategy):
    rng = random.Random(1)
    rows = [
        (
            n,
            "w " * rng.randrange(30),
            None,
            rng.choice(["web", "web", "books", "spam", None]),
        )
        for n in range(300)
    ]
    docs_df = documents(
        spark, [*rows, *rows[:20], (300, "long " * 200_000, None, "spam")]
    )
    weights = mixing.named_weights({"web": 1, "books": 2, None: 1})
    copies_by_budget = defaultdict(Counter)
    for row in to_dicts(mixing.plan_mix(docs_df, weights, budgets=(0.002, 0.02, 9))):
        copies_by_budget[row["budget"]][row["doc_id"], row["source"]] += row["copies"]
    assert (
        Counter()
        < copies_by_budget[0.002]
        < copies_by_budget[0.02]
        < copies_by_budget[9]
    )
    assert copies_by_budget[9] == Counter(
        (row[0], row[3]) for row in (rows + rows[:20]) * 3 if row[3] != "spam"
    )

    mixed_df = mixing.mix_sources(docs_df, weights, budget=0.02)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(to_sorted_tuples(mixed_df, "doc_id", "source"))
        == copies_by_budget[0.02]
    )


def test_empty_input_returns_empty_mix(spark):
    assert mixing.plan_mix(documents(spark, []), queries.SOURCE_WEIGHTS).isEmpty()
    assert mixing.mix_sources(documents(spark, []), queries.SOURCE_WEIGHTS).isEmpty()
