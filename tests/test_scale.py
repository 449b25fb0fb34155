"""Tests that the skew-handling utilities return exact results and distribute work across tasks."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from swapbars.functions.wide_ints import Limbs
from swapbars.scale import scratch
from swapbars.scale.crowding import find_skewed_groups
from swapbars.scale.digests import aggregate_with_digest
from swapbars.scale.ordered import (
    WindowFrame,
    Last,
    Max,
    Min,
    OrderedGroups,
    Sum,
    WideSum,
    with_order_statistics,
)
from swapbars.session import MAX_LIST_ROWS, MAX_WINDOW_ROWS, temporary_defaults
from tests.chains import frame, sha256, tx
from tests.comparing import to_dicts, to_sorted_tuples

SIZES = {"hot": 400, "warm": 60, "small": 5, "single": 1}


@pytest.fixture
def groups() -> dict[str, list[int | None]]:
    rng = random.Random(11)
    values = {
        key: [rng.choice([None, rng.randint(-50, 50)]) for _ in range(size)]
        for key, size in SIZES.items()
    }
    values["hot"][100:300] = [None] * 200
    return values


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    random.Random(5).shuffle(records)
    return frame(spark, "key STRING, place INT, value BIGINT", records)


@pytest.fixture(params=[20, 1000], ids=["mixed", "whole"])
def limit(request, spark):
    with temporary_defaults(
        spark,
        dict.fromkeys([MAX_WINDOW_ROWS.key, MAX_LIST_ROWS.key], str(request.param)),
    ):
        yield request.param


def test_window_aggregates_match_python_reference(rows, groups, limit):
    wide_int_df = rows.withColumn(
        "wide",
        F.expr(Limbs.parse("concat(coalesce(value, 1), repeat('9', 70))").packed()),
    )
    aggregated = OrderedGroups.of(wide_int_df, ["key"], ["place"]).fold(
        total=Sum("value"),
        size=Sum("1", WindowFrame.WHOLE),
        previous=Last("value", WindowFrame.BEFORE),
        peak=Max("value"),
        lowest=Min("value", WindowFrame.WHOLE),
        exact=WideSum("wide"),
    )
    assert aggregated.is_sliced == (limit < SIZES["hot"])
    result = to_dicts(
        aggregated.rows.withColumn("exact", F.expr(Limbs.of("exact").text()))
    )
    assert len(result) == sum(SIZES.values())
    for row in result:
        values, position = groups[row["key"]], row["place"]
        preceding, running, full_group = (
            [v for v in values[:end] if v is not None]
            for end in (position, position + 1, None)
        )
        assert (row["total"], row["size"]) == (sum(running), len(values))
        assert row["previous"] == (preceding[-1] if preceding else None)
        assert (row["peak"], row["lowest"]) == (
            max(running, default=None),
            min(full_group, default=None),
        )
        assert row["exact"] == str(
            sum(
                int(f"{1 if v is None else v}{'9' * 70}")
                for v in values[: position + 1]
            )
        )


def test_skewed_group_is_split_into_slices(spark, rows):
    with temporary_defaults(spark, {MAX_WINDOW_ROWS.key: "100"}):
        slice_counts_df = (
            OrderedGroups.of(rows, ["key"], ["place"])
            .data.groupBy("key", "_slice")
            .count()
        )
    slice_sizes = to_sorted_tuples(slice_counts_df, "key", "count")
    assert [size for key, size in slice_sizes if key == "warm"] == [60]
    assert max(size for _, size in slice_sizes) < 150


def test_computes_order_statistics_from_histogram(spark, limit):
    weights = [(value * 7) % 5 + 1 for value in range(100)]
    histogram_df = frame(
        spark,
        "key INT, value INT, weight INT",
        [(1, v, w) for v, w in enumerate(weights)],
    )
    ordered_groups = OrderedGroups.of(histogram_df, ["key"], ["value"])
    stats_df = with_order_statistics(
        ordered_groups, "value", "weight", low="1", mid="n DIV 2", top="n"
    )
    median = next(
        value
        for value, cumulative in enumerate(accumulate(weights))
        if cumulative >= sum(weights) // 2
    )
    assert set(to_sorted_tuples(stats_df, "n", "low", "mid", "top")) == {
        (sum(weights), 0, median, 99)
    }


def test_digests_are_independent_of_strategy(spark, rows, limit):
    tx_hash_expr = "format_string('%064x', place % 150) AS tx_hash"
    trades_df = rows.selectExpr(
        "key", "struct(-place AS age) AS position", tx_hash_expr
    )
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        result = to_sorted_tuples(
            aggregate_with_digest(trades_df, ["key"], [F.count("*").alias("n")])
        )
    digest_inputs = {
        key: "".join(tx(position % 150) for position in reversed(range(size)))
        for key, size in SIZES.items()
    }
    assert result == sorted(
        (key, SIZES[key], sha256(text)) for key, text in digest_inputs.items()
    )


def test_find_skewed_groups_reports_only_groups_above_threshold(rows):
    assert find_skewed_groups(rows, ["key"], 400) is None
    assert set(
        to_sorted_tuples(
            rows.filter(find_skewed_groups(rows, ["key"], 59).condition), "key"
        )
    ) == {("hot",), ("warm",)}


def test_stage_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(checkpoint_dir in file for file in scratch.stage(rows).inputFiles())


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before_dir = Path(scratch.create_scratch_folder(spark, "kept"))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark, "passing"))
        assert scoped_dir.is_dir()
    after_dir = Path(scratch.create_scratch_folder(spark, "kept"))
    assert before_dir.is_dir() and after_dir.is_dir() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=stub_context
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(cluster_session, "stage")
