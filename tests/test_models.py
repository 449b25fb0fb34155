"""Models outperform naive baselines on held-out data and have no look-ahead bias."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest

from swapbars.functions import columns
from swapbars.models import activity, anomalies, direction, pool_clusters
from swapbars.operators import bars
from swapbars.queries import learning
from swapbars.sources.warehouse import Warehouse
from tests.chains import COIN, GEM, V3_DEAR_POOL, ChainBuilder, address, at
from tests.comparing import to_dicts, load_reference_rows, to_table, to_sorted_tuples

NOON = "timestamp'2026-03-01 12:00:00Z'"


def test_forecast_beats_previous_hour_and_zero_baselines(spark, sample_tables):
    result = to_table(learning.forecast_hourly_trades(spark, sample_tables))
    expected_counts = load_reference_rows(sample_tables, "hourly_trade_counts")
    assert sorted(result.drop("forecast").to_pylist(), key=str) == sorted(
        expected_counts, key=str
    )

    actual, forecast, previous = np.log1p(
        result.select(["n_trades", "forecast", "previous_trades"])
    ).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    mse = np.mean((forecast - actual) ** 2)
    assert mse <= 0.9 * np.mean((previous - actual) ** 2) and mse <= 0.95 * np.mean(
        actual**2
    )


def test_newly_trained_model_learns_constant_rate(spark, tmp_path):
    chain = ChainBuilder()
    for seconds in range(0, 30 * 3600, 1200):
        chain.stored(seconds, 1, -1)
    examples = activity.hourly_examples(
        chain.save(spark, tmp_path).stored_trades(), at(30 * 3600)
    )
    forecasts = [
        row["forecast"]
        for row in to_dicts(activity.forecast(activity.train(examples), examples))
    ]
    assert forecasts == pytest.approx([3] * 29)


def test_direction_model_beats_chance_baseline(spark, large_tables):
    result = to_table(learning.predict_bar_direction(spark, large_tables))
    expected_directions = load_reference_rows(large_tables, "bar_directions")
    assert sorted(result.drop("p_up").to_pylist(), key=str) == sorted(
        expected_directions, key=str
    )
    assert (
        np.mean((result["p_up"].to_numpy() - result["went_up"].to_numpy()) ** 2) < 0.25
    )


@pytest.mark.parametrize(
    "examples_of",
    [
        partial(activity.hourly_examples, until="2026-03-01 23:00"),
        partial(direction.bar_examples, interval="1H"),
    ],
    ids=["activity", "direction"],
)
def test_features_do_not_leak_current_or_future_bars(spark, small_tables, examples_of):
    trades = Warehouse(spark, small_tables).stored_trades()
    future_trades = trades.where(f"block_ts >= {NOON}").withColumns(
        columns(price="1e6 * price", side="'buy'")
    )
    perturbed_trades = (
        trades.where(f"block_ts < {NOON}")
        .unionByName(future_trades)
        .unionByName(future_trades)
    )
    features = [
        sorted(
            (*row[:4], list(row.features))
            for row in examples.where(f"start_ts <= {NOON}").collect()
        )
        for examples in map(examples_of, (trades, perturbed_trades))
    ]
    assert features[0] and [row[:4] for row in features[0]] == [
        row[:4] for row in features[1]
    ]
    np.testing.assert_allclose(
        [row[4] for row in features[0]], [row[4] for row in features[1]], atol=1e-9
    )


def test_clusters_are_compact_and_nonempty(spark, sample_tables):
    result = to_table(learning.cluster_pools(spark, sample_tables))
    expected_features = load_reference_rows(sample_tables, "pool_traits")
    assert sorted(result.drop("cluster").to_pylist(), key=str) == sorted(
        expected_features, key=str
    )

    pools = result.to_pandas()
    points = np.column_stack(
        [
            np.log(pools.n_trades),
            np.log(pools.active_hours),
            pools.buy_share,
            pools.peak_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pools.cluster) == set(range(5))
    centroids = np.array(
        [points[pools.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pools)), pools.cluster]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert assigned_distances.sum() <= 0.5 * (points**2).sum()


def test_distinct_pools_get_separate_clusters_when_fewer_than_k(spark, tmp_path):
    chain = ChainBuilder()
    chain.stored(1, 1, -1)
    chain.stored(1, -1, 1, V3_DEAR_POOL)
    assert to_sorted_tuples(
        pool_clusters.cluster_pools(chain.save(spark, tmp_path).stored_trades()),
        "cluster",
    ) == [(0,), (1,)]


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(8)
    chain = ChainBuilder()
    price = 1e6
    events = {40: ("pump", 1.5, 30), 90: ("drain", 0.4, 30), 150: ("surge", 1.0, 5000)}
    for bar in range(200):
        _, price_factor, volume_factor = events.get(bar, (None, 1.0, 1))
        price *= price_factor * (1 + rng.gauss(0, 0.002))
        quantity = volume_factor * rng.randint(500, 1500)
        chain.stored(bar * 300, quantity, -int(quantity * price))
    chain.stored(200 * 300, 1, -int(price / 3))
    chain.stored(201 * 300, 1000, -int(1000 * price))
    events[200] = ("dust", None, None)
    scored = to_dicts(
        anomalies.score_bars(chain.save(spark, tmp_path).stored_trades(), "5min")
    )
    flagged = {row["start_ts"]: row["kind"] for row in scored if row["kind"]}
    assert len(scored) == 202
    assert flagged == {at(bar * 300): kind for bar, (kind, _, _) in events.items()}


def test_flags_one_sided_drain_and_crash_in_short_series(spark, tmp_path):
    rng = random.Random(3)
    chain = ChainBuilder()
    new_pool = address(0xB1)
    chain.add_pool(new_pool, "three", COIN, GEM)
    for bar in range(60):
        quantity = rng.randint(500, 1500)
        chain.stored(
            bar * 300,
            *(
                (0, -(10**12))
                if bar == 30
                else (quantity, -quantity * rng.randint(995, 1005))
            ),
        )
    chain.stored(0, 1000, -1_000_000, new_pool)
    chain.stored(300, 1000, -1000, new_pool)
    scored = learning.score_unusual_bars(spark, chain.save(spark, tmp_path).folder)
    assert to_sorted_tuples(scored.where("kind IS NOT NULL"), "start_ts", "kind") == [
        (at(300), "drain"),
        (at(9000), "drain"),
    ]


def test_every_bar_has_a_score_and_few_are_flagged(spark, large_tables):
    scored = to_table(learning.score_unusual_bars(spark, large_tables))
    assert (
        len(scored)
        == bars.make_bars(
            Warehouse(spark, large_tables).stored_trades(), "5min", ["n_trades"]
        ).count()
    )
    assert np.isfinite(scored["score"]).all() and scored[
        "kind"
    ].null_count > 0.95 * len(scored)
