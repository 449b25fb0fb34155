"""Counts and quantiles in bounded memory, using sketches and map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swapbars.functions import aliased_exprs
from swapbars.operators import bars
from swapbars.operators.trades import with_trade_date
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.scratch import stage
from swapbars.schemas import SERIES_KEY

# 2^15 HLL registers give a standard error of about 0.6%; low-cardinality sketches stay small and nearly exact.
_LOG2_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def distinct_traders(timed_swaps: DataFrame) -> DataFrame:
    """Estimate distinct traders per series and day, and overall (null ``trade_date``) by merging daily HLL sketches."""
    swaps = with_trade_date(timed_swaps.filter("trader IS NOT NULL"))
    daily_sketches = swaps.groupBy(*SERIES_KEY, "trade_date").agg(
        *aliased_exprs(
            n_swaps="count(*)", sketch=f"hll_sketch_agg(trader, {_LOG2_REGISTERS})"
        )
    )
    grouped = daily_sketches.groupingSets(
        [[*SERIES_KEY, "trade_date"], list(SERIES_KEY)], *SERIES_KEY, "trade_date"
    )
    return grouped.agg(
        *aliased_exprs(
            n_swaps="sum(n_swaps)",
            approx_traders="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive ``volume1`` per series."""
    size_expr = "nullif(volume1, 0)"
    summary = bars.summarize(
        trades,
        SERIES_KEY,
        measures=(),
        n_trades=f"count({size_expr})",
        quantiles=f"percentile_approx({size_expr}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    quantile_cols = aliased_exprs(
        p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    )
    return summary.filter("n_trades > 0").select(
        *SERIES_KEY, "n_trades", *quantile_cols
    )


def find_heavy_hitters(swaps: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the traders who are the recipient of at least ``1 / one_in`` of a DEX's swaps.

    Map-side partial aggregation handles the skew from hot keys such as routers, so the counts are exact.
    """
    counts = stage(
        swaps.filter("trader IS NOT NULL")
        .groupBy("dex", "trader")
        .agg(*aliased_exprs(approx_swaps="count(*)"))
    )
    dex_totals = counts.groupBy("dex").agg(
        *aliased_exprs(dex_swaps="sum(approx_swaps)")
    )
    heavy_hitters = join_group_aggregates(counts, dex_totals, ["dex"]).filter(
        f"approx_swaps * {one_in} >= dex_swaps"
    )
    return heavy_hitters.select("dex", "trader", "dex_swaps", "approx_swaps")
