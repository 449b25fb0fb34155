"""Pool-level analytics: fees, state, depth, flows and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.functions.wide_ints import Limbs
from swapbars.operators import bars
from swapbars.operators.trades import with_trade_date
from swapbars.scale.ordered import top_n_per_group, with_previous_row
from swapbars.scale.scratch import stage
from swapbars.schemas import CHAIN_ORDER, LOG_KEY, POOL_KEY, SERIES_KEY

FEE_DENOMINATOR = 1_000_000


def _filter_v3_trades(trades: DataFrame) -> DataFrame:
    return trades.filter("layout = 'v3'")


def _spot_price(sqrt_price_x96: str) -> str:
    """Return SQL that converts a v3 pool's fixed-point square-root price to decimal-adjusted token1 per token0."""
    return f"pow(double({sqrt_price_x96}) / pow(2, 96), 2) * pow(10, decimals0 - decimals1)"


def fee_tier_volumes(trades: DataFrame) -> DataFrame:
    """Compute volumes, fees on input amounts, and share of series volume per v3 pool and day."""
    input_volumes = {
        f"paid{i}": f"sum(if(startswith(in{i}, '-'), 0, volume{i}))" for i in "01"
    }
    keys = ["pool_address", "trade_date", *SERIES_KEY, "fee"]
    daily_totals = bars.summarize(
        with_trade_date(_filter_v3_trades(trades)),
        keys,
        bars.VOLUME_MEASURES,
        **input_volumes,
    )
    series_volume = F.sum("volume1").over(Window.partitionBy(*SERIES_KEY, "trade_date"))
    fee_cols = aliased_exprs(
        **{f"fees{i}": f"fee / {FEE_DENOMINATOR} * paid{i}" for i in "01"}
    )
    return daily_totals.select(
        *keys,
        *bars.VOLUME_MEASURES,
        *fee_cols,
        F.try_divide("volume1", series_volume).alias("volume_share"),
    )


def pool_state_bars(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Return the tick range and the state after the last trade, per v3 pool and bucket."""
    state_bars = bars.make_bars(
        _filter_v3_trades(trades),
        interval,
        ["n_trades"],
        by=(*POOL_KEY, "decimals0", "decimals1"),
        low_tick="min(tick)",
        high_tick="max(tick)",
        state="max_by(struct(tick, liquidity, sqrt_price_x96), position)",
    )
    close_cols = aliased_exprs(
        close_tick="state.tick",
        close_liquidity="state.liquidity",
        spot_price=_spot_price("state.sqrt_price_x96"),
    )
    return state_bars.select(
        *POOL_KEY, "start_ts", "n_trades", "low_tick", "high_tick", *close_cols
    )


def compute_slippage(trades: DataFrame) -> DataFrame:
    """Compare each v3 buy and sell with the pool's pre-trade spot price. A ``cost_ratio`` above 1 is a loss."""
    spot_after = aliased_exprs(spot=_spot_price("sqrt_price_x96"))
    spot_prices = _filter_v3_trades(trades).select(
        *POOL_KEY, *CHAIN_ORDER, "side", "price", "tick", *spot_after
    )
    with_previous = with_previous_row(
        spot_prices, POOL_KEY, CHAIN_ORDER, "spot", "tick"
    ).dropna(subset=["previous", "side"])
    spot_before = "nullif(previous.spot, 0)"
    return with_previous.select(
        *LOG_KEY,
        *POOL_KEY,
        "side",
        "price",
        *aliased_exprs(
            spot_before="previous.spot",
            cost_ratio=f"if(side = 'buy', price / {spot_before}, try_divide({spot_before}, price))",
            tick_move="tick - previous.tick",
        ),
    )


def estimate_price_impact(
    trades: DataFrame, max_gap_seconds: int = 300, min_observations: int = 5
) -> DataFrame:
    """Fit a least-squares regression of tick change on signed token1 trade size for each v3 pool."""
    trade_sizes = _filter_v3_trades(trades).selectExpr(
        *POOL_KEY, *CHAIN_ORDER, "block_ts", "tick", "decimals1", "double(amount1) AS x"
    )
    observations = (
        with_previous_row(trade_sizes, POOL_KEY, CHAIN_ORDER, "block_ts", "tick")
        .filter(
            f"{times.seconds_between('previous.block_ts', 'block_ts')} <= {max_gap_seconds}"
        )
        .withColumn("y", F.expr("tick - previous.tick"))
    )
    # Fit on raw amounts, whose squares neither overflow nor underflow, and rescale the slope afterwards.
    moments = observations.groupBy(*POOL_KEY, "decimals1").agg(
        *aliased_exprs(
            n_observations="count(*)",
            x_varies="min(x) < max(x)",
            y_varies="min(y) < max(y)",
            mean_x="avg(x)",
            mean_y="avg(y)",
            var_x="var_pop(x)",
            var_y="var_pop(y)",
            covariance="covar_pop(x, y)",
        )
    )
    raw_slope = "if(y_varies, try_divide(covariance, var_x), 0)"
    return moments.filter(f"n_observations >= {min_observations} AND x_varies").select(
        *POOL_KEY,
        "n_observations",
        *aliased_exprs(
            slope=f"{raw_slope} * pow(10, decimals1)",
            intercept=f"mean_y - {raw_slope} * mean_x",
            r_squared=f"if(y_varies, {raw_slope} * covariance / var_y, NULL)",
        ),
    )


def compute_cumulative_flows(swaps: DataFrame, interval: times.Interval) -> DataFrame:
    """Compute the exact net swap inflow and its running total per pool and bucket, in raw token units."""
    net_flows = swaps.withColumns(
        columns(
            **{
                f"net{i}": (Limbs.parse(f"in{i}") - Limbs.parse(f"out{i}")).packed()
                for i in "01"
            }
        )
    )
    sum_exprs = {
        f"sum{i}": Limbs.of(f"net{i}").each("sum({})".format).packed() for i in "01"
    }
    flow_bars = bars.make_bars(
        net_flows, interval, measures=(), by=POOL_KEY, n_swaps="count(*)", **sum_exprs
    )
    running_sum = "sum({}) OVER (PARTITION BY pool_address ORDER BY start_ts)".format
    totals = flow_bars.withColumns(
        columns(
            **{
                f"total{i}": Limbs.of(f"sum{i}").each(running_sum).packed()
                for i in "01"
            }
        )
    )
    limb_cols = {
        "net0": "sum0",
        "net1": "sum1",
        "running0": "total0",
        "running1": "total1",
    }
    string_exprs = {
        name: Limbs.of(packed_col).text() for name, packed_col in limb_cols.items()
    }
    return totals.select(
        *POOL_KEY, "start_ts", "n_swaps", *aliased_exprs(**string_exprs)
    )


def rank_top_pools(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top pools by trade count per DEX and day, with their previous-day rank among all of the DEX's pools.

    Ranking all of a DEX's pools would sort them in a single task. Instead, a top pool's previous rank is
    the number of pools that sorted at or before it, which takes ``top_n`` comparisons per pool.
    """
    group_keys = ["dex", "trade_date"]
    daily_totals = stage(
        bars.summarize(
            with_trade_date(trades),
            [*POOL_KEY, "trade_date", *SERIES_KEY],
            bars.VOLUME_MEASURES,
        )
    )
    top_pools = top_n_per_group(
        daily_totals,
        group_keys,
        [F.desc("n_trades"), "pool_address"],
        top_n,
        "pool_rank",
    )
    previous_day = daily_totals.selectExpr(
        "dex",
        "date_add(trade_date, 1) AS trade_date",
        "struct(-n_trades AS fewer, pool_address) AS standing",
    )
    top_pool_sort_keys = previous_day.selectExpr(
        *group_keys, "standing.pool_address", "standing AS own"
    ).join(top_pools, [*group_keys, *POOL_KEY], "left_semi")
    previous_ranks = (
        previous_day.join(top_pool_sort_keys, group_keys)
        .groupBy(*group_keys, *POOL_KEY)
        .agg(*aliased_exprs(previous_rank="count_if(standing <= own)"))
    )
    return top_pools.join(previous_ranks, [*group_keys, *POOL_KEY], "left")
