"""Queries that compare DEXes, pairs, pools and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.analytics import estimates, liquidity, markets, prices
from swapbars.analytics.indicators import get_close_prices
from swapbars.layouts import V3
from swapbars.operators.bars import VOLUME_MEASURES
from swapbars.sources.warehouse import Warehouse


def dollar_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored trade with its dollar value at execution time."""
    return prices.dollar_volumes(Warehouse(spark, sf_dir).stored_trades())


def volume_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each pair's daily volume into 1% price buckets."""
    return prices.volume_profile(Warehouse(spark, sf_dir).stored_trades())


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trades whose price deviates from the pair's hourly median by more than 10%."""
    return prices.price_outliers(Warehouse(spark, sf_dir).stored_trades())


def rolling_day_ticker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each pair's rolling 24-hour ticker at the end of every hour with trades."""
    return markets.compute_rolling_ticker(Warehouse(spark, sf_dir).stored_trades())


def cross_dex_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the spread in each pair's close price across DEXes per 5-minute interval."""
    return markets.cross_dex_spreads(
        get_close_prices(Warehouse(spark, sf_dir).stored_trades(), "5min")
    )


def dex_market_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank DEXes by daily and overall market share."""
    return markets.dex_market_share(Warehouse(spark, sf_dir).stored_trades())


def return_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation and beta of each pair's hourly returns against the most active pair."""
    return markets.return_correlations(Warehouse(spark, sf_dir).stored_trades())


def largest_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's 100 largest trades against a stablecoin."""
    return markets.largest_trades(Warehouse(spark, sf_dir).log_trades())


def token_daily_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each token's daily trading activity across all pools and DEXes."""
    warehouse = Warehouse(spark, sf_dir)
    symbols = warehouse.table("tokens").selectExpr("address AS token", "symbol")
    daily_volumes = markets.token_daily_volumes(warehouse.log_trades()).join(
        symbols, "token", "left"
    )
    return daily_volumes.select(
        "token",
        "trade_date",
        "symbol",
        "n_trades",
        "n_pools",
        "n_traders",
        "volume",
        "bought",
        "sold",
    )


def approx_trade_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles for each series."""
    return estimates.trade_size_quantiles(Warehouse(spark, sf_dir).stored_trades())


def top_pools_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each DEX's ten most active pools per day, with their rank on the previous day."""
    warehouse = Warehouse(spark, sf_dir)
    top_pools = warehouse.with_symbols(
        liquidity.rank_top_pools(warehouse.stored_trades())
    )
    return top_pools.select(
        "dex",
        "trade_date",
        "pool_rank",
        "pool_address",
        "symbol0",
        "symbol1",
        *VOLUME_MEASURES,
        "previous_rank",
    )


def fee_tier_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each series' daily volume by fee tier, with the fees earned by each pool."""
    return liquidity.fee_tier_volumes(Warehouse(spark, sf_dir).stored_trades())


def pool_state_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each v3 pool's hourly spot price, tick range and liquidity."""
    return liquidity.pool_state_bars(_load_v3_log_trades(spark, sf_dir), "1H")


def swap_slippage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each v3 swap's execution price with the pool's pre-swap spot price."""
    return liquidity.compute_slippage(_load_v3_log_trades(spark, sf_dir))


def fit_price_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each v3 pool's price impact as a function of swap size."""
    return liquidity.estimate_price_impact(_load_v3_log_trades(spark, sf_dir))


def pool_running_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each pool's exact cumulative token flows from swaps, by hour."""
    return liquidity.compute_cumulative_flows(
        Warehouse(spark, sf_dir).timed_log_swaps(), "1H"
    )


def _load_v3_log_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Warehouse(spark, sf_dir, layouts=[V3]).log_trades()
