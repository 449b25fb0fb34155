"""Queries for bars, candles and the indicators built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.analytics import indicators, prices
from swapbars.operators import bars, blocks
from swapbars.queries.common import (
    REPORTING_PERIOD,
    create_temp_stores,
    round_trip_parquet,
)
from swapbars.schemas import PAIR_KEY
from swapbars.sources.warehouse import Warehouse

_CANDLE_MEASURES = ("n_trades", *bars.OHLC, "volume0", "volume1")


def candles_from_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 5-minute candles directly from raw logs, restricted to the reporting period."""
    warehouse = Warehouse(spark, sf_dir)
    period_warehouse = warehouse.only_blocks(
        blocks.block_range(warehouse.table("chain_blocks"), *REPORTING_PERIOD)
    )
    candles = bars.make_bars(
        blocks.filter_time_range(period_warehouse.log_trades(), *REPORTING_PERIOD),
        "5min",
        _CANDLE_MEASURES,
    )
    return round_trip_parquet(candles, create_temp_stores(spark), "candles")


def multi_interval_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 1-minute, hourly and daily candles with digests, and write them partitioned by interval."""
    trades = Warehouse(spark, sf_dir).stored_trades()
    candles = bars.make_multi_interval_bars(
        trades, ("1min", "1H", "1D"), (*_CANDLE_MEASURES, "digest")
    )
    return round_trip_parquet(
        candles, create_temp_stores(spark), "candles", "interval_seconds"
    )


def day_anchored_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 7-minute bars aligned to midnight of each series' first trading day."""
    return bars.day_anchored_bars(
        Warehouse(spark, sf_dir).stored_trades(),
        "7min",
        (*bars.VOLUME_MEASURES, "digest"),
    )


def consolidate_dex_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 5-minute bars per token pair, aggregated across all dexes."""
    market_bars = bars.make_market_bars(
        Warehouse(spark, sf_dir).stored_trades(), "5min"
    )
    return market_bars.select(
        *PAIR_KEY, "start_ts", "n_dexes", *bars.VOLUME_MEASURES, "mean_price", "digest"
    )


def stable_quoted_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 5-minute price bars quoted in the stablecoin, whether it is ``token0`` or ``token1``."""
    return prices.stable_quoted_bars(
        Warehouse(spark, sf_dir).stored_trades(), "5min"
    ).drop("end_ts")


def filled_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build hourly candles, forward-filling the last close through hours with no trades."""
    candles = prices.filled_candles(Warehouse(spark, sf_dir).stored_trades(), "1H")
    return candles.drop("end_ts").withColumnRenamed("idle", "hours_idle")


def vwap_flow_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 15-minute bars with VWAP and buy/sell counts and volumes."""
    measures = ("n_trades", "vwap", "n_buys", "n_sells", "buy_volume0", "sell_volume0")
    return bars.make_bars(
        Warehouse(spark, sf_dir).stored_trades(), "15min", measures
    ).drop("end_ts")


def time_weighted_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each series' hourly time-weighted average price (TWAP), which is robust to brief spikes."""
    return prices.compute_twap(Warehouse(spark, sf_dir).stored_trades(), "1H")


def moving_average_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 20-bar moving average of 5-minute closes, with Bollinger Bands at two standard deviations."""
    return indicators.moving_average_bands(
        indicators.get_close_prices(Warehouse(spark, sf_dir).stored_trades(), "5min")
    )


def ema_trend_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fast and slow EMAs of hourly closes, their ratio and its signal line."""
    return indicators.compute_trend_signals(
        indicators.get_close_prices(Warehouse(spark, sf_dir).stored_trades(), "1H")
    )


def daily_volatility_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each series' daily realized volatility and maximum drawdown from 5-minute closes."""
    return indicators.compute_daily_risk(
        indicators.get_close_prices(Warehouse(spark, sf_dir).stored_trades(), "5min")
    )
