"""Technical indicators over each series' close prices. Empty buckets are skipped, and there is no look-ahead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.operators import bars
from swapbars.operators.trades import priced
from swapbars.schemas import SERIES_KEY

EPSILON = 1e-8
_TREND_COLUMNS = ("ema_fast", "ema_slow", "trend", "trend_signal")


def get_close_prices(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Return the close price per series and bucket, omitting buckets with no priced trades."""
    return bars.make_bars(priced(trades), interval, ["close"]).drop("end_ts")


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series and ``extra_keys``, ordered by bar start time."""
    return Window.partitionBy(*SERIES_KEY, *extra_keys).orderBy("start_ts")


def moving_average_bands(
    close_prices: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last ``length`` closes, +/- ``num_stddevs`` standard deviations."""
    rolling_window = series_window().rowsBetween(1 - length, 0)
    rolling_stats = close_prices.withColumns(
        {
            "n_bars": F.count("close").over(rolling_window),
            "average": F.avg("close").over(rolling_window),
            "_spread": F.stddev_pop("close").over(rolling_window),
        }
    )
    band_cols = columns(
        upper_band=f"average + {num_stddevs}D * _spread",
        lower_band=f"average - {num_stddevs}D * _spread",
    )
    return rolling_stats.withColumns(band_cols).drop("_spread")


def compute_trend_signals(
    close_prices: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    signal_span: int = 9,
) -> DataFrame:
    """Compute fast and slow EMAs of the close, their ratio ``trend``, and an EMA of that ratio as the signal line.

    An EMA is recursive and cannot be expressed as a window function, so each task streams over its sorted partition.
    """
    flagged = close_prices.withColumn(
        "_is_first", F.lag("start_ts").over(series_window()).isNull()
    )
    schema = flagged.withColumns(
        columns(**dict.fromkeys(_TREND_COLUMNS, "double(NULL)"))
    ).schema
    ema_fn = partial(
        _compute_ema_batches,
        weights=[2 / (span + 1) for span in (fast_span, slow_span, signal_span)],
    )
    return (
        flagged.sortWithinPartitions(*SERIES_KEY, "start_ts")
        .mapInArrow(ema_fn, schema)
        .drop("_is_first")
    )


def _compute_ema_batches(
    batches: Iterable[pa.RecordBatch], weights: list[float]
) -> Iterator[pa.RecordBatch]:
    fast_alpha, slow_alpha, signal_alpha = weights
    fast = slow = signal = np.ones(1)
    for batch in filter(len, batches):
        series_ids = np.cumsum(batch["_is_first"].to_numpy(zero_copy_only=False))
        close = batch["close"].to_numpy()
        fast = _exponential_moving_average(close, series_ids, fast_alpha, fast[-1])
        slow = _exponential_moving_average(close, series_ids, slow_alpha, slow[-1])
        trend = np.divide(fast, slow, out=np.ones(len(batch)), where=slow != 0)
        signal = _exponential_moving_average(
            trend, series_ids, signal_alpha, signal[-1]
        )
        for name, values in zip(_TREND_COLUMNS, (fast, slow, trend, signal)):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _exponential_moving_average(
    values: np.ndarray, series_ids: np.ndarray, alpha: float, previous_ema: float
) -> np.ndarray:
    """Compute the EMA per series. IDs must be ascending; ID 0 resumes the previous batch from ``previous_ema``."""
    grouped = pd.Series(np.append(previous_ema, values)).groupby(
        np.append(0, series_ids)
    )
    return grouped.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def compute_daily_risk(close_prices: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown (as a trough-to-peak ratio) per series and day."""
    daily_window = series_window("trade_date")
    with_history = close_prices.withColumn(
        "trade_date", F.expr(times.utc_date("start_ts"))
    ).withColumns(
        {
            "previous": F.lag("close").over(daily_window),
            "peak": F.max("close").over(daily_window),
        }
    )
    volatility = "sqrt(sum(pow(ln(try_divide(close, previous)), 2)))"
    daily_risk = with_history.groupBy(*SERIES_KEY, "trade_date").agg(
        *aliased_exprs(
            n_closes="count(*)",
            volatility=f"if({volatility} < {EPSILON}, 0, {volatility})",
            trough_ratio="min(try_divide(close, peak))",
        )
    )
    return daily_risk.where("n_closes >= 2")
