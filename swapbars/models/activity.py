"""Forecast each series' trade count one hour ahead."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.models.features import (
    OVER_PRECEDING_BARS,
    SERIES_WINDOW,
    earlier,
    to_feature_vector,
)
from swapbars.operators import bars
from swapbars.scale.scratch import stage
from swapbars.schemas import SERIES_KEY

_OUTPUT_COLUMNS = (*SERIES_KEY, "start_ts", "n_trades", "previous_trades")


def hourly_examples(trades: DataFrame, until: times.Instant) -> DataFrame:
    """Build one example per series and hour, from the hour after the series' first trade up to ``until``.

    Hours without trades are included. Counts are modelled as ``ln(1 + n)`` so that one model fits both
    high- and low-activity series.
    """
    end_ts_sql = f"timestamp_seconds({times.to_epoch_seconds(until)})"
    active_bars = stage(
        bars.make_bars(
            trades.filter(f"block_ts < {end_ts_sql}"), times.HOUR, ["n_trades"]
        )
    )
    end_sentinels = (
        active_bars.select(*SERIES_KEY)
        .distinct()
        .withColumn("start_ts", F.expr(end_ts_sql))
    )
    hourly_bars = (
        bars.forward_fill(
            active_bars.unionByName(end_sentinels, allowMissingColumns=True), times.HOUR
        )
        .filter(f"start_ts < {end_ts_sql}")
        .withColumn("n_trades", F.expr("if(idle = 0, n_trades, 0)"))
        .withColumn("label", F.log1p("n_trades"))
        .withColumns(
            columns(
                age=f"count(*) {OVER_PRECEDING_BARS}",
                total=f"coalesce(sum(label) {OVER_PRECEDING_BARS}, 0)",
            )
        )
    )
    baseline = _rolling_mean_sql(72)
    time_of_day = f"2 * pi() * unix_seconds(start_ts) / {times.DAY}"
    features = [
        *(earlier("label", lag) for lag in (1, 2, 24)),
        *(_rolling_mean_sql(window_hours) for window_hours in (6, 24)),
        baseline,
        f"{baseline} * sin({time_of_day})",
        f"{baseline} * cos({time_of_day})",
        f"pow({baseline}, 2)",
    ]
    examples = hourly_bars.select(
        *SERIES_KEY,
        "start_ts",
        "n_trades",
        "label",
        *aliased_exprs(
            previous_trades=earlier("n_trades"),
            first_ts=f"first(start_ts) OVER ({SERIES_WINDOW})",
        ),
        to_feature_vector(features).alias("features"),
    )
    return stage(examples.filter("previous_trades IS NOT NULL"))


def _rolling_mean_sql(window_hours: int) -> str:
    """Return SQL for the trailing mean label. Uses the running total, so cost is independent of window size."""
    return f"try_divide(total - coalesce({earlier('total', window_hours)}, 0), least(age, {window_hours}))"


def train(examples: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression with the normal equation solver, which needs only one pass over the examples."""
    return LinearRegression(solver="normal", regParam=1e-3).fit(examples)


def forecast(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example's actual trade count, the previous hour's count, and the model's ``forecast``."""
    return model.transform(examples).selectExpr(
        *_OUTPUT_COLUMNS, "greatest(expm1(prediction), 0) AS forecast"
    )


def backtest(
    trades: DataFrame,
    test_from: times.Instant,
    test_until: times.Instant,
    model_path: str,
) -> DataFrame:
    """Train on the hours before ``test_from``, save the model, then reload it to forecast the test period.

    Only series that traded during the training period are forecast. If the training set is empty,
    the forecast falls back to the previous hour's count.
    """
    cutoff = f"timestamp_seconds({times.to_epoch_seconds(test_from)})"
    examples = hourly_examples(trades, test_until)
    train_df = examples.filter(f"start_ts < {cutoff}")
    test_df = examples.filter(f"start_ts >= {cutoff} AND first_ts < {cutoff}")
    if train_df.isEmpty():
        return test_df.selectExpr(
            *_OUTPUT_COLUMNS, "double(previous_trades) AS forecast"
        )
    train(train_df).save(model_path)
    return forecast(LinearRegressionModel.load(model_path), test_df)
