"""Predict whether a series' next close is higher than its previous close."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, times
from swapbars.models.features import to_feature_array, earlier, trailing_mean_sql
from swapbars.operators import bars
from swapbars.operators.trades import priced
from swapbars.scale.scratch import stage
from swapbars.schemas import SERIES_KEY

_PRICE_CHANGE_TOLERANCE = 1e-9
# Returns saturate (via tanh) at roughly the size of a swap fee, so that one outlier price can't dominate the fit.
_TYPICAL_RETURN = 0.005


def bar_examples(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Build one example per bar that has a predecessor, with features computed only from earlier bars.

    The strongest signal is the bid-ask bounce caused by the fee: buys execute above the pool price and sells
    below it, so the next close tends to move against the side of the last trade.
    """
    price_bars = bars.make_bars(
        priced(trades),
        interval,
        ("close", "n_trades", "n_buys", "n_sells", "vwap"),
        last_side="max_by(CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END, position)",
    )
    last_close = earlier("ln(close)")
    reference_prices = (
        earlier("ln(close)", 2),
        earlier("ln(vwap)"),
        trailing_mean_sql("ln(close)", 4),
        trailing_mean_sql("ln(close)", 12),
    )
    features = [
        earlier("last_side"),
        earlier("last_side", 2),
        earlier("(n_buys - n_sells) / n_trades"),
        *(
            f"tanh(({last_close} - {reference_price}) / {_TYPICAL_RETURN})"
            for reference_price in reference_prices
        ),
    ]
    went_up = f"close > {earlier('close')} * (1 + {_PRICE_CHANGE_TOLERANCE})"
    examples = price_bars.select(
        *SERIES_KEY,
        "start_ts",
        *aliased_exprs(went_up=went_up),
        to_feature_array(features).alias("features"),
    )
    return stage(examples.filter("went_up IS NOT NULL"))


def backtest(
    trades: DataFrame, interval: times.Interval, test_from: times.Instant
) -> DataFrame:
    """Train on the bars before ``test_from`` and predict ``p_up`` for the rest (0.5 if the training set is empty)."""
    cutoff = f"timestamp_seconds({times.to_epoch_seconds(test_from)})"
    examples = bar_examples(trades, interval)
    train_df = examples.filter(f"start_ts < {cutoff}")
    log_odds = "0" if train_df.isEmpty() else _fit_log_odds(train_df)
    test_df = examples.filter(f"start_ts >= {cutoff}")
    return test_df.selectExpr(
        *SERIES_KEY, "start_ts", "went_up", f"1 / (1 + exp(-({log_odds}))) AS p_up"
    )


def _fit_log_odds(examples: DataFrame) -> str:
    """Fit a logistic regression and return its log-odds as a SQL expression over ``features``."""
    labeled_df = examples.select(
        F.expr("double(went_up) AS label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    model = LogisticRegression(
        regParam=0.02, maxIter=25, tol=1e-4, family="binomial"
    ).fit(labeled_df)
    terms = [
        f"double('{weight}') * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return " + ".join([f"double('{model.intercept}')", *terms])
