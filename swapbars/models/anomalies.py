"""Anomaly detection for bars, using robust z-scores and Mahalanobis distance."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from swapbars.functions import aliased_exprs, columns, times
from swapbars.models.features import SERIES_WINDOW
from swapbars.operators import bars
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.scratch import StagingSlot, scratch_scope, stage, stage_and_measure
from swapbars.schemas import SERIES_KEY


def _lag_priced_sql(expr: str, offset: int = 1) -> str:
    return f"lag(if(vwap IS NULL, NULL, {expr}), {offset}) IGNORE NULLS OVER ({SERIES_WINDOW})"


# Use VWAP so that dust trades do not move the price. Take the smaller in magnitude of the returns against the
# last two priced bars, so that the reversion after a one-bar spike is not flagged as a second anomaly.
# Scale by the square root of elapsed time, because expected drift grows with the gap since the last price.
_LOG_RETURNS = [
    f"(ln(vwap) - coalesce({_lag_priced_sql('ln(vwap)', lag)}, {_lag_priced_sql('ln(vwap)')}))"
    for lag in (1, 2)
]
_HOURS_SINCE_LAST_PRICE = f"greatest({times.seconds_between(_lag_priced_sql('start_ts'), 'start_ts')} / {times.HOUR}, 1)"
_SCALED_RETURN = f"if(abs({_LOG_RETURNS[0]}) < abs({_LOG_RETURNS[1]}), {_LOG_RETURNS[0]}, {_LOG_RETURNS[1]}) / sqrt({_HOURS_SINCE_LAST_PRICE})"

# Feature name -> (SQL expression, minimum scale). The expression is null where the feature is undefined. The
# minimum scale keeps a small change in a low-variance series from being flagged as an anomaly.
_FEATURES = {
    "size0_z": ("ln(volume0)", 0.5),
    "size1_z": ("ln(volume1)", 0.5),
    "trades_z": ("ln(n_trades)", 0.5),
    "return_z": (_SCALED_RETURN, 0.01),
    "range_z": ("ln(high) - ln(low)", 0.01),
}
# Volumes are denominated in each series' own tokens, so they are centred without the global prior.
_SERIES_CENTERED_FEATURES = ("size0_z", "size1_z")
# Use the volume z-score with the smaller magnitude; any excess in the other token reflects a price change.
_VOLUME_Z_SCORE = "if(abs(size0_z) < abs(size1_z), size0_z, coalesce(size1_z, size0_z))"
_SCORED_FEATURES = ("volume_z", "trades_z", "return_z", "range_z", "outflow_z")

# The largest share of either token's volume that left the pool in trades with no net inflow.
_IS_UNPAID = "double(in0) <= double(out0) AND double(in1) <= double(out1)"
_UNPAID_SHARE = "greatest({}, {}, 0)".format(
    *(f"try_divide(sum(if({_IS_UNPAID}, volume{i}, 0)), sum(volume{i}))" for i in "01")
)
# Weight of the global prior, as an equivalent number of a series' own bars.
_PRIOR_BARS = 20
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_DEVIATION = 1.4826
_MAX_INLIER_Z = 4


def score_bars(
    trades: DataFrame, interval: times.Interval, threshold: float = 6.0
) -> DataFrame:
    """Compute an anomaly ``score`` for every bar, priced or not, and a ``kind`` for those reaching ``threshold``.

    Scoring has two steps. First, each feature is standardised by its series' median and MAD, which are robust to
    outliers and are shrunk towards the global values for short series. Then the feature covariance is estimated
    across all series, and the ``score`` is the bar's Mahalanobis distance under that covariance.
    Unpaid outflows from a pool are anomalous in any amount above dust.
    """
    measures = (*bars.VOLUME_MEASURES, "high", "low", "vwap")
    output_slot = StagingSlot()
    with scratch_scope():
        standardized_df = _standardize_features(
            bars.make_bars(trades, interval, measures, unpaid_share=_UNPAID_SHARE)
        )
        features_df = stage(
            standardized_df.select(
                *SERIES_KEY,
                "start_ts",
                "n_trades",
                "volume1",
                "vwap",
                *_SCORED_FEATURES,
            ),
            output_slot,
        )
    precision = _estimate_precision_matrix(features_df)
    terms = [
        f"({float(precision[i, j])!r}D) * {a} * {b}"
        for i, a in enumerate(_SCORED_FEATURES)
        for j, b in enumerate(_SCORED_FEATURES)
    ]
    kind = f"""CASE WHEN score < {threshold} THEN NULL
                    WHEN volume_z <= -{_MAX_INLIER_Z} THEN 'dust'
                    WHEN outflow_z >= {_MAX_INLIER_Z} OR return_z <= -{_MAX_INLIER_Z} THEN 'drain'
                    WHEN return_z >= {_MAX_INLIER_Z} THEN 'pump'
                    WHEN range_z >= {_MAX_INLIER_Z} THEN 'whipsaw'
                    ELSE 'surge'
               END"""
    scored_df = features_df.withColumns(
        columns(score=f"sqrt(greatest({' + '.join(terms)}, 0))")
    )
    return scored_df.select("*", *aliased_exprs(kind=kind))


def _standardize_features(bars_df: DataFrame) -> DataFrame:
    raw_df = bars_df.withColumns(
        columns(**{name: expr for name, (expr, _) in _FEATURES.items()})
    )
    medians_df = _with_medians(
        raw_df,
        {
            name: (name, 0 if name in _SERIES_CENTERED_FEATURES else _PRIOR_BARS)
            for name in _FEATURES
        },
    )
    centered_df = medians_df.withColumns(
        columns(**{name: f"{name} - medians.{name}" for name in _FEATURES})
    ).drop("medians")
    mad_df = _with_medians(
        centered_df,
        {name: (f"nullif(abs({name}), 0)", _PRIOR_BARS) for name in _FEATURES},
    )
    z_score_exprs = {
        name: f"{name} / greatest({_MAD_TO_DEVIATION} * medians.{name}, {min_scale})"
        for name, (_, min_scale) in _FEATURES.items()
    }
    return (
        mad_df.withColumns(columns(**z_score_exprs))
        .withColumns(columns(volume_z=_VOLUME_Z_SCORE))
        .withColumns(
            columns(
                outflow_z=f"unpaid_share * greatest(volume_z + {2 * _MAX_INLIER_Z}, 0)"
            )
        )
        .fillna(0, list(_SCORED_FEATURES))
    )


def _with_medians(df: DataFrame, specs: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Add a ``medians`` struct of per-series medians, each shrunk towards the global median.

    ``specs`` maps each field name to a SQL expression and the weight of its global median. Medians are
    approximated with mergeable sketches, so no series has to be shuffled to a single task.
    """
    median_sql = "approx_percentile({}, 0.5)".format
    df, global_medians = stage_and_measure(
        df, f"array({', '.join(median_sql(expr) for expr, _ in specs.values())})"
    )
    smoothed_medians = [
        f"try_divide(count({expr}) * coalesce({median_sql(expr)}, 0) + {weight} * double('{prior or 0}'),"
        f" count({expr}) + {weight}) AS {name}"
        for (name, (expr, weight)), prior in zip(specs.items(), global_medians)
    ]
    return join_group_aggregates(
        df,
        df.groupBy(*SERIES_KEY).agg(
            *aliased_exprs(medians=f"struct({', '.join(smoothed_medians)})")
        ),
        SERIES_KEY,
    )


def _estimate_precision_matrix(features_df: DataFrame) -> np.ndarray:
    """Estimate the inverse feature covariance from inlier bars, with variances floored at 1."""
    inliers_df = features_df.filter(
        " AND ".join(f"abs({name}) < {_MAX_INLIER_Z}" for name in _SCORED_FEATURES)
    )
    (second_moments,) = inliers_df.selectExpr(
        *(
            f"coalesce(avg({a} * {b}), 0)"
            for a in _SCORED_FEATURES
            for b in _SCORED_FEATURES
        )
    ).collect()
    covariance = np.array(second_moments, dtype=float).reshape(
        len(_SCORED_FEATURES), len(_SCORED_FEATURES)
    )
    np.fill_diagonal(covariance, np.maximum(covariance.diagonal(), 1.0))
    return np.linalg.pinv(covariance)
