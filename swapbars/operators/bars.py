"""Time bars: trades aggregated per bucket ``[start_ts, end_ts)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.scale.crowding import SkewProfile
from swapbars.scale.digests import aggregate_with_digest, ordered_concat_sql, sha256
from swapbars.scale.joins import join_group_aggregates
from swapbars.schemas import PAIR_KEY, SERIES_KEY
from swapbars.session import SHUFFLE_PARTITIONS

# Available bar aggregates, excluding digests. All support map-side aggregation, so skewed buckets stay cheap.
MEASURES = {
    "n_trades": "count(*)",
    "n_priced": "count(price)",
    "volume0": "sum(volume0)",
    "volume1": "sum(volume1)",
    "price_sum": "sum(price)",
    "mean_price": "avg(price)",
    "vwap": "try_divide(sum(if(price IS NULL, 0, volume1)), sum(if(price IS NULL, 0, volume0)))",
    "open": "min_by(price, if(price IS NULL, NULL, position))",
    "high": "max(price)",
    "low": "min(price)",
    "close": "max_by(price, if(price IS NULL, NULL, position))",
    "n_buys": "count_if(side = 'buy')",
    "n_sells": "count_if(side = 'sell')",
    "buy_volume0": "sum(if(side = 'buy', volume0, 0))",
    "sell_volume0": "sum(if(side = 'sell', volume0, 0))",
}
# ``inner_digest`` is the SHA-256 of a bucket's transaction hashes in order. ``digest``, which identifies
# the bar, is the SHA-256 of that hex string.
DIGESTS = ("inner_digest", "digest")

VOLUME_MEASURES = ("n_trades", "volume0", "volume1")
OHLC = ("open", "high", "low", "close")

_COUNT_MEASURES = ("n_trades", "n_priced", "n_buys", "n_sells")
_EMPTY_BAR_DEFAULTS = {
    **dict.fromkeys(MEASURES, "NULL"),
    **dict.fromkeys(
        (*_COUNT_MEASURES, "volume0", "volume1", "buy_volume0", "sell_volume0"), "0"
    ),
    "inner_digest": sha256("''"),
    "digest": sha256(sha256("''")),
}


def measure_type(name: str) -> str:
    """Return the SQL type of one of the ``MEASURES`` or ``DIGESTS``."""
    if name in DIGESTS:
        return "STRING"
    return "BIGINT" if name in _COUNT_MEASURES else "DOUBLE"


def summarize(
    trades: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    skew_profile: SkewProfile | None = None,
    **more: str,
) -> DataFrame:
    """Group trades by ``keys`` and compute the requested ``MEASURES`` and ``DIGESTS``, plus SQL aggregates in ``more``."""
    unknown = set(measures) - {*MEASURES, *DIGESTS}
    if unknown:
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {[*MEASURES, *DIGESTS]}"
        )
    aggregates = aliased_exprs(
        **{name: MEASURES[name] for name in measures if name in MEASURES}, **more
    )
    if set(measures).isdisjoint(DIGESTS):
        return trades.groupBy(*keys).agg(*aggregates)
    aggregated_df = aggregate_with_digest(trades, keys, aggregates, skew_profile)
    return aggregated_df.withColumn("digest", F.expr(sha256("inner_digest"))).select(
        *keys, *measures, *more
    )


def with_bucket_start(
    df: DataFrame, interval: times.Interval, origin: str = "0"
) -> DataFrame:
    """Add ``start_ts``, the start of the bucket that contains ``block_ts``."""
    start_ts_sql = times.bucket_start(
        "block_ts", times.interval_seconds(interval), origin
    )
    return df.withColumn("start_ts", F.expr(start_ts_sql))


def with_bucket_end(bars: DataFrame, interval: times.Interval) -> DataFrame:
    """Add ``end_ts``, the exclusive end of the bucket."""
    return bars.withColumn(
        "end_ts",
        F.expr(times.add_seconds("start_ts", times.interval_seconds(interval))),
    )


def make_bars(
    trades: DataFrame,
    interval: times.Interval,
    measures: Sequence[str] = (*VOLUME_MEASURES, "digest"),
    by: Sequence[str] = SERIES_KEY,
    origin: str = "0",
    skew_profile: SkewProfile | None = None,
    **more: str,
) -> DataFrame:
    """Aggregate trades into one bar per ``by`` key and non-empty bucket.

    Buckets are aligned to ``origin``, a SQL expression in epoch seconds.
    """
    # Put the timestamp first in the key because Spark sorts fastest on a high-cardinality leading column.
    bars = summarize(
        with_bucket_start(trades, interval, origin),
        ["start_ts", *by],
        measures,
        skew_profile,
        **more,
    )
    return with_bucket_end(bars, interval).select(
        *by, "start_ts", "end_ts", *measures, *more
    )


def day_anchored_bars(
    trades: DataFrame, interval: times.Interval, measures: Sequence[str]
) -> DataFrame:
    """Build bars aligned to midnight of each series' first trading day instead of the Unix epoch."""
    midnight = f"unix_seconds({times.bucket_start('min(block_ts)', times.DAY)})"
    origins = trades.groupBy(*SERIES_KEY).agg(*aliased_exprs(origin=midnight))
    return make_bars(
        join_group_aggregates(trades, origins, SERIES_KEY),
        interval,
        measures,
        origin="origin",
    )


def make_multi_interval_bars(
    trades: DataFrame, intervals: Sequence[times.Interval], measures: Sequence[str]
) -> DataFrame:
    """Build bars for several intervals in one scan. Each is aggregated from trades because digests don't roll up."""
    interval_literals = ", ".join(
        f"{seconds}L" for seconds in sorted(set(map(times.interval_seconds, intervals)))
    )
    exploded_df = trades.withColumn(
        "interval_seconds", F.expr(f"explode(array({interval_literals}))")
    )
    bucketed_df = exploded_df.withColumn(
        "start_ts", F.expr(times.bucket_start("block_ts", "interval_seconds"))
    )
    bars = summarize(
        bucketed_df, ["start_ts", "interval_seconds", *SERIES_KEY], measures
    )
    return bars.select(*SERIES_KEY, "interval_seconds", "start_ts", *measures)


def make_market_bars(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Build one bar per pair and bucket across all dexes. Its digest hashes the inner digests in dex name order."""
    dex_bars = make_bars(
        trades, interval, (*VOLUME_MEASURES, "n_priced", "price_sum", "inner_digest")
    )
    return dex_bars.groupBy("start_ts", *PAIR_KEY).agg(
        *aliased_exprs(
            n_dexes="count(*)",
            **{name: f"sum({name})" for name in VOLUME_MEASURES},
            mean_price="try_divide(sum(price_sum), sum(n_priced))",
            digest=sha256(ordered_concat_sql("inner_digest", "dex")),
        )
    )


def forward_fill(
    bars: DataFrame, interval: times.Interval, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Forward-fill each bar into the empty buckets before the next. ``idle`` counts buckets since the source bar.

    Gaps are split at midnight and range-partitioned by day before they are filled. Task size is therefore
    independent of gap length, and the result can be written partitioned by day without another shuffle.
    """
    seconds = times.interval_seconds(interval)
    next_start_ts = F.lead("start_ts").over(Window.partitionBy(*by).orderBy("start_ts"))
    gap_buckets = f"coalesce({times.seconds_between('start_ts', '_next_ts')} DIV {seconds} - 1, 0)"
    start_epoch = "unix_seconds(start_ts)"
    days = f"sequence(floor({start_epoch} / {times.DAY}), floor(({start_epoch} + _gap * {seconds}) / {times.DAY}))"
    daily_offset_bounds = columns(
        _from=f"greatest(ceil((_day * {times.DAY} - {start_epoch}) / {seconds}), 0)",
        _to=f"least(ceil(((_day + 1) * {times.DAY} - {start_epoch}) / {seconds}) - 1, _gap)",
    )
    filled_df = (
        bars.withColumn("_next_ts", next_start_ts)
        .withColumn("_gap", F.expr(gap_buckets))
        .withColumn("_day", F.explode(F.expr(days)))
        .withColumns(daily_offset_bounds)
        .filter("_from <= _to")
        .repartitionByRange(
            int(bars.sparkSession.conf.get(SHUFFLE_PARTITIONS)), "_day", F.hash(*by)
        )
        .withColumn("idle", F.expr("explode(sequence(_from, _to))"))
        .withColumn(
            "start_ts", F.expr(times.add_seconds("start_ts", f"idle * {seconds}"))
        )
    )
    return with_bucket_end(filled_df, seconds).drop(
        "_next_ts", "_gap", "_day", "_from", "_to"
    )


def fill_gaps(
    bars: DataFrame, interval: times.Interval, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Fill gaps within each series with empty bars: zero trades, null prices and the digest of an empty string."""
    return _reset_idle_measures(forward_fill(bars, interval, by))


def fill_first_gap(
    bars: DataFrame, interval: times.Interval, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add only the first of the empty bars that ``fill_gaps`` would add to each series."""
    series_window = Window.partitionBy(*by)
    seconds = times.interval_seconds(interval)
    gap_start = F.when(
        F.lead("start_ts").over(series_window.orderBy("start_ts")) > F.col("end_ts"),
        F.col("end_ts"),
    )
    first_gap_df = bars.withColumn("_gap", gap_start).withColumn(
        "_gap", F.min("_gap").over(series_window)
    )
    exploded_df = first_gap_df.withColumn(
        "idle", F.expr("explode(sequence(0, if(end_ts = _gap, 1, 0)))")
    ).drop("_gap")
    shifted_df = exploded_df.withColumn(
        "start_ts", F.expr(times.add_seconds("start_ts", f"idle * {seconds}"))
    )
    return _reset_idle_measures(with_bucket_end(shifted_df, interval))


def make_empty_bars(
    buckets: DataFrame,
    interval: times.Interval,
    measures: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return only the empty bars that fill the gaps between the given buckets."""
    missing_buckets = (
        forward_fill(buckets, interval, by).filter("idle > 0").drop("idle")
    )
    return missing_buckets.withColumns(
        columns(**{name: _EMPTY_BAR_DEFAULTS[name] for name in measures})
    )


def _reset_idle_measures(bars: DataFrame) -> DataFrame:
    reset_exprs = {
        name: f"if(idle = 0, {name}, {_EMPTY_BAR_DEFAULTS[name]})"
        for name in bars.columns
        if name in _EMPTY_BAR_DEFAULTS
    }
    return bars.withColumns(columns(**reset_exprs)).drop("idle")
