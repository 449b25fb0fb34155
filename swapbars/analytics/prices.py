"""Price analytics: stablecoin-quoted bars, time- and volume-weighted prices, and USD valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.operators import bars
from swapbars.operators.trades import priced, with_trade_date
from swapbars.scale.ordered import Last, OrderedGroups, with_order_statistics
from swapbars.schemas import PAIR_KEY, SERIES_KEY

STABLE_VOLUME = "CASE WHEN is_stable1 THEN volume1 WHEN is_stable0 THEN volume0 END"


def stable_quoted_bars(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Build mean-price bars quoted in the pair's stablecoin, or in token1 if both or neither are stablecoins."""
    is_inverted = "is_stable0 AND NOT is_stable1"
    quoted_trades = trades.withColumns(
        columns(
            base_token=f"if({is_inverted}, token1, token0)",
            quote_token=f"if({is_inverted}, token0, token1)",
            base=f"if({is_inverted}, volume1, volume0)",
            quote=f"if({is_inverted}, volume0, volume1)",
        )
    )
    return bars.make_bars(
        quoted_trades,
        interval,
        measures=(),
        by=("dex", "base_token", "quote_token"),
        base_volume="sum(base)",
        quote_volume="sum(quote)",
        mean_price="avg(if(price IS NULL, NULL, quote / base))",
        in_dollars="bool_or(is_stable0 OR is_stable1)",
    )


def filled_candles(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Build OHLC candles, forward-filling empty buckets with the last close. ``idle`` is the age of that close."""
    candles = bars.make_bars(priced(trades), interval, (*bars.OHLC, "volume1"))
    fill_exprs = {
        name: f"if(idle = 0, {name}, close)" for name in ("open", "high", "low")
    }
    return bars.forward_fill(candles, interval).withColumns(
        columns(**fill_exprs, volume1="if(idle = 0, volume1, 0)")
    )


def compute_twap(trades: DataFrame, interval: times.Interval) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per series and bucket, including buckets with no trades."""
    seconds = times.interval_seconds(interval)
    ticks = bars.with_bucket_start(
        bars.summarize(priced(trades), ["block_ts", *SERIES_KEY], ["close"]), seconds
    )
    bucket_window = Window.partitionBy("start_ts", *SERIES_KEY).orderBy("block_ts")
    valid_until = F.coalesce(
        F.lead("block_ts").over(bucket_window),
        F.expr(times.add_seconds("start_ts", seconds)),
    )
    active_buckets = (
        ticks.withColumn("until_ts", valid_until)
        .groupBy("start_ts", *SERIES_KEY)
        .agg(
            *aliased_exprs(
                area=f"sum(close * {times.seconds_between('block_ts', 'until_ts')})",
                lead_in=f"min({times.seconds_between('start_ts', 'block_ts')})",
                last_close="max_by(close, block_ts)",
            )
        )
        .withColumn(
            "inherited",
            F.lag("last_close").over(
                Window.partitionBy(*SERIES_KEY).orderBy("start_ts")
            ),
        )
    )
    covered_seconds = (
        f"if(idle = 0 AND inherited IS NULL, {seconds} - lead_in, {seconds})"
    )
    twap = f"if(idle = 0, (area + coalesce(inherited, 0) * lead_in) / {covered_seconds}, last_close)"
    return bars.forward_fill(active_buckets, seconds).select(
        *SERIES_KEY,
        "start_ts",
        *aliased_exprs(covered_seconds=covered_seconds, twap=twap),
    )


def dollar_volumes(trades: DataFrame, max_quote_age: int = times.HOUR) -> DataFrame:
    """Compute the USD value of each stored trade at execution time, with the valuation method in ``valued_by``.

    Trades with a stablecoin leg use that leg's volume. Other trades use the latest quote within ``max_quote_age`` for
    token1, falling back to token0. This as-of join unions quotes and trade legs into one sorted timeline per token.
    """
    stable_valuations = trades.filter("is_stable0 OR is_stable1").select(
        "row_id",
        *aliased_exprs(
            valued_by="if(is_stable1, 'stable1', 'stable0')",
            dollar_volume=STABLE_VOLUME,
        ),
    )
    quotes = (
        priced(trades.filter("is_stable0 != is_stable1"))
        .groupBy("block_ts", *aliased_exprs(token="if(is_stable1, token0, token1)"))
        .agg(
            *aliased_exprs(
                rate="max_by(if(is_stable1, price, volume0 / volume1), row_id)"
            )
        )
    )
    legs = trades.filter("NOT (is_stable0 OR is_stable1)").selectExpr(
        "row_id",
        "block_ts",
        "stack(2, 'rate0', token0, volume0, 'rate1', token1, volume1) AS (leg, token, volume)",
    )
    # Quotes have a null leg, so they sort before trade legs with the same timestamp.
    timeline = OrderedGroups.of(
        legs.unionByName(quotes, allowMissingColumns=True),
        ["token"],
        ["block_ts", "leg"],
    )
    quoted_legs = timeline.fold(
        quote=Last("if(leg IS NULL, struct(block_ts, rate), NULL)")
    ).rows.filter("leg IS NOT NULL")
    is_recent = (
        f"{times.seconds_between('quote.block_ts', 'block_ts')} <= {max_quote_age}"
    )
    valuation_expr = f"max(if({is_recent}, struct(leg, volume * quote.rate AS dollars, quote.block_ts AS quote_ts), NULL))"
    quote_valuations = quoted_legs.groupBy("row_id").agg(
        *aliased_exprs(best=valuation_expr)
    )
    return quote_valuations.select(
        "row_id",
        *aliased_exprs(
            valued_by="coalesce(best.leg, 'none')",
            dollar_volume="best.dollars",
            quote_ts="best.quote_ts",
        ),
    ).unionByName(stable_valuations, allowMissingColumns=True)


def volume_profile(trades: DataFrame, level_ratio: float = 1.01) -> DataFrame:
    """Bin each pair's daily volume into price levels spaced by a factor of ``level_ratio``."""
    level_expr = f"try_cast(floor(ln(price) / ln({level_ratio}D) + 0.5) AS INT)"
    binned_trades = with_trade_date(priced(trades)).withColumn(
        "price_level", F.expr(level_expr)
    )
    level_totals = bars.summarize(
        binned_trades, [*PAIR_KEY, "trade_date", "price_level"], bars.VOLUME_MEASURES
    )
    daily_volume = F.sum("volume1").over(Window.partitionBy(*PAIR_KEY, "trade_date"))
    return level_totals.select(
        *PAIR_KEY,
        "trade_date",
        "price_level",
        *aliased_exprs(level_price=f"pow({level_ratio}D, price_level)"),
        *bars.VOLUME_MEASURES,
        F.try_divide("volume1", daily_volume).alias("volume_share"),
    )


def price_outliers(
    trades: DataFrame,
    low_ratio: float = 0.9,
    high_ratio: float = 1.1,
    min_prices: int = 5,
) -> DataFrame:
    """Return stored trades priced outside the given ratios of the exact median for their pair and hour."""
    group_keys = ["start_ts", *PAIR_KEY]
    prices = bars.with_bucket_start(priced(trades), times.HOUR).select(
        *group_keys, "row_id", "pool_address", "block_ts", "price"
    )
    ranked = with_order_statistics(
        OrderedGroups.of(prices, group_keys, ["price", "row_id"]),
        "price",
        below="(n + 1) DIV 2",
        above="n DIV 2 + 1",
    )
    median = "((below + above) / 2)"
    price_ratios = ranked.select(
        "row_id",
        "pool_address",
        "block_ts",
        "price",
        *aliased_exprs(
            median_price=median,
            price_ratio=f"try_divide(price, {median})",
            n_prices="n",
        ),
    )
    return price_ratios.filter(
        f"n_prices >= {min_prices} AND (price_ratio < {low_ratio}D OR price_ratio > {high_ratio}D)"
    )
