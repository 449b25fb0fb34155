"""Market comparisons across DEXes, pairs and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapbars.analytics.indicators import EPSILON
from swapbars.analytics.prices import STABLE_VOLUME
from swapbars.functions import aliased_exprs, columns, times, wide_ints
from swapbars.operators import bars
from swapbars.operators.trades import priced, with_trade_date
from swapbars.scale.joins import join_null_safe
from swapbars.scale.ordered import top_n_per_group
from swapbars.scale.scratch import stage
from swapbars.schemas import PAIR_KEY

_PRICE_TOLERANCE = 1e-12


def compute_rolling_ticker(trades: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each pair's ticker statistics over the trailing ``hours``, as of the end of every hour with trades."""
    hourly_bars = bars.make_bars(
        trades, times.HOUR, (*bars.VOLUME_MEASURES, *bars.OHLC), by=PAIR_KEY
    )
    # Spark recomputes the sum for each frame, so a very large trade leaves no rounding error once it exits the window.
    rolling_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(F.unix_seconds("start_ts"))
        .rangeBetween((1 - hours) * times.HOUR, 0)
    )
    last_price = F.last("close", ignorenulls=True).over(rolling_window)
    return hourly_bars.select(
        *PAIR_KEY,
        F.col("end_ts").alias("as_of_ts"),
        *(
            F.sum(name).over(rolling_window).alias(name)
            for name in bars.VOLUME_MEASURES
        ),
        F.max("high").over(rolling_window).alias("high"),
        F.min("low").over(rolling_window).alias("low"),
        last_price.alias("last_price"),
        F.try_divide(
            last_price, F.first("open", ignorenulls=True).over(rolling_window)
        ).alias("change_ratio"),
    )


def cross_dex_spreads(close_prices: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced DEX for each pair and bucket with a close on at least two DEXes."""
    quotes = close_prices.groupBy("start_ts", *PAIR_KEY).agg(
        *aliased_exprs(
            n_dexes="count(*)",
            low_price="min(close)",
            high_price="max(close)",
            per_dex="collect_list(struct(dex, close))",
        )
    )

    def dex_at_price(price_col: str) -> str:
        return f"array_min(filter(per_dex, quote -> abs(quote.close - {price_col}) <= {_PRICE_TOLERANCE} * {price_col}).dex)"

    return quotes.filter("n_dexes >= 2").selectExpr(
        *PAIR_KEY,
        "start_ts",
        "n_dexes",
        f"{dex_at_price('low_price')} AS low_dex",
        "low_price",
        f"{dex_at_price('high_price')} AS high_dex",
        "high_price",
        "try_divide(high_price, low_price) AS spread_ratio",
    )


def dex_market_share(trades: DataFrame) -> DataFrame:
    """Aggregate trades, transactions, pools and stablecoin volume per day and DEX. A null day or DEX marks a total."""
    dated_trades = with_trade_date(trades)
    cube_keys = ["trade_date", "dex"]
    pool_totals = dated_trades.groupBy(*cube_keys, "pool_address").agg(
        *aliased_exprs(
            n_trades="count(*)", stable_volume=f"coalesce(sum({STABLE_VOLUME}), 0)"
        )
    )
    totals = pool_totals.cube(*cube_keys).agg(
        *aliased_exprs(
            n_trades="sum(n_trades)",
            n_pools="count(DISTINCT pool_address)",
            stable_volume="sum(stable_volume)",
        )
    )
    # A cube would shuffle each tx_hash four times. Shuffle it once instead, then expand it into its grouping sets.
    grouping_structs = ", ".join(
        f"named_struct('trade_date', {day}, 'dex', {dex})"
        for day in ("own.trade_date", "date(NULL)")
        for dex in ("own.dex", "string(NULL)")
    )
    tx_counts = (
        dated_trades.groupBy("tx_hash")
        .agg(*aliased_exprs(cells="collect_set(struct(trade_date, dex))"))
        .selectExpr(
            f"inline(array_distinct(flatten(transform(cells, own -> array({grouping_structs})))))"
        )
        .groupBy(*cube_keys)
        .agg(*aliased_exprs(n_transactions="count(*)"))
    )
    share_expr = "try_divide(stable_volume, max(if(dex IS NULL, stable_volume, NULL)) OVER (PARTITION BY trade_date))"
    return join_null_safe(totals, tx_counts, cube_keys, "inner").select(
        *cube_keys,
        "n_trades",
        "n_transactions",
        "n_pools",
        "stable_volume",
        *aliased_exprs(volume_share=share_expr),
    )


def return_correlations(trades: DataFrame, min_hours: int = 5) -> DataFrame:
    """Compute the correlation and beta of each pair's hourly log returns against the most traded pair."""
    hourly_bars = stage(
        bars.make_bars(priced(trades), times.HOUR, ("n_trades", "close"), by=PAIR_KEY)
    )
    top_pair = (
        hourly_bars.groupBy(*PAIR_KEY)
        .agg(F.sum("n_trades").alias("total"))
        .orderBy(F.desc("total"), *PAIR_KEY)
        .limit(1)
    )
    benchmark = _compute_hourly_returns(
        hourly_bars.join(top_pair, list(PAIR_KEY), "left_semi")
    ).selectExpr("start_ts", "gain AS market")
    moments = (
        _compute_hourly_returns(hourly_bars)
        .join(benchmark, "start_ts")
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                n_hours="count(*)",
                covariance="covar_pop(gain, market)",
                own_spread="stddev_pop(gain)",
                market_spread="stddev_pop(market)",
            )
        )
    )
    both_have_variance = f"least(own_spread, market_spread) >= {EPSILON}"
    return moments.filter(f"n_hours >= {min_hours}").select(
        *PAIR_KEY,
        "n_hours",
        *aliased_exprs(
            correlation=f"if({both_have_variance}, covariance / (own_spread * market_spread), NULL)",
            beta=f"if({both_have_variance}, covariance / (market_spread * market_spread), NULL)",
        ),
    )


def _compute_hourly_returns(hourly_bars: DataFrame) -> DataFrame:
    previous_bar = F.lag(F.struct("end_ts", "close")).over(
        Window.partitionBy(*PAIR_KEY).orderBy("start_ts")
    )
    consecutive_bars = hourly_bars.withColumn("before", previous_bar).filter(
        "before.end_ts = start_ts"
    )
    return consecutive_bars.selectExpr(
        *PAIR_KEY, "start_ts", "ln(try_divide(close, before.close)) AS gain"
    )


def largest_trades(trades: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's ``top_n`` largest decoded trades against a stablecoin.

    Trades are ranked by their exact amounts, since different amounts can round to the same double.
    """
    stable_trades = with_trade_date(
        trades.filter("is_stable0 OR is_stable1")
    ).withColumns(
        columns(
            dollar_volume=STABLE_VOLUME,
            stable_in=wide_ints.magnitude("if(is_stable1, in1, in0)"),
            stable_out=wide_ints.magnitude("if(is_stable1, out1, out0)"),
        )
    )
    with_sort_key = stable_trades.withColumn(
        "gross", F.expr(wide_ints.add("stable_in", "stable_out"))
    ).withColumn(
        "size",
        F.expr(
            wide_ints.scaled_sort_key("gross", "if(is_stable1, decimals1, decimals0)")
        ),
    )
    ranked = top_n_per_group(
        with_sort_key, ["trade_date"], [F.desc("size"), "position"], top_n, "trade_rank"
    )
    return ranked.select(
        "trade_date",
        "trade_rank",
        "tx_hash",
        "log_index",
        "pool_address",
        "trader",
        "side",
        "dollar_volume",
    )


def token_daily_volumes(trades: DataFrame) -> DataFrame:
    """Aggregate daily trading activity per token, whether it is token0 or token1 of the pair."""
    legs = with_trade_date(trades).selectExpr(
        "trade_date",
        "pool_address",
        "trader",
        "stack(2, token0, volume0, side = 'buy', token1, volume1, side = 'sell') AS (token, volume, is_received)",
    )
    return legs.groupBy("token", "trade_date").agg(
        *aliased_exprs(
            n_trades="count(*)",
            n_pools="count(DISTINCT pool_address)",
            n_traders="count(DISTINCT trader)",
            volume="sum(volume)",
            bought="sum(if(is_received, volume, 0))",
            sold="sum(if(NOT is_received, volume, 0))",
        )
    )
