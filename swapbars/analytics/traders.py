"""Trader behavior analytics. The trader is the swap's recipient, so routers and bots also count as traders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.functions.wide_ints import ZERO, Limbs
from swapbars.operators import bars
from swapbars.operators.trades import (
    filter_buys_and_sells,
    with_net_amounts,
    with_trade_date,
)
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.ordered import WindowFrame, Max, OrderedGroups, WideSum
from swapbars.scale.scratch import stage
from swapbars.schemas import CHAIN_ORDER, PAIR_KEY

_ACCOUNT_KEYS = ("trader", *PAIR_KEY)
_PACKED_ZERO = ZERO.packed()


def wash_trading(
    trades: DataFrame, min_trades_per_side: int = 2, max_imbalance: float = 0.02
) -> DataFrame:
    """Find traders who repeatedly buy and sell nearly the same amount of token0 in one pool on one day."""
    pool_day_keys = ["pool_address", "trade_date"]
    metrics = ("n_buys", "n_sells", "buy_volume0", "sell_volume0")
    trader_stats = stage(
        bars.summarize(
            with_trade_date(filter_buys_and_sells(trades)),
            [*pool_day_keys, "trader"],
            metrics,
        ).withColumnsRenamed({"buy_volume0": "bought0", "sell_volume0": "sold0"})
    )
    flagged_traders = trader_stats.filter(
        f"trader IS NOT NULL AND least(n_buys, n_sells) >= {min_trades_per_side} "
        f"AND abs(bought0 - sold0) <= {max_imbalance}D * (bought0 + sold0)"
    )
    pool_volumes = trader_stats.groupBy(*pool_day_keys).agg(
        *aliased_exprs(pool_volume0="sum(bought0 + sold0)")
    )
    return join_group_aggregates(
        flagged_traders, pool_volumes, pool_day_keys
    ).selectExpr(
        "pool_address",
        "trader",
        "trade_date",
        "n_buys",
        "n_sells",
        "bought0",
        "sold0",
        "(bought0 + sold0) / pool_volume0 AS volume_share",
    )


def sessionize_swaps(timed_swaps: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Group each trader's swaps into chronologically numbered sessions, split at gaps over ``max_gap_seconds``.

    All swaps in a time bucket of that length belong to the same session, so the window runs over buckets
    rather than individual swaps. Even a bot has only a few dozen buckets per day.
    """
    bucket_keys = ["trader", "start_ts"]
    bucketed = bars.with_bucket_start(
        timed_swaps.filter("trader IS NOT NULL"), max_gap_seconds
    )
    swaps = stage(bucketed.select(*bucket_keys, "block_ts", "tx_hash", "pool_address"))
    trader_window = "OVER (PARTITION BY trader ORDER BY start_ts)"
    gap_seconds = times.seconds_between(f"lag(last_ts) {trader_window}", "first_ts")
    bucket_sessions = (
        swaps.groupBy(*bucket_keys)
        .agg(*aliased_exprs(first_ts="min(block_ts)", last_ts="max(block_ts)"))
        .withColumn("opens", F.expr(f"if({gap_seconds} <= {max_gap_seconds}, 0, 1)"))
        .selectExpr(*bucket_keys, f"sum(opens) {trader_window} AS session_no")
    )
    return (
        join_group_aggregates(swaps, bucket_sessions, bucket_keys)
        .groupBy("trader", "session_no")
        .agg(
            *aliased_exprs(
                start_ts="min(block_ts)",
                end_ts="max(block_ts)",
                n_swaps="count(*)",
                n_transactions="count(DISTINCT tx_hash)",
                n_pools="count(DISTINCT pool_address)",
            )
        )
    )


def retention(timed_swaps: DataFrame) -> DataFrame:
    """Compute cohort retention per DEX: how many traders first seen on ``cohort_date`` are active ``days_later``."""
    active_days = (
        with_trade_date(timed_swaps.filter("trader IS NOT NULL"))
        .groupBy("trader", "dex")
        .agg(F.collect_set("trade_date").alias("days"))
        .selectExpr(
            "dex", "array_min(days) AS cohort_date", "explode(days) AS trade_date"
        )
    )
    active_counts = active_days.groupBy(
        "dex",
        "cohort_date",
        *aliased_exprs(days_later="datediff(trade_date, cohort_date)"),
    ).agg(F.count("*").alias("n_traders"))
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("n_traders").over(Window.partitionBy("dex", "cohort_date"))
    )
    return cohorts.withColumn("retention", F.expr("n_traders / cohort_size"))


def compute_fifo_profit(trades: DataFrame) -> DataFrame:
    """Compute the proceeds and FIFO cost basis of token0 sales per trader and pair.

    Uses running totals instead of a lot queue. With ``shortfall`` = cumulative sold - cumulative bought, the
    total uncovered quantity is the running maximum of the shortfall, floored at 0. This determines how much of
    each sale is matched. Matched sales consume the oldest purchases first, so a purchase is consumed to the
    extent that it falls within the total matched quantity.
    Quantities remain exact integers until each trade's matched portion is known.
    """
    net_trades = with_net_amounts(
        filter_buys_and_sells(trades).filter("trader IS NOT NULL")
    )
    position_changes = net_trades.selectExpr(
        *_ACCOUNT_KEYS,
        *CHAIN_ORDER,
        "decimals0",
        "decimals1",
        "side",
        "net0",
        "abs(double(net1)) AS value",
    )
    allocations = _split_quantities(_compute_running_positions(position_changes))

    def sum_for_side(side: str, amount: str, token_index: int) -> str:
        return f"sum(if(side = '{side}', {amount}, 0)) / pow(10, first(decimals{token_index}))"

    matched_value = "value * (used / (used + unused))"
    return allocations.groupBy(*_ACCOUNT_KEYS).agg(
        *aliased_exprs(
            matched0=sum_for_side("sell", "used", 0),
            unmatched0=sum_for_side("sell", "unused", 0),
            held0=sum_for_side("buy", "unused", 0),
            cost1=sum_for_side("buy", matched_value, 1),
            proceeds1=sum_for_side("sell", matched_value, 1),
        )
    )


def _compute_running_positions(position_changes: DataFrame) -> DataFrame:
    """Add exact running and final totals as ``Limbs``, keeping only accounts with at least one sale."""

    def with_change_columns(df: DataFrame) -> DataFrame:
        parsed_df = df.withColumns(columns(change=Limbs.parse("net0").packed()))
        return parsed_df.withColumns(
            columns(sale=f"if(side = 'sell', change, {_PACKED_ZERO})")
        )

    def filter_sellers(df: DataFrame) -> DataFrame:
        return df.filter(f"all_sold != {_PACKED_ZERO}").withColumns(
            columns(shortfall=Limbs.of("shortfall").settled())
        )

    accounts = (
        OrderedGroups.of(position_changes, _ACCOUNT_KEYS, CHAIN_ORDER)
        .transform(with_change_columns)
        .fold(
            shortfall=WideSum("change"),
            sold=WideSum("sale"),
            all_sold=WideSum("sale", WindowFrame.WHOLE),
        )
        .transform(filter_sellers)
        .fold(
            peak_before=Max("shortfall", WindowFrame.BEFORE),
            peak=Max("shortfall", WindowFrame.WHOLE),
        )
    )
    return accounts.rows.withColumns(
        columns(
            uncovered_before=f"greatest(peak_before, {_PACKED_ZERO})",
            all_uncovered=f"greatest(peak, {_PACKED_ZERO})",
        )
    )


def _split_quantities(positions: DataFrame) -> DataFrame:
    """Split each trade's quantity into its matched (``used``) and unmatched (``unused``) portions."""
    shortfall = Limbs.of("shortfall")
    sold = Limbs.of("sold")
    change = Limbs.of("change")
    sell_excess = shortfall - Limbs.of("uncovered_before")
    buy_excess = (sold - shortfall) - (Limbs.of("all_sold") - Limbs.of("all_uncovered"))
    excess = f"if(side = 'sell', {sell_excess.packed()}, {buy_excess.packed()})"
    quantity = f"if(side = 'sell', change, {(ZERO - change).packed()})"
    return (
        positions.withColumns(columns(excess=excess, quantity=quantity))
        .withColumns(
            columns(
                unused=f"least(greatest({Limbs.of('excess').settled()}, {_PACKED_ZERO}), quantity)"
            )
        )
        .withColumns(
            columns(used=(Limbs.of("quantity") - Limbs.of("unused")).settled())
        )
        .withColumns(
            columns(
                used=Limbs.of("used").approximate(),
                unused=Limbs.of("unused").approximate(),
            )
        )
    )
