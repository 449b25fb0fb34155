"""Convert swaps, which hold raw integers in their DEX's layout, to trades with volumes, price and side.

Decoded and stored swaps are normalized to the same columns, so downstream jobs accept either:

* ``position`` sorts swaps in execution order;
* ``in0``, ``out0``, ``in1``, ``out1`` are the raw amounts entering and leaving the pool, as exact integer strings;
* ``side`` is ``buy`` for a net outflow of token0 and a net inflow of token1, ``sell`` for the reverse, else null;
* ``volume0`` and ``volume1`` are gross amounts in whole tokens;
* ``price`` is token1 per token0, null unless both volumes are positive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import addresses, columns, times, wide_ints
from swapbars.layouts import BUILT_IN_LAYOUTS, SwapLayout, dispatch_by_layout

AMOUNT_COLUMNS_BY_LAYOUT = {
    "v2": ("amount0_in", "amount1_in", "amount0_out", "amount1_out"),
    "v3": ("amount0", "amount1"),
}
ALL_AMOUNT_COLUMNS = tuple(
    col_name
    for col_names in AMOUNT_COLUMNS_BY_LAYOUT.values()
    for col_name in col_names
)


def normalize_stored_swaps(
    stored_swaps: DataFrame, pools: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Add pool columns and a ``position`` to swaps stored without a chain position, and strip the hash's hex prefix.

    ``position`` sorts by time and then by ``row_id``, the insertion order. With ``keep_unmatched``, swaps
    from other pools are also kept, with null pool columns.
    """
    normalized_cols = columns(
        tx_hash=addresses.strip_hex_prefix("tx_hash"),
        position="struct(block_ts, row_id)",
    )
    return stored_swaps.withColumns(normalized_cols).join(
        pools, "pool_address", "left" if keep_unmatched else "inner"
    )


def coerce_amounts(swaps: DataFrame, fallback: str = "'0'") -> DataFrame:
    """Replace non-integer amounts with ``fallback``. Affected swaps are still included in counts and digests."""
    return swaps.withColumns(
        columns(
            **{
                col_name: wide_ints.integer_or_default(col_name, fallback)
                for col_name in ALL_AMOUNT_COLUMNS
            }
        )
    )


def count_invalid_amounts_sql(
    is_valid: Callable[[str], str] = wide_ints.is_integer,
) -> str:
    """Return SQL that counts the amounts in a swap's layout that fail ``is_valid``, by default an integer check."""
    count_exprs = {
        layout_name: " + ".join(
            f"if({is_valid(col_name)}, 0, 1)" for col_name in col_names
        )
        for layout_name, col_names in AMOUNT_COLUMNS_BY_LAYOUT.items()
    }
    return dispatch_by_layout(BUILT_IN_LAYOUTS, lambda layout: count_exprs[layout.name])


def with_flows(
    swaps: DataFrame, layouts: Sequence[SwapLayout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Apply each layout's volume rule to add ``in0``, ``out0``, ``in1``, ``out1`` and ``side``."""
    flow_cols = columns(
        in0=dispatch_by_layout(layouts, lambda layout: layout.flows[0].inflow),
        out0=dispatch_by_layout(layouts, lambda layout: layout.flows[0].outflow),
        in1=dispatch_by_layout(layouts, lambda layout: layout.flows[1].inflow),
        out1=dispatch_by_layout(layouts, lambda layout: layout.flows[1].outflow),
    )
    # The signs of the two net flows differ by 2 only when one is positive and the other negative.
    sign0 = wide_ints.compare("in0", "out0")
    sign1 = wide_ints.compare("in1", "out1")
    side_sql = f"CASE {sign1} - {sign0} WHEN 2 THEN 'buy' WHEN -2 THEN 'sell' END"
    return swaps.withColumns(flow_cols).withColumn("side", F.expr(side_sql))


def with_volumes(swaps: DataFrame) -> DataFrame:
    """Scale flows by ``decimals0`` and ``decimals1`` to add ``volume0``, ``volume1`` and ``price``."""
    volume_exprs = {
        f"volume{i}": f"(abs(double(in{i})) + abs(double(out{i}))) / pow(10, decimals{i})"
        for i in "01"
    }
    price_sql = "if(volume0 > 0 AND volume1 > 0, volume1 / volume0, NULL)"
    return swaps.withColumns(columns(**volume_exprs)).withColumn(
        "price", F.expr(price_sql)
    )


def with_net_amounts(swaps: DataFrame) -> DataFrame:
    """Add ``net0`` and ``net1``, the pool's raw net inflows, as exact signed integer strings."""
    return swaps.withColumns(
        columns(**{f"net{i}": wide_ints.subtract(f"in{i}", f"out{i}") for i in "01"})
    )


def with_direction(swaps: DataFrame) -> DataFrame:
    """Add ``paid_token`` and ``received_token`` from the trader's point of view. Expects a non-null ``side``."""
    return swaps.withColumns(
        columns(
            paid_token="if(side = 'buy', token1, token0)",
            received_token="if(side = 'buy', token0, token1)",
        )
    )


def with_amounts_exchanged(swaps: DataFrame) -> DataFrame:
    """Add ``paid`` and ``received``, the trader's raw net amounts, as exact strings. Expects a non-null ``side``."""
    return with_net_amounts(swaps).withColumns(
        columns(
            paid="if(side = 'buy', net1, net0)",
            received=wide_ints.magnitude("if(side = 'buy', net0, net1)"),
        )
    )


def with_trade_date(swaps: DataFrame) -> DataFrame:
    """Add ``trade_date``, the UTC date of ``block_ts``."""
    return swaps.withColumn("trade_date", F.expr(times.utc_date("block_ts")))


def priced(trades: DataFrame) -> DataFrame:
    """Return the trades with a non-null ``price``."""
    return _filter_not_null(trades, "price")


def filter_buys_and_sells(swaps: DataFrame) -> DataFrame:
    """Return the swaps whose ``side`` is buy or sell."""
    return _filter_not_null(swaps, "side")


def _filter_not_null(df: DataFrame, col_name: str) -> DataFrame:
    # A plain filter would be pushed below the projection that defines the column, parsing the amounts
    # several times. Passing the column through explode() blocks predicate pushdown.
    return df.withColumn(col_name, F.explode(F.array(col_name))).filter(
        f"{col_name} IS NOT NULL"
    )
