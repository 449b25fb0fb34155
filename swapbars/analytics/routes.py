"""Swap patterns within a transaction or block: multi-hop routes, cyclic arbitrage and sandwich attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, wide_ints
from swapbars.functions.wide_ints import Limbs
from swapbars.operators.trades import (
    filter_buys_and_sells,
    with_amounts_exchanged,
    with_direction,
)
from swapbars.scale.ordered import (
    WindowFrame,
    Last,
    OrderedGroups,
    Sum,
    with_previous_row,
)
from swapbars.scale.scratch import stage

_HOP_ORDER_COLUMNS = ("block_number", "log_index")
_HOP_COLUMNS = (*_HOP_ORDER_COLUMNS, "pool_address", "paid_token", "received_token")


def swap_routes(swaps: DataFrame) -> DataFrame:
    """Reconstruct the route of each multi-swap transaction and classify it by ``kind``.

    In a ``chain``, each swap's input token is the previous swap's output token; a ``cycle`` is a chain that
    ends in its starting token; a ``split`` divides one exchange across several swaps; anything else is ``mixed``.
    Collecting a transaction's swaps into an array is acceptable because ``pool_path`` holds them all anyway.
    """
    hops_expr = f"sort_array(collect_list(struct({', '.join(_HOP_COLUMNS)}, dex)))"
    routes = (
        with_direction(filter_buys_and_sells(swaps))
        .groupBy("tx_hash")
        .agg(*aliased_exprs(n_swaps="count(*)", hops=hops_expr))
    )
    is_chain = "slice(hops.paid_token, 2, size(hops) - 1) = slice(hops.received_token, 1, size(hops) - 1)"
    token_in = "hops[0].paid_token"
    token_out = "element_at(hops, -1).received_token"

    def count_distinct(field: str) -> str:
        return f"bigint(size(array_distinct(hops.{field})))"

    kind = f"""CASE WHEN {is_chain} THEN if({token_in} = {token_out}, 'cycle', 'chain')
                    WHEN {count_distinct("paid_token")} = 1 AND {count_distinct("received_token")} = 1 THEN 'split'
                    ELSE 'mixed'
               END"""
    route_cols = aliased_exprs(
        n_pools=count_distinct("pool_address"),
        n_dexes=count_distinct("dex"),
        token_in=token_in,
        token_out=token_out,
        pool_path="array_join(hops.pool_address, '>')",
        kind=kind,
    )
    return routes.filter("n_swaps >= 2").select("tx_hash", "n_swaps", *route_cols)


def cyclic_arbitrage(swaps: DataFrame) -> DataFrame:
    """Aggregate multi-pool arbitrage cycles per final-hop trader and token, with exact profit in raw token units."""
    directed_swaps = with_direction(
        with_amounts_exchanged(filter_buys_and_sells(swaps))
    )
    hops = directed_swaps.select("tx_hash", *_HOP_COLUMNS, "paid", "received", "trader")
    with_previous = with_previous_row(
        hops, ["tx_hash"], _HOP_ORDER_COLUMNS, "received_token"
    ).withColumn("hop", F.struct(*_HOP_ORDER_COLUMNS))
    routes = with_previous.groupBy("tx_hash").agg(
        *aliased_exprs(
            n_swaps="count(*)",
            is_linked="bool_and(previous.received_token = paid_token)",
            has_several_pools="min(pool_address) < max(pool_address)",
            opening="min_by(struct(paid_token, paid), hop)",
            closing="max_by(struct(received_token, received, trader), hop)",
        )
    )
    cycles = routes.filter(
        "is_linked AND has_several_pools AND opening.paid_token = closing.received_token AND closing.trader IS NOT NULL"
    )
    totals = (
        cycles.withColumns(
            columns(
                gain=(
                    Limbs.parse("closing.received") - Limbs.parse("opening.paid")
                ).packed()
            )
        )
        .groupBy(*aliased_exprs(trader="closing.trader", token="opening.paid_token"))
        .agg(
            *aliased_exprs(
                n_cycles="count(*)",
                n_gaining=f"count_if({wide_ints.compare('closing.received', 'opening.paid')} > 0)",
                longest="max(n_swaps)",
                total_gain=Limbs.of("gain").each("sum({})".format).packed(),
            )
        )
    )
    return totals.withColumns(columns(total_gain=Limbs.of("total_gain").text()))


def detect_sandwich_attacks(swaps: DataFrame) -> DataFrame:
    """Find pairs of opposite swaps by one trader, in the same pool and block, that enclose other traders' swaps.

    A victim swap lies between the front-run and the back-run, has the same side as the front-run, and belongs to
    neither transaction. Victims are counted as differences of running counts to avoid a self-join within each block.
    """
    group_keys = ["block_number", "pool_address"]
    order_cols = ["log_index", "tx_hash"]
    trader_swaps = with_amounts_exchanged(filter_buys_and_sells(swaps)).filter(
        "trader IS NOT NULL"
    )
    blocks = OrderedGroups.of(
        trader_swaps.select(
            *group_keys, *order_cols, "trader", "side", "paid", "received"
        ),
        group_keys,
        order_cols,
    )
    with_counts = blocks.fold(
        buys=Sum("int(side = 'buy')"),
        sells=Sum("int(side = 'sell')"),
        n_swaps=Sum("1", WindowFrame.WHOLE),
    ).rows
    eligible_swaps = stage(
        with_counts.filter("n_swaps >= 3").withColumn("place", F.expr("buys + sells"))
    )

    front_run = Last(
        "struct(tx_hash, log_index, place, side, paid, buys, sells)", WindowFrame.BEFORE
    )
    with_front_run = (
        blocks.subgroups(eligible_swaps, ["trader"], ["place"])
        .fold(front=front_run)
        .rows
    )
    candidates = with_front_run.filter(
        "front.side != side AND front.tx_hash != tx_hash"
    )
    same_side_count = "if(front.side = 'buy', buys - front.buys, sells - front.sells)"
    with_victim_counts = candidates.join(
        _count_own_swaps_between(blocks, eligible_swaps, candidates),
        [*group_keys, "place"],
    ).select(
        *aliased_exprs(
            front_tx_hash="front.tx_hash", front_log_index="front.log_index"
        ),
        *aliased_exprs(back_tx_hash="tx_hash", back_log_index="log_index"),
        "pool_address",
        "block_number",
        "trader",
        *aliased_exprs(
            side="front.side",
            n_victims=f"{same_side_count} - n_own",
            gain=wide_ints.subtract("received", "front.paid"),
        ),
    )
    return with_victim_counts.filter("n_victims > 0")


def _count_own_swaps_between(
    blocks: OrderedGroups, swaps: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count, as ``n_own``, each candidate's enclosed swaps on the front-run's side from its own two transactions.

    Probe rows are unioned with the swaps to read each transaction's running count at the front-run and the back-run.
    """
    stack_args = ", ".join(
        f"{tx_hash}, {position}, {sign}"
        for tx_hash in ("front.tx_hash", "tx_hash")
        for position, sign in (("place", 1), ("front.place", -1))
    )
    probes = candidates.selectExpr(
        *blocks.keys,
        "front.side",
        "place",
        f"stack(4, {stack_args}) AS (tx, mark, sign)",
    )
    swap_rows = swaps.selectExpr(*blocks.keys, "side", "tx_hash AS tx", "place AS mark")
    # Swaps have a null sign, so they sort before probes at the same position.
    timeline = blocks.subgroups(
        probes.unionByName(swap_rows, allowMissingColumns=True),
        ["tx", "side"],
        ["mark", "sign"],
    )
    probe_counts = timeline.fold(seen=Sum("int(sign IS NULL)")).rows.filter(
        "sign IS NOT NULL"
    )
    return probe_counts.groupBy(*blocks.keys, "place").agg(
        *aliased_exprs(n_own="sum(sign * seen)")
    )
