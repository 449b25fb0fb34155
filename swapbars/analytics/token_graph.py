"""Graph algorithms with tokens as nodes, and pools and trades as edges.

Each iteration is a join and an aggregation whose result is staged, which truncates lineage and limits recomputation
after an executor failure to the current iteration. A few hub tokens appear in most edges; map-side aggregation and
Spark's skew join optimization keep them from overloading a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs
from swapbars.operators import bars
from swapbars.operators.trades import priced, filter_buys_and_sells, with_direction
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.ordered import OrderedGroups, with_order_statistics
from swapbars.scale.scratch import StagingSlot, stage, stage_and_measure
from swapbars.schemas import PAIR_KEY


def find_token_components(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each token's connected component in the pool graph, identified by its lowest token address."""
    token_rows = pools.selectExpr(
        "stack(2, token0, 1, token1, 0) AS (token, pools)"
    ).unionByName(
        tokens.selectExpr("address AS token", "0 AS pools", "is_stable"),
        allowMissingColumns=True,
    )
    nodes = token_rows.groupBy("token").agg(
        *aliased_exprs(pools="sum(pools)", is_stable="bool_or(is_stable IS TRUE)")
    )
    labels = _label_components(pools.select(*PAIR_KEY))
    labelled_nodes = stage(
        nodes.join(labels, "token", "left").withColumn(
            "label", F.coalesce("label", "token")
        )
    )
    components = labelled_nodes.groupBy("label").agg(
        *aliased_exprs(
            component="min(token)",
            n_tokens="count(*)",
            n_pools="sum(pools)",
            has_stable="bool_or(is_stable)",
        )
    )
    return join_group_aggregates(
        labelled_nodes.select("token", "label"), components, ["label"]
    ).drop("label")


def _label_components(edges: DataFrame) -> DataFrame:
    """Assign each token in ``edges`` a ``label`` that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every token merges into the node with the lowest
    hash among itself and its neighbours. Each iteration removes a constant fraction of the nodes, so even long
    paths converge in O(log n) iterations. Using each hash seed twice collapses star subgraphs immediately.
    """
    label_mappings = []
    n_edges = 1
    edges_slot = StagingSlot()
    while n_edges:
        seed = len(label_mappings) // 2
        neighbours = edges.selectExpr(
            "explode(array(token0, token1)) AS token",
            "explode(array(token0, token1)) AS other",
        )
        min_hash_neighbour = f"min(struct(xxhash64(other, {seed}), other)).other"
        mapping = stage(
            neighbours.groupBy("token").agg(*aliased_exprs(label=min_hash_neighbour))
        )
        label_mappings.append(mapping)
        for side in "01":
            edges = edges.join(
                mapping.toDF(f"token{side}", f"label{side}"), f"token{side}"
            )
        contracted_edges = edges.filter("label0 != label1").selectExpr(
            "least(label0, label1)", "greatest(label0, label1)"
        )
        edges, n_edges = stage_and_measure(
            contracted_edges.toDF(*PAIR_KEY).distinct(), "count(*)", edges_slot
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("label", "final"), "label", "left")
        return joined.selectExpr("token", "coalesce(final, label) AS label")

    return reduce(compose_mappings, reversed(label_mappings))


def derive_usd_prices(trades: DataFrame, tokens: DataFrame) -> DataFrame:
    """Derive a USD price for every token reachable from a stablecoin through traded pairs.

    Prices propagate by breadth-first search; each token is priced through its most traded edge to the previous level.
    """
    pairs = bars.summarize(priced(trades), PAIR_KEY, ("n_trades", "close"))
    bidirectional_expr = "stack(2, token0, token1, true, token1, token0, false) AS (token, via_token, is_token0)"
    edges = stage(pairs.selectExpr("n_trades", "close", bidirectional_expr))
    stablecoins = tokens.filter("is_stable")
    levels = [
        stablecoins.selectExpr(
            "address AS token",
            "0 AS hops",
            "string(NULL) AS via_token",
            "1D AS dollar_price",
        )
    ]
    price_expr = "if(is_token0, via_price * close, try_divide(via_price, close))"
    candidate_expr = f"struct(-n_trades AS fewer, via_token, {price_expr} AS price)"
    while True:
        candidates = edges.join(
            levels[-1].selectExpr("token AS via_token", "dollar_price AS via_price"),
            "via_token",
        )
        # A BFS level only has neighbours in the previous, same or next level, so checking the last two is enough.
        visited = reduce(DataFrame.unionByName, levels[-2:]).select("token")
        frontier = (
            candidates.join(visited, "token", "left_anti")
            .groupBy("token")
            .agg(*aliased_exprs(best=f"min({candidate_expr})"))
            .selectExpr(
                "token",
                f"{len(levels)} AS hops",
                "best.via_token",
                "best.price AS dollar_price",
            )
        )
        frontier, frontier_size = stage_and_measure(frontier, "count(*)")
        if not frontier_size:
            return reduce(DataFrame.unionByName, levels)
        levels.append(frontier)


def compute_token_pagerank(
    swaps: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute token PageRank, treating each swap as an edge from the token paid to the token received."""
    edge_counts = stage(
        with_direction(filter_buys_and_sells(swaps))
        .groupBy("paid_token", "received_token")
        .agg(F.count("*").alias("n"))
    )
    endpoints = edge_counts.selectExpr(
        "stack(2, received_token, n, 0L, paid_token, 0L, n) AS (token, n_in, n_out)"
    )
    degrees = endpoints.groupBy("token").agg(
        *aliased_exprs(n_in="sum(n_in)", n_out="sum(n_out)")
    )
    degrees, n_tokens = stage_and_measure(degrees, "count(*)")
    out_edges = edge_counts.join(degrees, F.expr("paid_token = token"))
    transition_probs = out_edges.selectExpr(
        "token", "received_token", "n / n_out AS share"
    )
    # Zero-weight self-loops keep tokens with no incoming edges in every iteration's result.
    edges = stage(transition_probs.union(degrees.selectExpr("token", "token", "0D")))

    scores = degrees.select("token", F.lit(1 / max(n_tokens, 1)).alias("score"))
    staging_slot = StagingSlot()
    for _ in range(iterations if n_tokens else 0):
        contributions = (
            edges.join(scores, "token")
            .groupBy("received_token")
            .agg(*aliased_exprs(received="sum(score * share)"))
        )
        contributions, total_contribution = stage_and_measure(
            contributions, "sum(received)", staging_slot
        )
        # Redistribute the rank mass lost to damping and dangling nodes uniformly.
        base_score = (1 - damping * total_contribution) / n_tokens
        scores = contributions.selectExpr(
            "received_token AS token",
            f"{base_score!r}D + {damping!r}D * received AS score",
        )
    return degrees.join(scores, "token")


def best_conversion_rates(
    trades: DataFrame, max_steps: int = 4, min_trades: int = 3
) -> DataFrame:
    """Find the best conversion rate from each non-stablecoin token to a stablecoin in at most ``max_steps`` swaps.

    An edge's rate is its median execution rate. Routes are never enumerated: as in Bellman-Ford, each iteration
    keeps only the best rate so far per token and extends it backwards by one edge.
    """
    edge_keys = ["paid_token", "received_token"]
    execution_rates = (
        with_direction(filter_buys_and_sells(trades))
        .filter("NOT if(side = 'buy', is_stable1, is_stable0)")
        .selectExpr(
            *edge_keys,
            "is_stable0 OR is_stable1 AS is_final",
            "if(side = 'buy', volume0 / volume1, volume1 / volume0) AS rate",
            "position",
        )
    )
    ranked = with_order_statistics(
        OrderedGroups.of(execution_rates, edge_keys, ["rate", "position"]),
        "rate",
        middle="(n + 1) DIV 2",
    )
    edges = stage(
        ranked.filter(f"n >= {min_trades}")
        .groupBy(*edge_keys, "is_final")
        .agg(*aliased_exprs(rate="max(middle)"))
    )

    direct_routes = edges.filter("is_final").selectExpr(
        "paid_token AS token", "rate", "1 AS length"
    )
    best_rates = _aggregate_routes_by_token(direct_routes)
    staging_slot = StagingSlot()
    for _ in range(max_steps - 1):
        extended_routes = edges.join(
            stage(best_rates, staging_slot), F.expr("received_token = token")
        )
        best_rates = _aggregate_routes_by_token(
            direct_routes.union(
                extended_routes.selectExpr(
                    "paid_token", "rate * best_rate", "fewest_steps + 1"
                )
            )
        )
    return best_rates


def _aggregate_routes_by_token(routes: DataFrame) -> DataFrame:
    return routes.groupBy("token").agg(
        *aliased_exprs(
            best_rate="max(rate)",
            direct_rate="max(if(length = 1, rate, NULL))",
            fewest_steps="min(length)",
        )
    )
