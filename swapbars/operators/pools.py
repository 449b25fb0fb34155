"""Resolve pools and enrich them with protocol and token metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import addresses
from swapbars.layouts import BUILT_IN_LAYOUTS, SwapLayout
from swapbars.scale.joins import join_null_safe, prepare_lookup_table
from swapbars.schemas import PAIR_KEY
from swapbars.session import SHUFFLE_PARTITIONS

LOOKUP_KEY = ("factory_address", "fee", *PAIR_KEY)


def filter_existing_pools(registry: DataFrame) -> DataFrame:
    """Return registry rows with a valid pool address, dropping nulls, blanks and the zero address."""
    normalized = registry.withColumn(
        "pool_address", F.expr(addresses.normalize_nonzero_address("pool_address"))
    )
    return normalized.filter("pool_address IS NOT NULL")


def resolve_pools(rules: DataFrame, pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per lookup rule and requested pair for which the factory has a pool.

    The join starts from existing pools, which avoids a cross join of rules and pairs.
    """
    candidate_pools = join_null_safe(
        filter_existing_pools(registry), rules, ["factory_address", "fee"], "inner"
    )
    return candidate_pools.join(pairs, list(PAIR_KEY))


def build_lookups(rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cross join the requested pairs with the lookup rules to list every lookup to perform.

    The manually maintained catalog is size-checked and broadcast. Pairs are repartitioned before the join fans out.
    """
    return pairs.repartition(
        int(pairs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    ).crossJoin(prepare_lookup_table(rules))


def probe_pools(rules: DataFrame, pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Like ``resolve_pools``, but keep unmatched lookups with a null ``pool_address``."""
    return join_null_safe(
        build_lookups(rules, pairs), filter_existing_pools(registry), LOOKUP_KEY, "left"
    )


def with_pool(rows: DataFrame, pools: DataFrame, how: str) -> DataFrame:
    """Add the pool columns by joining on ``pool_address``."""
    return rows.join(pools, "pool_address", how)


def with_protocol(
    pools: DataFrame,
    protocols: DataFrame,
    layouts: Sequence[SwapLayout] = BUILT_IN_LAYOUTS,
) -> DataFrame:
    """Add the DEX's ``layout`` and ``swap_topic``; both are null if it uses none of the given layouts."""
    supported = protocols.filter(
        F.col("layout").isin([layout.name for layout in layouts])
    )
    return pools.join(supported, "dex", "left")


def with_token_fields(rows: DataFrame, tokens: DataFrame, *fields: str) -> DataFrame:
    """Add the given fields for both tokens, e.g. ``symbol0`` and ``symbol1``. Unlisted tokens get nulls.

    Symbols are free text of unbounded length, so jobs add them after aggregating rather than to every swap.
    """
    for side in "01":
        token_lookup = tokens.selectExpr(
            f"address AS token{side}", *(f"{name} AS {name}{side}" for name in fields)
        )
        rows = rows.join(token_lookup, f"token{side}", "left")
    return rows


def find_unsupported_dexes(pools: DataFrame) -> DataFrame:
    """Return the DEXes whose pools have no layout, with their pool count as ``n_pools``."""
    return (
        pools.filter("layout IS NULL").groupBy("dex").agg(F.count("*").alias("n_pools"))
    )
