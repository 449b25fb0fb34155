"""Stage one: build the pool index from the factory catalog and the requested pairs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from swapbars.functions import aliased_exprs
from swapbars.operators.catalog import validate_factories, validate_pairs
from swapbars.operators.pools import probe_pools, resolve_pools
from swapbars.operators.rejects import accepted
from swapbars.plans.stores import Stores
from swapbars.session import run_concurrently
from swapbars.sources.csv_files import csv_writer, read_factories, read_pairs
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchReport:
    """Pool search metrics. Found and missed pools are counted per combination of catalog row and pair."""

    factories_rejected: int
    pairs_rejected: int
    pools_found: int
    pools_missed: int


def with_request_files(
    warehouse: Warehouse, factories_csv: str, pairs_csv: str
) -> Warehouse:
    """Return a view of the warehouse that reads its catalog and pair list from CSV files."""
    spark = warehouse.spark
    factories = read_factories(spark, factories_csv)
    pairs = read_pairs(spark, pairs_csv)
    return warehouse.with_tables(factories=factories, token_pairs=pairs)


def validate_inputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Validate the catalog and pair list, and return them keyed by table name."""
    return {
        "factories": validate_factories(warehouse.table("factories")),
        "token_pairs": validate_pairs(warehouse.table("token_pairs")),
    }


def find_pools(warehouse: Warehouse) -> DataFrame:
    """Return the pool, if one exists, for each combination of valid catalog row and valid requested pair."""
    factories, pairs = map(accepted, validate_inputs(warehouse).values())
    return resolve_pools(factories, pairs, warehouse.table("pool_registry"))


def write_missed_lookups(warehouse: Warehouse, path: str) -> None:
    """Write the lookups that matched no pool to CSV, with their DEX, fee, tokens and token labels."""
    lookups = probe_pools(
        *map(accepted, validate_inputs(warehouse).values()),
        warehouse.table("pool_registry"),
    )
    unmatched = lookups.filter("pool_address IS NULL")
    csv_writer(
        unmatched.select(
            "dex", "fee", "token_a", "token_a_name", "token_b", "token_b_name"
        )
    ).save(path)


def compute_search_counts(
    validated: Mapping[str, DataFrame], index: DataFrame
) -> DataFrame:
    """Return one row with the ``SearchReport`` fields. Misses are counted without materializing them."""
    tagged = [
        df.selectExpr(f"'{name}' AS kind", "reject_reason IS NULL AS is_good")
        for name, df in validated.items()
    ]
    combinations = "count_if(kind = 'factories' AND is_good) * count_if(kind = 'token_pairs' AND is_good)"
    return reduce(DataFrame.union, [*tagged, index.selectExpr("'pool'", "true")]).agg(
        *aliased_exprs(
            factories_rejected="count_if(kind = 'factories' AND NOT is_good)",
            pairs_rejected="count_if(kind = 'token_pairs' AND NOT is_good)",
            pools_found="count_if(kind = 'pool')",
            pools_missed=f"{combinations} - count_if(kind = 'pool')",
        )
    )


def build_pool_index(warehouse: Warehouse, stores: Stores) -> SearchReport:
    """Quarantine invalid catalog rows and pairs, and overwrite the pool index with the pools of the valid ones."""
    validated = validate_inputs(warehouse)
    pools = resolve_pools(
        *map(accepted, validated.values()), warehouse.table("pool_registry")
    )
    *_, counts = run_concurrently(
        stores.spark,
        lambda: stores.set_aside(validated),
        lambda: stores.pool_index.replace(pools),
        lambda: compute_search_counts(validated, pools).first(),
    )
    report = SearchReport(**counts.asDict())
    log.info("%s", report)
    return report
