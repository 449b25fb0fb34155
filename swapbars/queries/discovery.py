"""Queries for the factory catalog, requested pairs and pool discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.operators import catalog, pools
from swapbars.operators.rejects import accepted
from swapbars.plans import pool_index, tracing
from swapbars.queries.common import (
    REPORTING_PERIOD,
    create_temp_stores,
    saved_as_csv,
    round_trip_parquet,
)
from swapbars.schemas import PAIR_KEY
from swapbars.sources import csv_files
from swapbars.sources.warehouse import Warehouse


def load_factory_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the factory catalog from CSV as typed lookup rules, with a reject reason for each invalid row."""
    stores = create_temp_stores(spark)
    path = saved_as_csv(
        Warehouse(spark, sf_dir).table("factories"), stores, "factories"
    )
    validated_df = catalog.validate_factories(csv_files.read_factories(spark, path))
    round_trip_parquet(accepted(validated_df), stores, "lookup_rules")
    stores.set_aside({"factories": validated_df})
    return validated_df.select(
        "dex", "factory_address", "method", "fee", "n_abi_entries", "reject_reason"
    )


def load_token_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the requested pairs from CSV, normalize them and count the requests per pair."""
    stores = create_temp_stores(spark)
    path = saved_as_csv(
        Warehouse(spark, sf_dir).table("token_pairs"), stores, "token_pairs"
    )
    validated_df = catalog.validate_pairs(csv_files.read_pairs(spark, path))
    round_trip_parquet(accepted(validated_df), stores, "requested_pairs")
    stores.set_aside({"token_pairs": validated_df})
    return catalog.with_request_counts(validated_df).select(
        "token_a",
        "token_b",
        "token_a_name",
        "token_b_name",
        *PAIR_KEY,
        "n_requests",
        "reject_reason",
    )


def build_pool_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the pool index for all requested pairs across every factory and fee tier."""
    stores = create_temp_stores(spark)
    pool_index.build_pool_index(Warehouse(spark, sf_dir), stores)
    return stores.pool_index.read()


def probe_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up every requested pair in every factory, returning both matched and unmatched lookups."""
    warehouse = Warehouse(spark, sf_dir)
    rules = accepted(catalog.validate_factories(warehouse.table("factories")))
    pairs = accepted(catalog.validate_pairs(warehouse.table("token_pairs")))
    probes = pools.probe_pools(rules, pairs, warehouse.table("pool_registry"))
    output_df = probes.select("dex", "fee", "token_a", "token_b", "pool_address")
    return csv_files.read_csv(
        spark,
        saved_as_csv(output_df, create_temp_stores(spark), "probes"),
        output_df.schema,
    )


def trace_pair_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each requested pair's pipeline status for the reporting period, to explain missing bars."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    return tracing.trace_requests(
        warehouse,
        factories_csv=saved_as_csv(warehouse.table("factories"), stores, "factories"),
        pairs_csv=saved_as_csv(warehouse.table("token_pairs"), stores, "token_pairs"),
        start=REPORTING_PERIOD[0],
        end=REPORTING_PERIOD[1],
        folder=f"{stores.folder}/trace",
    )
