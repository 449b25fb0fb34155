"""Shared helpers for the predefined queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapbars.plans.stores import Stores
from swapbars.scale.scratch import create_scratch_folder
from swapbars.session import run_concurrently
from swapbars.sources.csv_files import csv_writer
from swapbars.sources.warehouse import Warehouse

# Start and end of the reporting period, in UTC.
REPORTING_PERIOD = ("2026-03-02 00:00", "2026-03-06 00:00")


def create_temp_stores(spark: SparkSession) -> Stores:
    """Create empty stores in a temporary folder that exists for the lifetime of the Spark application."""
    return Stores(spark, create_scratch_folder(spark, "output"))


def saved_as_csv(rows: DataFrame, stores: Stores, name: str) -> str:
    """Write ``rows`` to the output folder as CSV and return the path."""
    path = f"{stores.folder}/{name}.csv"
    csv_writer(rows).save(path)
    return path


def write_request_files(warehouse: Warehouse, stores: Stores) -> dict[str, str]:
    """Write the factory catalog and requested pairs as CSV, and return their paths as keyword arguments for a run."""
    write_tasks = (
        partial(saved_as_csv, warehouse.table(name), stores, name)
        for name in ("factories", "token_pairs")
    )
    return dict(
        zip(
            ("factories_csv", "pairs_csv"), run_concurrently(stores.spark, *write_tasks)
        )
    )


def round_trip_parquet(
    rows: DataFrame, stores: Stores, name: str, *partition_by: str
) -> DataFrame:
    """Write ``rows`` to the output folder as Parquet and read them back."""
    path = f"{stores.folder}/{name}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return stores.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
