"""Queries that import and export CSV files, and merge stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.operators import bar_versions, bars
from swapbars.operators.rejects import accepted
from swapbars.operators.trades import ALL_AMOUNT_COLUMNS
from swapbars.plans import from_files, older_stores, result_folder
from swapbars.plans.stores import FIRST_DAY, BarSpec
from swapbars.queries.common import (
    REPORTING_PERIOD,
    create_temp_stores,
    write_request_files,
    round_trip_parquet,
)
from swapbars.scale.ordered import OrderedGroups, Sum
from swapbars.scale.scratch import stage
from swapbars.sources import bar_files, swap_files
from swapbars.sources.warehouse import Warehouse

_LAST_EARLY_RUN = 4
_BAR_VERSION_COLUMNS = (
    "row_id",
    "run_no",
    "dex",
    "symbol0",
    "symbol1",
    "start_ts",
    "end_ts",
    "digest",
    "volume0",
    "volume1",
)


def import_swap_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse legacy swap files of both layouts into one typed table, with a reject reason for each malformed line."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    parsed_df = stage(
        swap_files.parse_lines(
            warehouse.table("swap_file_lines"), warehouse.table("protocols")
        )
    )
    round_trip_parquet(accepted(parsed_df), stores, "imported_swaps")
    stores.set_aside({"swap_files": parsed_df})
    return parsed_df.select(
        "line_id",
        "dex",
        "pair_label",
        "tx_hash",
        "block_ts",
        *ALL_AMOUNT_COLUMNS,
        "reject_reason",
    )


def export_swap_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all decoded swaps to per-series CSV files and return the written lines."""
    path = f"{create_temp_stores(spark).folder}/swap_files"
    swap_files.write_swap_files(Warehouse(spark, sf_dir).dated_log_swaps(), path)
    return swap_files.read_exported_lines(spark, path)


def exported_swaps_to_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gap-filled 7-minute bars from exported swaps alone, aligned to midnight of each series' first trading day."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    spec = BarSpec("7min", origin=FIRST_DAY)
    swap_files.write_swap_files(
        warehouse.dated_log_swaps(), path := f"{stores.folder}/swap_files"
    )
    from_files.convert_exported_files(warehouse, stores, path, spec)
    return stores.bars(spec).read().drop("symbol0", "symbol1")


def continue_bar_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write stored bars to CSV files by symbol pair and interval, then merge in bars built from the stored swaps."""
    warehouse = Warehouse(spark, sf_dir)
    bar_folder = bar_files.BarFolder(
        spark, f"{create_temp_stores(spark).folder}/bar_files"
    )
    stored_bars = bar_files.with_file_key(warehouse.table("bar_batches"))
    bar_folder.write(
        OrderedGroups.of(stored_bars, bar_files.FILE_KEY, ["run_no", "row_id"])
        .fold(bar_no=Sum("1"))
        .rows
    )
    from_files.append_to_bar_files(
        warehouse, bar_folder, warehouse.stored_trades(), "5min"
    )
    return bar_folder.read()


def update_result_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a flat CSV folder of swaps and bars for part of the period, then the full period, and read it back."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    request_paths = write_request_files(warehouse, stores)
    folder = f"{stores.folder}/result"
    for end in ("2026-03-04 12:00", REPORTING_PERIOD[1]):
        result_folder.update_folder(
            warehouse,
            **request_paths,
            start=REPORTING_PERIOD[0],
            end=end,
            folder=folder,
        )
    return result_folder.read_folder(spark, folder)


def export_bar_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish hourly bars as sorted CSV with the digest as the first column, and read them back."""
    warehouse = Warehouse(spark, sf_dir)
    path = f"{create_temp_stores(spark).folder}/bar_files"
    bar_files.publish_bars(
        warehouse.with_symbols(bars.make_bars(warehouse.stored_trades(), "1H")), path
    )
    return bar_files.read_published_bars(spark, path)


def upsert_bars_newest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the early runs and then the later runs into a bar store, keeping the latest version of each bucket."""
    stores = create_temp_stores(spark)
    for batch in _split_early_and_later_runs(spark, sf_dir):
        older_stores.upsert_latest_bars(stores, batch)
    return (
        older_stores.get_latest_bar_store(stores)
        .read()
        .select(*_BAR_VERSION_COLUMNS, "price")
    )


def save_bars_first_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a bar store with the legacy deduplication rule (keep the first bar per digest) and flag stale bars."""
    stores = create_temp_stores(spark)
    for batch in _split_early_and_later_runs(spark, sf_dir):
        older_stores.merge_bars_by_digest(stores, batch)
    deduplicated_bars = older_stores.get_digest_bar_store(stores).read()
    return bar_versions.with_stale_flag(deduplicated_bars).select(
        *_BAR_VERSION_COLUMNS, "volume", "price", "stale"
    )


def merge_bar_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge stored bars across dexes without rereading the underlying swaps."""
    merged_bars = bar_versions.merge_across_dexes(
        Warehouse(spark, sf_dir).table("bar_batches")
    )
    return merged_bars.select(
        "symbol0",
        "symbol1",
        "start_ts",
        "end_ts",
        "n_bars",
        "volume0",
        "volume1",
        "digest",
    )


def _split_early_and_later_runs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    batches = Warehouse(spark, sf_dir).table("bar_batches")
    return batches.filter(f"run_no <= {_LAST_EARLY_RUN}"), batches.filter(
        f"run_no > {_LAST_EARLY_RUN}"
    )
