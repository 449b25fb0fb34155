"""Maintain legacy stores, which identify swaps by transaction hash and bars by digest or symbol."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars import schemas
from swapbars.operators import bar_versions
from swapbars.operators.trades import coerce_amounts
from swapbars.plans.stores import Stores
from swapbars.scale.ordered import WindowFrame, Min, OrderedGroups
from swapbars.sources.tables import AppendOnlyTable, DailyTable, SnapshotTable
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def append_by_transaction(
    warehouse: Warehouse, stores: Stores, swaps: DataFrame
) -> DataFrame:
    """Append swaps, deduplicating by transaction hash only, and return each swap's key with an ``appended`` flag.

    The legacy rule processes a series' pools sequentially, by fee and then address, and skips swaps whose hash
    is already in the series. A transaction therefore keeps only the swaps in its first pool, and none if it
    is already stored for the series. This function evaluates the rule for all pools at once.
    """
    transaction_key = ["tx_hash", *schemas.SERIES_KEY]
    stored = (
        stores.swaps.read()
        .select("tx_hash", "pool_address")
        .join(warehouse.known_pools(), "pool_address")
    )
    incoming = _add_missing_columns(swaps, stores.swaps).select(
        *stores.swaps.columns, *schemas.PAIR_KEY, "fee"
    )
    # Stored rows sort before incoming rows from any pool, so they take precedence.
    combined = incoming.selectExpr(
        "*", "struct(true AS is_offered, fee, pool_address) AS turn"
    ).unionByName(
        stored.selectExpr(
            *transaction_key, "struct(false AS is_offered, fee, pool_address) AS turn"
        ),
        allowMissingColumns=True,
    )
    ranked = OrderedGroups.of(combined, transaction_key, ["log_index"]).fold(
        first_turn=Min("turn", WindowFrame.WHOLE)
    )
    flagged = ranked.rows.filter("turn.is_offered").withColumn(
        "appended", F.expr("turn <=> first_turn")
    )
    n_written = stores.swaps.append(flagged.filter("appended"))
    log.info("appended %d swaps and skipped %d", n_written, flagged.count() - n_written)
    return flagged.select(
        *schemas.LOG_KEY, *schemas.SERIES_KEY, "pool_address", "appended"
    )


def initialize_history(warehouse: Warehouse, stores: Stores) -> int:
    """Copy the saved swaps of known pools, including duplicates, into the history table."""
    return stores.history.append_new(
        _add_missing_columns(
            warehouse.stored_swaps(warehouse.known_pools()), stores.history
        )
    )


def extend_history(stores: Stores, swaps: DataFrame) -> int:
    """Append the decoded swaps whose pool and hash are not yet in the history, and return the number written."""
    n_written = stores.history.append_new(_add_missing_columns(swaps, stores.history))
    log.info("added %d swaps to the history", n_written)
    return n_written


def read_history_trades(warehouse: Warehouse, stores: Stores) -> DataFrame:
    """Read the history as trades. Legacy rows have a ``row_id``, and decoded rows have a ``block_number``."""
    trades = warehouse.as_trades(coerce_amounts(stores.history.read()))
    return trades.withColumn(
        "position", F.expr("struct(block_ts, row_id, block_number, log_index, tx_hash)")
    )


def get_latest_bar_store(stores: Stores) -> DailyTable:
    """Return the table of bars identified by symbol, which holds one version per DEX and bucket."""
    schema = schemas.BAR_BATCHES_SCHEMA.replace(" volume DOUBLE,", "")
    path = f"{stores.folder}/bars_by_symbol"
    return DailyTable(
        stores.spark,
        path,
        schema,
        bar_versions.DEX_BUCKET_KEY,
        precedence=("run_no", "row_id"),
    )


def upsert_latest_bars(stores: Stores, batch: DataFrame) -> None:
    """Upsert bars into the ``get_latest_bar_store`` table. The latest run wins regardless of batch order."""
    get_latest_bar_store(stores).upsert(
        bar_versions.get_latest_versions(bar_versions.unify_layouts(batch))
    )


def get_digest_bar_store(stores: Stores) -> SnapshotTable:
    """Return the table of bars keyed by digest, its first column.

    The table is not partitioned by day, because a digest can recur on any day.
    """
    schema = "digest STRING, " + schemas.BAR_BATCHES_SCHEMA.replace(
        " digest STRING,", ""
    )
    return SnapshotTable(stores.spark, f"{stores.folder}/bars_by_digest", schema)


def merge_bars_by_digest(stores: Stores, batch: DataFrame) -> None:
    """Merge bars into the ``get_digest_bar_store`` table, keeping the earliest row per digest."""
    store = get_digest_bar_store(stores)
    store.replace(
        bar_versions.deduplicate_by_digest(
            store.read().unionByName(batch, allowMissingColumns=True)
        )
    )


def _add_missing_columns(rows: DataFrame, table: AppendOnlyTable) -> DataFrame:
    """Add any of the table's columns that are missing from ``rows``, filled with nulls."""
    return rows.unionByName(table.empty(), allowMissingColumns=True)
