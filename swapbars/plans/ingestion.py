"""Ingest saved node replies into the token, swap and bar stores."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import times
from swapbars.operators.rejects import accepted
from swapbars.plans.calculation import BarUpdater
from swapbars.plans.extraction import extraction
from swapbars.plans.fetching import FetchFolder
from swapbars.plans.stores import BarSpec, Stores
from swapbars.plans.tracking import process_pending_swaps
from swapbars.scale.scratch import scratch_scope, stage
from swapbars.schemas import SERIES_KEY
from swapbars.sources import node_replies
from swapbars.sources.tables import DailyTable
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_tokens(validated_replies: DataFrame, stores: Stores) -> DataFrame:
    """Merge token metadata from the replies into the token store, and return its rows with their ``outcome``."""
    metadata = stage(node_replies.decode_token_replies(validated_replies))
    stores.set_aside({"token_answers": metadata})
    merged = stage(
        node_replies.merge_token_metadata(stores.tokens.read(), accepted(metadata))
    )
    stores.tokens.replace(
        merged,
        updates=stores.tokens.noted("updates")
        + merged.filter("outcome = 'updated'").count(),
    )
    return merged


def ingest_node_replies(
    warehouse: Warehouse, stores: Stores, interval: times.Interval
) -> DataFrame:
    """Ingest the warehouse's ``node_replies`` as one fetch, and return all stored bars.

    A bar is ``provisional`` while it may be incomplete because of a failed log request. Ingesting the retried requests
    backfills such bars and clears the flag. Only changed bars are written, unless token metadata has changed.
    """
    spec = BarSpec(interval, fill_gaps=False, name="fetched_bars")
    folder = FetchFolder(stores.spark, stores.folder)
    table = replace(stores.bars(spec), schema=f"{spec.schema}, provisional BOOLEAN")
    if not stores.tokens.exists():
        stores.tokens.replace(warehouse.table("tokens"))
    with scratch_scope():
        refresh_tokens(folder.add_replies(warehouse.table("node_replies")), stores)
        logs, blocks = (
            folder.table(name).read() for name in ("chain_logs", "chain_blocks")
        )
        source = warehouse.with_tables(
            chain_logs=logs, chain_blocks=blocks, tokens=stores.tokens.read()
        )
        pending_ranges = folder.owed.read().join(
            source.known_pools(), F.expr("lower(address) = pool_address")
        )

        def upsert_bars(swaps: DataFrame, hours: Collection[int] | None) -> int:
            updater = BarUpdater(source, stores, spec, source.as_trades(swaps))
            recomputed = updater.describe(updater.remake(updater.trades, hours))
            return table.upsert(
                node_replies.with_provisional(recomputed, pending_ranges, blocks)
            )

        had_bars = table.exists()
        token_updates = stores.tokens.noted("updates")
        with extraction(source, stores) as extracted:
            is_stale = table.noted("token_updates") != token_updates
            report = process_pending_swaps(
                source,
                stores,
                table,
                source.scaled_pools(),
                upsert_bars,
                extracted,
                is_stale,
            )
        table.log.note(token_updates=token_updates)
        if had_bars:
            _update_provisional_flags(table, pending_ranges, blocks)
    log.info("%s: %s", spec.folder, report)
    return table.read()


def _update_provisional_flags(
    table: DailyTable, pending_ranges: DataFrame, blocks: DataFrame
) -> None:
    """Upsert the bars whose ``provisional`` flag changed even though they received no new trades."""
    pending_series = (
        pending_ranges.select(*SERIES_KEY).distinct().withColumn("is_owed", F.lit(True))
    )
    stored = (
        table.read()
        .withColumnRenamed("provisional", "was_provisional")
        .join(pending_series, list(SERIES_KEY), "left")
    )
    flagged = node_replies.with_provisional(
        stored.filter("was_provisional OR is_owed"), pending_ranges, blocks
    )
    table.upsert(flagged.filter("provisional != was_provisional"))
