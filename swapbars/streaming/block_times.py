"""Timestamping of swaps when block headers arrive on a separate stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swapbars.functions import times
from swapbars.operators.blocks import BLOCK_BAND, BlockSpans
from swapbars.plans.extraction import ExtractionResult
from swapbars.plans.stores import Stores
from swapbars.plans.tracking import process_pending_swaps
from swapbars.schemas import CHAIN_BLOCKS_SCHEMA, LOG_KEY
from swapbars.sources.tables import AppendOnlyTable
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming.recording import BatchRecorder
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import BatchSaver

_BAND_PARTITIONS = {"block_band": BLOCK_BAND}
_SCHEMA = "tx_hash STRING, log_index BIGINT, pool_address STRING, block_number BIGINT, block_ts TIMESTAMP, lag_seconds BIGINT"


def matched_swaps(stores: Stores) -> AppendOnlyTable:
    """Return the deduplicated table of swaps whose log and block have both arrived, with the collector's lag."""
    return AppendOnlyTable(
        stores.spark,
        f"{stores.folder}/matched_swaps",
        _SCHEMA,
        LOG_KEY,
        partitions=_BAND_PARTITIONS,
    )


def block_headers(stores: Stores) -> AppendOnlyTable:
    """Return the deduplicated table of received block headers."""
    path = f"{stores.folder}/block_headers"
    return AppendOnlyTable(
        stores.spark,
        path,
        CHAIN_BLOCKS_SCHEMA,
        ["block_number"],
        partitions=_BAND_PARTITIONS,
    )


def match_block_times(
    logs: DataFrame,
    blocks: DataFrame,
    warehouse: Warehouse,
    stores: Stores,
    schedule: Schedule,
) -> StreamingQuery:
    """Join the two streams into ``matched_swaps``. The side that arrives first is stored and never expires."""
    combined = logs.unionByName(blocks, allowMissingColumns=True)
    matcher = BlockMatcher(warehouse, stores)
    return schedule.for_each_batch(combined, matcher.save, BatchRecorder(stores))


class BlockMatcher:
    """Processes the micro-batches of one query. Each batch reads only the block band partitions of its own rows."""

    def __init__(self, warehouse: Warehouse, stores: Stores) -> None:
        self._warehouse, self._stores, self._saver = (
            warehouse,
            stores,
            BatchSaver(stores, self._match),
        )

    def save(self, batch: DataFrame) -> None:
        """Ingest a batch of logs and block headers. Headers are the rows with a non-null ``block_ts``."""
        header_table = block_headers(self._stores)
        incoming_headers = (
            batch.filter("block_ts IS NOT NULL")
            .select(*header_table.columns)
            .distinct()
        )
        _append_new(header_table, incoming_headers)
        self._saver.save(
            batch.filter("block_ts IS NULL").drop("block_ts"),
            self._warehouse.with_block_store(header_table),
        )

    def _match(self, warehouse: Warehouse, extraction: ExtractionResult) -> None:
        table = matched_swaps(self._stores)

        def append_timestamped(swaps: DataFrame, _: object) -> int:
            lag_expr = f"{times.seconds_between('block_ts', 'seen_at')} AS lag_seconds"
            return _append_new(
                table, swaps.filter("block_ts IS NOT NULL").selectExpr("*", lag_expr)
            )

        process_pending_swaps(
            warehouse,
            self._stores,
            table,
            warehouse.known_pools(),
            append_timestamped,
            extraction,
        )


def _append_new(table: AppendOnlyTable, df: DataFrame) -> int:
    spans = BlockSpans.of(df)
    return (
        table.append_new(df, spans.select(table.read(block_band=spans.bands)))
        if spans.n_rows
        else 0
    )
