"""Change detection for input tables between streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from swapbars import filesystem
from swapbars.operators.blocks import BlockSpans
from swapbars.schemas import CHAIN_BLOCKS_SCHEMA
from swapbars.sources.wait_lists import POOL_BUCKET, ChangeScope
from swapbars.sources.warehouse import Warehouse


class ChangeDetector:
    """Tracks minimal table state to narrow the ``ChangeScope``. The first check assumes anything may have changed."""

    def __init__(self) -> None:
        self.swap_topics: list[str] = []
        self._pool_version: int | None = None
        self._pool_prints: set[tuple[int, int]] = set()
        self._block_batch: int | None = None
        self._block_files: set[tuple[str, int, int]] | None = None

    def look(self, warehouse: Warehouse) -> ChangeScope:
        """Refresh the warehouse and return the scope of the changes since the previous call."""
        return ChangeScope(
            self._changed_pools(warehouse), self._changed_blocks(warehouse)
        )

    def _changed_pools(self, warehouse: Warehouse) -> list[int] | None:
        previous_version, self._pool_version = self._pool_version, warehouse.refresh()
        if previous_version == self._pool_version:
            return []
        self.swap_topics = sorted(
            {
                topic
                for (topic,) in warehouse.table("protocols")
                .select("swap_topic")
                .collect()
            }
        )
        if previous_version is None:
            return None
        has_tokens = warehouse.is_replaced("tokens") or filesystem.exists(
            warehouse.spark, warehouse.path_of("tokens")
        )
        pools_by_bucket = warehouse.all_pools(has_tokens).groupBy(F.expr(POOL_BUCKET))
        previous_fingerprints, self._pool_prints = self._pool_prints, set(
            pools_by_bucket.agg(F.expr("bit_xor(xxhash64(*))")).collect()
        )
        return [bucket for bucket, _ in self._pool_prints - previous_fingerprints]

    def _changed_blocks(self, warehouse: Warehouse) -> list[int] | None:
        if warehouse.is_replaced("chain_blocks"):
            return None
        if store := warehouse.block_store():
            previous_batch, self._block_batch = (
                self._block_batch,
                store.last_batch().number,
            )
            bands = (
                None if previous_batch is None else store.touched_since(previous_batch)
            )
            return bands and list(map(int, bands))
        path = warehouse.path_of("chain_blocks")
        previous_files, self._block_files = (
            self._block_files,
            filesystem.list_file_metadata(warehouse.spark, path),
        )
        if previous_files is None:
            return None
        changed_files = [file for file, *_ in self._block_files - previous_files]
        return (
            BlockSpans.of(
                warehouse.spark.read.schema(CHAIN_BLOCKS_SCHEMA).parquet(*changed_files)
            ).bands
            if changed_files
            else []
        )
