"""Access to the input tables and the standard views that jobs build on."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars import filesystem
from swapbars.layouts import BUILT_IN_LAYOUTS, SwapLayout
from swapbars.operators import decoding, trades
from swapbars.operators.blocks import (
    BlockJoin,
    BlockRange,
    BlockSpans,
    PoolJoin,
    can_broadcast_blocks,
)
from swapbars.operators.pools import with_protocol, with_token_fields
from swapbars.scale.joins import (
    prepare_lookup_table,
    prepare_lookup_with_broadcast_flag,
)
from swapbars.scale.scratch import StagingSlot
from swapbars.scale.spreading import repartition_by_hash
from swapbars.schemas import INPUT_TABLE_SCHEMAS
from swapbars.session import apply_planning_defaults
from swapbars.sources.fetched import open_fetched_table
from swapbars.sources.tables import AppendOnlyTable

_POOL_TABLES = frozenset({"pool_contracts", "protocols", "tokens"})
# Duplicates of a log share these keys, while distinct logs rarely do.
_REPARTITION_KEYS = ("tx_hash", "pool_address")


class _PoolLookups:
    """Cached pool lookup tables, with and without token fields, and the files or batches they were built from."""

    def __init__(self) -> None:
        self.slots = {False: StagingSlot(), True: StagingSlot()}
        self.built: dict[bool, DataFrame] = {}
        self.is_broadcast: dict[bool, bool] = {}
        self.files: list[object] = []
        self.version = 0


class Warehouse:
    """A folder with one Parquet dataset, ``<name>.parquet``, per input table, either plain or written by fetch jobs.

    Any table can be overridden with a batch or streaming DataFrame, which the views then read instead.

    Args:
        layouts: The supported event layouts. Pools of other DEXes are treated as unknown.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layouts: Sequence[SwapLayout] = BUILT_IN_LAYOUTS,
    ) -> None:
        apply_planning_defaults(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.layouts = tuple(layouts)
        self._replaced: dict[str, DataFrame] = {}
        self._read = cache(self._read_table)
        self._pools = _PoolLookups()
        self._block_store: AppendOnlyTable | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if name in self._replaced:
            return self._replaced[name]
        return (
            self._block_store.read()
            if self._block_store and name == "chain_blocks"
            else self._read(name)
        )

    def block_store(self) -> AppendOnlyTable | None:
        """Return the band-partitioned table that backs ``chain_blocks``, or None if there is no such table."""
        store = self._block_store or open_fetched_table(
            self.spark, self.folder, "chain_blocks"
        )
        return (
            store
            if not self.is_replaced("chain_blocks")
            and (self._block_store or store.log.exists())
            else None
        )

    def blocks_in(self, spans: BlockSpans | None = None) -> DataFrame:
        """Return the block timestamps in ``spans``, or all. Other block store partitions are pruned before listing."""
        if spans is None:
            return self.table("chain_blocks")
        store = self.block_store()
        return spans.select(
            store.read(block_band=spans.bands) if store else self.table("chain_blocks")
        )

    def path_of(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def is_replaced(self, name: str) -> bool:
        """Return whether this view overrides the table with a DataFrame."""
        return name in self._replaced

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a view of this warehouse with the named tables overridden."""
        unknown = set(tables) - set(INPUT_TABLE_SCHEMAS)
        if unknown:
            raise ValueError(f"no such input tables: {sorted(unknown)}")
        view = copy(self)
        view._replaced = {**self._replaced, **tables}
        if not _POOL_TABLES.isdisjoint(tables):
            view._pools = _PoolLookups()
        return view

    def with_block_store(self, store: AppendOnlyTable) -> Warehouse:
        """Return a view that reads block timestamps from a table partitioned by ``block_band``."""
        view = copy(self)
        view._block_store = store
        return view

    def refresh(self) -> int:
        """Invalidate cached reads to pick up new files. Return a version that increases when the pool tables change."""
        self._read.cache_clear()
        fingerprints = [
            table.log.last().number
            or filesystem.list_file_metadata(self.spark, table.path)
            for table in (
                open_fetched_table(self.spark, self.folder, name)
                for name in sorted(_POOL_TABLES)
            )
        ]
        if fingerprints != self._pools.files:
            self._pools.files, self._pools.version = (
                fingerprints,
                self._pools.version + 1,
            )
            self._pools.built.clear()
        return self._pools.version

    def only_pools(self, pool_index: DataFrame) -> Warehouse:
        """Return a view restricted to the pools in ``pool_index``. Repeated addresses do not duplicate a pool."""
        pools = self.table("pool_contracts").join(
            pool_index.select("pool_address"), "pool_address", "left_semi"
        )
        return self.with_tables(pool_contracts=pools)

    def only_blocks(self, blocks: BlockRange) -> Warehouse:
        """Return a view with logs and blocks restricted to a block range."""
        return self.with_tables(
            **{
                name: blocks.select(self.table(name))
                for name in ("chain_logs", "chain_blocks")
            }
        )

    def all_pools(self, with_tokens: bool = False) -> DataFrame:
        """Return all pools with ``layout`` and ``swap_topic``, and optionally token ``decimals`` and ``is_stable``.

        The lookup table is built on first use, shared across views, and broadcast if its measured size allows.
        """
        if with_tokens not in self._pools.built:
            pools = with_protocol(
                self.table("pool_contracts"), self.table("protocols"), self.layouts
            )
            if with_tokens:
                pools = with_token_fields(
                    pools, self.table("tokens"), "decimals", "is_stable"
                )
            lookup, self._pools.is_broadcast[with_tokens] = (
                prepare_lookup_with_broadcast_flag(
                    pools, self._pools.slots[with_tokens]
                )
            )
            self._pools.built[with_tokens] = lookup
        return self._pools.built[with_tokens]

    def needs_pool_join(self, n_blocks: int, with_tokens: bool = False) -> bool:
        """Return whether ``n_blocks`` blocks can be broadcast while ``all_pools`` cannot."""
        self.all_pools(with_tokens)
        return not self._pools.is_broadcast[with_tokens] and can_broadcast_blocks(
            self.spark, n_blocks
        )

    def known_pools(self, with_tokens: bool = False) -> DataFrame:
        """Return the pools whose swaps can be decoded."""
        return self.all_pools(with_tokens).filter("layout IS NOT NULL")

    def scaled_pools(self) -> DataFrame:
        """Return the known pools with decimals for both tokens, so that amounts can be scaled to token units."""
        return self.known_pools(with_tokens=True).filter(
            "decimals0 IS NOT NULL AND decimals1 IS NOT NULL"
        )

    def with_symbols(self, df: DataFrame) -> DataFrame:
        """Add ``symbol0`` and ``symbol1``."""
        return with_token_fields(df, self.table("tokens"), "symbol")

    def decoded_logs(
        self, pools: DataFrame, keep_redelivered: bool = False
    ) -> DataFrame:
        """Return the pools' deduplicated swap events, each either decoded or tagged with a failure reason."""
        events = decoding.filter_pool_logs(self.table("chain_logs"), pools)
        return decoding.decode_logs(events, self.layouts, keep_redelivered, self._deal)

    def swaps_of(self, pools: DataFrame) -> DataFrame:
        """Decode the swaps in the pools' logs, with token flows but without timestamps."""
        events = decoding.filter_pool_logs(self.table("chain_logs"), pools)
        return trades.with_flows(
            decoding.decode_swaps(events, self.layouts, self._deal), self.layouts
        )

    def log_swaps(self) -> DataFrame:
        """Return ``swaps_of`` for all known pools."""
        return self.swaps_of(self.known_pools())

    def dated_log_swaps(self) -> DataFrame:
        """Return ``log_swaps`` with ``block_ts``, which is null where the block is missing."""
        return self._dated_swaps_of(self.known_pools(), "left")

    def timed_log_swaps(self) -> DataFrame:
        """Return the ``log_swaps`` that have a block timestamp."""
        return self._dated_swaps_of(self.known_pools(), "inner")

    def log_trades(self) -> DataFrame:
        """Return trades for the swaps in the logs that have a timestamp and known token decimals."""
        return trades.with_volumes(
            self._dated_swaps_of(self.scaled_pools(), "inner", with_tokens=True)
        )

    def stored_swaps(self, pools: DataFrame, keep_others: bool = False) -> DataFrame:
        """Return the pools' swaps saved by earlier runs, including duplicates and with their raw values."""
        return trades.normalize_stored_swaps(
            self.table("stored_swaps"), pools, keep_others
        )

    def stored_trades(self) -> DataFrame:
        """Return trades for the stored swaps that have a timestamp and known token decimals."""
        timestamped = self.stored_swaps(self.scaled_pools()).filter(
            "block_ts IS NOT NULL"
        )
        return trades.with_volumes(
            trades.with_flows(trades.coerce_amounts(timestamped))
        )

    def with_pools(self, swaps: DataFrame, pools: DataFrame | None = None) -> DataFrame:
        """Enrich swap store rows with pool columns and token flows, like ``dated_log_swaps``."""
        enriched = swaps.drop("dex").join(
            self.known_pools() if pools is None else pools, "pool_address"
        )
        return trades.with_flows(
            enriched.withColumn("position", F.expr(decoding.CHAIN_POSITION)),
            self.layouts,
        )

    def as_trades(self, swaps: DataFrame) -> DataFrame:
        """Convert swap store rows to trades, dropping those without a timestamp or token decimals."""
        return trades.with_volumes(
            self.with_pools(swaps.filter("block_ts IS NOT NULL"), self.scaled_pools())
        )

    def _dated_swaps_of(
        self, pools: DataFrame, how: str, with_tokens: bool = False
    ) -> DataFrame:
        logs = self.table("chain_logs")
        blocks = self.table("chain_blocks")
        n_logs = self._count_logs()
        n_blocks = blocks.count()
        if not logs.isStreaming and self.needs_pool_join(n_blocks, with_tokens):
            # Filter by topic first to avoid shuffling events that would be dropped afterwards.
            logs = decoding.filter_logs_by_topic(
                logs, prepare_lookup_table(self._supported_protocols())
            )
            join = PoolJoin(
                self.table("chain_logs"), blocks, max(n_logs, pools.count())
            )
        else:
            join = BlockJoin(logs, blocks, n_blocks, n_logs, _REPARTITION_KEYS)
        swaps = decoding.decode_swaps(
            decoding.filter_pool_logs(logs, pools, join.with_pool),
            self.layouts,
            join.deal,
        )
        return trades.with_flows(join.with_time(swaps, how), self.layouts)

    def _supported_protocols(self) -> DataFrame:
        return self.table("protocols").filter(
            F.col("layout").isin([layout.name for layout in self.layouts])
        )

    def _deal(self, events: DataFrame) -> DataFrame:
        return repartition_by_hash(events, self._count_logs(), *_REPARTITION_KEYS)

    def _count_logs(self) -> int:
        logs = self.table("chain_logs")
        return 0 if logs.isStreaming else logs.count()

    def _read_table(self, name: str) -> DataFrame:
        if (fetched := open_fetched_table(self.spark, self.folder, name)).log.exists():
            return fetched.read()
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self.path_of(name)
        )
