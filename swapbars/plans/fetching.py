"""Incrementally ingest input tables into a folder, from a node or from saved node replies."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars import schemas
from swapbars.functions import addresses
from swapbars.operators import ranges
from swapbars.operators.blocks import BlockRange, BlockSpans, with_block_time
from swapbars.operators.catalog import validate_factories, validate_pairs
from swapbars.operators.decoding import with_scan_keys
from swapbars.operators.pools import (
    LOOKUP_KEY,
    filter_existing_pools,
    build_lookups,
    resolve_pools,
)
from swapbars.operators.rejects import accepted
from swapbars.plans.stores import Stores
from swapbars.scale.joins import join_null_safe
from swapbars.scale.ordered import first_per_group
from swapbars.scale.scratch import scratch_scope, stage
from swapbars.session import run_concurrently
from swapbars.sources import node_replies, node_requests
from swapbars.sources.fetched import ReplyTable, open_fetched_table
from swapbars.sources.node import Node, fetch
from swapbars.sources.tables import AppendOnlyTable, SnapshotTable
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BLOCKS_PER_REQUEST = 2000

# DEXes on Ethereum mainnet: name, layout, and swap event signature hash.
MAINNET_PROTOCOLS = (
    (
        "uniswap_v2",
        "v2",
        "0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822",
    ),
    (
        "uniswap_v3",
        "v3",
        "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67",
    ),
    (
        "PancakeSwap_v2",
        "v2",
        "0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822",
    ),
)


def create_mainnet_protocols(spark: SparkSession) -> DataFrame:
    """Return ``MAINNET_PROTOCOLS`` as a DataFrame with the protocols schema."""
    return spark.createDataFrame(MAINNET_PROTOCOLS, schemas.PROTOCOLS_SCHEMA)


@dataclass(frozen=True)
class FetchFolder:
    """A new or existing folder, readable by a ``Warehouse``, that holds all the state needed to resume fetching.

    A range is marked as fetched only after its logs are stored, so a fetch can safely fail or be retried at any point.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ReplyTable | SnapshotTable:
        """Open an input table by name."""
        return open_fetched_table(self.spark, self.folder, name)

    @property
    def fetched(self) -> AppendOnlyTable:
        """Completed block ranges per address, with the 1-based ``fetch_no`` that first stored their logs."""
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/fetched_ranges",
            f"{ranges.RANGE_SCHEMA}, fetch_no INT",
        )

    @property
    def owed(self) -> SnapshotTable:
        """Pending block ranges, which were requested but not received. The next fetch retries them."""
        return SnapshotTable(
            self.spark, f"{self.folder}/owed_ranges", ranges.RANGE_SCHEMA
        )

    def dated_logs(self) -> DataFrame:
        """Return the stored logs with their ``block_ts``, where known."""
        return with_block_time(
            self.table("chain_logs").read(), self.table("chain_blocks").read()
        )

    def coverage(self) -> DataFrame:
        """Return ``n_logs`` and ``n_untimed`` per fetched or pending range. Pending ranges have a null ``fetch_no``."""
        all_ranges = self.fetched.read().unionByName(
            self.owed.read(), allowMissingColumns=True
        )
        return ranges.count_rows_in_ranges(
            all_ranges, self.dated_logs(), n_logs="true", n_untimed="block_ts IS NULL"
        )

    def add_replies(self, replies: DataFrame) -> DataFrame:
        """Ingest saved replies as one fetch, quarantine the failed ones, and return all replies validated and staged."""
        validated = stage(node_replies.validate_replies(replies))
        with scratch_scope():
            run_concurrently(
                self.spark,
                lambda: Stores(self.spark, self.folder).set_aside(
                    {"node_replies": validated}
                ),
                lambda: self._add_logs(validated, seen_at="timestamp(NULL)"),
                lambda: self.table("chain_blocks").add(
                    node_replies.parse_blocks(validated)
                ),
            )
            self._record(node_replies.filter_log_requests(validated))
        return validated

    def add_from_node(
        self,
        node: Node,
        pools: DataFrame,
        blocks: BlockRange,
        blocks_per_request: int = BLOCKS_PER_REQUEST,
    ) -> None:
        """Fetch the pending ranges and the missing parts of ``blocks`` for the pools that have a ``swap_topic``."""
        topics = (
            pools.selectExpr("pool_address AS address", "swap_topic")
            .dropna()
            .distinct()
        )
        requested = topics.selectExpr(
            "address", f"{blocks.first}L AS from_block", f"{blocks.last}L AS to_block"
        )
        with scratch_scope():
            self._owe(requested.filter("from_block <= to_block"), self.fetched.read())
            validated = fetch_logs(
                node, self.owed.read().join(topics, "address"), blocks_per_request
            )
            Stores(self.spark, self.folder).set_aside({"node_replies": validated})
            logs = self._add_logs(
                validated,
                seen_at="timestamp_seconds(unix_seconds(current_timestamp()))",
            )
            # Store the boundary blocks too, so that the same period resolves to the same block range later.
            boundaries = self.spark.range(
                blocks.first, blocks.last + 1, max(blocks.last - blocks.first, 1), 1
            )
            required_blocks = logs.select("block_number").union(boundaries)
            block_table = self.table("chain_blocks")
            stored_blocks = block_table.read(
                block_band=BlockSpans.of(required_blocks).bands
            )
            block_table.add(
                fetch_blocks(
                    node,
                    required_blocks.join(stored_blocks, "block_number", "left_anti"),
                )
            )
            self._record(validated)

    def add_pools(
        self,
        node: Node,
        factories: DataFrame,
        pairs: DataFrame,
        stable_tokens: Collection[str] = (),
    ) -> DataFrame:
        """Add the pools and tokens of the requested pairs, and return all pools in the folder.

        The node is queried only for lookups that have no pool yet and for tokens missing their symbol or decimals.
        """
        registry, pools, tokens = map(
            self.table, ("pool_registry", "pool_contracts", "tokens")
        )
        valid_factories = accepted(validate_factories(factories))
        valid_pairs = accepted(validate_pairs(pairs))
        with scratch_scope():
            resolved = filter_existing_pools(registry.read())
            unresolved = join_null_safe(
                build_lookups(valid_factories, valid_pairs.filter("token0 != token1")),
                resolved,
                LOOKUP_KEY,
                "anti",
            )
            registry.replace(resolved.unionByName(fetch_registry(node, unresolved)))
            all_pools = (
                resolve_pools(valid_factories, valid_pairs, registry.read())
                .select(*pools.columns)
                .union(pools.read())
            )
            pools.replace(
                first_per_group(all_pools, schemas.POOL_KEY, all_pools.columns)
            )
            tokens.replace(
                fetch_tokens(node, pools.read(), tokens.read(), stable_tokens)
            )
        return pools.read()

    def _add_logs(self, replies: DataFrame, seen_at: str) -> DataFrame:
        logs = with_scan_keys(node_replies.parse_logs(replies)).withColumn(
            "seen_at", F.expr(seen_at)
        )
        return self.table("chain_logs").add(logs)

    def _owe(self, requested: DataFrame, completed: DataFrame) -> int:
        return self.owed.replace(
            ranges.subtract(
                self.owed.read().union(requested.select(*ranges.RANGE_COLUMNS)),
                completed,
            )
        )

    def _record(self, requests: DataFrame) -> None:
        fetch_no = self.fetched.noted("fetches") + 1
        existing = self.fetched.read().select(*ranges.RANGE_COLUMNS)
        completed = accepted(requests).select(*ranges.RANGE_COLUMNS)
        n_pending, new_ranges = run_concurrently(
            self.spark,
            lambda: self._owe(requests, existing.union(completed)),
            lambda: ranges.subtract(completed, existing),
        )
        n_new = self.fetched.append(
            new_ranges.withColumn("fetch_no", F.lit(fetch_no)), fetches=fetch_no
        )
        log.info(
            "fetch %d brought %d ranges and left %d owed", fetch_no, n_new, n_pending
        )


def build_warehouse(
    node: Node,
    folder: str,
    *,
    factories: DataFrame,
    pairs: DataFrame,
    protocols: DataFrame,
    blocks: BlockRange,
    stable_tokens: Collection[str] = (),
    blocks_per_request: int = BLOCKS_PER_REQUEST,
) -> Warehouse:
    """Fetch any missing data for the requested pairs and blocks into a new or existing folder.

    The folder's catalog, pairs and protocols are overwritten. Pools from earlier fetches are retained, and the
    requested blocks are fetched for them too.
    """
    target = FetchFolder(factories.sparkSession, folder)
    for name, df in {
        "factories": factories,
        "token_pairs": pairs,
        "protocols": protocols,
    }.items():
        target.table(name).replace(df)
    pools = target.add_pools(node, factories, pairs, stable_tokens)
    target.add_from_node(node, pools.join(protocols, "dex"), blocks, blocks_per_request)
    return Warehouse(target.spark, folder)


def fetch_registry(node: Node, lookups: DataFrame) -> DataFrame:
    """Query the factory contracts for the pool address of each factory, pair and fee combination."""
    replies = node_replies.validate_replies(
        fetch(node, node_requests.build_lookup_requests(lookups))
    )
    pool_address = f"if(length(result) = 66, lower({addresses.from_word('result')}), NULL) AS pool_address"
    return replies.selectExpr(
        "factory_address", "token0", "token1", "fee", pool_address
    )


def fetch_tokens(
    node: Node,
    pools: DataFrame,
    existing: DataFrame,
    stable_tokens: Collection[str] = (),
) -> DataFrame:
    """Fetch missing metadata for the ``existing`` tokens and the pools' tokens. Unavailable values stay null."""
    tokens = (
        pools.selectExpr("explode(array(token0, token1)) AS address")
        .distinct()
        .join(existing, "address", "full")
    )
    is_stable = F.expr("is_stable IS TRUE") | F.col("address").isin(
        [address.lower() for address in stable_tokens]
    )
    replies = fetch(
        node,
        node_requests.build_token_requests(
            tokens.filter("symbol IS NULL OR decimals IS NULL")
        ),
    )
    metadata = accepted(
        node_replies.decode_token_replies(node_replies.validate_replies(replies))
    )
    return node_replies.merge_token_metadata(
        tokens.withColumn("is_stable", is_stable), metadata
    ).drop("outcome")


def fetch_logs(node: Node, log_ranges: DataFrame, blocks_per_request: int) -> DataFrame:
    """Request logs for block ranges that have a ``swap_topic``, and return the validated replies.

    If the node rejects a high-volume pool's range as too large, the range is bisected and retried until it is accepted.
    """
    replies = latest = fetch(
        node, node_requests.build_log_requests(log_ranges, blocks_per_request)
    )
    while not (refused := latest.filter("is_refused")).isEmpty():
        latest = fetch(node, node_requests.split_log_requests(refused))
        replies = replies.unionByName(latest)
    return stage(node_replies.validate_replies(replies))


def fetch_blocks(node: Node, block_numbers: DataFrame) -> DataFrame:
    """Fetch the timestamp of each distinct ``block_number``."""
    replies = fetch(node, node_requests.build_block_requests(block_numbers))
    return node_replies.parse_blocks(node_replies.validate_replies(replies))
