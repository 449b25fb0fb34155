"""Queries over a node's raw replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.operators.ranges import find_contained_ranges
from swapbars.plans import ingestion
from swapbars.plans.fetching import FetchFolder
from swapbars.queries.common import create_temp_stores, round_trip_parquet
from swapbars.scale.scratch import stage
from swapbars.schemas import LOG_KEY
from swapbars.sources import node_replies
from swapbars.sources.warehouse import Warehouse

# Inclusive upper bound on ``from_block`` for requests in the first, partial fetch.
_FIRST_FETCH_END_BLOCK = 41_416_000


def ingest_node_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated logs from the node replies, with their block timestamps."""
    folder = FetchFolder(spark, create_temp_stores(spark).folder)
    folder.add_replies(Warehouse(spark, sf_dir).table("node_replies"))
    logs = folder.dated_logs()
    return logs.selectExpr(
        *LOG_KEY,
        "block_number",
        "block_ts",
        "address",
        "array_join(topics, ',') AS topics",
        "data",
    )


def plan_fetch_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the block ranges to retry for each pool: those that were requested but never delivered."""
    missing_ranges = node_replies.owed_ranges(
        node_replies.validate_replies(Warehouse(spark, sf_dir).table("node_replies"))
    )
    return round_trip_parquet(missing_ranges, create_temp_stores(spark), "owed_ranges")


def resume_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three fetches into one folder and report each range's logs and the fetch that delivered it, if any.

    The first fetch covers the early blocks, the second covers all blocks, and the third retries earlier requests.
    """
    replies = Warehouse(spark, sf_dir).table("node_replies")
    folder = create_temp_stores(spark).folder
    retries = stage(
        find_contained_ranges(node_replies.filter_log_requests(replies), "reply_id")
    )
    first_attempts = replies.join(retries.select("reply_id"), "reply_id", "left_anti")
    for batch in (
        first_attempts.filter(f"from_block <= {_FIRST_FETCH_END_BLOCK}"),
        first_attempts,
        retries,
    ):
        FetchFolder(spark, folder).add_replies(batch)
    return FetchFolder(spark, folder).coverage()


def refresh_token_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the node replies into a stored copy of the token table and return it with the changes marked."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    stores.tokens.replace(warehouse.table("tokens"))
    return ingestion.refresh_tokens(
        node_replies.validate_replies(warehouse.table("node_replies")), stores
    )


def node_replies_to_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 5-minute bars from the node replies, flagging bars that failed log requests may have left incomplete."""
    return ingestion.ingest_node_replies(
        Warehouse(spark, sf_dir), create_temp_stores(spark), "5min"
    )
