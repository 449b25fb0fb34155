"""Decode raw event logs into swaps with exact amounts. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.functions import addresses, columns, payloads
from swapbars.layouts import (
    BUILT_IN_LAYOUTS,
    SwapLayout,
    dispatch_by_layout,
    get_word_column_types,
)
from swapbars.operators.pools import with_pool
from swapbars.operators.rejects import accepted, to_json_sql

CHAIN_POSITION = "struct(block_number, log_index, tx_hash)"
# Columns that identify a log's content. Duplicates may differ in seen_at.
_LOG_COLUMNS = ("tx_hash", "log_index", "block_number", "address", "topics", "data")
# Maximum size of an IN list that is pushed down to a scan.
_MAX_LITERALS = 2000

Transform = Callable[[DataFrame], DataFrame]
# Arguments: logs, pools and the join type.
PoolJoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


def with_scan_keys(logs: DataFrame) -> DataFrame:
    """Lowercase ``address`` and add the first topic as ``topic0``, so that stored logs support predicate pushdown."""
    return logs.withColumns(columns(address="lower(address)", topic0="get(topics, 0)"))


def filter_pool_logs(
    logs: DataFrame, pools: DataFrame, join_fn: PoolJoinFn = with_pool
) -> DataFrame:
    """Return the swap events of the given pools, joined with the pool columns.

    DEXes share topics, so only the emitting address identifies a log's DEX. If a pool has no layout, all its
    logs are kept so that decoding can report them. For logs stored using ``with_scan_keys``, the topic and address
    filters are pushed down to the scan. If there are too many addresses, the join filters them instead.
    """
    keyed_logs = (
        logs.filter(_build_pushdown_filter(pools))
        if "topic0" in logs.columns
        else with_scan_keys(logs)
    )
    joined = join_fn(
        keyed_logs.withColumn("pool_address", F.col("address")), pools, "inner"
    )
    return joined.filter("layout IS NULL OR topic0 = swap_topic").drop(
        "swap_topic", "topic0"
    )


def filter_pool_and_unmatched_logs(
    logs: DataFrame,
    pools: DataFrame,
    swap_topics: Collection[str],
    join_fn: PoolJoinFn = with_pool,
) -> DataFrame:
    """Return the ``filter_pool_logs`` rows plus swap events that match no known pool, flagged as ``is_stray``.

    An unmatched log has a ``dex`` only if its pool is listed without a layout.
    """
    joined = join_fn(
        with_scan_keys(logs).withColumn("pool_address", F.col("address")), pools, "left"
    )
    is_unmatched = F.expr("layout IS NULL AND block_number IS NOT NULL") & F.col(
        "topic0"
    ).isin(list(swap_topics))
    is_relevant = (
        "is_stray OR (dex IS NOT NULL AND (layout IS NULL OR topic0 = swap_topic))"
    )
    return (
        joined.withColumn("is_stray", is_unmatched)
        .filter(is_relevant)
        .drop("swap_topic", "topic0")
    )


def filter_logs_by_topic(logs: DataFrame, protocols: DataFrame) -> DataFrame:
    """Return logs from any address whose first topic is the swap topic of one of the protocols."""
    return logs.join(
        protocols.select("swap_topic"),
        F.expr("get(topics, 0) = swap_topic"),
        "left_semi",
    )


def filter_logs_by_layout(
    logs: DataFrame, protocols: DataFrame, layout: SwapLayout
) -> DataFrame:
    """Return all swap events with the given layout, including those from unlisted pools."""
    events = filter_logs_by_topic(
        logs, protocols.filter(F.col("layout") == layout.name)
    )
    return events.withColumns(
        {"pool_address": F.lower("address"), "layout": F.lit(layout.name)}
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Keep each log's earliest ``seen_at``. Duplicates match on all other columns, so a hash aggregate avoids a sort."""
    return logs.groupBy(*(name for name in logs.columns if name != "seen_at")).agg(
        F.min("seen_at").alias("seen_at")
    )


def decode_logs(
    logs: DataFrame,
    layouts: Sequence[SwapLayout] = BUILT_IN_LAYOUTS,
    keep_duplicates: bool = False,
    deal: Transform | None = None,
) -> DataFrame:
    """Decode the output of ``filter_pool_logs`` or ``filter_logs_by_layout``: one row per distinct log, valid or not.

    Adds a column per payload word; ``sender`` and ``recipient`` for layouts that have parties; ``trader``,
    the address in the third topic for any layout; and ``position``, which sorts swaps in chain order.
    A log that cannot be decoded gets a ``reject_reason`` and its ``record`` instead.
    The full payload is validated, but only the words that a layout reads are shuffled for deduplication.
    ``keep_duplicates`` skips that shuffle, for callers that deduplicate themselves; ``deal`` replaces it with a
    custom repartitioning.
    """
    validated = _validate_logs(logs, layouts)
    return _decode_payloads(
        (
            validated
            if keep_duplicates
            else deduplicate_logs(deal(validated) if deal else validated)
        ),
        layouts,
    )


def decode_swaps(
    logs: DataFrame,
    layouts: Sequence[SwapLayout] = BUILT_IN_LAYOUTS,
    deal: Transform | None = None,
) -> DataFrame:
    """Return only the valid rows of ``decode_logs``. Invalid rows are filtered out before the shuffle."""
    valid_logs = accepted(_validate_logs(logs, layouts))
    return _decode_payloads(
        deduplicate_logs(deal(valid_logs) if deal else valid_logs), layouts
    )


def _build_pushdown_filter(pools: DataFrame) -> Column:
    """Build a predicate on literal values that matches a superset of the pools' swap logs."""

    def build_in_filter(col_name: str, values: DataFrame) -> Column:
        literals = [
            value for (value,) in values.distinct().limit(_MAX_LITERALS + 1).collect()
        ]
        return (
            F.col(col_name).isin(literals)
            if len(literals) <= _MAX_LITERALS
            else F.lit(True)
        )

    is_swap = build_in_filter("topic0", pools.select("swap_topic").dropna())
    has_no_layout = build_in_filter(
        "address", pools.filter("layout IS NULL").select("pool_address")
    )
    return build_in_filter("address", pools.select("pool_address")) & (
        is_swap | has_no_layout
    )


def _validate_logs(logs: DataFrame, layouts: Sequence[SwapLayout]) -> DataFrame:
    max_payload_bytes = (
        max(len(layout.words) for layout in layouts) * payloads.WORD_BYTES
    )
    # explode() stops later filters from being pushed below the conversion, which would evaluate it repeatedly.
    return (
        logs.withColumn(
            "payload", F.expr(f"explode(array({payloads.to_bytes('data')}))")
        )
        .withColumn(
            "reject_reason",
            F.expr(
                f"if(layout IS NULL, 'unknown_dex', {dispatch_by_layout(layouts, _reject_reason_sql)})"
            ),
        )
        .withColumns(
            columns(
                record=f"if(reject_reason IS NULL, NULL, {to_json_sql(_LOG_COLUMNS)})",
                tx_hash="substring(tx_hash, 3)",
                payload=f"if(reject_reason IS NULL, substring(payload, 1, {max_payload_bytes}), NULL)",
                sender_word="substring(get(topics, 1), 3)",
                recipient_word="substring(get(topics, 2), 3)",
            )
        )
        .drop("address", "topics", "data")
    )


def _decode_payloads(validated: DataFrame, layouts: Sequence[SwapLayout]) -> DataFrame:
    exprs_by_layout = {layout.name: _payload_word_exprs(layout) for layout in layouts}
    word_exprs = {
        name: dispatch_by_layout(
            layouts, lambda layout: exprs_by_layout[layout.name].get(name)
        )
        for name in get_word_column_types(layouts)
    }
    has_parties = dispatch_by_layout(layouts, lambda layout: str(layout.has_parties))
    decoded_cols = columns(
        **word_exprs,
        sender=f"if({has_parties}, {addresses.from_word('sender_word')}, NULL)",
        recipient=f"if({has_parties}, {addresses.from_word('recipient_word')}, NULL)",
        trader=addresses.from_word("recipient_word"),
        position=CHAIN_POSITION,
    )
    return validated.withColumns(decoded_cols).drop("payload")


def _reject_reason_sql(layout: SwapLayout) -> str:
    """Return SQL for the first validation check that a log fails under this layout, or null if it is valid."""
    in_range = " AND ".join(
        payloads.fits(payloads.word_at("payload", index), word.bits, word.signed)
        for index, word in enumerate(layout.words)
    )
    return f"""CASE WHEN payload IS NULL THEN 'bad_payload'
                    WHEN NOT {payloads.has_words("payload", len(layout.words))} THEN 'short_payload'
                    WHEN NOT ({in_range}) THEN 'out_of_range'
                    WHEN NOT ({layout.valid_if.format_map(_payload_word_exprs(layout))}) THEN 'broken_rule'
                    WHEN {layout.has_parties} AND array_size(topics) < 3 THEN 'missing_topics'
                    WHEN block_number IS NULL THEN 'no_block'
               END"""


def _payload_word_exprs(layout: SwapLayout) -> dict[str, str]:
    exprs = {}
    for index, word in enumerate(layout.words):
        raw_word = payloads.word_at("payload", index)
        exprs[word.name] = (
            payloads.word_to_int(raw_word)
            if word.sql_type == "INT"
            else payloads.word_to_decimal_string(raw_word, word.signed)
        )
    return exprs
