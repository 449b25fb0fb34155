"""Parse raw JSON-RPC replies into logs, block timestamps and token metadata, and find missing block ranges.

Reply bodies are parsed once by ``validate_replies``, whose output is the input to the downstream parsers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, json_text, payloads
from swapbars.operators.ranges import subtract
from swapbars.operators.rejects import accepted, to_json_sql
from swapbars.scale.ordered import (
    AssociativeAggregate,
    Max,
    Min,
    OrderedGroups,
    first_per_group,
)
from swapbars.scale.scratch import stage
from swapbars.schemas import LOG_KEY, SERIES_KEY

# Declaring a nested value as STRING preserves its raw JSON, so one malformed entry doesn't affect the others.
_ENVELOPE = "STRUCT<result: STRING, error: STRING>"
_LOG_ENTRY = "address STRING, topics ARRAY<STRING>, data STRING, blockNumber STRING, transactionHash STRING, logIndex STRING"
_BLOCK_HEADER = "number STRING, timestamp STRING"
_BLOCKS_PER_SLICE = 16_384
_MAX_BOUND = 2**62


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add ``result`` if the body is a complete JSON object with a non-null result, otherwise a ``reject_reason``."""
    # explode() blocks predicate pushdown, which would otherwise parse the JSON again for downstream filters.
    parsed = replies.withColumn(
        "envelope",
        F.expr(f"explode(array({json_text.parse_json_strict('body', _ENVELOPE)}))"),
    )
    reason = """CASE WHEN envelope.result IS NOT NULL THEN NULL
                     WHEN body IS NULL THEN 'no_body'
                     WHEN envelope IS NULL THEN 'not_json'
                     WHEN envelope.error IS NOT NULL THEN 'node_error'
                     ELSE 'no_result'
                END"""
    record = f"if(envelope.result IS NULL, {to_json_sql(replies.columns)}, NULL)"
    validation_cols = columns(
        result="envelope.result", reject_reason=reason, record=record
    )
    return parsed.withColumns(validation_cols).drop("envelope", "body")


def filter_successful_replies(validated: DataFrame, rpc_method: str) -> DataFrame:
    """Return the successful replies for the given RPC method."""
    return accepted(validated.filter(F.col("rpc_method") == rpc_method))


def parse_logs(validated: DataFrame) -> DataFrame:
    """Return one row per log with its ``reply_id``, deduplicated to the last entry of the latest reply."""
    entries = filter_successful_replies(validated, "eth_getLogs").selectExpr(
        "reply_id",
        "posexplode(from_json(result, 'ARRAY<STRING>')) AS (entry_no, entry)",
    )
    logs = entries.selectExpr(
        "reply_id", "entry_no", f"inline(array(from_json(entry, '{_LOG_ENTRY}')))"
    ).select(
        "reply_id",
        "entry_no",
        *aliased_exprs(
            tx_hash="lower(transactionHash)",
            log_index=payloads.quantity("logIndex"),
            block_number=payloads.quantity("blockNumber"),
            address="lower(address)",
            topics="transform(topics, topic -> lower(topic))",
            data="lower(data)",
        ),
    )
    latest = first_per_group(
        logs.dropna(subset=list(LOG_KEY)),
        LOG_KEY,
        [F.desc("reply_id"), F.desc("entry_no")],
    )
    return latest.drop("entry_no")


def parse_blocks(validated: DataFrame) -> DataFrame:
    """Return one row per block with the ``reply_id`` and nullable timestamp from its latest reply."""
    headers = filter_successful_replies(validated, "eth_getBlockByNumber").selectExpr(
        "reply_id", f"inline(array(from_json(result, '{_BLOCK_HEADER}')))"
    )
    block_ts = (
        f"try_cast(max_by({payloads.quantity('timestamp')}, reply_id) AS TIMESTAMP)"
    )
    by_block = headers.groupBy(*aliased_exprs(block_number=payloads.quantity("number")))
    return by_block.agg(
        *aliased_exprs(block_ts=block_ts, reply_id="max(reply_id)")
    ).filter("block_number IS NOT NULL")


def decode_token_replies(validated: DataFrame) -> DataFrame:
    """Decode successful ``symbol`` and ``decimals`` replies, setting ``reject_reason`` where decoding fails."""
    calls = validated.filter(
        "address IS NOT NULL AND call_name IN ('symbol', 'decimals')"
    )
    replies = filter_successful_replies(calls, "eth_call").withColumn(
        "payload", F.expr(payloads.to_bytes("result"))
    )
    decoded = replies.withColumns(
        columns(
            symbol=f"if(call_name = 'symbol', {payloads.decode_string('payload')}, NULL)",
            decimals=f"if(call_name = 'decimals', {payloads.decode_small_uint('payload', bits=8)}, NULL)",
        )
    )
    reason = """CASE WHEN payload IS NULL THEN 'bad_payload'
                     WHEN symbol IS NULL AND decimals IS NULL THEN concat('bad_', call_name)
                END"""
    reject_cols = aliased_exprs(
        reject_reason=reason,
        record=to_json_sql(["reply_id", "address", "call_name", "result"]),
    )
    return decoded.select("reply_id", "address", "symbol", "decimals", *reject_cols)


def merge_token_metadata(tokens: DataFrame, decoded_replies: DataFrame) -> DataFrame:
    """Upsert each token's latest valid metadata into the token table, and add each row's merge ``outcome``.

    A field with no valid reply keeps its existing value, so a failed call never overwrites stored data.
    """
    aggs = {
        f"new_{name}": f"max_by({name}, if({name} IS NULL, NULL, reply_id))"
        for name in ("symbol", "decimals")
    }
    updates = decoded_replies.groupBy("address").agg(*aliased_exprs(**aggs))
    joined = tokens.withColumn("is_listed", F.lit(True)).join(
        updates, "address", "full"
    )
    outcome = """CASE WHEN is_listed IS NULL THEN 'inserted'
                      WHEN coalesce(new_symbol, symbol) <=> symbol AND coalesce(new_decimals, decimals) <=> decimals
                           THEN 'unchanged'
                      ELSE 'updated'
                 END"""
    return joined.select(
        "address",
        *aliased_exprs(
            symbol="coalesce(new_symbol, symbol)",
            decimals="coalesce(new_decimals, decimals)",
            is_stable="coalesce(is_stable, false)",
            outcome=outcome,
        ),
    )


def filter_log_requests(replies: DataFrame) -> DataFrame:
    """Return the ``eth_getLogs`` rows that have an address and a valid block range."""
    return replies.filter(
        "rpc_method = 'eth_getLogs' AND address IS NOT NULL AND from_block <= to_block"
    )


def owed_ranges(validated: DataFrame) -> DataFrame:
    """Return each address's maximal block ranges whose logs were requested but never received, with ``n_blocks``."""
    requests = stage(filter_log_requests(validated).drop("result", "record"))
    return subtract(requests, accepted(requests)).withColumn(
        "n_blocks", F.expr("to_block - from_block + 1")
    )


def with_provisional(
    bars: DataFrame, missing_ranges: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Add ``provisional``: whether a missing block range in the bar's series may overlap its time bucket.

    Blocks in a missing range often have no timestamp, so the range is bounded below by the known blocks at or before
    its start, and above by those at or after its end. Both finding these bounds and comparing them with the bars use
    running aggregates, which avoids range joins.
    """
    ranges = stage(
        missing_ranges.select(*SERIES_KEY, "from_block", "to_block").distinct()
    )

    def add_time_bound(
        df: DataFrame, block_col: str, sign: str, **aggs: AssociativeAggregate
    ) -> DataFrame:
        combined = df.unionByName(blocks, allowMissingColumns=True).withColumns(
            columns(
                place=f"{sign}coalesce({block_col}, block_number)",
                is_range="block_number IS NULL",
            )
        )
        ordered = OrderedGroups.sliced_by(
            combined, [], ["place", "is_range"], f"floor(place / {_BLOCKS_PER_SLICE})"
        )
        return stage(
            ordered.fold(**aggs).rows.filter("is_range").select(*df.columns, *aggs)
        )

    ranges = add_time_bound(
        ranges, "from_block", "+", earliest=Max("unix_seconds(block_ts)")
    )
    ranges = add_time_bound(
        ranges, "to_block", "-", latest=Min("unix_seconds(block_ts)")
    )
    intervals = ranges.selectExpr(
        *SERIES_KEY,
        f"coalesce(earliest, -{_MAX_BOUND}) AS moment",
        f"coalesce(latest, {_MAX_BOUND}) AS latest",
    )
    events = bars.selectExpr("*", "unix_seconds(end_ts) AS moment").unionByName(
        intervals, allowMissingColumns=True
    )
    # Bars have a null ``latest``, so they sort before ranges that start exactly at the bar's end.
    with_running_max = (
        OrderedGroups.of(events, SERIES_KEY, ["moment", "latest"])
        .fold(reach=Max("latest"))
        .rows
    )
    return with_running_max.filter("latest IS NULL").selectExpr(
        *bars.columns, "(reach >= unix_seconds(start_ts)) IS TRUE AS provisional"
    )
