"""Tests for fetching from a node and parsing its replies. All responses and failures are synthetic."""

from __future__ import annotations

import io
import json
import random
from functools import partial

import pytest

from swapbars import schemas
from swapbars.operators.blocks import BlockRange, block_range
from swapbars.operators.ranges import RANGE_SCHEMA
from swapbars.plans import fetching, ingestion
from swapbars.plans.stores import Stores
from swapbars.queries.replies import node_replies_to_bars
from swapbars.sources import node, node_replies, node_requests
from swapbars.sources.node_replies import validate_replies
from swapbars.sources.warehouse import Warehouse
from tests.chains import (
    COIN,
    DOLLAR,
    GEM,
    TOPICS,
    V2_FACTORY,
    V3_FACTORY,
    V3_POOL,
    ChainBuilder,
    at,
    frame,
    payload,
    tx,
)
from tests.comparing import to_sorted_tuples

START = 1_772_409_600
TOO_LARGE_ERROR = Exception("query returned more than 10000 results")


def make_stub_transport(responses: dict[str, object], drop_every: int = 0):
    """Return a transport that looks up results by params, replies in reverse order and optionally drops replies."""

    def transport(body: str) -> str:
        requests = json.loads(body)
        answered_requests = [
            request
            for n, request in enumerate(requests, 1)
            if not drop_every or n % drop_every
        ]
        replies = [
            {
                "id": request["id"],
                "result": responses.get(json.dumps(request["params"])),
            }
            for request in answered_requests
        ]
        for reply in replies:
            if isinstance(reply["result"], Exception):
                reply["error"] = {"message": str(reply.pop("result"))}
        return json.dumps(replies[::-1])

    return transport


def call(contract: str, data: str) -> str:
    return json.dumps([{"to": contract, "data": data}, "latest"])


def make_header_responses(count: int) -> dict[str, object]:
    blocks = {
        json.dumps([hex(n), False]): {
            "number": hex(n),
            "timestamp": hex(START + 12 * n),
        }
        for n in range(count)
    }
    return {**blocks, "[]": hex(count - 1)}


def make_log_entry(index: int, block: int, **overrides) -> dict:
    log = {
        "address": V3_POOL,
        "topics": [TOPICS["v3"]],
        "data": payload(5, -7, 1, 1, 0),
        "blockNumber": hex(block),
    }
    return {
        **log,
        "transactionHash": "0x" + tx(index),
        "logIndex": hex(index),
        **overrides,
    }


def make_log_filter(from_block: int, to_block: int) -> str:
    return json.dumps(
        [
            {
                "address": V3_POOL,
                "topics": [TOPICS["v3"]],
                "fromBlock": hex(from_block),
                "toBlock": hex(to_block),
            }
        ]
    )


def test_build_warehouse_handles_dropped_replies_and_range_limits(spark, tmp_path):
    encoded_tokens = COIN[2:].zfill(64) + DOLLAR[2:].zfill(64)
    responses = {
        **make_header_responses(40),
        call(V3_FACTORY, "0x1698ee82" + encoded_tokens + tx(500)): payload(
            int(V3_POOL, 16)
        ),
        call(V3_FACTORY, "0x1698ee82" + encoded_tokens + tx(3000)): payload(0),
        call(V2_FACTORY, "0xe6a43905" + encoded_tokens): "0x",
        call(COIN, "0x95d89b41"): Exception("execution reverted"),
        call(COIN, "0x313ce567"): payload(1),
        call(DOLLAR, "0x95d89b41"): payload(32, 1) + b"$".hex().ljust(64, "0"),
        call(DOLLAR, "0x313ce567"): payload(0),
        make_log_filter(5, 14): TOO_LARGE_ERROR,
        make_log_filter(5, 9): [make_log_entry(1, 5)],
        make_log_filter(10, 14): TOO_LARGE_ERROR,
        make_log_filter(10, 12): [],
        make_log_filter(13, 14): [make_log_entry(2, 14)],
        make_log_filter(15, 24): [],
        make_log_filter(25, 26): [make_log_entry(3, 25)],
    }
    source = ChainBuilder().save(spark, tmp_path)
    client = node.Node(
        make_stub_transport(responses, drop_every=2), 1, backoff_seconds=0
    )
    blocks = client.block_range(at(50), at(301))
    build = partial(
        fetching.build_warehouse,
        folder=str(tmp_path / "fetched"),
        factories=source.table("factories"),
        pairs=source.table("token_pairs"),
        protocols=source.table("protocols"),
        blocks=blocks,
        stable_tokens=[DOLLAR],
        blocks_per_request=10,
    )
    build(client)
    # A second fetch retries only the lookups that found no pool and the token with a missing symbol.
    retry_responses = {
        key: result
        for key, result in responses.items()
        if COIN in key or result in ("0x", payload(0))
    }
    fetched = build(node.Node(make_stub_transport(retry_responses), 1, attempts=1))
    assert (
        blocks
        == BlockRange(5, 26)
        == block_range(fetched.table("chain_blocks"), at(50), at(301))
    )
    assert to_sorted_tuples(fetched.table("pool_contracts")) == [
        (V3_POOL, "three", COIN, DOLLAR, 500)
    ]
    assert to_sorted_tuples(fetched.table("tokens")) == [
        (COIN, None, 1, False),
        (DOLLAR, "$", 0, True),
    ]
    assert to_sorted_tuples(fetched.log_trades(), "block_ts", "price") == [
        (at(12 * block), 14.0) for block in (5, 14, 25)
    ]


def test_requests_cover_each_block_of_each_pool_exactly_once(spark):
    ranges_df = frame(
        spark,
        f"{RANGE_SCHEMA}, swap_topic STRING",
        [("a", 7, 30, "t"), ("b", 7, 30, "t")],
    )
    ranges = to_sorted_tuples(
        node_requests.build_log_requests(ranges_df, 10),
        "address",
        "from_block",
        "to_block",
    )
    assert ranges == [
        (pool, *bounds) for pool in "ab" for bounds in ((7, 16), (17, 26), (27, 30))
    ]


def test_lost_request_fails_job(spark):
    block_numbers_df = frame(spark, "block_number BIGINT", [(1,), (99,)])
    with pytest.raises(Exception, match="LostRequestError"):
        fetching.fetch_blocks(
            node.Node(
                make_stub_transport(make_header_responses(5)),
                1,
                attempts=2,
                backoff_seconds=0,
            ),
            block_numbers_df,
        )


@pytest.mark.parametrize("error", [TOO_LARGE_ERROR, Exception("execution reverted")])
def test_unrecoverable_log_request_raises(error):
    client = node.Node(
        make_stub_transport({make_log_filter(3, 3): error}),
        attempts=2,
        backoff_seconds=0,
    )
    with pytest.raises(node.LostRequestError):
        client.ask([("eth_getLogs", json.loads(make_log_filter(3, 3)))])


def test_retries_connection_errors_and_error_responses():
    failures = [
        OSError("reset"),
        "<html>bad gateway</html>",
        '{"id": null, "error": {"message": "slow down"}}',
    ]

    def transport(body: str) -> str:
        response = (
            failures.pop(0)
            if failures
            else make_stub_transport(make_header_responses(3))(body)
        )
        if isinstance(response, Exception):
            raise response
        return response

    assert (
        node.Node(transport, backoff_seconds=0).ask([("eth_blockNumber", [])])[0][
            "result"
        ]
        == "0x2"
    )


def test_http_transport_posts_json_and_omits_url_from_repr(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        node,
        "urlopen",
        lambda request, timeout: sent_requests.append(request) or io.BytesIO(b"[]"),
    )
    # Dummy URL and API key.
    transport = node.HttpTransport("https://node.invalid/made-up-key")
    assert transport("[1]") == "[]"
    (request,) = sent_requests
    assert (request.get_method(), request.data) == ("POST", b"[1]")
    assert request.get_header("Content-type") == "application/json"
    assert "made-up-key" not in repr(node.Node(transport))


def make_reply(reply_id: int, method: str, result: object, **overrides) -> dict:
    return {
        "reply_id": reply_id,
        "rpc_method": method,
        "body": json.dumps({"result": result}),
        **overrides,
    }


def test_ingestion_keeps_latest_duplicate_and_rejects_truncated_bodies(spark, tmp_path):
    full_body = json.dumps({"result": [make_log_entry(8, 1), make_log_entry(9, 1)]})
    malformed_entries = [
        make_log_entry(2, 1, blockNumber="0xZ"),
        make_log_entry(3, 1, logIndex=None),
        7,
        None,
        make_log_entry(4, 1, topics=None),
    ]
    replies = [
        make_reply(1, "eth_getLogs", [make_log_entry(1, 1), *malformed_entries]),
        make_reply(2, "eth_getLogs", [make_log_entry(1, 2), make_log_entry(1, 3)]),
        make_reply(3, "eth_getLogs", None, body=full_body[:-1]),
        make_reply(4, "eth_getLogs", None),
        make_reply(5, "eth_getLogs", None, body='{"error": {"code": 1}}'),
        make_reply(6, "eth_call", None, body=None),
        make_reply(
            7, "eth_getBlockByNumber", {"number": "0x3", "timestamp": hex(START)}
        ),
        make_reply(
            8, "eth_getBlockByNumber", {"number": "0x03", "timestamp": hex(START + 5)}
        ),
    ]
    stores = Stores(spark, str(tmp_path))
    folder = fetching.FetchFolder(spark, str(tmp_path))
    for _ in range(2):
        folder.add_replies(frame(spark, schemas.NODE_REPLIES_SCHEMA, replies))
    assert to_sorted_tuples(
        folder.table("chain_logs").read(), "log_index", "block_number"
    ) == [(1, 3), (2, None), (4, 1)]
    assert to_sorted_tuples(folder.table("chain_blocks").read()) == [(3, at(5))]
    reasons = [
        reason
        for (reason,) in to_sorted_tuples(stores.quarantine.read(), "reject_reason")
    ]
    assert reasons == ["no_body", "no_result", "node_error", "not_json"]


def test_token_refresh_preserves_existing_values_and_is_idempotent(spark, tmp_path):
    responses = [
        (COIN, "decimals", payload(6)),
        (COIN, "decimals", payload(256)),
        (DOLLAR, "symbol", "0x"),
        (GEM, "symbol", payload(32, 0)),
    ]
    rows = [
        make_reply(n, "eth_call", data, address=token, call_name=name)
        for n, (token, name, data) in enumerate(responses)
    ]
    replies_df = validate_replies(frame(spark, schemas.NODE_REPLIES_SCHEMA, rows))
    stores = Stores(spark, str(tmp_path))
    stores.tokens.replace(
        frame(
            spark,
            schemas.TOKENS_SCHEMA,
            [(COIN, "C", None, False), (DOLLAR, "D", 2, True)],
        )
    )
    expected = [(COIN, "C", 6, False), (GEM, "", None, False), (DOLLAR, "D", 2, True)]
    for outcomes in (["updated", "inserted", "unchanged"], ["unchanged"] * 3):
        assert to_sorted_tuples(ingestion.refresh_tokens(replies_df, stores)) == [
            (*row, outcome) for row, outcome in zip(expected, outcomes)
        ]
        assert to_sorted_tuples(stores.tokens.read()) == expected
    assert to_sorted_tuples(stores.quarantine.read(), "reject_reason") == [
        ("bad_decimals",),
        ("bad_symbol",),
    ]


def test_missing_ranges_equal_requested_minus_received_blocks(spark, either_strategy):
    rng = random.Random(2)
    rows = []
    requested_blocks = set()
    received_blocks = set()
    for reply_id in range(80):
        first = rng.randrange(400)
        last, succeeded = first + rng.randrange(-1, 12), rng.random() < 0.4
        rows.append(
            make_reply(
                reply_id,
                "eth_getLogs",
                [] if succeeded else None,
                address="a",
                from_block=first,
                to_block=last,
            )
        )
        requested_blocks.update(range(first, last + 1))
        received_blocks.update(range(first, last + 1) if succeeded else ())
    validated_df = validate_replies(frame(spark, schemas.NODE_REPLIES_SCHEMA, rows))
    ranges = to_sorted_tuples(
        node_replies.owed_ranges(validated_df), "from_block", "to_block"
    )
    assert [
        block for first, last in ranges for block in range(first, last + 1)
    ] == sorted(requested_blocks - received_blocks)
    assert all(
        previous[1] + 1 < current[0] for previous, current in zip(ranges, ranges[1:])
    )


def test_bars_are_provisional_until_failed_request_is_retried(spark, tmp_path):
    def make_log_reply(from_block: int, to_block: int, body: str) -> tuple:
        return "eth_getLogs", V3_POOL, None, from_block, to_block, body

    block_times = {0: 0, 20: 299, 21: 300, 30: 599, 40: 600, 50: 900}
    headers = (
        {"number": hex(block), "timestamp": hex(START + seconds)}
        for block, seconds in block_times.items()
    )
    rows = [
        ("eth_getBlockByNumber", None, None, None, None, json.dumps({"result": header}))
        for header in headers
    ]
    rows += [make_log_reply(0, 20, json.dumps({"result": [make_log_entry(1, 0)]}))] * 2
    rows += [
        make_log_reply(21, 39, '{"result":[]},"id":1'),
        make_log_reply(30, 30, json.dumps({"result": [make_log_entry(2, 30)]})),
    ]
    rows += [
        make_log_reply(
            40,
            50,
            json.dumps(
                {
                    "result": [
                        make_log_entry(3, 40),
                        make_log_entry(4, 50),
                        make_log_entry(5, 45),
                    ]
                }
            ),
        )
    ]
    rows += [
        ("eth_call", DOLLAR, "decimals", None, None, json.dumps({"result": payload(1)}))
    ]
    retry_reply = make_log_reply(
        21, 39, json.dumps({"result": [make_log_entry(6, 21), make_log_entry(2, 30)]})
    )

    warehouse = ChainBuilder().save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))

    def compute_bars(replies: list[tuple]) -> list[tuple]:
        replies_df = frame(
            spark,
            schemas.NODE_REPLIES_SCHEMA,
            [(n, *reply) for n, reply in enumerate(replies)],
        )
        bars_df = ingestion.ingest_node_replies(
            warehouse.with_tables(node_replies=replies_df), stores, "5min"
        )
        return [
            row[1:]
            for row in to_sorted_tuples(bars_df, "start_ts", "volume1", "provisional")
        ]

    assert compute_bars(rows) == [(0.7, False), (0.7, True), (0.7, True), (0.7, False)]
    assert compute_bars([*rows, retry_reply]) == [
        (0.7, False),
        (1.4, False),
        (0.7, False),
        (0.7, False),
    ]
    assert to_sorted_tuples(stores.quarantine.read(), "reject_reason") == [
        ("not_json",)
    ]


def test_sample_bars_are_provisional_when_missing_range_may_overlap(
    spark, sample_tables
):
    warehouse = Warehouse(spark, sample_tables)
    replies_df = validate_replies(warehouse.table("node_replies"))
    series_cols = list(schemas.SERIES_KEY)
    blocks = to_sorted_tuples(
        node_replies.parse_blocks(replies_df).dropna(), "block_number", "block_ts"
    )
    missing_df = node_replies.owed_ranges(replies_df).withColumnRenamed(
        "address", "pool_address"
    )
    missing_ranges = to_sorted_tuples(
        missing_df.join(warehouse.known_pools(), "pool_address"),
        "from_block",
        "to_block",
        *series_cols,
    )
    bars = to_sorted_tuples(
        node_replies_to_bars(spark, sample_tables),
        "provisional",
        "start_ts",
        "end_ts",
        *series_cols,
    )
    assert {row[0] for row in bars} == {False, True}
    for provisional, start, end, *bar_key in bars:
        assert provisional != all(
            any(
                (block >= to_block and ts < start)
                or (block <= from_block and ts >= end)
                for block, ts in blocks
            )
            for from_block, to_block, *range_key in missing_ranges
            if range_key == bar_key
        )
