"""Fetch chain data from a JSON-RPC node.

Each request is a DataFrame row. Spark plans and distributes the requests, executors send them in batches, and
the replies are returned in the schema of the ``node_replies`` table. A request that exhausts its retries fails
its task, so results are never partial.
"""

from __future__ import annotations

import json
import re
import time
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import times
from swapbars.operators.blocks import BlockRange
from swapbars.scale.scratch import stage

Call = tuple[str, list]

# Matches the error messages that nodes return when a block range contains too many logs.
_TOO_LARGE_PATTERN = re.compile(
    r"(more than \d+|too many) (logs|results)|too (large|wide|much data)|response size|block range"
)


class LostRequestError(RuntimeError):
    """The node did not answer a request, even after retries."""


@dataclass(frozen=True)
class HttpTransport:
    """Posts a JSON body to a node and returns the response. The URL may contain an API key and is kept out of logs."""

    url: str = field(repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, body: str) -> str:
        request = Request(self.url, body.encode(), {"Content-Type": "application/json"})
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


@dataclass(frozen=True)
class Node:
    """A JSON-RPC client with concurrency, batching and retry settings.

    Attributes:
        transport: Sends a serialized JSON-RPC batch and returns the response body.
        connections: Number of tasks that call the node concurrently; defaults to one per cluster core.
        batch_size: Number of requests per JSON-RPC batch.
        attempts: Maximum number of attempts per request before ``LostRequestError`` is raised.
        backoff_seconds: Delay before the first retry, doubled for each subsequent retry.
    """

    transport: Callable[[str], str]
    connections: int | None = None
    batch_size: int = 100
    attempts: int = 5
    backoff_seconds: float = 1.0

    def ask(self, calls: Sequence[Call]) -> list[dict]:
        """Send calls as one batch, retry failed ones with exponential backoff, and return the replies in order."""
        replies: dict[int, dict] = {}
        last_error: object = "no reply"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            pending = {
                call_id: call
                for call_id, call in enumerate(calls)
                if call_id not in replies
            }
            batch = [
                {"jsonrpc": "2.0", "id": call_id, "method": method, "params": params}
                for call_id, (method, params) in pending.items()
            ]
            try:
                response = json.loads(self.transport(json.dumps(batch)))
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
                continue
            for reply in response if isinstance(response, list) else [response]:
                call = pending.get(reply.get("id")) if isinstance(reply, dict) else None
                if call and _is_final_reply(call, reply):
                    replies[reply["id"]] = reply
                else:
                    last_error = reply
            if len(replies) == len(calls):
                return [replies[call_id] for call_id in range(len(calls))]
        failed_calls = [
            call for call_id, call in enumerate(calls) if call_id not in replies
        ]
        raise LostRequestError(
            f"{len(failed_calls)} requests went unanswered, such as {failed_calls[0]}; last problem: {last_error}"
        )

    def block_range(
        self, start: times.Instant, end: times.Instant, time_zone: str = "UTC"
    ) -> BlockRange:
        """Find the block range of a time period by binary search, for when no block table has been fetched yet."""

        def get_block_timestamp(block_number: int) -> int:
            return int(
                self.ask([("eth_getBlockByNumber", [hex(block_number), False])])[0][
                    "result"
                ]["timestamp"],
                16,
            )

        head_block = int(self.ask([("eth_blockNumber", [])])[0]["result"], 16)
        first_block, last_block = (
            bisect_left(
                range(head_block + 1),
                times.to_epoch_seconds(bound, time_zone),
                key=get_block_timestamp,
            )
            for bound in (start, end)
        )
        return BlockRange(first_block, min(last_block, head_block))


def fetch(node: Node, requests_df: DataFrame) -> DataFrame:
    """Execute the requests given by ``rpc_method`` and ``params`` (JSON), and return them with their replies.

    Adds ``reply_id``, ``body`` and ``is_refused``, which flags a non-retryable error.
    The replies are staged, so reading them repeatedly does not query the node again.
    """
    n_tasks = (
        node.connections or requests_df.sparkSession.sparkContext.defaultParallelism
    )
    # Hash partitioning spreads the block ranges of a high-volume pool, whose replies are large, across all tasks.
    partitioned_df = requests_df.repartition(n_tasks, "params").sortWithinPartitions(
        "params"
    )
    schema = requests_df.selectExpr(
        "*", "string(NULL) AS body", "boolean(NULL) AS is_refused"
    ).schema
    replies_df = partitioned_df.mapInArrow(partial(_execute_requests, node), schema)
    return stage(
        replies_df.drop("params").withColumn(
            "reply_id", F.monotonically_increasing_id()
        )
    )


def _execute_requests(
    node: Node, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, node.batch_size):
            chunk = batch.slice(offset, node.batch_size)
            params = map(json.loads, chunk["params"].to_pylist())
            replies = node.ask(list(zip(chunk["rpc_method"].to_pylist(), params)))
            chunk = chunk.append_column(
                "body", pa.array([json.dumps(reply) for reply in replies])
            )
            yield chunk.append_column(
                "is_refused",
                pa.array([reply.get("result") is None for reply in replies]),
            )


def _is_final_reply(call: Call, reply: dict) -> bool:
    """Return whether a reply needs no retry: a result, a contract revert, or a size error for a splittable range."""
    if reply.get("result") is not None:
        return True
    (method, params), error = call, str(reply.get("error")).lower()
    if method == "eth_getLogs":
        return (
            bool(_TOO_LARGE_PATTERN.search(error))
            and params[0]["fromBlock"] != params[0]["toBlock"]
        )
    return method == "eth_call" and "revert" in error
