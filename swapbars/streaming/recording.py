"""Persistent per-batch metrics for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from threading import Event
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from swapbars.plans.stores import Stores
from swapbars.sources.batches import BatchLog

COUNTS = (
    "logs_fetched",
    "logs_decoded",
    "logs_failed",
    "swaps_without_time",
    "logs_held",
)

_SCHEMA = (
    "query_id STRING, run_id STRING, batch_id BIGINT, started_at TIMESTAMP, seconds DOUBLE, "
    + ", ".join(f"{name} BIGINT" for name in COUNTS)
)


class BatchRecorder(StreamingQueryListener):
    """Listens to one query and saves each batch's timing and ``COUNTS`` in the stores folder.

    The counts are deltas of the store totals since the previous record. A redelivered log or replayed batch therefore
    adds nothing, and if a job fails before saving a record, the next record includes its counts. Across restarts, the
    counts sum to those of a single batch run. Rows that other commands write in between count toward the next batch.
    """

    def __init__(self, stores: Stores) -> None:
        self._stores = stores
        self._log = BatchLog(stores.spark, f"{stores.folder}/stream_batches")
        self._name = f"swapbars-{uuid4().hex}"
        self._run_id = None
        self._totals: dict[int, dict[str, int]] = {}
        self._at_end = ExitStack()
        self._has_ended = Event()
        self.at_end(self._has_ended.set)

    def read(self) -> DataFrame:
        """Return one row per batch of every stream that has written to these stores."""
        return self._log.read(_SCHEMA).drop("batch_no")

    def summary(self) -> DataFrame:
        """Return the counts summed over all batches, as ``metric`` and ``total`` columns."""
        totals = self.read().selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in COUNTS)
        )
        return totals.unpivot([], list(COUNTS), "metric", "total")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Register this listener and start the query."""
        streams = self._stores.spark.streams
        streams.addListener(self)
        self.at_end(lambda: streams.removeListener(self))
        with ExitStack() as on_failure:
            on_failure.push(self._at_end)
            query = writer.queryName(self._name).start()
            on_failure.pop_all()
        return query

    def at_end(self, callback: Callable[[], object]) -> None:
        """Register a callback to run when the query stops or fails."""
        self._at_end.callback(callback)

    def wait(self, timeout_seconds: float = 60) -> bool:
        """Block until the query has terminated and its last record is saved. Return False on timeout."""
        return self._has_ended.wait(timeout_seconds)

    def take_stock(self, batch_id: int) -> None:
        """Snapshot the store totals at the end of a batch, since its progress event arrives during the next one."""
        swap_stats = self._stores.swaps.last_batch().notes
        n_failed = self._stores.quarantine.noted("failed_logs")
        n_decoded = swap_stats.get("rows", 0)
        n_held = self._stores.held_logs.table.noted("entries")
        totals = (
            n_decoded + n_failed,
            n_decoded,
            n_failed,
            swap_stats.get("without_time", 0),
            n_held,
        )
        self._totals[batch_id] = dict(zip(COUNTS, totals))

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id and (
            totals := self._totals.pop(progress.batchId, None)
        ):
            previous_totals = self._log.last().notes.get("totals", {})
            self._log.note(
                query_id=str(progress.id),
                run_id=str(progress.runId),
                batch_id=progress.batchId,
                started_at=progress.timestamp,
                seconds=progress.batchDuration / 1000,
                totals=totals,
                **{
                    name: totals[name] - previous_totals.get(name, 0) for name in COUNTS
                },
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._at_end.close()
