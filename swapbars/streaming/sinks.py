"""Checkpoint and trigger configuration for restartable streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swapbars.streaming.recording import BatchRecorder


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger of a streaming job.

    Attributes:
        checkpoint: Checkpoint folder on shared storage. A job restarted with the same folder resumes from it.
        every: Trigger interval, such as ``1 minute``. By default, a batch starts as soon as data is available.
        until_caught_up: Process all available data and then stop (``availableNow``), for jobs run by a scheduler.
    """

    checkpoint: str
    every: str = "0 seconds"
    until_caught_up: bool = False

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        recorder: BatchRecorder | None = None,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent."""

        def process_and_record(batch: DataFrame, batch_id: int) -> None:
            process_batch(batch)
            if recorder:
                recorder.take_stock(batch_id)

        writer = stream.writeStream.foreachBatch(process_and_record).option(
            "checkpointLocation", self.checkpoint
        )
        triggered_writer = (
            writer.trigger(availableNow=True)
            if self.until_caught_up
            else writer.trigger(processingTime=self.every)
        )
        return (
            recorder.start(triggered_writer) if recorder else triggered_writer.start()
        )
