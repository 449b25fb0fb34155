"""Streaming sources over folders that a collector writes Parquet files to, and replay of static tables through them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swapbars import filesystem
from swapbars.scale.scratch import create_scratch_folder
from swapbars.session import parquet_codec

MAX_BYTES_PER_BATCH = 4 * 1024**3

# A delivery may contain only a few files. Small row groups let Spark split them across many tasks.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder or its subfolders as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(folder)


class Replay:
    """Replays a table through a feed in several deliveries, to backfill or test a streaming job.

    Args:
        delivery_expr: SQL expression that assigns a delivery number to each row.
    """

    def __init__(self, rows: DataFrame, delivery_expr: str) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        folder = create_scratch_folder(self._spark, "replay")
        self._feed = f"{folder}/feed"
        filesystem.make_dirs(self._spark, self._feed)
        writer = rows.withColumn("delivery", F.expr(delivery_expr)).write.partitionBy(
            "delivery"
        )
        writer.option("compression", parquet_codec(self._spark))
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(f"{folder}/held")
        self._held = sorted(
            filesystem.glob(self._spark, f"{folder}/held/delivery=*"),
            key=_parse_delivery_number,
        )

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, time_column: str, n_deliveries: int
    ) -> Replay:
        """Create a replay whose deliveries cover equal-width ranges of ``time_column``."""
        seconds = f"unix_seconds({time_column})"
        ((first, last),) = rows.selectExpr(
            f"coalesce(min({seconds}), 0)", f"coalesce(max({seconds}), 0)"
        ).collect()
        return cls(
            rows,
            f"coalesce(({seconds} - {first}L) * {n_deliveries} DIV {last - first + 1}L, 0)",
        )

    @property
    def remaining(self) -> int:
        """The number of deliveries not yet released."""
        return len(self._held)

    def stream(self, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Read the feed as a stream. A large delivery spans multiple micro-batches."""
        return read_feed(self._spark, self._feed, self._schema, max_bytes_per_batch)

    def release(self) -> None:
        """Move the next delivery, if any, into the feed."""
        if self._held:
            delivery_folder = self._held.pop(0)
            filesystem.rename(
                self._spark,
                delivery_folder,
                f"{self._feed}/{_parse_delivery_number(delivery_folder)}",
            )


def run_replays(
    query: StreamingQuery, replays: Sequence[Replay], leave: int = 0
) -> None:
    """Release deliveries to a running query one at a time until at most ``leave`` remain, then stop the query."""
    try:
        while any(replay.remaining > leave for replay in replays):
            for replay in replays:
                replay.release()
            query.processAllAvailable()
        # processAllAvailable() can return on a file listing that started before the last release; a second call cannot.
        query.processAllAvailable()
    finally:
        query.stop()


def _parse_delivery_number(delivery_folder: str) -> int:
    return int(delivery_folder.rpartition("=")[2])
