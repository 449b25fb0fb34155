"""Pending rows whose pool or block is not available yet.

A wait list is an append-only table, bucketed by the key that its rows are waiting for. A job writes only its new
entries and reads only the buckets whose keys may have arrived, so its cost does not grow with the size of the list.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars.sources.tables import AppendOnlyTable

POOL_BUCKET = "pmod(hash(pool_address), 16)"


@dataclass(frozen=True)
class ChangeScope:
    """The pool buckets and block bands that may contain new data. None means all of them."""

    pool_buckets: Collection[int] | None = None
    block_bands: Collection[int] | None = None


class WaitList:
    """A table of entries with the given schema, each pending until its ``key_column`` value becomes available.

    Args:
        bucket: SQL expression for an integer bucket ID. It must depend only on ``key_column``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key_column: str, bucket: str
    ) -> None:
        layout = {
            "partitions": {"bucket": bucket},
            "order": [key_column],
            "tallies": {"entries": "NOT is_release"},
        }
        self.table = AppendOnlyTable(
            spark, path, f"{schema}, is_release BOOLEAN", **layout
        )
        self._awaited = key_column

    def add(self, entries: DataFrame, is_placed: bool = False) -> int:
        """Append entries and return their count. ``is_placed`` skips the shuffle for entries in few partitions."""
        return self.table.append(
            entries.withColumn("is_release", F.lit(False)), is_placed
        )

    def buckets(self, candidates: Collection[int] | None = None) -> list[int]:
        """List the buckets that have ever held an entry, optionally restricted to ``candidates``."""
        return [
            int(p.rpartition("=")[2])
            for p in self.table.folders(
                bucket="*" if candidates is None else candidates
            )
        ]

    def waiting(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the entries not released by a later batch, optionally restricted to ``buckets``."""
        df = self.table.read_batches(**{} if buckets is None else {"bucket": buckets})
        releases = df.filter("is_release").selectExpr(
            f"{self._awaited} AS released", "batch_no AS released_in"
        )
        is_released = F.expr(f"{self._awaited} = released AND batch_no < released_in")
        return (
            df.filter("NOT is_release")
            .join(releases, is_released, "left_anti")
            .drop("is_release", "batch_no")
        )

    def ready(self, available_keys: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Return the pending entries in ``buckets`` that match ``available_keys``, which must be distinct."""
        # Unlike a semi join, an inner join lets Spark broadcast a small wait list instead of shuffling all blocks.
        return self.waiting(buckets).join(
            available_keys.select(self._awaited), self._awaited
        )

    def release(self, entries: DataFrame) -> None:
        """Mark the entries' keys as released. Call after processing, so that a job that fails earlier retries them."""
        tombstones = (
            entries.select(self._awaited)
            .distinct()
            .withColumn("is_release", F.lit(True))
        )
        self.table.append(
            tombstones.unionByName(self.table.empty(), allowMissingColumns=True)
        )
