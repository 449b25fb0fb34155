"""Streaming state for the open time buckets of bars and other aggregates.

A stream's first query stores new swaps and looks up their pools and timestamps, which may change between batches.
It passes the trades to a second query: a stateful aggregation keyed by series and bucket, whose watermark evicts a
bucket once block time has passed it by the allowed lateness. Trades for evicted buckets bypass that query, which would
drop them, and their bars are recomputed from the swap store instead. The state is therefore bounded and disposable:
a restart begins with empty state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapbars import filesystem
from swapbars.functions import times
from swapbars.operators import bars
from swapbars.operators.decoding import CHAIN_POSITION, Transform
from swapbars.plans.calculation import BAR_KEY, BarUpdater
from swapbars.plans.extraction import DISTINCT_HOURS_AGG, ExtractionResult
from swapbars.plans.stores import BarSpec, Stores
from swapbars.plans.tracking import UpdateReport, process_pending_swaps
from swapbars.scale.crowding import SkewProfile
from swapbars.scale.scratch import StagingSlot, create_scratch_folder, stage
from swapbars.schemas import CHAIN_ORDER
from swapbars.session import MAX_LIST_ROWS, temporary_settings
from swapbars.sources.warehouse import Warehouse

NEVER = -(2**62)

_TRADE_COLUMNS = ("block_ts", *CHAIN_ORDER, "volume0", "volume1", "price", "side")
_START_SECONDS_SQL = "unix_seconds(start_ts)"

# Takes trades and their hours (None if their buckets contain no other trades) and returns the full bucket aggregates.
RecomputeFn = Callable[[DataFrame, Collection[int] | None], DataFrame]


class BucketState:
    """Streaming state for the open buckets of one table, scoped to one running query.

    Args:
        keys: ``start_ts`` and the other columns that identify a bucket.
        delay: Watermark delay: the seconds of block time from a bucket's start until it closes.
        aggregate_fn: Aggregates trades by the keys. Must support streaming DataFrames.
        get_latest_start: Called once to get an upper bound on the start of any bucket with trades from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        delay: int,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        get_latest_start: Callable[[], int],
    ) -> None:
        self._spark = spark
        self._keys = list(keys)
        self._delay = delay
        self._summarize = aggregate_fn
        self._newest_stored = get_latest_start
        self._folder = create_scratch_folder(spark, "open-buckets")
        self._slot = StagingSlot()
        self._query: StreamingQuery | None = None
        self._changed: DataFrame | None = None
        self._n_deliveries = 0
        # The state covers all trades of the buckets that start after ``_closed``. No bucket starts after ``newest``.
        self._closed = self.newest = None
        # For each open bucket start, an upper bound on the trade count of its largest bucket.
        self._loads: Counter[int] = Counter()

    @property
    def n_buckets(self) -> int:
        """The number of buckets in the state store."""
        return (
            self._query.lastProgress.stateOperators[0].numRowsTotal
            if self._query
            else 0
        )

    def close(self) -> None:
        """Stop the aggregation query."""
        if self._query:
            self._query.stop()

    def add(
        self,
        new_trades: DataFrame,
        recompute: RecomputeFn,
        max_trades: int | None = None,
        in_buckets: Transform | None = None,
    ) -> DataFrame | None:
        """Add new trades and return the aggregates of all affected buckets, or None if there are none.

        Each bucket is computed from the state, from the new trades alone or from the swap store. Measures whose state
        grows with the bucket need ``max_trades``, above which a bucket is closed early. For trades without
        ``start_ts``, ``in_buckets`` assigns it after staging, so a trade in several buckets is staged only once.
        """
        staged = stage(
            new_trades.select(
                *(
                    name
                    for name in (*self._keys, *_TRADE_COLUMNS)
                    if name in new_trades.columns
                )
            )
        )
        trades = (in_buckets(staged) if in_buckets else staged).withColumn(
            "position", F.expr(CHAIN_POSITION)
        )
        (max_start,) = trades.selectExpr(f"max({_START_SECONDS_SQL})").first()
        if max_start is None:
            return None
        if self.newest is None:
            self._closed = self.newest = self._newest_stored()
        # A bucket that both opens and closes within this batch has no other trades, so it needs no state.
        is_complete = f"{_START_SECONDS_SQL} > {self.newest} AND {_START_SECONDS_SQL} <= {max_start - self._delay}"
        if max_trades is not None:
            self._close_crowded(
                trades.filter(
                    f"{_START_SECONDS_SQL} > {self._closed} AND NOT ({is_complete})"
                ),
                max_trades,
            )
        is_late = f"{_START_SECONDS_SQL} <= {self._closed} AND NOT ({is_complete})"
        is_open = f"{_START_SECONDS_SQL} > {self._closed} AND NOT ({is_complete})"
        aggs = (
            f"{DISTINCT_HOURS_AGG} FILTER (WHERE {is_late})",
            f"count_if({is_complete})",
            f"count_if({is_open})",
        )
        ((late_hours, n_complete, n_open),) = trades.selectExpr(*aggs).collect()
        results = [recompute(trades.filter(is_late), late_hours)] if late_hours else []
        if n_complete:
            results.append(recompute(trades.filter(is_complete), None))
        if n_open:
            results.append(self._through_state(trades.filter(is_open)))
        self.newest = max(self.newest, max_start)
        self._closed = max(self._closed, self.newest - self._delay)
        return reduce(DataFrame.unionByName, results)

    def _close_crowded(self, trades: DataFrame, max_trades: int) -> None:
        """Force-close any bucket with too many hashes for one state row, along with all earlier buckets."""
        self._loads = Counter(
            {
                start: n_trades
                for start, n_trades in self._loads.items()
                if start > self._closed
            }
        )
        self._loads.update(
            dict(
                trades.groupBy(*self._keys)
                .count()
                .groupBy(F.expr(_START_SECONDS_SQL))
                .max("count")
                .collect()
            )
        )
        self._closed = max(
            [
                self._closed,
                *(
                    start
                    for start, n_trades in self._loads.items()
                    if n_trades > max_trades
                ),
            ]
        )

    def _through_state(self, trades: DataFrame) -> DataFrame:
        """Add trades to the state and return the updated aggregates of their buckets."""
        spark, self._changed, self._n_deliveries = (
            self._spark,
            None,
            self._n_deliveries + 1,
        )
        self._query = self._query or self._start(trades)
        # Deliver the trades that advance the watermark last, so that the others are not dropped as late.
        staging_path = f"{create_scratch_folder(spark, 'trades')}/held"
        advances_watermark = F.expr(f"{_START_SECONDS_SQL} > {self.newest}")
        trades.withColumn("turn", advances_watermark.cast("int")).write.partitionBy(
            "turn"
        ).parquet(staging_path)
        for index, file in enumerate(
            filesystem.glob(spark, f"{staging_path}/turn=*/*.parquet")
        ):
            filesystem.rename(
                spark, file, f"{self._folder}/feed/{self._n_deliveries}-{index}.parquet"
            )
        # processAllAvailable() can return on a listing that started before the last file arrived; a second call cannot.
        for _ in range(2):
            self._query.processAllAvailable()
        return self._changed

    def _start(self, trades: DataFrame) -> StreamingQuery:
        def merge_updates(updates: DataFrame, _: int) -> None:
            if self._changed is not None:
                updates = stage(updates)
                updates = updates.unionByName(
                    self._changed.join(updates, self._keys, "left_anti")
                )
            self._changed = stage(updates, self._slot)

        spark = self._spark
        filesystem.make_dirs(spark, feed_path := f"{self._folder}/feed")
        stream = (
            spark.readStream.schema(trades.schema)
            .option("cleanSource", "delete")
            .parquet(feed_path)
        )
        # Backfilling a block or a pool resends all of its swaps, some of which may already be in the state.
        deduped = stream.withWatermark(
            "start_ts", f"{self._delay} seconds"
        ).dropDuplicates(["start_ts", "position"])
        writer = self._summarize(deduped).writeStream.foreachBatch(merge_updates)
        writer.outputMode("update").trigger(processingTime="100 milliseconds")
        # Evict buckets with the next batch of trades instead of in a separate no-data micro-batch.
        with temporary_settings(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        ):
            return writer.option("checkpointLocation", f"{self._folder}/state").start()


class LiveBarUpdater(BucketState):
    """Updates the bars of one ``BarSpec`` for one running query.

    Args:
        lateness: How long, in block time, a bucket stays open after its end. It affects only cost, not results.
    """

    def __init__(
        self, stores: Stores, spec: BarSpec, lateness: times.Interval = "10min"
    ) -> None:
        self._stores, self._spec = stores, spec
        super().__init__(
            stores.spark,
            BAR_KEY,
            times.interval_seconds(lateness) + spec.seconds,
            lambda trades: bars.summarize(
                trades, BAR_KEY, spec.measures, SkewProfile(None, {})
            ),
            self._newest_bar,
        )

    def update(
        self, warehouse: Warehouse, extraction: ExtractionResult
    ) -> UpdateReport:
        """Bring the bars up to date with the swap store."""

        def upsert_bars(swaps: DataFrame, _: Collection[int] | None) -> int:
            updater = BarUpdater(
                warehouse, self._stores, self._spec, warehouse.as_trades(swaps)
            )
            updates = self.add(
                updater.trades, updater.remake, MAX_LIST_ROWS.of(self._stores.spark)
            )
            return 0 if updates is None else updater.save(updates)

        table = self._stores.bars(self._spec)
        return process_pending_swaps(
            warehouse,
            self._stores,
            table,
            warehouse.scaled_pools(),
            upsert_bars,
            extraction,
        )

    def _newest_bar(self) -> int:
        table = self._stores.bars(self._spec)
        for folder in reversed(table.folders(day="*")):
            (max_start,) = (
                table.read_batches(day=[folder.rpartition("=")[2]])
                .selectExpr(f"max({_START_SECONDS_SQL})")
                .first()
            )
            if max_start is not None:
                return max_start
        return NEVER
