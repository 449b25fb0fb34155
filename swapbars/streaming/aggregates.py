"""Streaming aggregates over block-time windows.

Open windows are held in streaming state, so an on-time batch reads no stored swaps. A trade that arrives after its
window has closed triggers a recompute of that window from the swap store. Each log is therefore counted exactly once,
even if it is late or redelivered.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapbars.functions import times
from swapbars.operators import bars
from swapbars.operators.trades import priced
from swapbars.plans.extraction import ExtractionResult
from swapbars.plans.stores import Stores
from swapbars.plans.tracking import UpdateReport, process_pending_swaps
from swapbars.scale.joins import prepare_lookup_table
from swapbars.schemas import PAIR_KEY, POOL_KEY
from swapbars.sources.tables import DailyTable, UnknownLayoutError
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming.open_buckets import NEVER, BucketState
from swapbars.streaming.recording import BatchRecorder
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import stream_swaps

# Batch metadata key for the start of the latest window with a trade. It cannot be derived from the table's rows,
# because ``only_if`` filters some out.
_LATEST_START_COLUMN = "newest_start"


@dataclass(frozen=True)
class LiveAggregate:
    """An aggregate table with one row per ``by`` key and window that contains a trade.

    Attributes:
        name: The table's folder, relative to the stores folder.
        step: The slide interval between consecutive windows of the given ``length``.
        measures: Names from ``operators.bars.MEASURES``.
        more: Additional SQL aggregates of type double.
        only_if: SQL predicate on the output rows. It must be monotonic: once true, more trades cannot make it false.
    """

    name: str
    by: Sequence[str]
    length: times.Interval
    step: times.Interval
    measures: Sequence[str]
    only_priced: bool = False
    more: Mapping[str, str] = field(default_factory=dict)
    only_if: str = "true"

    def table(self, stores: Stores) -> DailyTable:
        """Return the output table."""
        fields = [
            *(f"{name} STRING" for name in self.by),
            "start_ts TIMESTAMP",
            "end_ts TIMESTAMP",
        ]
        fields += [
            f"{name} {bars.measure_type(name)}" for name in (*self.measures, *self.more)
        ]
        return DailyTable(
            stores.spark, f"{stores.folder}/{self.name}", ", ".join(fields), self.keys
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return ["start_ts", *self.by]

    def follow(
        self,
        logs: DataFrame,
        warehouse: Warehouse,
        stores: Stores,
        schedule: Schedule,
        lateness: times.Interval = "10min",
        recorder: BatchRecorder | None = None,
    ) -> StreamingQuery:
        """Update the swap store and this table from a log stream. ``lateness`` affects only cost, not results."""
        updater = LiveAggregateUpdater(stores, self, lateness)
        recorder = recorder or BatchRecorder(stores)
        recorder.at_end(updater.close)
        return stream_swaps(
            logs, warehouse, stores, schedule, updater.update, recorder=recorder
        )

    def in_periods(self, trades: DataFrame) -> DataFrame:
        """Return one row per eligible trade and window that contains it, with the window's ``start_ts``."""
        durations = (
            f"{times.interval_seconds(interval)} seconds"
            for interval in (self.length, self.step)
        )
        eligible = priced(trades) if self.only_priced else trades
        return eligible.withColumn("start_ts", F.window("block_ts", *durations).start)

    def summarize(self, trades: DataFrame) -> DataFrame:
        """Aggregate trades that ``in_periods`` has assigned to windows."""
        return bars.summarize(trades, self.keys, self.measures, **self.more)


class LiveAggregateUpdater(BucketState):
    """Updates the table of a live aggregate for one running query.

    Args:
        lateness: How long, in block time, a window stays open after its end.
    """

    def __init__(
        self,
        stores: Stores,
        aggregate: LiveAggregate,
        lateness: times.Interval = "10min",
    ) -> None:
        self._stores = stores
        self._aggregate = aggregate
        self._table = aggregate.table(stores)
        self._seconds = times.interval_seconds(aggregate.length)
        delay = times.interval_seconds(lateness) + self._seconds
        super().__init__(
            stores.spark,
            aggregate.keys,
            delay,
            aggregate.summarize,
            self._newest_period,
        )

    def update(
        self, warehouse: Warehouse, extraction: ExtractionResult
    ) -> UpdateReport:
        """Upsert the windows that have received new trades since the last update."""
        aggregate = self._aggregate

        def recompute(trades: DataFrame, hours: Collection[int] | None) -> DataFrame:
            if hours is not None:
                affected_keys = prepare_lookup_table(
                    trades.select(*aggregate.keys).distinct()
                )
                candidates = warehouse.as_trades(
                    self._stores.swaps_in(
                        warehouse, affected_keys, hours, self._seconds
                    )
                )
                trades = aggregate.in_periods(candidates).join(
                    affected_keys, aggregate.keys, "left_semi"
                )
            return aggregate.summarize(trades)

        def upsert_windows(swaps: DataFrame, _: Collection[int] | None) -> int:
            updates = self.add(
                warehouse.as_trades(swaps), recompute, in_buckets=aggregate.in_periods
            )
            if updates is None:
                return 0
            output_df = bars.with_bucket_end(updates, aggregate.length).filter(
                aggregate.only_if
            )
            return self._table.append(output_df, **{_LATEST_START_COLUMN: self.newest})

        return process_pending_swaps(
            warehouse,
            self._stores,
            self._table,
            warehouse.scaled_pools(),
            upsert_windows,
            extraction,
        )

    def _newest_period(self) -> int:
        metadata = self._table.last_batch().notes
        if "rows" in metadata and _LATEST_START_COLUMN not in metadata:
            raise UnknownLayoutError(
                f"{self._table.path} lacks the note of its newest period; use another name"
            )
        return metadata.get(_LATEST_START_COLUMN, NEVER)


def candles(interval: times.Interval) -> LiveAggregate:
    """Define candles per pair across all DEXes. Open and close follow chain order, so a late log can change either."""
    name = f"live_candles/{times.interval_seconds(interval)}s"
    return LiveAggregate(
        name,
        PAIR_KEY,
        interval,
        interval,
        ("n_trades", *bars.OHLC, "volume1"),
        only_priced=True,
    )


def sliding_volumes(length: times.Interval, step: times.Interval) -> LiveAggregate:
    """Define volumes and VWAP per pair over sliding windows."""
    name = f"sliding_volumes/{times.interval_seconds(length)}s-every-{times.interval_seconds(step)}s"
    return LiveAggregate(name, PAIR_KEY, length, step, (*bars.VOLUME_MEASURES, "vwap"))


def price_alerts(
    interval: times.Interval, max_swing: float = 1.05, min_trades: int = 3
) -> LiveAggregate:
    """Define alerts for the pools and windows whose high-to-low price ratio exceeds ``max_swing``.

    Additional trades can only increase the count and the swing, so an alert may be updated but is never retracted.
    """
    return LiveAggregate(
        f"price_alerts/{times.interval_seconds(interval)}s-{max_swing}-{min_trades}",
        POOL_KEY,
        interval,
        interval,
        ("n_trades", "low", "high"),
        only_priced=True,
        more={"swing": "try_divide(max(price), min(price))"},
        only_if=f"n_trades >= {min_trades} AND swing > {max_swing}D",
    )
