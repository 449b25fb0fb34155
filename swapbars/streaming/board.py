"""A table of the latest price per pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapbars.operators.trades import priced
from swapbars.plans.extraction import ExtractionResult
from swapbars.plans.stores import Stores
from swapbars.plans.tracking import process_pending_swaps
from swapbars.schemas import CHAIN_ORDER
from swapbars.sources.tables import AppendOnlyTable
from swapbars.sources.warehouse import Warehouse
from swapbars.streaming.sinks import Schedule
from swapbars.streaming.stores import stream_swaps

_SCHEMA = (
    "pool_address STRING, dex STRING, tx_hash STRING, block_number BIGINT, log_index BIGINT, "
    "block_ts TIMESTAMP, price DOUBLE"
)


class PriceBoard:
    """Keeps each pool's last two priced trades in chain order.

    No other state is needed: merging those trades with a batch and keeping the last two is correct whether the batch
    is new, late or replayed. Each batch therefore appends only its own last two trades per pool, and they are merged
    on read. Every ``batches_per_rewrite`` batches, the whole board is compacted into a new partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, batches_per_rewrite: int = 30
    ) -> None:
        self._table = AppendOnlyTable(
            spark, path, _SCHEMA, partitions={"sheet": "sheet"}
        )
        self._batches_per_sheet = batches_per_rewrite

    def read(self) -> DataFrame:
        """Return each pool's latest priced trade with its ``previous_price``."""
        ranked = _get_last_two_trades(self._last_sheet()).withColumn(
            "previous_price", F.lead("price").over(_latest_first_window())
        )
        return ranked.filter("_age = 1").drop("_age")

    def update(self, trades: DataFrame) -> int:
        """Merge in trades, which may be duplicated within or across batches. Return the number of rows written."""
        priced_trades = priced(trades).select(*self._table.columns)
        partition_id, n_partition_writes = divmod(
            self._table.noted("writes"), self._batches_per_sheet
        )
        latest = _get_last_two_trades(
            priced_trades
            if n_partition_writes
            else priced_trades.union(self._last_sheet())
        )
        return self._table.append(latest.withColumn("sheet", F.lit(partition_id)))

    def follow(
        self, logs: DataFrame, warehouse: Warehouse, stores: Stores, schedule: Schedule
    ) -> StreamingQuery:
        """Update the swap store and the board after each micro-batch of a log stream."""

        def process_batch(
            batch_warehouse: Warehouse, extraction: ExtractionResult
        ) -> None:
            def update(swaps: DataFrame, _: object) -> int:
                return self.update(batch_warehouse.as_trades(swaps))

            process_pending_swaps(
                batch_warehouse,
                stores,
                self._table,
                batch_warehouse.scaled_pools(),
                update,
                extraction,
            )

        return stream_swaps(logs, warehouse, stores, schedule, process_batch)

    def _last_sheet(self) -> DataFrame:
        return self._table.read(
            sheet=[(self._table.noted("writes") - 1) // self._batches_per_sheet]
        )


def _get_last_two_trades(trades: DataFrame) -> DataFrame:
    return (
        trades.distinct()
        .withColumn("_age", F.row_number().over(_latest_first_window()))
        .filter("_age <= 2")
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("pool_address").orderBy(*map(F.desc, CHAIN_ORDER))
