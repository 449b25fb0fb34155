"""Table definitions for a run's output folder."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars import schemas
from swapbars.functions import times
from swapbars.layouts import BUILT_IN_LAYOUTS, SwapLayout, get_word_column_types
from swapbars.operators import bars
from swapbars.operators.blocks import BLOCK_BAND, BlockSpans, with_block_time
from swapbars.operators.rejects import filter_rejected
from swapbars.scale.joins import prepare_lookup_with_broadcast_flag
from swapbars.session import MAX_TASK_ROWS
from swapbars.sources.tables import AppendOnlyTable, DailyTable, SnapshotTable
from swapbars.sources.wait_lists import POOL_BUCKET, WaitList
from swapbars.sources.warehouse import Warehouse

# Dex names are free text, so sanitize them for partition paths. A collision only puts two dexes in the same partition.
_DEX_PARTITION_EXPR = "nullif(left(regexp_replace(dex, '[^A-Za-z0-9]', '_'), 64), '')"
TRADE_DATE_EXPR = times.utc_date("block_ts")

FIRST_DAY = "first_day"

POOL_INDEX_SCHEMA = (
    "dex STRING, factory_address STRING, fee INT, token_a STRING, token_a_name STRING, "
    "token_b STRING, token_b_name STRING, pool_address STRING"
)
_QUARANTINE_SCHEMA = "stage STRING, reject_reason STRING, record STRING, record_id STRING, block_number BIGINT"


@dataclass(frozen=True)
class BarSpec:
    """Configuration of the bars stored for each series.

    Attributes:
        interval: Bar interval, such as ``5min``, ``1H`` or ``1D``.
        measures: Measure names from ``operators.bars.MEASURES`` and ``DIGESTS``.
        fill_gaps: Whether to emit rows for empty buckets between a series' first and last bar.
        name: Folder name of the store. Specs that share an interval but otherwise differ need distinct names.
        origin: Timestamp that buckets are aligned to, or ``FIRST_DAY`` for midnight of each series' first trading day.
            A series keeps the alignment of its first stored bars.
    """

    interval: times.Interval = "5min"
    measures: Sequence[str] = (*bars.VOLUME_MEASURES, "digest")
    fill_gaps: bool = True
    name: str = "bars"
    origin: times.Instant = "1970-01-01"

    @classmethod
    def priced(cls, interval: times.Interval) -> BarSpec:
        """Create a spec for OHLC candles with volumes, mean price and digest, without gap filling."""
        return cls(
            interval,
            (*bars.VOLUME_MEASURES, *bars.OHLC, "mean_price", "digest"),
            fill_gaps=False,
            name="candles",
        )

    @property
    def folder(self) -> str:
        """Relative path that is unique to this spec."""
        alignment = FIRST_DAY if self.origin == FIRST_DAY else self.offset
        return f"{self.name}/{self.seconds}s" + (
            f"-from-{alignment}" if alignment else ""
        )

    @property
    def offset(self) -> int:
        """Offset of the bucket boundaries from the Unix epoch, in seconds. Requires a fixed origin."""
        return times.to_epoch_seconds(self.origin) % self.seconds

    @property
    def seconds(self) -> int:
        """Bar interval in seconds."""
        return times.interval_seconds(self.interval)

    @property
    def schema(self) -> str:
        """DDL schema of the bar table."""
        measure_columns = ", ".join(
            f"{name} {bars.measure_type(name)}" for name in self.measures
        )
        return (
            "dex STRING, token0 STRING, token1 STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, "
            f"symbol0 STRING, symbol1 STRING, {measure_columns}"
        )


@dataclass(frozen=True)
class Stores:
    """The tables in an output folder. All state is persisted there, so a new process can resume an interrupted run."""

    spark: SparkSession
    folder: str
    layouts: Sequence[SwapLayout] = BUILT_IN_LAYOUTS

    @property
    def pool_index(self) -> SnapshotTable:
        """Pools found by the latest discovery run."""
        return SnapshotTable(self.spark, f"{self.folder}/pool_index", POOL_INDEX_SCHEMA)

    @property
    def tokens(self) -> SnapshotTable:
        """Token symbols and decimals."""
        return SnapshotTable(self.spark, f"{self.folder}/tokens", schemas.TOKENS_SCHEMA)

    @property
    def swaps(self) -> AppendOnlyTable:
        """Deduplicated decoded swaps, partitioned so appends prune by block band, bar jobs by day and series reads by dex."""
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/swaps",
            self._swap_schema,
            schemas.LOG_KEY,
            partitions={
                "block_band": BLOCK_BAND,
                "day": TRADE_DATE_EXPR,
                "of_dex": _DEX_PARTITION_EXPR,
            },
            order=("pool_address", "block_number"),
            tallies={"without_time": "block_ts IS NULL"},
        )

    @property
    def history(self) -> AppendOnlyTable:
        """Historical swaps, keyed by transaction hash and pool because older records have no chain position."""
        schema = f"{self._swap_schema}, row_id BIGINT"
        keys = ("tx_hash", "pool_address")
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/history",
            schema,
            keys,
            partitions={"day": TRADE_DATE_EXPR},
        )

    @property
    def quarantine(self) -> AppendOnlyTable:
        """Rejected input rows, with the stage, the reject reason and the original record as JSON."""
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/quarantine",
            _QUARANTINE_SCHEMA,
            ("record_id", "stage"),
            partitions={"from_stage": "stage", "block_band": BLOCK_BAND},
            tallies={
                "failed_logs": "stage = 'logs' AND reject_reason != 'unknown_dex'"
            },
        )

    @property
    def held_logs(self) -> WaitList:
        """Streamed swap events deferred because their pool was unknown, each stored as its original ``record``."""
        schema = "pool_address STRING, record STRING, seen_at TIMESTAMP"
        return WaitList(
            self.spark, f"{self.folder}/held_logs", schema, "pool_address", POOL_BUCKET
        )

    def bars(self, spec: BarSpec) -> DailyTable:
        """Return the bar table for ``spec``."""
        return DailyTable(
            self.spark,
            f"{self.folder}/{spec.folder}",
            spec.schema,
            ("start_ts", *schemas.SERIES_KEY),
        )

    def dated_swaps(
        self, warehouse: Warehouse, **wanted: Collection[object]
    ) -> DataFrame:
        """Read stored swaps, filling in missing timestamps from blocks that have since arrived."""
        return self._dated(warehouse, **wanted).drop("batch_no")

    def swaps_since(self, batch_no: int, warehouse: Warehouse) -> DataFrame:
        """Return ``dated_swaps`` for batches after ``batch_no``, scanning only the block bands they wrote to."""
        bands = self.swaps.touched_since(batch_no)
        swaps = self._dated(
            warehouse, **{} if bands is None else {"block_band": list(map(int, bands))}
        )
        return swaps.filter(f"batch_no > {batch_no}").drop("batch_no")

    def swaps_of(self, pools: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Return ``dated_swaps`` for a small set of pools, such as one series. Other dexes and pools are pruned."""
        pool_rows = pools.selectExpr(_DEX_PARTITION_EXPR, "pool_address").collect()
        swaps = self.dated_swaps(warehouse, of_dex={dex for dex, _ in pool_rows})
        return swaps.filter(
            swaps.pool_address.isin([address for _, address in pool_rows])
        )

    def swaps_around(
        self, warehouse: Warehouse, hours: Collection[int], margin: int
    ) -> DataFrame:
        """Return a superset of the ``dated_swaps`` within ``margin`` seconds of ``hours``, pruning by day and block band."""
        days = get_days_near_hours(hours, margin)
        start = min(hours, default=0) * times.HOUR - margin
        end = (max(hours, default=0) + 1) * times.HOUR + margin
        time_filter = f"block_ts >= timestamp_seconds({start}) AND block_ts < timestamp_seconds({end})"
        swaps = self.swaps.read(day=days)
        if self.swaps.folders(day=[None]):
            day_bands = (
                warehouse.blocks_in()
                .filter(time_filter)
                .selectExpr(TRADE_DATE_EXPR, BLOCK_BAND)
                .distinct()
                .collect()
            )
            backfilled_swaps = self._dated_late(
                warehouse, block_band={band for day, band in day_bands if day in days}
            )
            swaps = swaps.unionByName(backfilled_swaps.drop("batch_no"))
        return swaps.filter(time_filter)

    def swaps_in(
        self,
        warehouse: Warehouse,
        buckets: DataFrame,
        hours: Collection[int],
        seconds: int,
    ) -> DataFrame:
        """Return a superset of the ``swaps_around`` rows in ``buckets``, each of which spans ``seconds`` from ``start_ts``.

        Late trades span many hours but few buckets. A large store is therefore filtered during the scan with a broadcast
        semi join on the hash of each pool and time window that the buckets overlap, so other swaps are never shuffled.
        """
        swaps = self.swaps_around(warehouse, hours, seconds)
        pools = warehouse.scaled_pools()
        join_keys = [
            name
            for name in buckets.columns
            if name in schemas.POOL_KEY or name in schemas.SERIES_KEY
        ]
        has_selective_keys = {*join_keys} >= {*schemas.POOL_KEY} or {*join_keys} >= {
            *schemas.PAIR_KEY
        }
        if not has_selective_keys or self.swaps.noted("rows") <= MAX_TASK_ROWS.of(
            self.spark
        ):
            return swaps
        start_expr = f"unix_seconds(start_ts) / {seconds}"
        windows = buckets.selectExpr(
            *join_keys,
            f"explode(sequence(floor({start_expr}), ceil({start_expr}))) AS stretch",
        )
        key_hashes = (
            windows.join(pools, join_keys)
            .selectExpr("xxhash64(pool_address, stretch) AS _mark")
            .distinct()
        )
        hash_lookup, is_broadcast = prepare_lookup_with_broadcast_flag(key_hashes)
        join_condition = F.expr(
            f"xxhash64(pool_address, floor(unix_seconds(block_ts) / {seconds})) = _mark"
        )
        return (
            swaps.join(hash_lookup, join_condition, "left_semi")
            if is_broadcast
            else swaps
        )

    def progress(self, spec: BarSpec) -> AppendOnlyTable:
        """Return the table of block ranges whose swaps and ``spec`` bars have been backfilled."""
        path = f"{self.folder}/progress/{spec.folder}"
        return AppendOnlyTable(
            self.spark, path, "first BIGINT, last BIGINT", ("first", "last")
        )

    def set_aside(
        self, validated_by_stage: Mapping[str, DataFrame], **wanted: Collection[object]
    ) -> int:
        """Quarantine each stage's rejected rows, skipping those already stored, and return the number of new rows."""
        rejected_dfs = [
            filter_rejected(df).selectExpr(
                f"'{stage}' AS stage",
                "reject_reason",
                "record",
                "sha2(record, 256) AS record_id",
                (
                    "block_number"
                    if "block_number" in df.columns
                    else "bigint(NULL) AS block_number"
                ),
            )
            for stage, df in validated_by_stage.items()
        ]
        existing_df = self.quarantine.read(
            from_stage=list(validated_by_stage), **wanted
        )
        return self.quarantine.append_new(
            reduce(DataFrame.union, rejected_dfs), existing_df
        )

    def _dated(self, warehouse: Warehouse, **wanted: Collection[object]) -> DataFrame:
        swaps = self.swaps.read_batches(**wanted)
        if not self.swaps.folders(**wanted, day=[None]):
            return swaps
        return swaps.filter("block_ts IS NOT NULL").unionByName(
            self._dated_late(warehouse, **wanted)
        )

    def _dated_late(
        self, warehouse: Warehouse, **wanted: Collection[object]
    ) -> DataFrame:
        blocks = warehouse.blocks_in(
            BlockSpans.of_bands(wanted["block_band"])
            if "block_band" in wanted
            else None
        )
        return with_block_time(
            self.swaps.read_batches(**wanted, day=[None]).drop("block_ts"), blocks
        )

    @property
    def _swap_schema(self) -> str:
        word_columns = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in get_word_column_types(self.layouts).items()
        )
        return (
            "tx_hash STRING, log_index BIGINT, block_number BIGINT, block_ts TIMESTAMP, dex STRING, "
            f"pool_address STRING, {word_columns}, sender STRING, recipient STRING, trader STRING, "
            "seen_at TIMESTAMP, run_no INT"
        )


def get_days_near_hours(hours: Collection[int], margin: int = 0) -> set[date]:
    """Return the UTC dates within ``margin`` seconds of any of ``hours``, given as hours since the Unix epoch."""
    epoch_days: set[int] = set()
    for hour in hours:
        first_second = hour * times.HOUR - margin
        last_second = (hour + 1) * times.HOUR + margin - 1
        epoch_days.update(
            range(first_second // times.DAY, last_second // times.DAY + 1)
        )
    return {date(1970, 1, 1) + timedelta(days=day) for day in epoch_days}
