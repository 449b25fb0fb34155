"""Lookups and joins between timestamps and block numbers."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, times
from swapbars.operators.pools import with_pool
from swapbars.scale.crowding import find_skewed_groups
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.ordered import WindowFrame, Last, Max, OrderedGroups
from swapbars.scale.spreading import repartition_by_hash
from swapbars.schemas import LOG_KEY
from swapbars.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS, MAX_WINDOW_ROWS

MAX_BLOCK_NUMBER = 2**63 - 1
BLOCKS_PER_BAND = 10_000
# A log's block number never changes, so its duplicates always fall in the same band, even if its timestamp is unknown.
BLOCK_BAND = (
    f"(block_number - pmod(block_number, {BLOCKS_PER_BAND})) DIV {BLOCKS_PER_BAND}"
)

# Lets a join reuse an existing partitioning on a subset of its join keys.
CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_BYTES_PER_BLOCK = 48
_BLOCK_LOG_KEY = ("block_number", *LOG_KEY)
_SALTED_POOL_KEY = ("pool_address", "_lane")
# Keep salt buckets much smaller than a task's row limit, so that hash partitioning balances them across tasks.
_SALTS_PER_TASK = 16


@dataclass(frozen=True)
class BlockRange:
    """An inclusive range of block numbers."""

    first: int = 0
    last: int = MAX_BLOCK_NUMBER

    def select(self, logs: DataFrame) -> DataFrame:
        """Filter logs to this range. Logs with a null block number are kept so that they get reported."""
        return logs.filter(
            f"block_number BETWEEN {self.first} AND {self.last} OR block_number IS NULL"
        )

    def split(self, size: int) -> list[BlockRange]:
        """Split this range into consecutive ranges of at most ``size`` blocks."""
        return [
            BlockRange(first, min(first + size - 1, self.last))
            for first in range(self.first, self.last + 1, size)
        ]


@dataclass(frozen=True)
class BlockSpans:
    """The minimum and maximum block number of a dataset in each band. Its size is bounded by the chain length.

    The bounds are applied as literal predicates, so they are pushed down to scans of other tables for data skipping.
    """

    by_band: Mapping[int, BlockRange]
    n_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> BlockSpans:
        """Compute the spans by scanning the ``block_number`` column, ignoring nulls."""
        aggregates = aliased_exprs(
            first="min(block_number)", last="max(block_number)", n_rows="count(*)"
        )
        band_stats = (
            df.filter("block_number IS NOT NULL")
            .groupBy(F.expr(BLOCK_BAND))
            .agg(*aggregates)
            .collect()
        )
        return cls(
            {row[0]: BlockRange(row.first, row.last) for row in band_stats},
            sum(row.n_rows for row in band_stats),
        )

    @classmethod
    def of_bands(cls, bands: Collection[int]) -> BlockSpans:
        """Create spans that fully cover the given bands."""
        return cls(
            {
                band: BlockRange(
                    band * BLOCKS_PER_BAND, (band + 1) * BLOCKS_PER_BAND - 1
                )
                for band in bands
            }
        )

    @property
    def bands(self) -> list[int]:
        """The band numbers in ascending order."""
        return sorted(self.by_band)

    @property
    def n_blocks(self) -> int:
        """An upper bound on the number of blocks that ``select`` can match."""
        return len(self.by_band) * BLOCKS_PER_BAND

    def select(self, df: DataFrame) -> DataFrame:
        """Filter rows to these spans, merging the spans of adjacent bands into one range."""
        lower_bounds = (
            self.by_band[band].first
            for band in self.bands
            if band - 1 not in self.by_band
        )
        upper_bounds = (
            self.by_band[band].last
            for band in self.bands
            if band + 1 not in self.by_band
        )
        return df.filter(
            " OR ".join(
                f"block_number BETWEEN {lower} AND {upper}"
                for lower, upper in zip(lower_bounds, upper_bounds)
            )
            or "false"
        )


class BlockJoin:
    """Joins block timestamps to logs, reusing the shuffle that deduplicates redelivered logs.

    A small blocks table is broadcast. Otherwise the logs are partitioned by block, which also co-locates duplicates,
    so one partitioning serves both steps. Logs with a null or skewed block number are salted (the ``_lane`` column).
    The logs are repartitioned in both cases, because the preceding pool join can leave all logs of a hot pool in
    a single task.

    Args:
        n_blocks: An upper bound on the row count of ``blocks``.
        n_logs: The estimated log count, which determines the number of partitions.
        keys: The partition columns to use if the blocks are broadcast. Duplicates must have equal values in them.
    """

    def __init__(
        self,
        logs: DataFrame,
        blocks: DataFrame,
        n_blocks: int,
        n_logs: int = 0,
        keys: Sequence[str] = _BLOCK_LOG_KEY,
    ) -> None:
        spark = logs.sparkSession
        self._blocks = blocks
        self._n_logs = n_logs
        self._keys = keys
        self._is_broadcast = can_broadcast_blocks(spark, n_blocks)
        needs_skew_check = not (self._is_broadcast or logs.isStreaming)
        skewed_groups = needs_skew_check and find_skewed_groups(
            logs, ["block_number"], MAX_WINDOW_ROWS.of(spark)
        )
        self._n_lanes = (
            f"if({skewed_groups.condition}, {skewed_groups.partitions}, 1)"
            if skewed_groups
            else "1"
        )

    def with_pool(self, logs: DataFrame, pools: DataFrame, how: str) -> DataFrame:
        """Join each log to its pool's columns. Call this before ``deal``."""
        return with_pool(logs, pools, how)

    def deal(self, logs: DataFrame) -> DataFrame:
        """Repartition the logs for ``with_time``. Intermediate steps must preserve any columns this adds."""
        if self._is_broadcast:
            return repartition_by_hash(logs, self._n_logs, *self._keys)
        salt_sql = f"pmod(hash(tx_hash, log_index), if(block_number IS NULL, {2**31 - 1}, {self._n_lanes}))"
        return repartition_by_hash(
            logs.withColumn("_lane", F.expr(salt_sql)),
            self._n_logs,
            "block_number",
            "_lane",
        )

    def with_matches(self, logs: DataFrame, other_df: DataFrame) -> DataFrame:
        """Left-join logs partitioned by ``deal`` to the rows of ``other_df`` for the same log and pool.

        With ``CO_PARTITION_CONF`` applied, this join does not reshuffle the logs either.
        """
        join_keys = (
            ["block_number", *LOG_KEY]
            if self._is_broadcast
            else ["block_number", "_lane", *LOG_KEY]
        )
        return logs.join(self.deal(other_df.drop("pool_address")), join_keys, "left")

    def with_time(self, logs: DataFrame, how: str = "left") -> DataFrame:
        """Add ``block_ts`` to logs partitioned by ``deal``."""
        if self._is_broadcast:
            return logs.join(F.broadcast(self._blocks), "block_number", how)
        replicated_blocks = self._blocks.withColumn(
            "_lane", F.expr(f"explode(sequence(0, {self._n_lanes} - 1))")
        )
        return logs.join(replicated_blocks, ["block_number", "_lane"], how).drop(
            "_lane"
        )


class PoolJoin(BlockJoin):
    """A join strategy for when the blocks can be broadcast but the pools cannot. Only the pool join shuffles the logs.

    Logs are partitioned by pool, which also co-locates duplicates. A hot pool is salted in proportion to its log
    count and its row is replicated for each salt, so task size is independent of both log volume and pool skew.

    Args:
        n_rows: The estimated row count of the logs or the pools, whichever is larger.
    """

    def __init__(self, logs: DataFrame, blocks: DataFrame, n_rows: int) -> None:
        super().__init__(logs, blocks, 0, n_rows)
        rows_per_salt = max(MAX_TASK_ROWS.of(logs.sparkSession) // _SALTS_PER_TASK, 1)
        hot_pools = (
            logs.groupBy(F.xxhash64(F.lower("address")).alias("_busy"))
            .count()
            .filter(f"count > {rows_per_salt}")
        )
        self._busy = prepare_lookup_table(
            hot_pools.selectExpr(
                "_busy", f"int(ceil(count / {rows_per_salt})) AS _n_lanes"
            )
        )

    def with_pool(self, logs: DataFrame, pools: DataFrame, how: str) -> DataFrame:
        replicated_pools = self._with_lane(
            pools, "explode(sequence(0, coalesce(_n_lanes, 1) - 1))"
        )
        return self._in_lanes(logs).join(
            replicated_pools.hint("shuffle_hash"), list(_SALTED_POOL_KEY), how
        )

    def deal(self, logs: DataFrame) -> DataFrame:
        return logs

    def with_matches(self, logs: DataFrame, other_df: DataFrame) -> DataFrame:
        return logs.join(
            self._in_lanes(other_df), [*_BLOCK_LOG_KEY, *_SALTED_POOL_KEY], "left"
        )

    def with_time(self, logs: DataFrame, how: str = "left") -> DataFrame:
        return super().with_time(logs.drop("_lane"), how)

    def _in_lanes(self, logs: DataFrame) -> DataFrame:
        salted_logs = self._with_lane(
            logs, "pmod(hash(block_number, log_index), coalesce(_n_lanes, 1))"
        )
        return repartition_by_hash(salted_logs, self._n_logs, *_SALTED_POOL_KEY)

    def _with_lane(self, df: DataFrame, salt_sql: str) -> DataFrame:
        salt_counts_df = df.join(
            self._busy, F.expr("xxhash64(pool_address) = _busy"), "left"
        )
        return salt_counts_df.withColumn("_lane", F.expr(salt_sql)).drop(
            "_busy", "_n_lanes"
        )


def can_broadcast_blocks(spark: SparkSession, n_blocks: int) -> bool:
    """Return whether the timestamps of ``n_blocks`` blocks fit within the broadcast size limit."""
    return n_blocks * _BYTES_PER_BLOCK <= MAX_BROADCAST_BYTES.of(spark)


def find_first_blocks_at_or_after(
    blocks: DataFrame, instants: Sequence[times.Instant], time_zone: str = "UTC"
) -> list[int]:
    """Return the first block at or after each of a few instants, or the highest block plus one if there is none.

    The block numbers are collected to the driver so that they can be pushed down to the log scan as literal filters.
    """
    first_block_exprs = [
        f"min(if(unix_seconds(block_ts) >= {times.to_epoch_seconds(instant, time_zone)}, block_number, NULL))"
        for instant in instants
    ]
    (row,) = blocks.selectExpr(
        *(f"coalesce({expr}, max(block_number) + 1, 0)" for expr in first_block_exprs)
    ).collect()
    return list(row)


def block_range(
    blocks: DataFrame, start: times.Instant, end: times.Instant, time_zone: str = "UTC"
) -> BlockRange:
    """Return a period's block range. It ends with the first block at or after ``end``, which may lie past the period."""
    if times.to_epoch_seconds(start, time_zone) > times.to_epoch_seconds(
        end, time_zone
    ):
        raise ValueError(f"the period starts ({start}) after it ends ({end})")
    return BlockRange(*find_first_blocks_at_or_after(blocks, [start, end], time_zone))


def filter_time_range(
    swaps: DataFrame, start: times.Instant, end: times.Instant, time_zone: str = "UTC"
) -> DataFrame:
    """Filter swaps to ``[start, end)``, which avoids a partial bar after the end of the period."""
    start_epoch, end_epoch = (
        times.to_epoch_seconds(bound, time_zone) for bound in (start, end)
    )
    return swaps.filter(
        f"block_ts >= timestamp_seconds({start_epoch}) AND block_ts < timestamp_seconds({end_epoch})"
    )


def with_block_time(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``block_ts``. Rows with no matching block are kept with a null timestamp."""
    return df.join(blocks, "block_number", "left")


def asof_join_next_block(targets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find the first block at or after each ``target_ts``, and the wait until it, for any number of targets.

    This is a forward as-of join: targets and blocks are unioned and scanned in reverse time order, in daily
    slices. A target later than all blocks gets the highest block number plus one and a null timestamp.
    """
    timeline = (
        targets.select("target_ts")
        .distinct()
        .unionByName(blocks, allowMissingColumns=True)
        .selectExpr(
            "*",
            "-unix_seconds(coalesce(target_ts, block_ts)) AS age",
            "target_ts IS NOT NULL AS is_target",
        )
    )
    backfilled = OrderedGroups.sliced_by(
        timeline, [], ["age", "is_target"], f"floor(age / {times.DAY})"
    ).fold(
        next=Last("if(is_target, NULL, struct(block_number, block_ts))"),
        head=Max("block_number", WindowFrame.WHOLE),
    )
    return backfilled.rows.filter(F.col("is_target")).select(
        "target_ts",
        *aliased_exprs(
            block_number="coalesce(next.block_number, head + 1)",
            block_ts="next.block_ts",
            wait_seconds=times.seconds_between("target_ts", "next.block_ts"),
        ),
    )
