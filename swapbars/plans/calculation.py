"""Stage three: aggregate stored swaps into bars and upsert them into the bar store."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, times
from swapbars.operators import bars
from swapbars.operators.trades import (
    ALL_AMOUNT_COLUMNS,
    coerce_amounts,
    count_invalid_amounts_sql,
    with_flows,
    with_volumes,
)
from swapbars.plans.extraction import ExtractionResult
from swapbars.plans.stores import FIRST_DAY, BarSpec, Stores
from swapbars.plans.tracking import UpdateReport, process_pending_swaps
from swapbars.scale.crowding import SkewProfile, profile_skew
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.scratch import scratch_scope, stage
from swapbars.schemas import SERIES_KEY
from swapbars.session import MAX_LIST_ROWS, MAX_TASK_ROWS
from swapbars.sources.tables import SnapshotTable
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BAR_KEY = ["start_ts", *SERIES_KEY]
_EXTENTS_SCHEMA = "dex STRING, token0 STRING, token1 STRING, stored_from TIMESTAMP, stored_to TIMESTAMP"
_SWAP_OUTCOME = """CASE WHEN layout IS NULL THEN 'unknown_pool'
                WHEN block_ts IS NULL THEN 'without_time'
                WHEN decimals0 IS NULL OR decimals1 IS NULL THEN 'without_decimals'
                ELSE 'swaps_in_bars'
           END"""
_IS_TRADE = "layout IS NOT NULL AND block_ts IS NOT NULL AND decimals0 IS NOT NULL AND decimals1 IS NOT NULL"


@dataclass(frozen=True)
class CalculationReport:
    """Counts of stored swaps by outcome. An excluded swap is counted under the first reason that applies."""

    swaps_in_bars: int
    unknown_pool: int
    without_time: int
    without_decimals: int
    bad_amounts: int


def calculate_bars(
    warehouse: Warehouse, stores: Stores, spec: BarSpec, swaps: DataFrame | None = None
) -> CalculationReport:
    """Aggregate stored swaps into bars and upsert them. A missing bar store is treated as empty.

    The first pass scans the key columns to count excluded swaps and detect skewed buckets. Only the second pass reads
    amounts: it builds the bars and counts non-integer amounts, which are treated as 0.

    Args:
        swaps: Swaps with series key, ``layout``, decimals and ``position``. Defaults to ``warehouse.stored_swaps``.
    """
    if swaps is None:
        swaps = warehouse.stored_swaps(
            warehouse.known_pools(with_tokens=True), keep_others=True
        )
    outcomes = ("swaps_in_bars", "unknown_pool", "without_time", "without_decimals")
    outcome_exprs = {name: f"if({_SWAP_OUTCOME} = '{name}', 1, 0)" for name in outcomes}
    observation = Observation()
    coerced = coerce_amounts(swaps, fallback="NULL")
    invalid_count = F.expr(
        f"coalesce(sum({count_invalid_amounts_sql('{} IS NOT NULL'.format)}), 0) AS bad_amounts"
    )
    with scratch_scope():
        updater = BarUpdater(warehouse, stores, spec, swaps.filter(_IS_TRADE))
        skew_profile = profile_skew(
            updater.on_grid(swaps),
            BAR_KEY,
            MAX_LIST_ROWS.of(stores.spark),
            _IS_TRADE,
            **outcome_exprs,
        )
        # Spark rescans for skewed buckets and may prune the scan if no bar needs it. Both cases need a separate count.
        is_scanned_once = (
            skew_profile.crowd is None and skew_profile.totals["swaps_in_bars"] > 0
        )
        observed = (
            coerced.observe(observation, invalid_count) if is_scanned_once else coerced
        )
        trades = with_volumes(
            with_flows(observed.filter(_IS_TRADE).fillna("0", list(ALL_AMOUNT_COLUMNS)))
        )
        updater.save(updater.summarize(updater.on_grid(trades), skew_profile))
    amount_metrics = (
        observation.get
        if is_scanned_once
        else coerced.agg(invalid_count).first().asDict()
    )
    report = CalculationReport(**skew_profile.totals, **amount_metrics)
    log.info("%s", report)
    return report


def rebuild_bars(warehouse: Warehouse, stores: Stores, spec: BarSpec) -> UpdateReport:
    """Recompute bars from the entire swap store and upsert them. Required after correcting a token's decimals."""
    return _update_bars(warehouse, stores, spec, None, from_scratch=True)


def refresh_bars(
    warehouse: Warehouse,
    stores: Stores,
    spec: BarSpec,
    extracted: ExtractionResult | None = None,
) -> UpdateReport:
    """Incrementally update the bars from the swap store, regardless of which jobs appended to it.

    Each bucket with a new trade is recomputed from all its stored swaps, and only swaps near those buckets are read.
    A swap that lacked its timestamp or decimals counts as new once they are available. Passing the latest extraction
    does not change the result, but avoids rereading its swaps.
    """
    return _update_bars(warehouse, stores, spec, extracted, from_scratch=False)


def _update_bars(
    warehouse: Warehouse,
    stores: Stores,
    spec: BarSpec,
    extracted: ExtractionResult | None,
    from_scratch: bool,
) -> UpdateReport:
    def recompute_buckets(swaps: DataFrame, hours: Collection[int] | None) -> int:
        updater = BarUpdater(warehouse, stores, spec, warehouse.as_trades(swaps))
        return updater.save(updater.remake(updater.trades, hours))

    table = stores.bars(spec)
    pools = warehouse.scaled_pools()
    report = process_pending_swaps(
        warehouse, stores, table, pools, recompute_buckets, extracted, from_scratch
    )
    log.info("%s: %s", spec.folder, report)
    return report


class BarUpdater:
    """Aggregates new ``trades`` and upserts the resulting bars into the store for one bar spec."""

    def __init__(
        self, warehouse: Warehouse, stores: Stores, spec: BarSpec, trades: DataFrame
    ) -> None:
        self._warehouse = warehouse
        self._stores = stores
        self._spec = spec
        self._store = stores.bars(spec)
        self._kept_extents = SnapshotTable(
            stores.spark, f"{self._store.path}/_extents", _EXTENTS_SCHEMA
        )
        self._origins = (
            self._first_midnights(trades) if spec.origin == FIRST_DAY else None
        )
        self.trades = self.on_grid(trades)

    def on_grid(self, df: DataFrame) -> DataFrame:
        """Add ``start_ts`` to rows of the trades' series, preserving the bucket alignment of any stored bars."""
        if self._origins is None:
            return bars.with_bucket_start(
                df, self._spec.interval, str(self._spec.offset)
            )
        return bars.with_bucket_start(
            df.join(self._origins, list(SERIES_KEY), "left"),
            self._spec.interval,
            "origin",
        )

    def summarize(
        self, trades: DataFrame, skew_profile: SkewProfile | None = None
    ) -> DataFrame:
        """Aggregate complete buckets of trades into bar measures."""
        return bars.summarize(trades, BAR_KEY, self._spec.measures, skew_profile)

    def remake(self, trades: DataFrame, hours: Collection[int] | None) -> DataFrame:
        """Recompute the buckets containing these stored trades. Without ``hours``, they must form complete buckets."""
        is_small_store = self._stores.swaps.noted("rows") <= MAX_LIST_ROWS.of(
            self._stores.spark
        )
        if hours is not None:
            affected_buckets = prepare_lookup_table(trades.select(*BAR_KEY).distinct())
            candidate_swaps = self._stores.swaps_in(
                self._warehouse, affected_buckets, hours, self._spec.seconds
            )
            trades = self.on_grid(self._warehouse.as_trades(candidate_swaps)).join(
                affected_buckets, BAR_KEY, "left_semi"
            )
        return self.summarize(trades, SkewProfile(None, {}) if is_small_store else None)

    def describe(self, buckets: DataFrame) -> DataFrame:
        """Add the bucket end and token symbols to match the bar store's schema."""
        return self._warehouse.with_symbols(
            bars.with_bucket_end(buckets, self._spec.interval)
        )

    def save(self, buckets: DataFrame) -> int:
        """Upsert the aggregated buckets as bars, plus empty bars if the spec enables gap filling."""
        new_bars = self.describe(buckets)
        spec = self._spec
        if not self._store.exists():
            return self._store.upsert(
                bars.fill_gaps(new_bars, spec.interval) if spec.fill_gaps else new_bars,
                spec.fill_gaps,
            )
        if not spec.fill_gaps and spec.origin != FIRST_DAY:
            return self._store.upsert(new_bars)
        new_bars = stage(new_bars)
        extents = self._extents()
        n_written = (
            self._upsert_without_gaps(new_bars, extents)
            if spec.fill_gaps
            else self._store.upsert(new_bars)
        )
        stored_bounds = extents.selectExpr(
            *SERIES_KEY, "explode(array(stored_from, stored_to)) AS start_ts"
        )
        self._keep_extents(stored_bounds.unionByName(new_bars.select(*BAR_KEY)))
        return n_written

    def _upsert_without_gaps(self, new_bars: DataFrame, extents: DataFrame) -> int:
        """Upsert new bars, plus empty bars that fill the gaps between them and their series' contiguous stored range."""
        spec = self._spec
        boundaries = _get_gap_boundaries(new_bars, extents)
        group_cols = (*SERIES_KEY, "is_later")
        empty_bars = bars.make_empty_bars(
            boundaries.distinct(), spec.interval, spec.measures, group_cols
        ).drop("is_later")
        spans = boundaries.groupBy(*group_cols).agg(
            *aliased_exprs(span=times.seconds_between("min(start_ts)", "max(start_ts)"))
        )
        (total_seconds,) = spans.selectExpr("coalesce(sum(span), 0)").first()
        if total_seconds // spec.seconds <= MAX_TASK_ROWS.of(self._stores.spark):
            return self._store.upsert(new_bars.unionByName(empty_bars))
        # Empty bars are already spread evenly by day. They are tiny, so a size-based rebalance would put a whole day in one task.
        return self._store.upsert(
            self._store.place(new_bars).unionByName(empty_bars), is_placed=True
        )

    def _first_midnights(self, trades: DataFrame) -> DataFrame:
        first_days = trades.groupBy(*SERIES_KEY).agg(
            *aliased_exprs(midnight=times.bucket_start("min(block_ts)", times.DAY))
        )
        joined = first_days.join(self._extents(), list(SERIES_KEY), "left")
        return prepare_lookup_table(
            joined.selectExpr(
                *SERIES_KEY, "unix_seconds(coalesce(stored_from, midnight)) AS origin"
            )
        )

    def _extents(self) -> DataFrame:
        """Return each series' first and last stored ``start_ts``. Scans the bars only if the extents table is stale."""
        if self._kept_extents.noted("bar_rows") != self._store.noted("rows"):
            self._keep_extents(self._store.read_batches())
        return self._kept_extents.read()

    def _keep_extents(self, df: DataFrame) -> None:
        extents = df.groupBy(*SERIES_KEY).agg(
            *aliased_exprs(stored_from="min(start_ts)", stored_to="max(start_ts)")
        )
        self._kept_extents.replace(
            extents, is_placed=True, bar_rows=self._store.noted("rows")
        )


def _get_gap_boundaries(new_bars: DataFrame, extents: DataFrame) -> DataFrame:
    """Return the buckets that bound gaps: new bars outside their series' stored range, and that range's nearest end."""
    joined = new_bars.join(extents, list(SERIES_KEY), "left").withColumn(
        "is_later", F.expr("start_ts > stored_to")
    )
    out_of_range = joined.filter(
        "(start_ts BETWEEN stored_from AND stored_to) IS NOT TRUE"
    )
    boundaries_sql = (
        "explode(array_compact(array(start_ts, if(is_later, stored_to, stored_from))))"
    )
    return out_of_range.select(
        *SERIES_KEY,
        "symbol0",
        "symbol1",
        "is_later",
        *aliased_exprs(start_ts=boundaries_sql),
    )
