"""Queries that run the write jobs and show that repeated, overlapping and resumed runs are safe."""

from __future__ import annotations

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, times
from swapbars.layouts import V2, V3
from swapbars.operators import bars
from swapbars.operators.audits import LATE_AFTER_SECONDS
from swapbars.operators.blocks import (
    block_range,
    find_first_blocks_at_or_after,
    with_block_time,
)
from swapbars.operators.trades import with_trade_date
from swapbars.plans import backfill, calculation, extraction, full_run, older_stores
from swapbars.plans.stores import BarSpec, Stores
from swapbars.queries.common import (
    REPORTING_PERIOD,
    create_temp_stores,
    write_request_files,
)
from swapbars.scale.scratch import cached
from swapbars.schemas import LOG_KEY, SERIES_KEY
from swapbars.sources.warehouse import Warehouse


def factories_to_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline, from the catalog and pair files to gap-filled 5-minute volume bars with digests."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    run_pipeline = partial(
        full_run.run,
        warehouse,
        **write_request_files(warehouse, stores),
        output_folder=stores.folder,
    )
    return run_pipeline(
        start=REPORTING_PERIOD[0], end=REPORTING_PERIOD[1], spec=BarSpec("5min")
    ).bars


def shared_store_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 5-minute and hourly bars from a shared swap store.

    Runs the pipeline once per interval, then a standalone extraction, then the 5-minute run again. Each run's
    bars cover all swaps stored at that point, so only the hourly bars omit the swaps from the standalone extraction.
    """
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    specs = (BarSpec("5min"), BarSpec("1H"))
    run_pipeline = partial(
        full_run.run,
        warehouse,
        **write_request_files(warehouse, stores),
        output_folder=stores.folder,
    )
    run_5min_pipeline = partial(
        run_pipeline, start="2026-03-03 12:00", end="2026-03-04 12:00", spec=specs[0]
    )
    run_5min_pipeline()
    run_pipeline(start="2026-03-04 12:00", end=REPORTING_PERIOD[1], spec=specs[1])
    extraction.extract_swaps(
        warehouse,
        stores,
        REPORTING_PERIOD[0],
        "2026-03-03 12:00",
        pools=stores.pool_index.read(),
    )
    run_5min_pipeline()
    interval_sql = f"{times.seconds_between('start_ts', 'end_ts')} AS interval_seconds"
    all_bars = DataFrame.union(*(stores.bars(spec).read() for spec in specs))
    return all_bars.selectExpr(
        *SERIES_KEY, interval_sql, "start_ts", "end_ts", *bars.VOLUME_MEASURES, "digest"
    )


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute dry-run metrics for the full pipeline, from pool discovery to bar generation."""
    warehouse = Warehouse(spark, sf_dir)
    return full_run.compute_dry_run_metrics(
        warehouse,
        block_range(warehouse.table("chain_blocks"), *REPORTING_PERIOD),
        "5min",
    )


def extract_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract swaps for all pools over a period given in local time and return the swap store."""
    stores = create_temp_stores(spark)
    extraction.extract_swaps(
        Warehouse(spark, sf_dir),
        stores,
        "2026-03-02 08:00",
        "2026-03-06 08:00",
        "UTC+8",
    )
    v2_columns, v3_columns = (
        [word.name for word in layout.words] for layout in (V2, V3)
    )
    return stores.swaps.read().select(
        *LOG_KEY,
        "block_number",
        "block_ts",
        "dex",
        "pool_address",
        *v2_columns,
        "sender",
        "recipient",
        *v3_columns,
    )


def calculate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all stored swaps into gap-filled 5-minute volume bars with digests and return the bar store."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    spec = BarSpec("5min")
    calculation.calculate_bars(warehouse, stores, spec)
    return stores.bars(spec).read()


def mean_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return bars with token1 volume and unweighted mean price for each 5-minute interval with trades."""
    stores = create_temp_stores(spark)
    spec = BarSpec(
        "5min", ("volume1", "mean_price", "digest"), fill_gaps=False, name="priced_bars"
    )
    calculation.calculate_bars(Warehouse(spark, sf_dir), stores, spec)
    return (
        stores.bars(spec)
        .read()
        .withColumnsRenamed({"volume1": "volume", "mean_price": "price"})
    )


def append_overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the swap store after a run, an overlapping backfill and a rerun, with the run that inserted each swap."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    recent_period = ("2026-03-03 12:00", "2026-03-06 00:00")
    backfill_period = ("2026-03-02 00:00", "2026-03-04 12:00")
    for run_no, period in enumerate(
        (recent_period, backfill_period, recent_period), start=1
    ):
        extraction.extract_swaps(warehouse, stores, *period, run_no=run_no)
    return stores.swaps.read().select(
        *LOG_KEY, "dex", "pool_address", "block_number", "block_ts", "run_no"
    )


def append_new_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every swap, flagging whether legacy deduplication by transaction hash alone would store it."""
    warehouse = Warehouse(spark, sf_dir)
    return older_stores.append_by_transaction(
        warehouse, create_temp_stores(spark), warehouse.dated_log_swaps()
    )


def extend_swap_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build daily bars from stored and newly decoded swaps, appending the new ones twice to show idempotency."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    older_stores.initialize_history(warehouse, stores)
    decoded_swaps = warehouse.dated_log_swaps()
    with cached(
        decoded_swaps.select(
            *(name for name in stores.history.columns if name in decoded_swaps.columns)
        )
    ) as swaps:
        older_stores.extend_history(stores, swaps)
        older_stores.extend_history(stores, swaps)
    trades = with_trade_date(older_stores.read_history_trades(warehouse, stores))
    keys = [*SERIES_KEY, "trade_date"]
    volume_columns = ["volume0", "volume1"]
    daily_bars = bars.summarize(
        trades, keys, volume_columns, n_old="count(row_id)", n_new="count(block_number)"
    )
    return daily_bars.select(*keys, "n_old", "n_new", *volume_columns)


def repair_late_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bars from on-time logs, refresh them with late-arriving logs, and return each bar's upsert outcome."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    spec = BarSpec("5min", fill_gaps=False)
    is_late = f"({times.seconds_between('block_ts', 'seen_at')} > {LATE_AFTER_SECONDS})"
    logs = with_block_time(
        warehouse.table("chain_logs"), warehouse.table("chain_blocks")
    )
    for batch in (logs.filter(f"{is_late} IS NOT TRUE"), logs.filter(is_late)):
        with extraction.extraction(
            warehouse.with_tables(chain_logs=batch.drop("block_ts")), stores
        ) as extracted:
            calculation.refresh_bars(warehouse, stores, spec, extracted)

    late_trades = warehouse.as_trades(stores.swaps.read().filter(is_late))
    late_counts = bars.make_bars(
        late_trades, spec.interval, measures=(), n_late="count(*)"
    )
    repaired_bars = (
        stores.bars(spec)
        .read()
        .join(late_counts, [*SERIES_KEY, "start_ts"], "left")
        .fillna(0, ["n_late"])
    )
    outcome_sql = "CASE n_late WHEN 0 THEN 'kept' WHEN n_trades THEN 'inserted' ELSE 'replaced' END"
    output_columns = (
        *SERIES_KEY,
        "start_ts",
        "n_trades",
        "n_late",
        "volume0",
        "volume1",
        "digest",
    )
    return repaired_bars.select(*output_columns, *aliased_exprs(outcome=outcome_sql))


def catch_up_late_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bars after runs with incomplete and then complete metadata, with the number of trades recovered.

    The first run is missing some block timestamps, pools and token decimals.
    """
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    spec = BarSpec("5min", fill_gaps=False)
    incomplete_warehouse = warehouse.with_tables(
        chain_blocks=warehouse.table("chain_blocks").filter(
            "block_ts <= timestamp'2026-03-04 12:00:15Z'"
        ),
        pool_contracts=warehouse.table("pool_contracts").filter(
            "fee IS DISTINCT FROM 10000"
        ),
        tokens=warehouse.table("tokens").filter("decimals IS DISTINCT FROM 9"),
    )

    def extract_and_refresh(source: Warehouse) -> DataFrame:
        with extraction.extraction(source, stores) as extracted:
            calculation.refresh_bars(source, stores, spec, extracted)
        return stores.bars(spec).read()

    initial_counts = extract_and_refresh(incomplete_warehouse).selectExpr(
        *SERIES_KEY, "start_ts", "n_trades AS n_before"
    )
    joined = extract_and_refresh(warehouse).join(
        initial_counts, [*SERIES_KEY, "start_ts"], "left"
    )
    n_recovered_sql = "n_trades - coalesce(n_before, 0) AS n_recovered"
    return joined.selectExpr(
        *SERIES_KEY,
        "start_ts",
        "n_trades",
        n_recovered_sql,
        "volume0",
        "volume1",
        "digest",
    )


def resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt and resume a backfill, then return per-series totals from the swap and bar stores."""
    warehouse = Warehouse(spark, sf_dir)
    stores = create_temp_stores(spark)
    spec = BarSpec("1H", fill_gaps=False)
    ranges = backfill.split_block_ranges(
        find_first_blocks_at_or_after(
            warehouse.table("chain_blocks"), ["2026-03-04 12:00"]
        )
    )
    with closing(
        backfill.iter_backfill_steps(warehouse, stores, spec, ranges)
    ) as steps:
        for step in steps:
            if step == (ranges[-1], backfill.BackfillStep.SWAPS):
                break
    backfill.backfill(warehouse, Stores(spark, stores.folder), spec, ranges)

    swaps = warehouse.with_pools(stores.swaps.read())
    swap_totals = swaps.groupBy(*SERIES_KEY).agg(
        *aliased_exprs(n_swaps="count(*)", last_block="max(block_number)")
    )
    bar_aggs = [
        F.count("*").alias("n_bars"),
        *(F.sum(name).alias(name) for name in bars.VOLUME_MEASURES),
    ]
    return swap_totals.join(
        stores.bars(spec).read().groupBy(*SERIES_KEY).agg(*bar_aggs),
        list(SERIES_KEY),
        "left",
    ).fillna(0)
