"""Stage three for CSV-only inputs: build bars from swap files and append to existing bar files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import times
from swapbars.operators import bars, trades
from swapbars.operators.pools import with_token_fields
from swapbars.operators.rejects import accepted
from swapbars.plans.calculation import CalculationReport, calculate_bars
from swapbars.plans.stores import BarSpec, Stores
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.ordered import OrderedGroups, Sum, first_per_group
from swapbars.scale.scratch import scratch_scope, stage, stage_and_measure
from swapbars.schemas import PAIR_KEY, SERIES_KEY
from swapbars.sources import swap_files
from swapbars.sources.bar_files import FILE_KEY, BarFolder, with_file_key
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MISSING_TIME_REASON = "if(block_ts IS NULL, 'no_time', NULL)"


def convert_exported_files(
    warehouse: Warehouse, stores: Stores, folder: str, spec: BarSpec
) -> CalculationReport:
    """Upsert bars from the output of ``write_swap_files``, taking each file's series from its folder path."""
    lines = swap_files.parse_exported_lines(
        swap_files.read_exported_lines(warehouse.spark, folder),
        warehouse.table("protocols"),
    )
    return _convert_lines_to_bars(
        warehouse,
        stores,
        lines.withColumn("label_fault", F.lit(None).cast("string")),
        spec,
    )


def convert_labelled_files(
    warehouse: Warehouse, stores: Stores, path: str, index: DataFrame, spec: BarSpec
) -> CalculationReport:
    """Upsert bars from files named by DEX and token labels, looking up each file's series in the pool index."""
    parsed = swap_files.parse_lines(
        swap_files.read_lines(warehouse.spark, path), warehouse.table("protocols")
    )
    return _convert_lines_to_bars(
        warehouse, stores, swap_files.with_labelled_pair(parsed, index), spec
    )


def make_bars_by_label(
    warehouse: Warehouse,
    stores: Stores,
    index: DataFrame,
    interval: times.Interval,
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate ``swap_file_lines`` into bars per file. Every data line is either in one bar or quarantined.

    Counts and digests depend only on the file. A ``status`` other than ``ok`` means that the file's labels match zero
    or multiple pairs in the index, or that a token has no decimals. The affected volumes are null.
    """
    parsed = swap_files.parse_lines(
        warehouse.table("swap_file_lines"), warehouse.table("protocols")
    )
    swaps = _quarantine_invalid_lines(
        warehouse,
        stores,
        swap_files.with_labelled_pair(parsed, index),
        _MISSING_TIME_REASON,
    )
    enriched = trades.with_volumes(
        trades.with_flows(trades.coerce_amounts(swaps.filter("block_ts IS NOT NULL")))
    )
    return bars.make_bars(
        enriched, interval, measures, by=("dex", "pair_label", *PAIR_KEY, "status")
    )


def append_to_bar_files(
    warehouse: Warehouse, files: BarFolder, trades: DataFrame, interval: times.Interval
) -> None:
    """Append the trades' gap-filled bars to their files, using the legacy rule of deduplicating by digest.

    A file that receives bars keeps only the first row per digest, so existing bars take precedence and its empty bars
    collapse into one. Other files are not modified. The operation is idempotent.
    """
    with scratch_scope():
        new_bars = stage(
            with_file_key(warehouse.with_symbols(bars.make_bars(trades, interval)))
        )
        existing = join_group_aggregates(
            files.read(), new_bars.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
        )
        combined = existing.unionByName(
            _deduplicate_bars(bars.fill_gaps(new_bars, interval)),
            allowMissingColumns=True,
        )
        order_by = ["is_new", "old_no", *SERIES_KEY, "start_ts"]
        flagged = combined.withColumn(
            "is_new", F.col("bar_no").isNull()
        ).withColumnRenamed("bar_no", "old_no")
        deduplicated = first_per_group(flagged, ["digest", *FILE_KEY], order_by)
        files.write(
            OrderedGroups.of(deduplicated, FILE_KEY, order_by)
            .fold(bar_no=Sum("1"))
            .rows
        )


def _deduplicate_bars(filled_bars: DataFrame) -> DataFrame:
    """Keep the earliest of bars that differ only in time. The many empty bars collapse map-side, without a sort."""
    time_cols = ("start_ts", "end_ts")
    return filled_bars.groupBy(*filled_bars.drop(*time_cols).columns).agg(
        *(F.min(name).alias(name) for name in time_cols)
    )


def _convert_lines_to_bars(
    warehouse: Warehouse, stores: Stores, lines: DataFrame, spec: BarSpec
) -> CalculationReport:
    with scratch_scope():
        swaps = _quarantine_invalid_lines(
            warehouse,
            stores,
            lines,
            f"coalesce(nullif(status, 'ok'), {_MISSING_TIME_REASON})",
        )
        masked_swaps = swaps.withColumn(
            "layout", F.expr("if(label_fault IS NULL, layout, NULL)")
        )
        return calculate_bars(warehouse, stores, spec, masked_swaps)


def _quarantine_invalid_lines(
    warehouse: Warehouse, stores: Stores, lines: DataFrame, reason_sql: str
) -> DataFrame:
    """Quarantine lines that are malformed or have a non-null ``reason_sql``, and return all well-formed lines."""
    status = (
        "coalesce(label_fault, if(decimals0 + decimals1 IS NULL, 'no_decimals', 'ok'))"
    )
    enriched = with_token_fields(
        lines, warehouse.table("tokens"), "decimals"
    ).withColumn("status", F.expr(status))
    reason = F.expr(f"coalesce(reject_reason, {reason_sql})")
    # Only quarantined lines need the raw record, and bars do not use the sender, recipient or pool state.
    pruned = enriched.withColumn("record", F.when(reason.isNotNull(), F.col("record")))
    staged, n_lines = stage_and_measure(
        pruned.drop("sender", "recipient", "sqrt_price_x96", "liquidity", "tick"),
        "count(*)",
    )
    validated = staged.withColumn("reject_reason", reason)
    log.info(
        "read %d lines and newly quarantined %d",
        n_lines,
        stores.set_aside({"swap_files": validated}),
    )
    return accepted(staged).withColumn("position", F.expr("struct(block_ts, line_id)"))
