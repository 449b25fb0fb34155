"""Run the full pipeline into a flat folder of CSV files, in the legacy format that existing consumers expect.

The format is lossy: labels and symbols can collide, swaps are deduplicated by hash and bars by digest. The ``full_run``
stores avoid these problems, need no single-task file writes, and quarantine invalid input.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns, times
from swapbars.layouts import BUILT_IN_LAYOUTS, dispatch_by_layout, get_word_column_types
from swapbars.operators import bars
from swapbars.operators.blocks import block_range
from swapbars.operators.decoding import CHAIN_POSITION
from swapbars.plans.pool_index import find_pools, with_request_files
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.scratch import StagingSlot, scratch_scope, stage, stage_and_measure
from swapbars.schemas import CHAIN_ORDER
from swapbars.sources import bar_files, csv_files, swap_files
from swapbars.sources.plain_files import IS_WRITABLE, PlainFiles, as_cell, needs_quotes
from swapbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Existing consumers expect the pool index under this file name.
INDEX_FILE = "search_pooladdr_bypair.csv"

_BAR_HEADER = bar_files.PAIR_FILE_HEADERS["volumes"]
_HASH = swap_files.HEADERS["v2"]["tx_hash"]
_DIGEST = _BAR_HEADER["digest"]
# The only columns, besides the payload words, needed to build a swap's CSV line and its bar.
_SWAP_COLUMNS = (
    *CHAIN_ORDER,
    "block_ts",
    "pool_address",
    "dex",
    "layout",
    "sender_word",
    "recipient_word",
)


@dataclass(frozen=True)
class FolderUpdateReport:
    """Counts of the rows a run added, plus each invalid ``file_name`` with the ``n_rows`` that could not be written."""

    swaps_added: int
    bars_added: int
    unwritable: DataFrame


def update_folder(
    warehouse: Warehouse,
    *,
    factories_csv: str,
    pairs_csv: str,
    start: times.Instant,
    end: times.Instant,
    folder: str,
    time_zone: str = "UTC",
    interval: times.Interval = "5min",
) -> FolderUpdateReport:
    """Overwrite the folder's pool index, and append the swaps and bars of a period to their files.

    Swaps go to ``<dex>-<label>-<label>.csv``, unless the file already contains their hash. Bars go to
    ``<symbol>-<symbol>-<interval>.csv``, which keeps only the first row per digest. Missing columns are added to files
    with a different schema. Unchanged files are not rewritten, so a run is safe to repeat, even after a failure.
    """
    files = PlainFiles(warehouse.spark, folder)
    report_slot = StagingSlot()
    with scratch_scope():
        index = stage(
            find_pools(with_request_files(warehouse, factories_csv, pairs_csv))
        )
        _write_index(files, index)
        blocks = block_range(warehouse.table("chain_blocks"), start, end, time_zone)
        decoded = warehouse.only_pools(index).only_blocks(blocks).dated_log_swaps()
        swaps = stage(
            decoded.select(*_SWAP_COLUMNS, *get_word_column_types(warehouse.layouts))
        )
        swap_rows = _build_swap_rows(swaps, index)
        bar_rows = stage(_build_bar_rows(warehouse, swaps, interval))
        swaps_added = _append_rows(files, swap_rows, _HASH, is_unique=False)
        bars_added = _append_rows(files, bar_rows, _DIGEST, is_unique=True)
        invalid_names = (
            swap_rows.select("file_name")
            .union(bar_rows.select("file_name"))
            .filter(f"NOT ({IS_WRITABLE})")
        )
        row_counts = invalid_names.groupBy("file_name").agg(
            F.count("*").alias("n_rows")
        )
        unwritable, n_unwritable = stage_and_measure(
            row_counts, "count(*)", report_slot
        )
    log.info(
        "added %d swaps and %d bars; %d file names cannot be written",
        swaps_added,
        bars_added,
        n_unwritable,
    )
    return FolderUpdateReport(swaps_added, bars_added, unwritable)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each swap's ``line_text`` and each bar's digest, start and volumes, by ``file_name`` and ``row_no``."""
    files = PlainFiles(spark, folder)
    column_names = [_HASH, _DIGEST, _BAR_HEADER["start_ts"], "volume0", "volume1"]
    rows = files.read(files.names(spark), column_names).filter("row_no > 0")
    cell_sql = {name: f"cells[{i}]" for i, name in enumerate(column_names)}
    output_cols = aliased_exprs(
        line_text=f"nvl2({cell_sql[_HASH]}, text, NULL)",
        digest=cell_sql[_DIGEST],
        start_ts=times.parse_utc(cell_sql[_BAR_HEADER["start_ts"]]),
        **{
            name: f"try_cast({cell_sql[name]} AS DOUBLE)"
            for name in ("volume0", "volume1")
        },
    )
    return rows.select("file_name", "row_no", *output_cols).dropna(
        "all", subset=["line_text", "digest"]
    )


def _write_index(files: PlainFiles, index: DataFrame) -> None:
    header = csv_files.POOL_INDEX_HEADER
    header_row = index.sparkSession.sql(
        "SELECT false AS is_row, ? AS text", [",".join(header.values())]
    )
    lines = header_row.union(
        index.selectExpr("true", f"concat_ws(',', {', '.join(map(as_cell, header))})")
    )
    files.write(lines.withColumn("file_name", F.lit(INDEX_FILE)), ["is_row", "text"])


def _build_swap_rows(swaps: DataFrame, index: DataFrame) -> DataFrame:
    labels = index.selectExpr(
        "pool_address", f"{_hyphen_join_sql('token_a_name', 'token_b_name')} AS labels"
    ).distinct()
    formatted = swaps.withColumns(
        columns(
            sender="sender_word",
            recipient="recipient_word",
            block_ts=_format_utc_sql("block_ts"),
        )
    )
    fields_sql = dispatch_by_layout(
        BUILT_IN_LAYOUTS,
        lambda layout: _field_array_sql(swap_files.HEADERS[layout.name]),
    )
    header_sql = dispatch_by_layout(
        BUILT_IN_LAYOUTS,
        lambda layout: _header_array_sql(swap_files.HEADERS[layout.name]),
    )
    rows = formatted.join(prepare_lookup_table(labels), "pool_address").filter(
        F.col("layout").isin(list(swap_files.HEADERS))
    )
    return rows.select(
        *aliased_exprs(
            file_name="concat(dex, '-', labels, '.csv')",
            key="tx_hash",
            place=CHAIN_POSITION,
            titles=header_sql,
            fields=fields_sql,
        )
    )


def _build_bar_rows(
    warehouse: Warehouse, swaps: DataFrame, interval: times.Interval
) -> DataFrame:
    """Build bar rows with only the first empty bar per series, as later ones share its digest and would be dropped."""
    sparse_bars = bars.make_bars(warehouse.as_trades(swaps.drop("layout")), interval)
    enriched = warehouse.with_symbols(
        bars.fill_first_gap(sparse_bars, interval)
    ).withColumn("length", F.lit(str(interval)))
    return enriched.withColumns(
        columns(start_ts=_format_utc_sql("start_ts"), end_ts=_format_utc_sql("end_ts"))
    ).select(
        *aliased_exprs(
            file_name=f"concat({_hyphen_join_sql('symbol0', 'symbol1', 'length')}, '.csv')",
            key="digest",
            place="struct(dex, token0, token1, start_ts)",
            titles=_header_array_sql(_BAR_HEADER),
            fields=_field_array_sql(_BAR_HEADER),
        )
    )


def _append_rows(
    files: PlainFiles, rows: DataFrame, key_col: str, is_unique: bool
) -> int:
    """Append rows with columns ``file_name, key, place, titles, fields`` to their files, and return the number added.

    Only the keys of existing rows are shuffled. The task that rewrites a file copies its existing rows directly,
    unless some of them must be dropped or padded with new columns.

    Args:
        key_col: The CSV column used to deduplicate rows within a file. Rows with an empty key are always kept.
        is_unique: Whether to keep only the first row per key. Otherwise only keys already in the file are skipped.
    """
    rows = rows.filter(IS_WRITABLE)
    layouts = rows.select("file_name", "titles").distinct()
    target_files = stage(
        layouts.groupBy("file_name").agg(
            *aliased_exprs(layouts="sort_array(collect_set(titles))")
        )
    )
    is_duplicate = (
        "key IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY key, file_name)"
        if is_unique
        else "false"
    )
    records = files.read(target_files, [key_col]).selectExpr(
        "file_name", "row_no", "n_cells", "header", "cells[0] AS key"
    )
    stored, n_stored = stage_and_measure(
        records.withColumn("is_repeat", F.expr(is_duplicate)), "count(*)"
    )
    file_schemas, n_reshaped = stage_and_measure(
        _resolve_file_schemas(target_files, stored), "count_if(is_reshaped)"
    )

    new_rows = (
        rows.join(stored, ["key", "file_name"], "left_anti") if n_stored else rows
    )
    if is_unique:
        new_rows = new_rows.withColumn(
            "first", F.expr("min(place) OVER (PARTITION BY key, file_name)")
        ).filter("place <=> first")
    mismatched_headers = prepare_lookup_table(
        file_schemas.filter("layouts != array(header)").select("file_name", "header")
    )
    with_header = new_rows.join(mismatched_headers, "file_name", "left")
    is_plain = f"""header IS NULL AND NOT {needs_quotes("array_join(fields, '')")}"""
    aligned_sql = _csv_line_sql(
        "get(fields, int(array_position(titles, name)) - 1)", "coalesce(header, titles)"
    )
    line_sql = f"if({is_plain}, array_join(fields, ',', ''), {aligned_sql})"
    lines, n_added = stage_and_measure(
        with_header.selectExpr("file_name", "place", f"{line_sql} AS text"), "count(*)"
    )

    changed_names = (
        lines.select("file_name")
        .union(stored.filter("is_repeat").select("file_name"))
        .distinct()
    )
    changed_files = file_schemas.join(changed_names, "file_name", "left_semi")
    header_line = aliased_exprs(
        row_no="0L", text=_csv_line_sql("name"), n_carried="if(is_reshaped, 0, n_rows)"
    )
    parts = [changed_files.select("file_name", *header_line)]
    if n_reshaped:
        parts.append(
            stage(
                _align_rows_to_header(
                    files,
                    changed_files.filter("is_reshaped"),
                    stored.filter("is_repeat"),
                )
            )
        )
    for part in parts:
        lines = lines.unionByName(part, allowMissingColumns=True)
    files.write(lines, ["place", "row_no"])
    return n_added


def _resolve_file_schemas(target_files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each file's merged ``header``, current ``n_rows``, and ``is_reshaped`` (a rewrite drops or pads rows)."""
    aggs = aliased_exprs(
        n_rows="max(row_no)", width="min(n_cells)", has_repeats="bool_or(is_repeat)"
    )
    file_stats = (
        stored.groupBy("file_name")
        .agg(*aggs)
        .join(stored.filter("row_no = 0"), "file_name")
    )
    return (
        target_files.join(file_stats, "file_name", "left")
        .withColumn("old", F.nvl("header", F.array()))
        .withColumn(
            "header", F.expr("concat(old, array_except(flatten(layouts), old))")
        )
        .selectExpr(
            "file_name",
            "layouts",
            "header",
            "n_rows",
            "has_repeats OR width < size(header) AS is_reshaped",
        )
    )


def _align_rows_to_header(
    files: PlainFiles, file_schemas: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Read the files' existing rows, drop the duplicates, and pad each row to the width of the new ``header``."""
    rows = (
        files.read(file_schemas)
        .filter("row_no > 0")
        .drop("header")
        .join(duplicates, ["file_name", "row_no"], "left_anti")
    )
    padded_sql = "concat(text, repeat(',', size(header) - n_cells)) AS text"
    return rows.join(file_schemas, "file_name").selectExpr(
        "file_name", "row_no", padded_sql
    )


def _header_array_sql(header: Mapping[str, str]) -> str:
    return f"array({', '.join(map(repr, header.values()))})"


def _field_array_sql(header: Mapping[str, str]) -> str:
    return f"array({', '.join(f'string({name})' for name in header)})"


def _csv_line_sql(value_sql: str, header_sql: str = "header") -> str:
    return f"array_join(transform({header_sql}, name -> {as_cell(value_sql)}), ',')"


def _hyphen_join_sql(*exprs: str) -> str:
    return f"array_join(array({', '.join(exprs)}), '-', '')"


def _format_utc_sql(ts: str) -> str:
    # Spark treats ``to_csv`` as non-nullable, but it returns null for a single null field, failing the next shuffle.
    formatted = f"to_csv(struct({ts}), map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss'))"
    return f"if({ts} IS NULL, NULL, {formatted})"
