"""Read and write swap CSV files: one per dex and pair, unquoted, in the v2 or v3 layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars import filesystem
from swapbars.functions import addresses, aliased_exprs, columns, times, wide_ints
from swapbars.layouts import BUILT_IN_LAYOUTS, dispatch_by_layout, get_word_column_types
from swapbars.operators.pools import with_protocol
from swapbars.operators.rejects import to_json_sql
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.ordered import OrderedGroups, Sum
from swapbars.scale.scratch import cached
from swapbars.schemas import CHAIN_ORDER, SERIES_KEY
from swapbars.sources import part_files
from swapbars.sources.csv_files import csv_line, csv_writer, limit_listing_parallelism

# Each layout's columns in file order, mapped to the header names that existing readers expect.
HEADERS = {
    "v2": {
        "tx_hash": "transactionHash",
        "amount0_in": "amount0In",
        "amount1_in": "amount1In",
        "amount0_out": "amount0Out",
        "amount1_out": "amount1Out",
        "sender": "sender",
        "recipient": "to",
        "block_ts": "timestamp",
    },
    "v3": {
        "tx_hash": "transactionHash",
        "amount0": "amount0",
        "amount1": "amount1",
        "sqrt_price_x96": "sqrtPriceX96",
        "liquidity": "liquidity",
        "tick": "tick",
        "block_ts": "timestamp",
    },
}
_CELL_NAMES = tuple(
    dict.fromkeys(name for header in HEADERS.values() for name in header)
)
_NUMBER_TYPES = get_word_column_types(BUILT_IN_LAYOUTS)
_HEADER_PREFIX = "transactionHash,"
_IS_DATA_LINE = f"line_text != '' AND NOT startswith(line_text, '{_HEADER_PREFIX}')"
_SERIES_FOLDER = r"r'(?s)\Aseries=(.*)-(0x[0-9a-f]{40})-(0x[0-9a-f]{40})\z'"


def write_swap_files(swaps: DataFrame, path: str) -> None:
    """Write decoded swaps in chain order, partitioned by series as ``series=<dex>-<token0>-<token1>``.

    A large series is split into consecutive part files, each with a header, that are written by different tasks.
    """
    # The files store full 32-byte topics. Newly decoded swaps still have them; stored swaps only have the addresses.
    topics = {
        party: (
            f"{party}_word"
            if f"{party}_word" in swaps.columns
            else addresses.to_word(party)
        )
        for party in ("sender", "recipient")
    }
    formatted = swaps.withColumns(
        columns(series="concat_ws('-', dex, token0, token1)", **topics)
    )
    if part_files.is_mounted(swaps.sparkSession, path):
        header_sql = dispatch_by_layout(
            BUILT_IN_LAYOUTS,
            lambda layout: repr(",".join(HEADERS[layout.name].values())),
        )
        text = F.coalesce(
            *(
                F.when(F.col("layout") == layout, csv_line(header))
                for layout, header in HEADERS.items()
            )
        )
        lines = formatted.filter(F.col("layout").isin(list(HEADERS))).withColumns(
            {"header": F.expr(header_sql), "text": text}
        )
        part_files.write(lines, path, "series", CHAIN_ORDER)
        return
    with cached(
        formatted.select("layout", "series", "block_number", "log_index", *_CELL_NAMES)
    ) as df:
        sort_cols = ("series", "block_number", "log_index", "tx_hash")
        for index, (layout, header) in enumerate(HEADERS.items()):
            ordered = (
                df.filter(F.col("layout") == layout)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
            renamed = ordered.select("series", *header).toDF("series", *header.values())
            csv_writer(renamed).partitionBy("series").mode(
                "append" if index else "errorifexists"
            ).save(path)


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by ``write_swap_files``, numbered from 1 per series in file order."""
    series = _unescape_sql("folder")
    key_exprs = {
        name: f"regexp_extract({series}, {_SERIES_FOLDER}, {group})"
        for group, name in enumerate(SERIES_KEY, 1)
    }
    if part_files.is_mounted(spark, path) and filesystem.exists(spark, path):
        files = part_files.list_files(spark, path).withColumn(
            "folder", F.expr("split_part(file_path, '/', -2)")
        )
        return part_files.read_lines(
            files.withColumns(columns(**key_exprs)), "folder", _HEADER_PREFIX
        )
    with limit_listing_parallelism(spark):
        raw_lines = spark.read.option("recursiveFileLookup", "true").text(path)
    # Directory names are escaped twice: once by the writer, and again as part of the file URL.
    lines = _with_split_position(
        raw_lines,
        _unescape_sql("split_part(_metadata.file_path, '/', -2)") + " AS folder",
    ).filter(_IS_DATA_LINE)
    return _with_line_numbers(lines, ["folder"], "line_no").select(
        *aliased_exprs(**key_exprs), "line_no", "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of files named ``<dex>-<label>-<label>.csv``, adding a ``line_id`` that preserves file order.

    Line order is the only record of swap order in these files, and digests depend on it.
    """
    lines = _with_split_position(
        spark.read.text(path), f"{_unescape_sql('_metadata.file_name')} AS file_name"
    )
    return _with_line_numbers(lines, [], "line_id").select(
        "line_id", "file_name", "line_text"
    )


def parse_lines(lines: DataFrame, protocols: DataFrame) -> DataFrame:
    """Parse lines of either layout into typed swaps, deriving ``dex`` and ``pair_label`` from the file name.

    Headers and empty lines are skipped. A malformed line gets a ``reject_reason`` and its raw ``record``.
    In a valid line, a numeric field that is not an integer becomes null.
    """
    with_keys = lines.withColumns(
        columns(
            record=to_json_sql(lines.columns),
            dex="substring_index(file_name, '-', 1)",
            pair_label=r"regexp_extract(file_name, r'(?s)-(.*)\.csv\z', 1)",
        )
    )
    return _parse_swap_lines(with_keys, protocols, "dex", "pair_label")


def parse_exported_lines(lines: DataFrame, protocols: DataFrame) -> DataFrame:
    """Like ``parse_lines``, but for the output of ``read_exported_lines``, which already has the series key."""
    with_ids = lines.withColumns(
        columns(record=to_json_sql(lines.columns), line_id="line_no")
    )
    return _parse_swap_lines(with_ids, protocols, *SERIES_KEY)


def is_exported(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``series=*`` partitions written by ``write_swap_files``."""
    return bool(filesystem.glob(spark, f"{path}/series=*"))


def with_labelled_pair(parsed: DataFrame, pool_index: DataFrame) -> DataFrame:
    """Add ``token0`` and ``token1`` by looking up each line's dex and pair label in the pool index.

    Labels are not unique. If they match no pair or several, the tokens are null and ``label_fault`` gives the reason.
    """
    pair = "sort_array(array(token_a, token_b))"
    by_label = pool_index.groupBy(
        "dex", F.expr("concat(token_a_name, '-', token_b_name) AS pair_label")
    )
    pair_lookup = by_label.agg(
        *aliased_exprs(lowest=f"min({pair})", highest=f"max({pair})")
    )
    resolved_cols = columns(
        **{
            f"token{side}": f"if(lowest = highest, lowest[{side}], NULL)"
            for side in "01"
        },
        label_fault="CASE WHEN lowest IS NULL THEN 'unknown_label' WHEN lowest != highest THEN 'ambiguous_label' END",
    )
    return (
        join_group_aggregates(parsed, pair_lookup, ["dex", "pair_label"], "left")
        .withColumns(resolved_cols)
        .drop("lowest", "highest")
    )


def _parse_swap_lines(lines: DataFrame, protocols: DataFrame, *keys: str) -> DataFrame:
    strip_cr_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    data_lines = lines.withColumn("line_text", F.expr(strip_cr_sql)).filter(
        _IS_DATA_LINE
    )
    split_lines = with_protocol(data_lines, protocols).withColumn(
        "cells", F.expr("explode(array(split(line_text, ',')))")
    )
    raw_fields = split_lines.withColumns(
        columns(**{name: _cell_sql(name) for name in _CELL_NAMES})
    )
    reason = rf"""CASE WHEN layout IS NULL THEN 'unknown_dex'
                       WHEN size(cells) != {dispatch_by_layout(BUILT_IN_LAYOUTS, lambda layout: str(len(HEADERS[layout.name])))}
                            THEN 'bad_field_count'
                       WHEN tx_hash NOT RLIKE r'\A(0x)?[0-9a-f]{{64}}\z' THEN 'bad_hash'
                       WHEN block_ts != '' AND {times.parse_utc("block_ts")} IS NULL THEN 'bad_time'
                  END"""
    parse_exprs = {
        "tx_hash": addresses.strip_hex_prefix("tx_hash"),
        "block_ts": times.parse_utc("block_ts"),
        **{
            name: f"try_cast({wide_ints.integer_or_default(name, 'NULL')} AS {dtype})"
            for name, dtype in _NUMBER_TYPES.items()
        },
        "sender": "sender",
        "recipient": "recipient",
    }
    value_cols = aliased_exprs(
        **{
            name: f"if(reject_reason IS NULL, {sql}, NULL)"
            for name, sql in parse_exprs.items()
        }
    )
    validated = raw_fields.withColumn("reject_reason", F.expr(reason))
    return validated.select(
        "line_id", *keys, "layout", *value_cols, "reject_reason", "record"
    )


def _cell_sql(name: str) -> str:
    sql_by_layout = {
        layout: f"get(cells, {list(header).index(name)})"
        for layout, header in HEADERS.items()
        if name in header
    }
    return dispatch_by_layout(
        BUILT_IN_LAYOUTS, lambda layout: sql_by_layout.get(layout.name)
    )


def _unescape_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _with_split_position(raw_lines: DataFrame, key_sql: str) -> DataFrame:
    """Tag each line with its input file split and an ID that increases monotonically within that split."""
    split = "struct(length(_metadata.file_path) AS size, _metadata.file_path, _metadata.file_block_start)"
    return raw_lines.selectExpr(
        key_sql,
        "value AS line_text",
        f"{split} AS split",
        "monotonically_increasing_id() AS place",
    )


def _with_line_numbers(lines: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    return (
        OrderedGroups.sliced_by(lines, keys, ["place"], "split")
        .fold(**{output_col: Sum("1")})
        .rows
    )
