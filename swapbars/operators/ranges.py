"""Interval operations on block ranges per ``address``, stored as inclusive ``from_block, to_block`` rows.

All operations work on range endpoints, so their cost does not depend on range length, and none compares all
ranges of an address pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs
from swapbars.scale.ordered import WindowFrame, Last, OrderedGroups, Sum

RANGE_COLUMNS = ("address", "from_block", "to_block")
RANGE_SCHEMA = "address STRING, from_block BIGINT, to_block BIGINT"


def subtract(requested: DataFrame, covered: DataFrame) -> DataFrame:
    """Return the maximal block ranges that are in ``requested`` but not in ``covered``. Inputs may overlap or repeat."""
    combined = requested.selectExpr(*RANGE_COLUMNS, "false AS is_served").union(
        covered.selectExpr(*RANGE_COLUMNS, "true")
    )
    endpoints = (
        combined.selectExpr(
            "address",
            "is_served",
            "stack(2, from_block, 1, to_block + 1, -1) AS (edge, step)",
        )
        .groupBy("address", "edge")
        .agg(
            *aliased_exprs(
                wanted_step="sum(if(is_served, 0, step))",
                served_step="sum(if(is_served, step, 0))",
            )
        )
    )
    is_gap_after = "(wanted > 0 AND served = 0)"
    is_gap_before = "(wanted - wanted_step > 0 AND served - served_step = 0)"
    transitions = (
        OrderedGroups.of(endpoints, ["address"], ["edge"])
        .fold(wanted=Sum("wanted_step"), served=Sum("served_step"))
        .transform(lambda df: df.filter(f"{is_gap_after} != {is_gap_before}"))
        .fold(from_block=Last("edge", WindowFrame.BEFORE))
    )
    return transitions.rows.filter(is_gap_before).selectExpr(
        "address", "from_block", "edge - 1 AS to_block"
    )


def count_rows_in_ranges(
    ranges: DataFrame, df: DataFrame, **conditions: str
) -> DataFrame:
    """Add one count per condition of the rows within each range, by address and block. Ranges must not overlap."""
    count_aggs = aliased_exprs(
        **{name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    block_counts = (
        df.groupBy("address", F.col("block_number").alias("from_block"))
        .agg(*count_aggs)
        .dropna()
    )
    combined = ranges.selectExpr(*RANGE_COLUMNS, "false AS is_point").unionByName(
        block_counts.withColumn("is_point", F.lit(True)), allowMissingColumns=True
    )
    last_range = Last("if(is_point, NULL, struct(from_block, to_block))")
    forward_filled = (
        OrderedGroups.of(combined, ["address"], ["from_block", "is_point"])
        .fold(run=last_range)
        .rows
    )
    grouped_by_range = forward_filled.filter(
        "is_point AND from_block <= run.to_block"
    ).groupBy("address", "run.from_block")
    totals = grouped_by_range.agg(
        *aliased_exprs(**{name: f"sum({name})" for name in conditions})
    )
    return ranges.join(totals, ["address", "from_block"], "left").fillna(
        0, list(conditions)
    )


def find_contained_ranges(ranges: DataFrame, order_col: str) -> DataFrame:
    """Return rows whose range equals or lies within that of a row with the same address and a lower ``order_col``.

    Uses a binned range join. A range overlaps at most two bins of the smallest power-of-two size that is at least its
    length, so each row is compared only with the ranges that overlap its own bin at each bin size.
    """
    earliest_ranges = (
        ranges.groupBy(*RANGE_COLUMNS)
        .agg(F.min(order_col))
        .toDF("of_address", "first", "last", "since")
    )
    sized_ranges = earliest_ranges.withColumn(
        "bits", F.expr("length(bin(last - first))")
    )
    binned_ranges = sized_ranges.withColumn(
        "cell",
        F.expr("explode(sequence(shiftright(first, bits), shiftright(last, bits)))"),
    )
    bin_size_bits = F.lit(
        [bits for (bits,) in sized_ranges.select("bits").distinct().collect()]
    ).cast("array<int>")
    is_contained = f"""address = of_address AND grid = bits AND shiftright(from_block, grid) = cell
                    AND from_block >= first AND to_block <= last AND {order_col} > since"""
    contained = ranges.select(
        *RANGE_COLUMNS, order_col, F.explode(bin_size_bits).alias("grid")
    ).join(binned_ranges, F.expr(is_contained), "left_semi")
    return ranges.join(contained, [*RANGE_COLUMNS, order_col], "left_semi").select(
        *ranges.columns
    )
