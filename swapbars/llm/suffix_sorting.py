"""Distributed suffix array and longest common prefix (LCP) array construction that never materializes a full suffix.

Suffixes start at sampled windows and end with their text run. A segment extends from one sampled window to the end of
the next, or to the end of the run, so a suffix is a chain of segments. Sampling must depend only on a window's bytes.
Identical text is then segmented identically everywhere, and two suffixes are ordered by their first differing segment.

Segments get ids in sorted order. Chains of 16 segments are then sorted by those ids, then chains of 16 chains, until
one chain spans the longest run. This is prefix doubling (Manber and Myers, 1993) with a larger growth factor. The LCP
of adjacent suffixes is computed top-down, by descending into the first mismatching part at each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapbars.llm.frames import materialize, materialize_and_aggregate
from swapbars.llm.suffixes import common_prefix_length
from swapbars.scale.joins import join_group_aggregates, prepare_lookup_table
from swapbars.scale.scratch import StagingSlot

_PARTS_PER_CHAIN = 16


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array and its LCP array.

    Attributes:
        places: The suffix positions, each with the ``rank`` of its suffix. Equal suffixes share a rank.
        prefixes: For each ``rank``, the LCP length in bytes (``common``) with the previous rank.
        size: The number of distinct ranks. Ranks start at 0.
    """

    places: DataFrame
    prefixes: DataFrame
    size: int


def build_suffix_array(segments: DataFrame, window: int) -> SuffixArray:
    """Sort the suffixes that start at the given segments, which have columns ``key, stop, start, step, text``.

    ``key`` and ``stop`` identify a run, and ``step`` is the segment's 0-based index in it. Extra columns are passed
    through to ``places``. Suffixes with different first windows are ordered by window hash and have an LCP of 0.
    """
    staging = StagingSlot()
    hashed, max_step = materialize_and_aggregate(
        segments.withColumn("name", F.xxhash64("text")), "max(step)", staging
    )
    levels = [
        _assign_ordered_ids(
            hashed.select("name", "text"),
            F.xxhash64(F.substring("text", 1, window)),
            "text",
        )
    ]
    positions = _replace_names_with_ids(hashed.drop("text"), levels[-1])
    stride = 1
    while stride <= (max_step or 0):
        chain_window = Window.partitionBy(
            "key", "stop", F.col("step") % stride
        ).orderBy("step")
        lookahead = chain_window.rowsBetween(Window.currentRow, _PARTS_PER_CHAIN - 1)
        chains = (
            positions.withColumn("parts", F.collect_list("number").over(lookahead))
            .withColumn("offsets", F.collect_list("start").over(lookahead))
            .withColumn(
                "offsets", F.transform("offsets", lambda start: start - F.col("start"))
            )
        )
        hashed = materialize(
            chains.drop("number").withColumn("name", F.xxhash64("parts")), staging
        )
        levels.append(
            _assign_ordered_ids(hashed.select("name", "parts", "offsets"), "parts")
        )
        positions = _replace_names_with_ids(hashed.drop("parts", "offsets"), levels[-1])
        stride = stride * _PARTS_PER_CHAIN

    ranks, n_ranks = materialize_and_aggregate(
        _compute_dense_ranks(levels[-1]), "count(*)"
    )
    lcp = (
        F.when(F.col("common") >= window, F.col("common")).otherwise(0).alias("common")
    )
    lcp_array = ranks.join(_compute_lcp_array(ranks, levels), "rank", "left").select(
        "rank", lcp
    )
    return SuffixArray(
        materialize(positions.join(ranks, "number").drop("number")), lcp_array, n_ranks
    )


def _assign_ordered_ids(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Deduplicate rows and add a ``number`` that increases in sort order. Rows sharing a prefix may span partitions."""
    sorted_df = df.distinct().orderBy(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )


def _replace_names_with_ids(df: DataFrame, level: DataFrame) -> DataFrame:
    return df.join(level.select("name", "number"), "name").drop("name")


def _compute_dense_ranks(level: DataFrame) -> DataFrame:
    """Map each ``number`` to its global 0-based dense ``rank``."""
    stats = level.groupBy("task").agg(
        F.count("*").alias("size"), F.max("number").alias("highest")
    )
    # The unpartitioned window is safe: it sees only one row per sort partition.
    shifts = stats.select(
        "task",
        (F.sum("size").over(Window.orderBy("task")) - 1 - F.col("highest")).alias(
            "shift"
        ),
    )
    return level.join(prepare_lookup_table(shifts), "task").selectExpr(
        "number", "number + shift AS rank"
    )


def _compute_lcp_array(ranks: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return each rank's LCP length with the previous rank as ``rank, common``. The first rank is omitted."""
    segments, *chain_levels = levels
    previous = ranks.selectExpr("rank + 1 AS rank", "number AS one")
    pairs = previous.join(
        ranks.selectExpr("rank", "number AS other", "0L AS skipped"), "rank"
    )
    staging = StagingSlot()
    for level in reversed(chain_levels):
        mismatch_idx = (
            F.array_position(
                F.zip_with("ones", "others", lambda left, right: left == right), False
            )
            - 1
        )
        mismatches = (
            pairs.join(
                level.selectExpr("number AS one", "parts AS ones", "offsets"), "one"
            )
            .join(level.selectExpr("number AS other", "parts AS others"), "other")
            .withColumn("at", mismatch_idx.cast("int"))
            .selectExpr(
                "rank",
                "ones[at] AS one",
                "others[at] AS other",
                "skipped + offsets[at] AS skipped",
            )
        )
        pairs = materialize(mismatches, staging)
    segment_lcps = (
        pairs.select("one", "other")
        .distinct()
        .join(segments.selectExpr("number AS one", "text AS ones"), "one")
        .join(segments.selectExpr("number AS other", "text AS others"), "other")
        .select(
            "one",
            "other",
            F.arrow_udf(_common_prefix_lengths, "long")("ones", "others").alias(
                "shared"
            ),
        )
    )
    return join_group_aggregates(pairs, segment_lcps, ["one", "other"]).selectExpr(
        "rank", "skipped + shared AS common"
    )


def _common_prefix_lengths(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(
        (
            common_prefix_length(left.as_py(), right.as_py())
            for left, right in zip(ones, others)
        ),
        pa.int64(),
    )
