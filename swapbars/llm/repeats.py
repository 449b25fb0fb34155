"""Find and remove long exact repeats using enhanced suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so it is partitioned by content. Texts are split into
overlapping pieces (see ``suffixes``) such that all occurrences of a window fall in pieces with the same anchor. Only
pieces with a recurring anchor are processed, and identical pieces are deduplicated. Each task sorts the suffixes of its
pieces and scans them for maximal repeats. The union of their occurrences is exactly the repeated text.

A skewed anchor has too many distinct pieces for one task, as happens at the edges of a passage that appears in a third
of all documents. Its pieces are split again with longer anchors, down to single windows if necessary.

Texts are UTF-8 bytes, positions are 0-based, and a repeat never crosses a document boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swapbars.llm import arrays, suffixes
from swapbars.llm.frames import (
    RowKeys,
    materialize,
    materialize_and_aggregate,
    text_or_empty,
)
from swapbars.llm.suffix_sorting import SuffixArray, build_suffix_array
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.scratch import StagingSlot, scratch_scope

_PIECE_KEYS = ["anchor", "piece"]
_RANK_BLOCK_SIZE = 1 << 16
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class MaximalRepeats:
    """Repeats in ``groups`` (``repeat_id, length, first, last``) and positions in ``places`` (``rank, doc_id, start``).

    A repeat occurs at every position whose rank is between its ``first`` and ``last``, inclusive. Nested repeats share
    positions, so neither table has more rows than the corpus has bytes.
    """

    groups: DataFrame
    places: DataFrame

    def occurrences(self, condition: Column | str = "true") -> DataFrame:
        """Return ``repeat_id, length, doc_id, start`` for every occurrence of the groups that match the condition.

        Near duplicates and periodic text produce deeply nested repeats, so the result can be many times larger than
        ``places``.
        """
        ranks = (
            self.groups.filter(condition)
            .withColumn(
                "first", F.explode(F.sequence("first", "last", F.lit(_RANK_BLOCK_SIZE)))
            )
            .repartition("repeat_id", "first")
            .withColumn(
                "rank",
                F.explode(
                    F.sequence(
                        "first", F.least("last", F.col("first") + _RANK_BLOCK_SIZE - 1)
                    )
                ),
            )
        )
        return ranks.join(self.places, "rank").select(
            "repeat_id", "length", "doc_id", "start"
        )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_pieces: int = 8000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including overlapping ones within a document, and duplicate rows count as repeats. A
    null text is treated as empty. ``max_pieces`` bounds memory use per task and does not affect the result.

    Returns ``doc_id, n_bytes``, the maximal removed ``spans`` as ``start, stop`` structs, and the remaining
    ``kept_bytes``, which may contain incomplete UTF-8 characters at span boundaries.
    """
    keys, result_slot = RowKeys(docs), StagingSlot()
    with scratch_scope():
        runs = _runs(_find_repeated_parts(keys.texts(), min_bytes, max_pieces))
        spans = materialize(
            runs.groupBy("key").agg(
                F.collect_list(F.struct("start", "stop")).alias("spans")
            ),
            result_slot,
        )
    return (
        docs.select(keys.column, "doc_id", text_or_empty())
        .join(spans.hint("shuffle_hash"), "key", "left")
        .withColumn(
            "spans", F.coalesce(F.sort_array("spans"), F.array().cast(_SPANS_SCHEMA))
        )
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "spans",
            F.arrow_udf(_remove_spans, "binary")
            .asNondeterministic()("text", "spans")
            .alias("kept_bytes"),
        )
    )


def find_maximal_repeats(
    docs: DataFrame, min_bytes: int = 200, max_pieces: int = 8000
) -> MaximalRepeats:
    """Find every maximal repeat of at least ``min_bytes``, with all its occurrences.

    A repeat is maximal if extending it by one byte on either side would lose an occurrence. The pieces determine where
    such repeats can start and how far they can extend. Spark sorts those suffixes at that full length (see
    ``suffix_sorting``), and they are rescanned in blocks of ``max_pieces``, regardless of how many share a prefix. A
    null text is treated as empty, and each duplicate row contributes its own positions.
    """
    texts = RowKeys(docs).texts()
    groups_slot = StagingSlot()
    positions_slot = StagingSlot()
    with scratch_scope():
        parts = materialize(_find_repeated_parts(texts, min_bytes, max_pieces))
        segments = _build_segments(
            _find_left_maximal_starts(texts, parts, min_bytes), _runs(parts), min_bytes
        )
        suffix_array = build_suffix_array(_fetch_substrings(texts, segments), min_bytes)
        groups = _find_repeat_intervals(
            _build_leaf_nodes(suffix_array), suffix_array.size, max_pieces
        )
        doc_ids = texts.select(
            "key",
            F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias(
                "doc_id"
            ),
        )
        return MaximalRepeats(
            materialize(
                groups.selectExpr(
                    "xxhash64(first, length) AS repeat_id", "length", "first", "last"
                ),
                groups_slot,
            ),
            materialize(
                suffix_array.places.join(doc_ids, "key").select(
                    "rank", "doc_id", "start"
                ),
                positions_slot,
            ),
        )


def _build_leaf_nodes(suffix_array: SuffixArray) -> DataFrame:
    """Build one node per suffix, a second node marking each duplicated suffix as a repeat, and an end sentinel."""
    distinct_suffixes = suffix_array.places.groupBy("rank").agg(
        _common_preceding_byte().alias("before"),
        F.when(F.sum("copies") > 1, F.max(F.col("stop") - F.col("start"))).alias(
            "with_copy"
        ),
    )
    lcp_values = F.array_compact(
        F.array(
            "common", "with_copy", F.when(F.col("rank") == suffix_array.size - 1, 0)
        )
    )
    rank_columns = (F.col("rank").alias(name) for name in ("origin", "first", "last"))
    return distinct_suffixes.join(suffix_array.prefixes, "rank").select(
        *rank_columns, "before", F.posexplode(lcp_values).alias("place", "common")
    )


def _find_repeat_intervals(
    nodes: DataFrame, n_origins: int, block_size: int
) -> DataFrame:
    """Return ``first, last, length`` of the maximal repeats among nodes ordered by ``origin`` and ``place``.

    Each block emits the intervals it fully contains and leaves the others on a stack, about one node per depth.
    Adjacent stacks are then merged and scanned as one block, until a single block remains.
    """
    levels, fan_in = [], block_size
    while n_origins > 1 or not levels:
        blocks = nodes.withColumn("block", F.expr(f"origin DIV {fan_in}"))
        sorted_nodes = blocks.repartition("block").sortWithinPartitions(
            "block", "origin", "place"
        )
        levels.append(
            materialize(
                sorted_nodes.mapInArrow(suffixes.scan_nodes, suffixes.SCANNED_SCHEMA)
            )
        )
        nodes = (
            levels[-1].filter("place IS NOT NULL").withColumnRenamed("block", "origin")
        )
        n_origins = math.ceil(n_origins / fan_in)
        fan_in = max(math.isqrt(block_size), 2)
    return (
        reduce(DataFrame.union, levels)
        .filter("place IS NULL")
        .selectExpr("first", "last", "common AS length")
    )


def _find_repeated_parts(texts: DataFrame, window: int, max_pieces: int) -> DataFrame:
    """Return ``key, copies, start, offsets, reach`` for every piece in which the suffix array scan finds a repeat."""
    if window < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    pending_texts = texts.withColumn("start", F.lit(0).cast("long"))
    position_dfs = []
    piece_dfs = []
    for anchor_size in sorted({max(window // 3, 8), window - window // 12, window}):
        positions = _filter_by_recurring_anchor(pending_texts, window, anchor_size)
        pieces = materialize(
            positions.groupBy(*_PIECE_KEYS, "size").agg(
                F.sum("copies").alias("copies"),
                F.min("key").alias("key"),
                F.min_by("start", "key").alias("start"),
            )
        )
        skewed_anchors, n_skewed = materialize_and_aggregate(
            pieces.groupBy("anchor").count().filter(F.col("count") > max_pieces),
            "count(*)",
        )
        position_dfs.append(positions)
        if not n_skewed or anchor_size == window:
            piece_dfs.append(pieces)
            break
        piece_dfs.append(pieces.join(skewed_anchors, "anchor", "anti"))
        pending_texts = _fetch_substrings(
            texts, positions.join(skewed_anchors, "anchor", "semi")
        )

    piece_texts = _fetch_substrings(
        texts, reduce(DataFrame.unionByName, piece_dfs)
    ).select(*_PIECE_KEYS, "copies", "text")
    repeated_parts = (
        piece_texts.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(suffixes.scan_pieces, window=window), suffixes.REPEATED_PARTS_SCHEMA
        )
    )
    return (
        reduce(DataFrame.unionByName, position_dfs)
        .join(materialize(repeated_parts), _PIECE_KEYS)
        .drop(*_PIECE_KEYS, "size")
    )


def _filter_by_recurring_anchor(
    substrings: DataFrame, window: int, anchor_size: int
) -> DataFrame:
    split_pieces = partial(suffixes.cut_pieces, window=window, anchor_size=anchor_size)
    result_slot = StagingSlot()
    with scratch_scope():
        positions = materialize(
            substrings.select("key", "start", "copies", "text").mapInArrow(
                split_pieces, suffixes.PIECES_SCHEMA
            )
        )
        recurring_anchors = materialize(
            positions.groupBy("anchor")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1")
            .select("anchor")
        )
        return materialize(
            positions.join(recurring_anchors.hint("shuffle_hash"), "anchor", "semi"),
            result_slot,
        )


def _runs(parts: DataFrame) -> DataFrame:
    """Merge repeated byte ranges into maximal runs ``key, start, stop``. Each window partition is one document."""
    doc_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.selectExpr("key", "start + offsets[0] AS start", "start + reach AS stop")
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True)))
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("start"))).over(doc_window)
        )
        .groupBy("key", "start")
        .agg(F.max("stop").alias("stop"))
    )


def _find_left_maximal_starts(
    texts: DataFrame, parts: DataFrame, window: int
) -> DataFrame:
    """Return the start positions of repeats that are left-maximal in their documents, not just in their pieces."""
    candidates = parts.selectExpr(
        "key", "copies", "explode(transform(offsets, it -> start + it)) AS at"
    )
    context_start = F.greatest(F.col("at") - 1, F.lit(0))
    starts = materialize(
        _fetch_substrings(
            texts,
            candidates.withColumns(
                {"start": context_start, "size": F.col("at") + window - context_start}
            ),
        ).select(
            "key",
            "copies",
            F.col("at").alias("start"),
            F.xxhash64(F.substring("text", -window, window)).alias("head"),
            F.expr(
                f"if(at = 0, {suffixes.LEFT_DIVERSE}, int(conv(hex(substring(text, 1, 1)), 16, 10))) AS before"
            ),
        )
    )
    left_diverse_prefixes = (
        starts.groupBy("head")
        .agg((_common_preceding_byte() == suffixes.LEFT_DIVERSE).alias("diverse"))
        .filter("diverse")
    )
    return join_group_aggregates(starts, left_diverse_prefixes, ["head"], "semi").drop(
        "head"
    )


def _common_preceding_byte() -> Column:
    """Aggregate to the byte that precedes every position in a group, or ``LEFT_DIVERSE`` if the bytes differ."""
    return F.when(F.min("before") == F.max("before"), F.min("before")).otherwise(
        suffixes.LEFT_DIVERSE
    )


def _build_segments(starts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Add each start's segment ``step`` and ``size``, and the ``stop`` of its run, which no repeat extends past."""
    run_stop = F.max("stop").over(Window.partitionBy("key").orderBy("start"))
    run_window = Window.partitionBy("key", "stop").orderBy("start")
    segment_end = F.coalesce(F.lead("start").over(run_window) + window, "stop")
    return (
        starts.unionByName(runs, allowMissingColumns=True)
        .withColumn("stop", run_stop)
        .filter("copies IS NOT NULL")
        .withColumns(
            {
                "step": F.row_number().over(run_window) - 1,
                "size": segment_end - F.col("start"),
            }
        )
    )


def _fetch_substrings(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the substring as binary ``text`` to rows with ``key, start, size``, reading each document only once."""

    def extract_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_row_blocks(batches):
            data, offsets = arrays.to_bytes_and_offsets(block["text"])
            rows = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            starts = (
                offsets[
                    arrays.lengths_to_segment_ids(
                        block["wanted"].value_lengths().to_numpy()
                    )
                ]
                + rows["start"].to_numpy()
            )
            sizes = rows["size"].to_numpy()
            for chunk in arrays.iter_bounded_slices(
                arrays.lengths_to_offsets(sizes), arrays.BLOCK_BYTES
            ):
                content = data[arrays.concat_ranges(starts[chunk], sizes[chunk])]
                yield rows[chunk].append_column(
                    "text",
                    arrays.to_binary_array(
                        content, arrays.lengths_to_offsets(sizes[chunk])
                    ),
                )

    ranges_by_doc = ranges.groupBy("key").agg(
        F.collect_list(F.struct(*ranges.columns)).alias("wanted")
    )
    joined = texts.select("key", "text").join(ranges_by_doc.hint("shuffle_hash"), "key")
    return joined.mapInArrow(
        extract_substrings, StructType(list(ranges.schema)).add("text", "binary")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, text_spans in zip(texts.cast(pa.binary()), spans):
        content, boundaries = text.as_py(), [
            0,
            *(offset for span in text_spans.as_py() for offset in span.values()),
            None,
        ]
        cleaned_texts.append(
            b"".join(
                content[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return pa.array(cleaned_texts, pa.binary())
