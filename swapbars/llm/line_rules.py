"""Line-level filtering: remove lines that fail a rule, and reject documents that lose too much of their text.

Boilerplate is detected by position, regardless of language: it is a header or footer shared by many distinct documents,
or a duplicate of an earlier line in the same document. Header and footer detection shuffles line hashes; everything
else is computed per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs
from swapbars.llm import arrays, words
from swapbars.llm.frames import materialize, text_or_empty
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.scratch import StagingSlot, scratch_scope

RULE_NAMES = ("boilerplate", "navigation", "punctuation")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
# Documents count as duplicates if their longest lines share a prefix of this length. Some near duplicates differ even
# in that prefix, so the documents containing a line must also meet a minimum distinct ratio.
_MIN_BODY_CHARS = 24
_MIN_DISTINCT_RATIO = 0.25
_SENTENCE_END_PATTERN = r"""[.!?…:;。！？؟।]["'”’»)\]]*+\s*+$"""
_MENU_SEPARATOR_PATTERN = r"[|•·›]| [>»/] "
_NOISE_PATTERN = rf"[{re.escape(_SYMBOLS)}!?]{{2,}}+"


@dataclass(frozen=True)
class LineFilterConfig:
    """Phrase lists and thresholds for filtering lines and documents."""

    # A line of at most ``short_line`` characters fails if it contains one of these phrases.
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    # Number of non-blank lines at the start and end of a document that are header or footer candidates.
    edge_lines: int = 3
    # A candidate fails if it occurs mostly as a header or footer, in at least this many non-duplicate documents.
    min_documents: int = 5
    # A line fails if it consists only of one of these labels.
    navigation: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "menu",
        "next",
        "previous",
        "read more",
        "share",
        "sign in",
        "sign up",
        "skip to content",
    )
    # Longer lines do not need terminal punctuation, since a paragraph may be truncated.
    short_line: int = 200
    # A line fails if it has two or more menu separators, or symbol runs, and at least one per this many characters.
    chars_per_separator: int = 40
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def broken_rule(self, line: Column, is_recurring: Column) -> Column:
        """Return the first rule in ``RULE_NAMES`` that the line violates, or null. Blank lines always pass."""
        length = F.length(line)
        is_short = length <= self.short_line

        def has_dense_matches(pattern: str) -> Column:
            return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
                F.lit(2), length / self.chars_per_separator
            )

        is_nav_label = is_short & line.rlike(
            rf"(?iU)^\W*+(?:{_build_alternation_regex(self.navigation)})\W*+$"
        )
        return (
            F.when(~line.rlike(words.WORD_PATTERN), None)
            .when(
                is_recurring
                | (
                    is_short
                    & line.rlike(f"(?iu){_build_alternation_regex(self.boilerplate)}")
                ),
                "boilerplate",
            )
            .when(
                is_nav_label | has_dense_matches(_MENU_SEPARATOR_PATTERN), "navigation"
            )
            .when(
                (is_short & ~line.rlike(_SENTENCE_END_PATTERN))
                | has_dense_matches(_NOISE_PATTERN),
                "punctuation",
            )
        )


def clean_lines(
    docs: DataFrame, config: LineFilterConfig = LineFilterConfig()
) -> DataFrame:
    """Remove failing lines from each document and flag whether the document should be kept.

    The ``COUNT_COLUMNS`` are computed on the original text: words, code points in words, symbols, non-blank lines that
    duplicate an earlier line, and words in repeated trigrams. ``base_failed`` is true if a document has too few words
    (including null and empty texts) or too many words in repeated trigrams. Otherwise it is ``kept`` unless its failing
    lines account for more than ``max_lost_share`` of the characters in its lines.

    Returns ``doc_id``, the counts, ``base_failed, kept, lost_share``, ``n_<rule>_lines`` for each rule, and
    ``clean_text``, which is empty for a null text.
    """
    text = text_or_empty()
    stats_fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "said_before array<boolean>",
    ]
    text_stats_udf = F.arrow_udf(
        _compute_text_stats, ", ".join(stats_fields)
    ).asNondeterministic()

    def classify_line(line: Column, line_no: Column) -> Column:
        is_recurring = F.col("said_before")[line_no] | (
            F.find_in_set(line_no.cast("string"), "framing") > 0
        )
        return F.struct(
            line.alias("text"), config.broken_rule(line, is_recurring).alias("rule")
        )

    failing_lines = F.filter("lines", lambda line: line.rule.isNotNull())
    passing_lines = F.filter("lines", lambda line: line.rule.isNull())
    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda acc, line: acc + F.length(line.text))

    def count_violations(rule: str) -> Column:
        return (
            F.size(F.filter("lines", lambda line: line.rule == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    return (
        docs.select("doc_id", text, F.xxhash64(text).alias("key"))
        .join(_find_headers_and_footers(docs, config), "key", "left")
        .withColumn("counts", text_stats_udf("text"))
        .select("*", "counts.*")
        .withColumn("lines", F.transform(F.split("text", "\n"), classify_line))
        .withColumn(
            "base_failed", (F.col("n_words") < config.min_words) | is_repetitive
        )
        .withColumn(
            "lost_share",
            F.coalesce(
                F.try_divide(count_chars(failing_lines), count_chars(F.col("lines"))),
                F.lit(0.0),
            ),
        )
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            (
                ~F.col("base_failed") & (F.col("lost_share") <= config.max_lost_share)
            ).alias("kept"),
            "lost_share",
            *map(count_violations, RULE_NAMES),
            F.array_join(passing_lines.text, "\n").alias("clean_text"),
        )
    )


def _find_headers_and_footers(docs: DataFrame, config: LineFilterConfig) -> DataFrame:
    """Return header and footer line numbers as the comma-separated column ``framing``, keyed by text hash."""
    text, result_slot = text_or_empty(), StagingSlot()
    numbered_lines = F.transform(
        F.split(text, "\n"),
        lambda line, line_no: F.struct(line.alias("text"), line_no.alias("place")),
    )
    longest_line = F.array_max(
        F.transform(
            "lines", lambda line: F.struct(F.length(line.text), line.text.alias("text"))
        )
    )
    line_hashes = F.transform(
        "lines",
        lambda line: F.struct(
            F.xxhash64(line.text).alias("line"), line.place.alias("place")
        ),
    )
    with scratch_scope():
        hashed_docs = materialize(
            docs.select(
                F.xxhash64(text),
                F.filter(
                    numbered_lines, lambda line: line.text.rlike(words.WORD_PATTERN)
                ),
            )
            .toDF("key", "lines")
            .select(
                "key",
                F.xxhash64(F.substring(longest_line.text, 1, _MIN_BODY_CHARS)).alias(
                    "body"
                ),
                line_hashes.alias("lines"),
            )
            .distinct()
        )
        lines = hashed_docs.select(
            "key", "body", F.size("lines").alias("size"), F.posexplode("lines")
        ).selectExpr(
            "key",
            "body",
            "col.*",
            f"least(pos, size - 1 - pos) < {config.edge_lines} AS is_edge",
        )
        recurring_lines = (
            lines.groupBy("line", F.when(F.col("is_edge"), F.col("body")).alias("body"))
            .count()
            .groupBy("line")
            .agg(
                *aliased_exprs(
                    n_bodies="count(body)",
                    n_edges="sum(nvl2(body, count, 0))",
                    n_all="sum(count)",
                )
            )
            .where(
                f"2 * n_edges > n_all AND n_bodies >= greatest({config.min_documents}, {_MIN_DISTINCT_RATIO} * n_edges)"
            )
        )
        matched_lines = lines.where("is_edge").join(
            prepare_lookup_table(recurring_lines.select("line")), "line"
        )
        return prepare_lookup_table(
            matched_lines.groupBy("key").agg(
                F.expr("listagg(string(place), ',') AS framing")
            ),
            result_slot,
        )


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    block_stats = [
        _compute_block_stats(*arrays.to_bytes_and_offsets(block))
        for block in arrays.iter_text_blocks(texts)
    ]
    *counts, is_duplicate_line, n_lines = map(np.concatenate, zip(*block_stats))
    duplicate_flags = arrays.to_list_array(
        is_duplicate_line, arrays.lengths_to_offsets(n_lines)
    )
    return pa.StructArray.from_arrays(
        [*counts, duplicate_flags], [*COUNT_COLUMNS, "said_before"]
    )


def _compute_block_stats(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's ``COUNT_COLUMNS``, a flat mask of lines repeated within a text, and each text's line count."""

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def salt_by_text(hashes: np.ndarray, n_per_text: np.ndarray) -> pd.Series:
        return pd.Series(
            hashes + arrays.lengths_to_segment_ids(n_per_text).astype(np.uint64)
        )

    word_starts, word_lengths = words.find_word_spans(
        words.non_whitespace_mask(data), offsets
    )
    word_offsets = np.searchsorted(word_starts, offsets)
    continuation_bytes = count_per_text(np.flatnonzero(data & 0xC0 == 0x80))
    is_symbol = np.logical_or.reduce([data == symbol for symbol in _SYMBOLS.encode()])

    line_starts, line_lengths = words.find_word_spans(data != ord("\n"), offsets)
    has_word = np.searchsorted(word_starts, line_starts) < np.searchsorted(
        word_starts, line_starts + line_lengths
    )
    line_hashes = salt_by_text(
        words.hash_spans(data, line_starts, line_lengths), count_per_text(line_starts)
    )
    duplicate_starts = line_starts[line_hashes.duplicated().to_numpy() & has_word]
    newlines = np.flatnonzero(data == ord("\n"))
    is_duplicate_line = np.zeros(len(newlines) + len(offsets) - 1, bool)
    is_duplicate_line[
        np.searchsorted(newlines, duplicate_starts)
        + arrays.lengths_to_segment_ids(count_per_text(duplicate_starts))
    ] = True

    shingle_hashes, shingle_starts, n_shingles = words.hash_shingles(
        words.hash_spans(data, word_starts, word_lengths), word_offsets, _REPEAT_WINDOW
    )
    repeat_starts = shingle_starts[
        salt_by_text(shingle_hashes, n_shingles).duplicated(keep=False).to_numpy()
    ]
    is_repeated_word = np.zeros(len(word_starts), bool)
    is_repeated_word[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    return (
        np.diff(word_offsets),
        np.diff(arrays.lengths_to_offsets(word_lengths)[word_offsets])
        - continuation_bytes,
        count_per_text(np.flatnonzero(is_symbol)),
        count_per_text(duplicate_starts),
        count_per_text(word_starts[is_repeated_word]),
        is_duplicate_line,
        count_per_text(newlines) + 1,
    )
