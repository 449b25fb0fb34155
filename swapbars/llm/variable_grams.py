"""Find all word pairs at edit distance 1 using an inverted index of variable-length grams.

The gram dictionary is a frequency-pruned trie: a gram is extended only while it is frequent. Common substrings
therefore become long grams and rare ones stay short, which keeps all posting lists short.

Whether a substring is a gram depends only on its own characters, so an edit affects only the grams that contain it. A
word's bound is the maximum number of grams one edit can affect. A candidate missing more grams than that cannot match.

Each word is decomposed twice: once to match words of the same length, and once to match words one character shorter.
No gram is longer than half the shorter word, so that word always has an unaffected gram and never needs a full scan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm.frames import (
    materialize,
    materialize_and_aggregate,
    get_shuffle_partitions,
)
from swapbars.scale.scratch import StagingSlot, scratch_scope

_DECOMPOSITION_SCHEMA = "grams array<struct<start: int, text: string, is_probe: boolean>>, bound int, signature long"
_GRAM_TYPE = pa.struct(
    {"start": pa.int32(), "text": pa.string(), "is_probe": pa.bool_()}
)
_DECOMPOSITION_TYPE = pa.struct(
    {"grams": pa.list_(_GRAM_TYPE), "bound": pa.int32(), "signature": pa.int64()}
)
_SIGNATURE_BITS = 63
# Spark's levenshtein takes quadratic time, so longer words are verified with _is_one_edit_apart instead.
_SHORT_WORD_MAX_BYTES = 256

# A gram's start position in its word, and its text.
Gram = tuple[int, str]


@dataclass(frozen=True)
class GramIndexConfig:
    """Tuning parameters for the gram index. They affect performance only, never the results.

    Attributes:
        max_gram: Maximum gram length.
        max_frequency: Grams that occur more often than this are extended.
        max_dictionary: Maximum number of frequent grams to broadcast. ``max_frequency`` is raised as needed to fit.
        tile_size: Longer posting lists are joined in tiles of about this many words per side.
    """

    max_gram: int = 8
    max_frequency: int = 64
    max_dictionary: int = 250_000
    tile_size: int = 2048


def find_one_edit_pairs(
    words: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> DataFrame:
    """Return the unique pairs of rows whose ``word`` differs by one inserted, deleted or substituted code point.

    Words must be distinct; null and empty words never match. The two rows are returned as structs ``one, other``.
    """
    result_slot = StagingSlot()
    with scratch_scope():
        rows = words.filter("word != ''").select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
        rows, n_chars = materialize_and_aggregate(
            rows, "coalesce(sum(length(row.word)), 0)"
        )
        frequent_grams = find_frequent_grams(rows.select("row.word"), n_chars, config)
        grams_broadcast = words.sparkSession.sparkContext.broadcast(frequent_grams)

        @F.arrow_udf(_DECOMPOSITION_SCHEMA)
        def decompose_udf(texts: pa.Array, limits: pa.Array) -> pa.Array:
            results = (
                _build_decomposition(word, grams_broadcast.value, limit)
                for word, limit in zip(texts.to_pylist(), limits.to_pylist())
            )
            return pa.array(results, _DECOMPOSITION_TYPE)

        shorter_len = F.length("row.word") - F.col("extra")
        decomposition = decompose_udf.asNondeterministic()(
            "row.word", F.least(F.floor(shorter_len / 2), F.lit(config.max_gram))
        )
        exploded = rows.repartition(get_shuffle_partitions(words), "id").withColumn(
            "extra", F.explode(F.array(F.lit(0), F.lit(1)))
        )
        entries = materialize(
            exploded.select(
                "*", shorter_len.alias("shorter"), F.inline(F.array(decomposition))
            )
        )
        grams_broadcast.destroy()
        pairs = materialize(
            _find_candidate_pairs(_build_postings(entries, config)).distinct(),
            result_slot,
        )
    return pairs.filter(
        (F.octet_length("one.word") <= _SHORT_WORD_MAX_BYTES)
        | _is_one_edit_apart(pairs.one.word, pairs.other.word)
    )


def find_frequent_grams(
    words: DataFrame, n_chars: int, config: GramIndexConfig
) -> dict[str, int]:
    """Return the pruned trie's internal nodes and their frequencies. Every extension of one is in the dictionary.

    The words contain at most ``n_chars * max_gram`` grams, so fewer than ``max_dictionary`` can exceed the threshold.
    """
    threshold = max(
        config.max_frequency, n_chars * config.max_gram // config.max_dictionary
    )
    substrings = words.select(
        F.explode(
            F.regexp_extract_all("word", F.lit(f"(?s)(?=(.{{1,{config.max_gram}}}))."))
        )
    )
    grams = substrings.selectExpr(
        "col", "explode(sequence(1, length(col))) AS size"
    ).selectExpr("left(col, size) AS gram")
    counts = grams.groupBy("gram").count().filter(F.col("count") > threshold).toArrow()
    return dict(zip(*counts.to_pydict().values()))


def decompose(
    word: str, frequent_grams: Mapping[str, int], max_gram: int
) -> list[Gram]:
    """Return a word's grams in order: the path to a trie leaf from each position, unless it contains the next gram."""
    if not max_gram:
        return [(0, "")]
    starts_by_stop = {}
    for start in range(len(word)):
        for stop in range(start + 1, len(word) + 1):
            if stop - start == max_gram or word[start:stop] not in frequent_grams:
                starts_by_stop[stop] = start
                break
    return [(start, word[start:stop]) for stop, start in starts_by_stop.items()]


def max_affected_grams(grams: list[Gram]) -> int:
    """Return the maximum number of a word's grams that a single edit can affect."""
    coverage = Counter(
        position
        for start, text in grams
        for position in range(start, start + len(text))
    )
    return max(coverage.values(), default=0)


def _build_decomposition(
    word: str, frequent_grams: Mapping[str, int], max_gram: int
) -> tuple:
    grams = decompose(word, frequent_grams, max_gram)
    probes = _select_probe_grams(grams, frequent_grams)
    signature = sum({1 << crc32(text.encode()) % _SIGNATURE_BITS for _, text in grams})
    return (
        [(*gram, gram in probes) for gram in grams],
        max_affected_grams(grams),
        signature,
    )


def _select_probe_grams(
    grams: list[Gram], frequent_grams: Mapping[str, int]
) -> set[Gram]:
    """Select rare grams such that any single edit leaves at least one intact.

    The rarest ``max_affected_grams + 1`` grams always include two that do not overlap.
    """
    first, *rest = sorted(grams, key=lambda gram: frequent_grams.get(gram[1], 0))
    last = first
    for gram in rest:
        first, last = min(first, gram), max(last, gram)
        if first[0] + len(first[1]) <= last[0]:
            break
    return {first, last}


def _build_postings(entries: DataFrame, config: GramIndexConfig) -> DataFrame:
    """Return the postings of every probed list, with the list's tile count along each side of the join.

    A posting list is keyed by word length, position and gram. In the longer word, the gram may be shifted by one.
    """
    # Join the words to their postings last, so that a very long word is not copied for each of its grams.
    postings = (
        entries.select("id", "extra", "shorter", F.inline("grams"))
        .withColumn(
            "place", F.explode(F.sequence(F.col("start") - F.col("extra"), "start"))
        )
        .select(
            "id",
            "extra",
            F.xxhash64("shorter", "place", "text").alias("list"),
            F.expr("is_probe AND extra = 0"),
        )
        .toDF("id", "extra", "list", "is_probe")
    )
    list_sizes = postings.groupBy("list").agg(
        F.count_if("is_probe").alias("across"), F.count("*").alias("down")
    )
    tile_counts = {
        axis: F.ceil(F.col(axis) / config.tile_size).cast("int")
        for axis in ("across", "down")
    }
    probed_lists = materialize(
        list_sizes.filter("across > 0 AND down > 1").withColumns(tile_counts)
    )
    posting = F.struct("list", "is_probe", "across", "down")
    postings_by_entry = (
        postings.join(probed_lists, "list")
        .groupBy("id", "extra")
        .agg(F.collect_list(posting).alias("postings"))
    )
    enriched = materialize(
        entries.drop("grams", "shorter").join(postings_by_entry, ["id", "extra"])
    )
    return enriched.select(
        "id", "extra", "row", "bound", "signature", F.inline("postings")
    )


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return the pairs in each probed list where neither word has more unmatched grams than its bound.

    Short words are also verified here. Bit signatures indicate which other lists a word appears in. Bit collisions can
    only cause false positives.
    """

    def assign_tile(axis: str) -> Column:
        return F.pmod(F.hash("id"), axis).alias(axis)

    def explode_tiles(axis: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(axis) - 1)).alias(axis)

    columns = ("list", "id", "extra", "row", "bound", "signature")
    probes = (
        postings.filter("is_probe")
        .select(*columns, assign_tile("across"), explode_tiles("down"))
        .alias("a")
    )
    members = postings.select(
        *columns, explode_tiles("across"), assign_tile("down")
    ).alias("b")
    join_condition = f"""a.list = b.list AND a.across = b.across AND a.down = b.down AND (b.extra = 1 OR a.id < b.id)
                  AND bit_count(a.signature & ~b.signature) <= a.bound
                  AND bit_count(b.signature & ~a.signature) <= b.bound
                  AND (octet_length(a.row.word) > {_SHORT_WORD_MAX_BYTES} OR levenshtein(a.row.word, b.row.word, 1) = 1)"""
    # A tile costs far more to process than its byte size suggests, so set the partition count explicitly.
    probes, members = (
        df.repartition(get_shuffle_partitions(df), "list", "across", "down")
        for df in (probes, members)
    )
    return (
        probes.hint("merge")
        .join(members, F.expr(join_condition))
        .selectExpr("a.row AS one", "b.row AS other")
    )


def _is_one_edit_apart(shorter: Column, longer: Column) -> Column:
    """Check whether two distinct words are identical after their first mismatch."""
    char_matches = F.zip_with(
        F.split(shorter, ""),
        F.split(longer, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    suffix_len = F.length(longer) - F.array_position(char_matches, False).cast("int")
    return F.right(shorter, suffix_len) == F.right(longer, suffix_len)
