"""Detect benchmark items that have leaked into training documents.

Items are indexed by word bigram with BM25 weights, and every passage of every document is used as a query.
Block-max WAND retrieves all items that score above their threshold. Only these candidates are then verified, using
the word n-grams that their question and answer share with the passage.

The verification rules determine the minimum number of an item's bigrams that a leak must contain. The item's threshold
is the total weight of that many of its lowest-weighted bigrams, so retrieval never misses a passage that verification
would accept. Passages overlap by half, so any ``PASSAGE_STRIDE`` consecutive words fall within a single passage.

Case and punctuation are ignored. The corpus is scanned but never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm import arrays, wand, words
from swapbars.llm.frames import materialize, materialize_and_aggregate
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.scratch import StagingSlot, scratch_scope

PASSAGE_STRIDE = 128
PASSAGE_WORDS = 2 * PASSAGE_STRIDE

# WAND uses a single threshold, so each item's weights are scaled to make its threshold equal this integer.
_SCORE_THRESHOLD = 1 << 16
_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Parameters for candidate retrieval and leak verification."""

    k1: float = 1.2
    b: float = 0.75
    # Minimum retrieval score, as a multiple of the item's threshold. Values above 1 miss partial copies.
    min_score: float = 1.0
    # An item's word counts as shared if it is in an n-gram of this length that also occurs in the document.
    run_words: int = 4
    # An item has leaked if a passage contains this fraction of both its question and answer, or this many words total.
    min_overlap: float = 0.6
    min_shared_words: int = 12
    # Number of item words to broadcast at once. Larger benchmarks are sharded, with one corpus scan per shard.
    max_index_words: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            self.run_words < 2
            or self.min_overlap <= 0
            or not 0 < self.min_shared_words <= PASSAGE_STRIDE
        ):
            raise ValueError(
                f"a leak needs runs of 2 or more words, and from 1 to {PASSAGE_STRIDE} words in all"
            )


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split the ``text`` of each benchmark item, returning ``item_id, question, answer``.

    The answer is the text after the last question mark or, if there is no such text, the last third of the words.
    """
    answer_suffix = F.regexp_extract("text", r"(?s)^.*\?(.*)", 1)
    word_list = F.regexp_extract_all("text", F.lit(words.WORD_PATTERN), 0)
    n_question_words = F.ceil(F.size(word_list) * 2 / 3).cast("int")
    has_answer_suffix = answer_suffix.rlike(words.WORD_PATTERN)
    question = F.when(has_answer_suffix, F.regexp_extract("text", r"(?s)^.*\?", 0))
    return benchmark.select(
        "item_id",
        question.otherwise(
            F.array_join(F.slice(word_list, 1, n_question_words), " ")
        ).alias("question"),
        F.when(has_answer_suffix, answer_suffix)
        .otherwise(
            F.array_join(
                F.slice(word_list, n_question_words + 1, n_question_words), " "
            )
        )
        .alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find the benchmark items (``item_id, question, answer``) contained in each document.

    A null question or answer is treated as empty: its overlap is null and it is exempt from the overlap check. Items
    and documents without words never match. Duplicate items count once, but identical items with different ids are all
    reported.

    Returns ``doc_id, contaminated, kept, leaks``, where ``leaks`` holds ``item_id, score, question_overlap,
    answer_overlap`` structs sorted by item. The score is the fraction of the item's BM25 weight matched by the best
    passage. Overlaps are computed over the union of all leaking passages.
    """
    return _with_leaks(
        docs.select(F.struct("doc_id", "text").alias("row")), items, config
    ).select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        (F.size("leaks") == 0).alias("kept"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no leaks."""
    return (
        _with_leaks(docs.select(F.struct("*").alias("row")), items, config)
        .where("size(leaks) = 0")
        .select("row.*")
    )


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased alphanumeric word, returning the hashes and each text's offsets into them.

    In scripts written without spaces, each character is treated as a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pM\pN]",
        r" \1 ",
    )
    data, offsets = arrays.to_bytes_and_offsets(normalized)
    return words.hash_words(data, offsets, words.alphanumeric_mask(data))


def compute_bm25_postings(
    items: DataFrame, config: DecontaminationConfig = DecontaminationConfig()
) -> DataFrame:
    """Compute the BM25 ``postings`` and retrieval ``threshold`` of each distinct item that contains words.

    A single-word question or answer uses that word as its term.
    """
    tokenize_udf = F.arrow_udf(
        _extract_words_and_terms, "words array<long>, terms array<long>"
    ).asNondeterministic()
    tokenized_items, (n_items, mean_length) = materialize_and_aggregate(
        items.select(
            F.col("item_id").cast("long"),
            tokenize_udf("question"),
            tokenize_udf("answer"),
        )
        .toDF("item_id", "asked", "told")
        .selectExpr(
            "item_id",
            "array(asked.words, told.words) AS parts",
            "concat(asked.terms, told.terms) AS terms",
        )
        .where("size(terms) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "parts", F.size(F.col("parts")[0]))),
        "struct(count(*), coalesce(avg(size(terms)), 1))",
    )
    terms = tokenized_items.select(
        "item", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_counts = terms.groupBy(*terms.columns).agg(F.count("*").alias("tf"))
    tf = F.col("tf")
    df = F.col("df")
    length_norm = config.k1 * (1 - config.b + config.b * F.col("length") / mean_length)
    weight = (
        F.log1p((n_items - df + 0.5) / (df + 0.5))
        * tf
        * (config.k1 + 1)
        / (tf + length_norm)
    )
    # A term scores once regardless of its frequency in the item, so split its weight evenly across its occurrences.
    occurrence_weights = F.sort_array(
        F.flatten(F.collect_list(F.array_repeat(weight / tf, tf.cast("int"))))
    )
    item_postings = (
        join_group_aggregates(
            term_counts,
            term_counts.groupBy("term").agg(F.count("*").alias("df")),
            ["term"],
        )
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("term", weight.alias("weight"))).alias("postings"),
            occurrence_weights.alias("by_place"),
        )
    )
    threshold = F.aggregate(
        F.slice("by_place", 1, _min_matching_terms(config)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return tokenized_items.join(item_postings, "item").select(
        "item", "item_id", "parts", "postings", threshold.alias("threshold")
    )


def _min_matching_terms(config: DecontaminationConfig) -> Column:
    """Return the minimum number of an item's term occurrences that a passage must match to pass either leak rule."""
    n_question_words, n_answer_words = (F.size(F.col("parts")[i]) for i in range(2))

    def min_terms(n_shared: Column, n_words: Column) -> Column:
        # A run of n words contains n - 1 bigrams.
        return n_shared - F.floor(
            n_shared / F.greatest(F.least(n_words, F.lit(config.run_words)), F.lit(2))
        )

    def min_terms_for_split(n_from_question: Column) -> Column:
        n_from_answer = config.min_shared_words - n_from_question
        return F.when(
            (n_from_question <= n_question_words) & (n_from_answer <= n_answer_words),
            min_terms(n_from_question, n_question_words)
            + min_terms(n_from_answer, n_answer_words),
        )

    min_by_count = F.array_min(
        F.transform(
            F.sequence(F.lit(0), F.lit(config.min_shared_words)), min_terms_for_split
        )
    )
    min_by_overlap = sum(
        min_terms(F.ceil(n_words * config.min_overlap - 1e-6), n_words)
        for n_words in (n_question_words, n_answer_words)
    )
    return F.greatest(F.least(min_by_count, min_by_overlap), F.lit(1)).cast("int")


def _with_leaks(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Add a ``leaks`` column to documents that are wrapped in a ``row`` struct.

    If the index has multiple shards, only the leaks found by the earlier shards are staged, keyed by text hash.
    """
    text = F.col("row.text")
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    staged_leaks = []
    broadcast_index = None
    join_key = F.unhex(F.md5(text)).alias("key")
    for shard in _iter_index_shards(items, config):
        if broadcast_index:
            staged_leaks.append(
                materialize(
                    docs.select(
                        join_key,
                        F.explode(_detect_leaks(text, broadcast_index, config)).alias(
                            "leak"
                        ),
                    ).distinct()
                )
            )
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(shard)
    docs = docs.withColumn(
        "leaks",
        (
            _detect_leaks(text, broadcast_index, config)
            if broadcast_index
            else empty_leaks
        ),
    )
    if staged_leaks:
        leaks_by_key = (
            reduce(DataFrame.union, staged_leaks)
            .groupBy("key")
            .agg(F.collect_list("leak").alias("earlier"))
        )
        joined = docs.withColumn("key", join_key).join(
            materialize(leaks_by_key), "key", "left"
        )
        docs = joined.select(
            "row", F.concat("leaks", F.coalesce("earlier", empty_leaks)).alias("leaks")
        )
    return docs.withColumn("leaks", F.sort_array("leaks"))


def _iter_index_shards(
    items: DataFrame, config: DecontaminationConfig
) -> Iterator[wand.Index]:
    """Yield the index in shards of bounded size. All shards use the term statistics of the full benchmark."""
    slot = StagingSlot()
    with scratch_scope():
        item_postings, n_words = materialize_and_aggregate(
            compute_bm25_postings(items, config), "sum(size(flatten(parts)))", slot
        )
    n_shards = math.ceil((n_words or 0) / config.max_index_words)
    for shard_id in range(n_shards):
        if table := item_postings.where(
            F.pmod("item", F.lit(n_shards)) == shard_id
        ).toArrow():
            yield _build_index(table.sort_by("item").combine_chunks().to_batches()[0])


def _extract_words_and_terms(texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_normalized_words(texts)
    bigrams, _, n_bigrams = words.hash_shingles(hashes, offsets, 2)
    is_single_word = np.diff(offsets) == 1
    terms = np.insert(
        bigrams,
        arrays.lengths_to_offsets(n_bigrams)[:-1][is_single_word],
        hashes[offsets[:-1][is_single_word]],
    )
    term_lists = arrays.to_list_array(
        terms.view(np.int64), arrays.lengths_to_offsets(n_bigrams + is_single_word)
    )
    return pa.StructArray.from_arrays(
        [arrays.to_list_array(hashes.view(np.int64), offsets), term_lists],
        ["words", "terms"],
    )


def _build_index(items: pa.RecordBatch) -> wand.Index:
    postings = items["postings"].flatten()
    item_indexes = items["postings"].value_parent_indices().to_numpy()
    term_ids, vocabulary = pd.factorize(
        postings.field("term").to_numpy().view(np.uint64)
    )
    scaled_weights = (
        _SCORE_THRESHOLD
        * postings.field("weight").to_numpy()
        / items["threshold"].to_numpy()[item_indexes]
    )
    impacts = np.ceil(scaled_weights).astype(np.int64)
    parts = items["parts"].flatten()
    return wand.build_index(term_ids, item_indexes, impacts) | {
        "vocabulary": vocabulary,
        "full_scores": np.bincount(item_indexes, impacts),
        "item_ids": np.array(items["item_id"].to_pylist(), object),
        "part_words": parts.flatten().to_numpy().view(np.uint64),
        "part_bounds": parts.offsets.to_numpy(),
    }


def _detect_leaks(
    text: Column, broadcast_index: Broadcast, config: DecontaminationConfig
) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = broadcast_index.value
        vocabulary = pd.Index(index["vocabulary"])
        for texts in batches:
            block_results = (
                _search_block(block, index, vocabulary, config)
                for block in arrays.iter_text_blocks(texts)
            )
            yield pa.array(
                [doc_leaks for result in block_results for doc_leaks in result],
                pa.list_(_LEAK_ARROW_TYPE),
            )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each reference to its result.
    return leaks_udf.asNondeterministic()(text)


def _search_block(
    texts: pa.Array,
    index: wand.Index,
    vocabulary: pd.Index,
    config: DecontaminationConfig,
) -> list[list[tuple]]:
    """Return the leaks in each text: the candidate items retrieved by its passages that pass verification."""
    hashes, offsets = hash_normalized_words(texts)
    verified_matches = defaultdict(list)

    def get_item_parts(item: int) -> list[np.ndarray]:
        return [
            index["part_words"][a:b]
            for a, b in pairwise(index["part_bounds"][2 * item : 2 * item + 3])
        ]

    def compute_overlaps(
        item: int, shared_positions: Iterable[set[int]]
    ) -> list[float | None]:
        return [
            len(positions) / len(part) if len(part) else None
            for positions, part in zip(shared_positions, get_item_parts(item))
        ]

    queries = _extract_passage_terms(hashes, offsets, vocabulary)
    for start, item, score in wand.search(
        index, *queries, max(round(config.min_score * _SCORE_THRESHOLD), 1)
    ):
        doc = np.searchsorted(offsets, start, "right") - 1
        passage = hashes[start : min(start + PASSAGE_WORDS, offsets[doc + 1])].tolist()
        shared_positions = [
            _find_overlap_positions(part.tolist(), passage, config.run_words)
            for part in get_item_parts(item)
        ]
        meets_min_overlap = all(
            overlap is None or overlap >= config.min_overlap
            for overlap in compute_overlaps(item, shared_positions)
        )
        if (
            meets_min_overlap
            or sum(map(len, shared_positions)) >= config.min_shared_words
        ):
            verified_matches[doc, item].append(
                (score / index["full_scores"][item], *shared_positions)
            )

    leaks: list[list[tuple]] = [[] for _ in texts]
    for (doc, item), matches in verified_matches.items():
        scores, *shared_positions = zip(*matches)
        leaks[doc].append(
            (
                index["item_ids"][item],
                max(scores),
                *compute_overlaps(
                    item,
                    (set.union(*position_sets) for position_sets in shared_positions),
                ),
            )
        )
    return leaks


def _extract_passage_terms(
    hashes: np.ndarray, offsets: np.ndarray, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indexed terms of each passage. A passage is identified by the position of its first word."""
    bigrams, starts, _ = words.hash_shingles(hashes, offsets, 2)
    term_ids = vocabulary.get_indexer(np.concatenate([hashes, bigrams]))
    positions = np.concatenate([np.arange(len(hashes)), starts])[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    positions_in_doc = (
        positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
    )
    keys = (positions - positions_in_doc % PASSAGE_STRIDE) << 32 | term_ids
    previous_passage_keys = keys[positions_in_doc >= PASSAGE_STRIDE] - (
        PASSAGE_STRIDE << 32
    )
    distinct_keys, _ = arrays.value_counts(
        np.concatenate([keys, previous_passage_keys])
    )
    return distinct_keys >> 32, distinct_keys & 0xFFFFFFFF


def _find_overlap_positions(
    part: list[int], passage: list[int], ngram_size: int
) -> set[int]:
    """Return the word positions in ``part`` covered by n-grams shared with the passage. A short part must match in full."""
    n = min(ngram_size, len(part))
    passage_ngrams, part_ngrams = (
        zip(*(sequence[shift:] for shift in range(n))) for sequence in (passage, part)
    )
    passage_ngram_set = set(passage_ngrams)
    return {
        start + i
        for start, ngram in enumerate(part_ngrams)
        if ngram in passage_ngram_set
        for i in range(n)
    }
