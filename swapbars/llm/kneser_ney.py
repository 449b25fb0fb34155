"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each text is one word sequence between boundary tokens. A trigram ``u v w`` is sharded by ``v`` and, if that word is
frequent, also by ``u``. The bigrams ``v w`` are replicated to the same shards, so a single join on the shard
co-locates a word with all the counts needed to compute its probability.

The vocabulary size is unbounded. Only its head (the most frequent words) is broadcast. Its tail stays in a DataFrame,
which is joined to each text to look up the ids and unigram counts of its rarer words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.llm import arrays, packed, words
from swapbars.llm.frames import materialize
from swapbars.llm.packed import PACKED_SCHEMA
from swapbars.scale.joins import join_group_aggregates, prepare_lookup_table
from swapbars.scale.scratch import StagingSlot, scratch_scope
from swapbars.session import SHUFFLE_PARTITIONS

# Word ids: two special tokens, the head by descending frequency, then the tail.
# Trigram keys are (v, u, w); bigram keys are (v, w).
_BOUNDARY, _UNKNOWN, _N_MARKS = 0, 1, 2
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33

# Row kinds in the join, in the order a task reads them.
_BIGRAMS, _TRIGRAMS, _WORDS_TO_SCORE = range(3)
# Costs are summed as fixed-point integers so the result does not depend on summation order.
_UNITS_PER_BIT = 1 << 20
_BLOCK_BYTES = 4 << 20
_MIN_SHARDS = 8


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model.

    ``counts`` holds the sharded n-gram counts, ``shares`` each shard's fraction of the words, and ``common`` the
    parameters broadcast to all tasks. ``tail`` has one ``word, id, n_contexts`` row per vocabulary word that is not
    broadcast, or is None if there are no such words.
    """

    counts: DataFrame
    shares: np.ndarray
    common: Broadcast
    tail: DataFrame | None

    def score(
        self, texts: DataFrame, waves: int = 3, task_bytes: int = 256 << 20
    ) -> DataFrame:
        """Return ``key, bits_per_word`` for each ``key, text`` row that has words. End of text counts as a word.

        The corpus is joined in ``waves`` sequential passes, so only one pass is on disk at a time. A shard that would
        receive the words of more than ``task_bytes`` of text is salted: its counts are replicated and each replica
        scores a subset of the documents. Neither setting affects the result.
        """
        wave_bytes = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / waves
        n_replicas = np.maximum(
            np.ceil(self.shares * wave_bytes / task_bytes), 1
        ).astype(np.int64)
        replicas = pa.table(
            {
                "shard": arrays.lengths_to_segment_ids(n_replicas),
                "copy": np.arange(n_replicas.sum()),
            }
        )
        replicated = self.counts.join(
            prepare_lookup_table(texts.sparkSession.createDataFrame(replicas)), "shard"
        )
        counts = replicated.selectExpr("copy AS shard", "keys", "values", "kind")
        replica_offsets = arrays.lengths_to_offsets(n_replicas)
        params = self.common
        n_sum_shards = max(math.ceil(wave_bytes / task_bytes), _MIN_SHARDS)

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, trigrams, n_words, n_contexts in _iter_trigram_blocks(
                batches, params.value
            ):
                order = np.argsort(arrays.encode_sort_keys(trigrams))
                trigrams = trigrams.take(order, axis=0)
                doc_keys = np.repeat(block["key"].to_numpy(), n_words)[order]
                shards = _assign_trigram_shards(trigrams, params.value)
                salts = arrays.mix64(doc_keys.view(np.uint64))
                values = (
                    doc_keys
                    if n_contexts is None
                    else np.stack([doc_keys, n_contexts[order]], axis=1)
                )
                yield packed.deal(
                    trigrams,
                    values,
                    replica_offsets[shards] + salts.view(np.int64) % n_replicas[shards],
                )

        def score_wave(wave_index: int) -> DataFrame:
            wave = texts.select("key", "text").where(
                F.pmod(F.xxhash64("key"), F.lit(waves)) == wave_index
            )
            result_slot = StagingSlot()
            with scratch_scope():
                queries = _with_tail_words(wave, self.tail, params).mapInArrow(
                    build_queries, PACKED_SCHEMA
                )
                combined = counts.unionByName(
                    queries.withColumn("kind", F.lit(_WORDS_TO_SCORE))
                )
                partitioned = combined.repartition("shard").sortWithinPartitions(
                    "shard", "kind"
                )
                partial_sums = partitioned.mapInArrow(
                    lambda batches: _score_shard(batches, params.value, n_sum_shards),
                    PACKED_SCHEMA,
                )
                sums = packed.unpack(
                    packed.sum_shards(partial_sums), "key", "cost", "n_words"
                )
                return materialize(
                    sums.selectExpr(
                        "key", f"cost / n_words / {_UNITS_PER_BIT} AS bits_per_word"
                    ),
                    result_slot,
                )

        return reduce(DataFrame.union, map(score_wave, range(waves)))


def train_trigram_model(
    training_df: DataFrame,
    min_count: int = 2,
    max_broadcast_words: int = 2_000_000,
    shard_words: int = 1_000_000,
) -> TrigramModel:
    """Train a model by counting all trigrams in the ``text`` column.

    The vocabulary contains every word with at least ``min_count`` occurrences. At most ``max_broadcast_words`` of them
    are broadcast; this limit does not affect the result. Out-of-vocabulary words map to a single unknown token and
    share its probability. With no training text, every word is unknown and all texts get the same score.
    """
    spark = training_df.sparkSession
    texts = training_df.select("text")
    counts_slot = StagingSlot()
    tail_slot = StagingSlot()
    with scratch_scope():
        layout, tail = _plan_shard_layout(
            texts, min_count, max_broadcast_words, shard_words
        )
        layout_bc = spark.sparkContext.broadcast(layout)

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block_trigrams, _, _ in _iter_trigram_blocks(
                batches, layout_bc.value
            ):
                keys, counts = arrays.count_unique_rows(block_trigrams)
                yield packed.deal(
                    keys, counts, _assign_trigram_shards(keys, layout_bc.value)
                )

        def count_bigram_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, _ in map(packed.entries, arrays.iter_rows(batches)):
                yield packed.hash_partition(
                    *arrays.count_unique_rows(_trigrams_to_bigrams(keys)),
                    layout_bc.value["n_shards"],
                )

        def count_word_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, _ in map(packed.entries, arrays.iter_rows(batches)):
                yield packed.hash_partition(
                    *arrays.value_counts(keys[:, -1]), layout_bc.value["n_shards"]
                )

        def replicate_to_trigram_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, counts in map(packed.entries, arrays.iter_rows(batches)):
                base_shards, fanouts = _get_shard_ranges(keys[:, 0], layout_bc.value)
                for chunk in arrays.iter_bounded_slices(
                    arrays.lengths_to_offsets(fanouts), shard_words
                ):
                    indices = chunk.start + arrays.lengths_to_segment_ids(
                        fanouts[chunk]
                    )
                    shard_offsets = arrays.concat_ranges(0, fanouts[chunk])
                    yield packed.deal(
                        keys[indices],
                        counts[indices],
                        (base_shards[indices] + shard_offsets)
                        % layout_bc.value["n_shards"],
                    )

        trigrams = materialize(
            packed.sum_shards(
                _with_tail_words(texts, tail, layout_bc).mapInArrow(
                    count_trigrams, PACKED_SCHEMA
                )
            )
        )
        bigrams = materialize(
            packed.sum_shards(trigrams.mapInArrow(count_bigram_contexts, PACKED_SCHEMA))
        )
        contexts_by_word = packed.sum_shards(
            bigrams.mapInArrow(count_word_contexts, PACKED_SCHEMA)
        )
        unigrams = materialize(packed.unpack(contexts_by_word, "id", "n_contexts"))
        smoothing, shares = _compute_discounts_and_shares(
            _union_tagged_ngrams(bigrams, trigrams), layout
        )
        smoothing |= _compute_unigram_stats(unigrams, layout)
        counts = materialize(
            _union_tagged_ngrams(
                packed.sum_shards(
                    bigrams.mapInArrow(replicate_to_trigram_shards, PACKED_SCHEMA)
                ),
                trigrams,
            ),
            counts_slot,
        )
        if tail is not None:
            tail = materialize(tail.join(unigrams, "id"), tail_slot)
    return TrigramModel(
        counts, shares, spark.sparkContext.broadcast(layout | smoothing), tail
    )


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to half the count when the data is too sparse for the estimate.
    """
    counts = np.arange(1, 4)
    if count_of_counts.all():
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimate = (
            counts - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, counts / 2)


def _union_tagged_ngrams(bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    return bigrams.withColumn("kind", F.lit(_BIGRAMS)).union(
        trigrams.withColumn("kind", F.lit(_TRIGRAMS))
    )


def _hash_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_bytes_and_offsets(block["text"])
    hashes, word_offsets = words.hash_words(
        data, offsets, words.non_whitespace_mask(data)
    )
    return hashes.view(np.int64), word_offsets


def _plan_shard_layout(
    texts: DataFrame, min_count: int, max_head_words: int, shard_words: int
) -> tuple[dict, DataFrame | None]:
    """Choose the vocabulary head, the number of shards, and how many shards each word's trigrams span.

    Returns the layout and the vocabulary tail as ``word, id`` rows, or None for an empty tail.
    """
    n_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_counts = (
                arrays.value_counts(_hash_words(block)[0])
                for block in arrays.iter_row_blocks([batch], _BLOCK_BYTES)
            )
            yield packed.hash_partition(*packed.sum_entries(block_counts), n_partitions)

    counts = materialize(
        packed.unpack(
            packed.sum_shards(texts.mapInArrow(count_words, PACKED_SCHEMA)), "word", "n"
        )
    )
    # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct counts.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    count_values = histogram["n"].to_numpy()
    n_distinct = histogram["count"].to_numpy()
    in_vocab = count_values >= min_count
    in_head = in_vocab & (np.cumsum(n_distinct) <= max_head_words)
    is_frequent = F.col("n") > int(count_values[~in_head].max(initial=0))
    frequent_words = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    rare_words = counts.where(~is_frequent & (F.col("n") >= min_count))
    tail = (
        _assign_word_ids(rare_words, _N_MARKS + len(frequent_words))
        if (in_vocab & ~in_head).any()
        else None
    )

    frequencies = np.append(
        [texts.count(), (count_values * n_distinct)[~in_vocab].sum()],
        frequent_words["n"].to_numpy(),
    )
    n_words = frequencies[_BOUNDARY] + (count_values * n_distinct).sum()
    n_shards = max(math.ceil(n_words / shard_words), _MIN_SHARDS)
    # Limit skew: no head word may take up more than a quarter of a shard.
    fanouts = np.clip(
        np.ceil(4 * n_shards * frequencies / max(n_words, 1)), 1, n_shards
    ).astype(np.int32)
    layout = {
        "head": frequent_words["word"].to_numpy(),
        "n_ids": _N_MARKS + int(n_distinct[in_vocab].sum()),
        "n_unknown": int(n_distinct[~in_vocab].sum()) + 1,
        "n_shards": n_shards,
        "spreads": fanouts,
        "homes": (arrays.lengths_to_offsets(fanouts)[:-1] % n_shards).astype(np.int32),
    }
    return layout, tail


def _assign_word_ids(rare_words: DataFrame, first_id: int) -> DataFrame:
    """Return ``word, id`` with consecutive ids, without shuffling the words into a single partition."""
    with_row_ids = materialize(
        rare_words.select("word", F.monotonically_increasing_id().alias("mark"))
    )
    with_positions = with_row_ids.selectExpr(
        "word",
        f"shiftright(mark, {_ROW_BITS}) AS part",
        f"mark % {1 << _ROW_BITS} AS place",
    )
    partition_sizes = with_positions.groupBy("part").count().toArrow()
    start_ids = pa.table(
        {
            "part": partition_sizes["part"],
            "start": first_id
            + arrays.lengths_to_offsets(partition_sizes["count"].to_numpy())[:-1],
        }
    )
    start_id_lookup = prepare_lookup_table(
        rare_words.sparkSession.createDataFrame(start_ids)
    )
    return with_positions.join(start_id_lookup, "part").selectExpr(
        "word", "start + place AS id"
    )


def _with_tail_words(
    texts: DataFrame, tail: DataFrame | None, layout_bc: Broadcast
) -> DataFrame:
    """Add a ``tail_words`` column with the ``tail`` rows matching each text's words. No-op if ``tail`` is None."""
    if tail is None:
        return texts

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head_index = pd.Index(layout_bc.value["head"])
        for block in arrays.iter_row_blocks(batches, _BLOCK_BYTES):
            hashes, offsets = _hash_words(block)
            is_rare = head_index.get_indexer(hashes) < 0
            digests = np.repeat(block["digest"].to_numpy(), np.diff(offsets))
            yield pa.record_batch({"digest": digests[is_rare], "word": hashes[is_rare]})

    # Hash collisions are harmless: texts with the same digest just get each other's tail words as well.
    keyed_texts = texts.withColumn("digest", F.xxhash64("text"))
    matches = keyed_texts.mapInArrow(extract_rare_words, "digest long, word long").join(
        tail, "word"
    )
    words_by_digest = matches.groupBy("digest").agg(
        F.collect_set(F.struct(*tail.columns)).alias("tail_words")
    )
    return join_group_aggregates(
        keyed_texts.hint("merge"), words_by_digest, ["digest"], "left"
    )


def _compute_discounts_and_shares(
    counts: DataFrame, layout: dict
) -> tuple[dict, np.ndarray]:
    """Compute the bigram and trigram discounts, and each shard's fraction of the words."""
    # One vector holds all aggregates: counts of counts (1 to 4) per n-gram kind, then word counts per shard.
    shard_totals_offset = 8
    n_shards = layout["n_shards"]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shard_totals_offset + n_shards, np.int64)
        for row in arrays.iter_rows(batches):
            _, ngram_counts = packed.entries(row)
            np.add.at(sums, 4 * row["kind"] + ngram_counts[ngram_counts <= 4] - 1, 1)
            if row["kind"] == _TRIGRAMS:
                sums[shard_totals_offset + row["shard"]] += ngram_counts.sum()
        yield packed.hash_partition(np.flatnonzero(sums), sums[sums > 0], n_shards)

    totals = np.zeros(shard_totals_offset + n_shards, np.int64)
    for indices, sums in map(
        packed.entries,
        packed.sum_shards(counts.mapInArrow(compute_partial_sums, PACKED_SCHEMA))
        .toArrow()
        .to_pylist(),
    ):
        totals[indices] = sums
    smoothing = {
        "discounts": [
            discounts(totals[4 * kind : 4 * kind + 4]) for kind in (_BIGRAMS, _TRIGRAMS)
        ]
    }
    return smoothing, totals[shard_totals_offset:] / max(
        totals[shard_totals_offset:].sum(), 1
    )


def _compute_unigram_stats(unigrams: DataFrame, layout: dict) -> dict:
    """Compute the head words' continuation counts and the parameters that convert any such count to a probability."""
    head = unigrams.where(F.col("id") < len(layout["spreads"])).toArrow()
    head_contexts = np.zeros(len(layout["spreads"]), np.int64)
    head_contexts[head["id"].to_numpy()] = head["n_contexts"].to_numpy()
    histogram = unigrams.groupBy("n_contexts").count().toArrow().sort_by("n_contexts")
    count_values = histogram["n_contexts"].to_numpy()
    n_words = histogram["count"].to_numpy()
    discount_by_count = discounts(
        np.bincount(np.minimum(count_values, 5), n_words, minlength=6)[1:5]
    )
    total = count_values @ n_words
    backoff_weight = (
        discount_by_count[np.minimum(count_values, 3)] @ n_words / total
        if total
        else 1.0
    )
    return {
        "head_contexts": head_contexts,
        "unigrams": (
            discount_by_count,
            max(total, 1),
            backoff_weight / layout["n_ids"],
        ),
    }


class _NgramTrie:
    """A trie over the n-grams of one order. The input must include every continuation of each context it contains.

    A node is keyed by its parent's index and its own word id, so no key has to pack multiple word ids.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        discount_by_count: np.ndarray,
        n_ids: int,
    ) -> None:
        self._n_ids = n_ids
        self._levels = []
        nodes = np.zeros(len(keys), np.int64)
        for ids in keys.T:
            node_keys = nodes * n_ids + ids
            offsets = arrays.find_run_offsets(node_keys)
            self._levels.append(node_keys[offsets[:-1]])
            contexts = nodes
            nodes = arrays.lengths_to_segment_ids(np.diff(offsets))
        offsets = arrays.find_run_offsets(contexts)
        ngram_discounts = discount_by_count[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, offsets[:-1])
        self._own = (counts - ngram_discounts) / totals[contexts]
        self._left_over = np.add.reduceat(ngram_discounts, offsets[:-1]) / totals

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the next lower order."""
        nodes = 0
        for level, ids in zip(self._levels, ngrams.T):
            # Children of a missing node get negative keys, so their lookups miss too.
            contexts = nodes
            nodes = arrays.search_sorted_keys(level, nodes * self._n_ids + ids)
        return (
            arrays.take_or_default(self._own, nodes, 0.0)
            + arrays.take_or_default(self._left_over, contexts, 1.0) * lower_order_probs
        )


def _iter_trigram_blocks(
    batches: Iterator[pa.RecordBatch], layout: dict
) -> Iterator[tuple]:
    """Yield ``(block, trigram keys, trigram count per row, n_contexts)`` for each block of rows.

    ``n_contexts`` holds the continuation count of each trigram's last word if it is a tail word, and 0 otherwise. It is
    None if the rows do not include continuation counts.
    """
    head_index = pd.Index(layout["head"])
    for block in arrays.iter_row_blocks(batches, _BLOCK_BYTES):
        hashes, offsets = _hash_words(block)
        ranks = head_index.get_indexer(hashes)
        has_words = np.diff(offsets) > 0
        ids = np.where(ranks < 0, _UNKNOWN, ranks + _N_MARKS)
        end_offsets = offsets[1:][has_words]
        n_contexts = None
        if "tail_words" in block.column_names:
            tail = pa.RecordBatch.from_struct_array(
                block["tail_words"].flatten()
            ).sort_by("word")
            is_rare = ranks < 0
            tail_indices = arrays.search_sorted_keys(
                tail["word"].to_numpy(), hashes[is_rare]
            )
            ids[is_rare] = arrays.take_or_default(
                tail["id"].to_numpy(), tail_indices, _UNKNOWN
            )
            if "n_contexts" in tail.column_names:
                n_contexts = np.zeros(len(ids), np.int64)
                n_contexts[is_rare] = arrays.take_or_default(
                    tail["n_contexts"].to_numpy(), tail_indices, 0
                )
                n_contexts = np.insert(n_contexts, end_offsets, 0)
        last_ids = np.insert(ids, end_offsets, _BOUNDARY)
        middle_ids = np.roll(last_ids, 1)
        first_ids = np.where(middle_ids == _BOUNDARY, _BOUNDARY, np.roll(last_ids, 2))
        yield block, np.stack([middle_ids, first_ids, last_ids], axis=1), np.diff(
            offsets
        ) + has_words, n_contexts


def _trigrams_to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams[:, ::2]


def _get_shard_ranges(
    middle_ids: np.ndarray, layout: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first shard and the number of shards for each middle word's trigrams. Tail words use one shard."""
    in_head = middle_ids < len(layout["homes"])
    base_shards, fanouts = (
        layout[name].take(middle_ids, mode="clip") for name in ("homes", "spreads")
    )
    return np.where(in_head, base_shards, middle_ids), np.where(in_head, fanouts, 1)


def _assign_trigram_shards(trigrams: np.ndarray, layout: dict) -> np.ndarray:
    base_shards, fanouts = _get_shard_ranges(trigrams[:, 0], layout)
    return (base_shards + trigrams[:, 1] % fanouts) % layout["n_shards"]


def _unigram_probabilities(
    ids: np.ndarray, tail_contexts: np.ndarray | int, params: dict
) -> np.ndarray:
    head_contexts, (discount_by_count, total, floor_prob) = (
        params["head_contexts"],
        params["unigrams"],
    )
    n_contexts = np.where(
        ids < len(head_contexts), head_contexts.take(ids, mode="clip"), tail_contexts
    )
    return (
        n_contexts - discount_by_count[np.minimum(n_contexts, 3)]
    ) / total + floor_prob


def _score_shard(
    batches: Iterator[pa.RecordBatch], params: dict, n_sum_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of cost and word count per document.

    One shard's counts are held in memory at a time, while the words to score are streamed.
    """

    def compute_costs(row: dict) -> packed.Entries:
        trigrams, values = packed.entries(row)
        doc_keys, tail_contexts = values.T if values.ndim > 1 else (values, 0)
        last_ids = trigrams[:, -1]
        probs = tries[_BIGRAMS].interpolate(
            _trigrams_to_bigrams(trigrams),
            _unigram_probabilities(last_ids, tail_contexts, params),
        )
        probs = tries[_TRIGRAMS].interpolate(trigrams, probs)
        probs[last_ids == _UNKNOWN] /= params["n_unknown"]
        doc_indices, unique_keys = pd.factorize(doc_keys)
        costs = np.bincount(doc_indices, np.rint(-np.log2(probs) * _UNITS_PER_BIT))
        return unique_keys, np.stack(
            [costs.astype(np.int64), np.bincount(doc_indices)], axis=1
        )

    def build_trie(kind: int, rows: Iterator[dict]) -> _NgramTrie:
        keys, counts = packed.sum_entries(map(packed.entries, rows))
        ngram_order = 2 if kind == _BIGRAMS else 3
        return _NgramTrie(
            keys.reshape(-1, ngram_order),
            counts,
            params["discounts"][kind],
            params["n_ids"],
        )

    for _, shard_rows in groupby(arrays.iter_rows(batches), itemgetter("shard")):
        tries = [build_trie(kind, iter(())) for kind in (_BIGRAMS, _TRIGRAMS)]
        for kind, rows in groupby(shard_rows, itemgetter("kind")):
            if kind == _WORDS_TO_SCORE:
                yield from (
                    packed.hash_partition(*packed.sum_entries(chunk), n_sum_shards)
                    for chunk in batched(map(compute_costs, rows), 256)
                )
            else:
                tries[kind] = build_trie(kind, rows)
