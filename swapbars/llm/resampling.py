"""Importance resampling: sample the documents of a corpus that resemble a set of target texts.

The corpus and the target are each modelled as a histogram of word n-grams over a fixed number of hash buckets. A
bucket's gain is the log ratio of its target probability to its corpus probability, and a document's weight is the mean
gain of its n-grams. Adding Gumbel noise and taking the top scores gives a weighted sample without replacement.

Gains and scores are fixed-point integers in thousandths, so results do not depend on summation order. The texts are
scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm import arrays, words
from swapbars.llm.frames import materialize_and_aggregate, text_or_empty
from swapbars.llm.selection import rank_smallest

UNITS_PER_NAT = 1000

_SUM_COLUMNS = ("n_words", "n_features", "total")


@dataclass(frozen=True)
class HashedNgramFeaturizer:
    """Hashes all space-joined n-grams of up to ``max_words`` words into ``n_buckets`` buckets with CRC-32.

    A word is a run of digits, letters and non-ASCII characters, with ASCII letters lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def histogram(self, texts: DataFrame) -> list[int]:
        """Count the features in each bucket across all texts. Each task pre-aggregates before the shuffle."""

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for block in arrays.iter_row_blocks(batches):
                for buckets, _ in self._runs(block["text"]):
                    counts += np.bincount(buckets, minlength=self.n_buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = texts.select(text_or_empty()).mapInArrow(
            count_features, "bucket long, n long"
        )
        totals = dict(partial_counts.groupBy("bucket").sum("n").collect())
        return [totals.get(bucket, 0) for bucket in range(self.n_buckets)]

    def gains(self, docs: DataFrame, target: DataFrame) -> list[int]:
        """Return each bucket's log-likelihood ratio, with add-one smoothing to avoid zero probabilities."""
        source_counts = self.histogram(docs)
        target_counts = self.histogram(target)
        n_source, n_target = (
            float(sum(counts) + self.n_buckets)
            for counts in (source_counts, target_counts)
        )
        ratios = (
            (t + 1) * n_source / ((s + 1) * n_target)
            for s, t in zip(source_counts, target_counts)
        )
        return [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]

    def sums(self, text: Column, gains: Sequence[int]) -> Column:
        """Return a struct of the text's ``n_words``, ``n_features`` and the ``total`` gain of those features."""
        bucket_gains = np.array(gains, np.int64)

        def sum_block(texts: pa.Array) -> tuple[np.ndarray, ...]:
            buckets, counts = zip(*self._runs(texts))
            totals = (
                np.diff(
                    arrays.lengths_to_offsets(bucket_gains[ids])[
                        arrays.lengths_to_offsets(n)
                    ]
                )
                for ids, n in zip(buckets, counts)
            )
            return counts[0], sum(counts), sum(totals)

        @F.arrow_udf(", ".join(f"{name} long" for name in _SUM_COLUMNS))
        def sums(texts: pa.Array) -> pa.Array:
            block_sums = map(sum_block, arrays.iter_text_blocks(texts))
            return pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*block_sums))), _SUM_COLUMNS
            )

        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each use of its result.
        return sums.asNondeterministic()(text)

    def _runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram order, yield the bucket ids concatenated across texts and the n-gram count per text."""
        data, offsets = arrays.to_bytes_and_offsets(texts)
        data = words.ascii_lower(data)
        word_mask = words.alphanumeric_mask(data)
        starts, lengths = words.find_word_spans(word_mask, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        # Replace separators with spaces so each n-gram's CRC can be computed incrementally from its (n-1)-gram prefix.
        normalized = np.where(word_mask, data, np.uint8(ord(" ")))
        checksums = words.update_crc32(
            np.zeros(len(starts), np.uint32), normalized, starts, lengths
        )
        for n_prefix_words in range(self.max_words):
            if n_prefix_words:
                checksums = words.update_crc32(
                    checksums[:-1],
                    normalized,
                    starts[n_prefix_words:] - 1,
                    lengths[n_prefix_words:] + 1,
                )
            ngram_counts = np.maximum(np.diff(word_offsets) - n_prefix_words, 0)
            yield checksums[
                arrays.concat_ranges(word_offsets[:-1], ngram_counts)
            ] % self.n_buckets, ngram_counts


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeaturizer = HashedNgramFeaturizer(),
) -> DataFrame:
    """Weight documents against the target's ``text`` and sample ``percent`` of those with at least ``min_words`` words.

    The sample size is rounded down. ``rank`` orders the sampled documents by descending score and is null for all
    others. Ties are broken by ascending id with nulls last, and duplicate rows get distinct ranks. A text without words
    has weight 0. The noise depends only on the seed and the id, so results are reproducible. An empty target is treated
    as a uniform distribution.

    Returns ``doc_id, n_features, weight, score, rank``.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    doc_id = F.col("doc_id")
    n_features = F.col("n_features")
    sort_columns = [
        -F.col("score"),
        doc_id.isNull().cast("long"),
        F.coalesce(doc_id, F.lit(0)),
        -n_features,
    ]
    scored, n_eligible = materialize_and_aggregate(
        docs.select(
            doc_id.cast("long"),
            features.sums(text_or_empty(), features.gains(docs, target)).alias("sums"),
        )
        .select("doc_id", "sums.*")
        .withColumn(
            "weight",
            F.expr(
                "if(n_features = 0, 0, (total - pmod(total, n_features)) DIV n_features)"
            ),
        )
        .withColumn("score", F.col("weight") + gumbel_noise(doc_id, seed))
        .withColumn(
            "key",
            F.when(
                F.col("n_words") >= min_words,
                F.array(*sort_columns, F.monotonically_increasing_id()),
            ),
        )
        .drop("n_words", "total"),
        "count(key)",
    )
    ranked = rank_smallest(
        scored.filter("key IS NOT NULL"), percent * n_eligible // 100
    )
    return ranked.unionByName(
        scored.filter("key IS NULL"), allowMissingColumns=True
    ).drop("key")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise in integer thousandths, from the first 32 bits of the SHA-256 of ``<seed>:<id>``."""
    hash_bits = F.conv(
        F.substring(F.sha2(F.concat_ws(":", F.lit(seed), doc_id), 256), 1, 8), 16, 10
    ).cast("long")
    return F.floor(-UNITS_PER_NAT * F.log(-F.log((hash_bits + 0.5) / 2**32)))
