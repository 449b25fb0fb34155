"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest context in
which it was observed, plus an escape cost for each longer known context (method C, with exclusion). The statistics are
not updated during scoring, and a text is assigned the language that encodes it in the fewest bits.

An n-gram is a byte and up to ``order`` preceding bytes, packed into one integer with the oldest byte most significant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapbars.llm import arrays
from swapbars.llm.frames import materialize_and_aggregate, text_or_empty
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.ordered import top_n_per_group
from swapbars.scale.scratch import scratch_scope

UNDETERMINED = "und"

_BITS_PER_BYTE = np.uint64(8)
_BLOCK_BYTES = 2 << 20

# One dict of arrays per context length, plus the code length in bits of a byte never seen in the language.
ContextTree = tuple[list[dict[str, np.ndarray]], float]


@dataclass(frozen=True)
class LanguageIdModel:
    """A PPM model with one context tree per language, sorted by language name."""

    languages: list[str]
    order: int
    trees: Broadcast

    def code_lengths(self, text: Column) -> Column:
        """Return an array column with the text's code length in bits under each language's tree."""
        order, trees = self.order, self.trees

        @F.arrow_udf("array<double>")
        def code_lengths(texts: pa.Array) -> pa.Array:
            block_bits = [
                _text_code_lengths(block, trees.value, order)
                for block in arrays.iter_text_blocks(texts, _BLOCK_BYTES)
            ]
            return arrays.to_list_array(
                np.concatenate(block_bits).ravel(),
                np.arange(len(texts) + 1) * len(trees.value),
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each use of its result.
        return code_lengths.asNondeterministic()(text)


def sample_training_data(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``lang, text`` for a bounded random sample of the distinct labelled texts, without truncating them.

    Each language contributes at most ``max_rows`` texts, limited to an equal share of ``max_bytes``. A language whose
    texts all exceed that budget contributes a single text. The sample depends only on the texts and their labels.
    """
    texts = labelled_df.where("lang IS NOT NULL AND text != ''").select(
        "lang", "text", F.xxhash64("text").alias("draw")
    )
    sizes, n_languages = materialize_and_aggregate(
        texts.select("lang", "draw", F.octet_length("text").alias("size")).distinct(),
        "size(collect_set(lang))",
    )
    byte_budget = max_bytes // max(n_languages, 1)
    candidates = top_n_per_group(
        sizes,
        ["lang"],
        [F.greatest("size", F.lit(byte_budget)), "draw"],
        max_rows,
        "turn",
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("turn"))
    sampled_keys = (
        candidates.withColumn("so_far", cumulative_bytes)
        .where(f"so_far <= {byte_budget} OR turn = 1")
        .select("lang", "draw")
    )
    return (
        texts.join(prepare_lookup_table(sampled_keys), ["lang", "draw"], "semi")
        .drop("draw")
        .distinct()
    )


def train_language_id_model(
    labelled_df: DataFrame,
    order: int = 4,
    max_rows: int = 1000,
    max_bytes: int = 16 << 20,
) -> LanguageIdModel:
    """Build the context trees from a sample of the rows with a ``text`` and a ``lang`` (see ``sample_training_data``).

    Sampling bounds the size of the broadcast model. The trees store every n-gram in the sample, so their code lengths
    are exact.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                blocks = arrays.iter_text_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), _BLOCK_BYTES
                )
                block_counts = [
                    arrays.value_counts(_extract_byte_ngrams(block, order)[0])
                    for block in blocks
                ]
                ngrams, counts = arrays.sum_by_key(
                    *map(np.concatenate, zip(*block_counts))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "n": counts,
                    }
                )

    with scratch_scope():
        sample = sample_training_data(labelled_df, max_rows, max_bytes)
        max_order_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram long, n long"
        )
        ngram_counts = (
            _count_ngrams_by_context_length(max_order_counts, order)
            .toArrow()
            .sort_by("gram")
        )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    trees = [
        _build_context_tree(
            ngram_counts.filter(pc.equal(ngram_counts["lang"], lang)), order
        )
        for lang in languages
    ]
    return LanguageIdModel(
        languages, order, labelled_df.sparkSession.sparkContext.broadcast(trees)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Predict each document's language from its text alone.

    ``score`` is the predicted language's probability among the model's languages; ties go to the first name in sort
    order. A text that is null or has no letters is ``und`` with score 0, as is every text if the model has no
    languages. ``kept`` is true if ``score`` is at least ``min_score`` and ``bits_per_byte`` is at most
    ``max_bits_per_byte``. The second check rejects texts that do not resemble even the best-scoring language.

    Returns ``doc_id, lang_pred, score, bits_per_byte, kept``.
    """
    return _predict_language(
        docs, F.col("doc_id"), model, min_score, max_bits_per_byte
    ).withColumnRenamed("row", "doc_id")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``identify_languages`` marks as ``kept``."""
    return (
        _predict_language(docs, F.struct("*"), model, min_score, max_bits_per_byte)
        .where("kept")
        .select("row.*")
    )


def _predict_language(
    docs: DataFrame,
    passthrough_col: Column,
    model: LanguageIdModel,
    min_score: float,
    max_bits_per_byte: float,
) -> DataFrame:
    text = text_or_empty()
    min_bits = F.array_min("bits")
    scored = docs.select(
        passthrough_col.alias("row"),
        F.octet_length(text).alias("n_bytes"),
        (text.rlike(r"\p{L}") & F.lit(bool(model.languages))).alias("known"),
        model.code_lengths(text).alias("bits"),
    )
    best_lang = F.get(
        F.lit(model.languages).cast("array<string>"),
        F.array_position("bits", min_bits).cast("int") - 1,
    )
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(F.lit(2.0), min_bits - bits)
    )
    return scored.select(
        "row",
        F.when(F.col("known"), best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("known"), 1 / normalizer).otherwise(0.0).alias("score"),
        F.when(F.col("known"), min_bits / F.col("n_bytes")).alias("bits_per_byte"),
    ).withColumn(
        "kept",
        F.coalesce(
            (F.col("score") >= min_score)
            & (F.col("bits_per_byte") <= max_bits_per_byte),
            F.lit(False),
        ),
    )


def _count_ngrams_by_context_length(
    max_order_counts: DataFrame, order: int
) -> DataFrame:
    """Return each n-gram's count ``n`` per context ``length``, with its context's ``total`` including escapes."""
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND((1 << 8 * n_bytes) - 1)
            for n_bytes in range(1, order + 2)
        )
    )
    # Window partitions stay small: at most 256 distinct bytes can follow a context.
    context_window = Window.partitionBy("lang", "length", F.shiftright("gram", 8))
    return (
        max_order_counts.select(
            "lang", "n", F.posexplode(suffixes).alias("length", "gram")
        )
        .groupBy("lang", F.col("length").cast("byte").alias("length"), "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum(F.col("n") + 1).over(context_window))
    )


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the text offsets. Each text is left-padded with newlines."""
    data, offsets = arrays.to_bytes_and_offsets(texts)
    ngrams, lagged = data.astype(np.uint64), data
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[offsets[offsets < len(data)]] = ord("\n")
        ngrams |= lagged.astype(np.uint64) << np.uint64(8 * lag)
    return ngrams, offsets


def _ngram_suffix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * n_bytes) - 1)


def _build_context_tree(counts: pa.Table, order: int) -> ContextTree:
    """Convert a language's counts, sorted by n-gram, into code lengths for every byte and escape in every context.

    Bytes observed in a context cannot follow an escape from it. Excluding them scales all probabilities in the next
    shorter context by the same factor, so that factor is folded into the escape probability.
    """
    levels, lower_order_probs = [], None
    for length in range(order + 1):
        level = counts.filter(pc.equal(counts["length"], length))
        ngrams = level["gram"].to_numpy().view(np.uint64)
        ngram_counts = level["n"].to_numpy()
        totals = level["total"].to_numpy()
        starts = arrays.find_run_offsets(ngrams >> _BITS_PER_BYTE)[:-1]
        probs = ngram_counts / totals
        escape_probs = (
            totals[starts] - np.add.reduceat(ngram_counts, starts)
        ) / totals[starts]
        if length:
            escape_probs /= 1 - np.add.reduceat(
                lower_order_probs[
                    arrays.search_sorted_keys(
                        levels[-1]["grams"], _ngram_suffix(ngrams, length)
                    )
                ],
                starts,
            )
        levels.append(
            {
                "grams": ngrams,
                "bits": -np.log2(probs),
                "contexts": ngrams[starts] >> _BITS_PER_BYTE,
                "escape": -np.log2(escape_probs),
            }
        )
        lower_order_probs = probs
    return levels, float(np.log2(max(256 - len(levels[0]["grams"]), 1)))


def _ngram_code_lengths(ngrams: np.ndarray, tree: ContextTree) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte under ``tree``."""
    levels, unseen_byte_bits = tree
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length, level in reversed(list(enumerate(levels))):
        suffixes = _ngram_suffix(ngrams[pending], length + 1)
        ngram_indices = arrays.search_sorted_keys(level["grams"], suffixes)
        bits[pending] += arrays.take_or_default(level["bits"], ngram_indices, 0.0)
        pending = pending[ngram_indices < 0]
        context_indices = arrays.search_sorted_keys(
            level["contexts"], suffixes[ngram_indices < 0] >> _BITS_PER_BYTE
        )
        bits[pending] += arrays.take_or_default(level["escape"], context_indices, 0.0)
    bits[pending] += unseen_byte_bits
    return bits


def _text_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return the code length of each text under each tree. N-grams are deduplicated before lookup."""
    ngrams, offsets = _extract_byte_ngrams(texts, order)
    inverse_indices, unique_ngrams = pd.factorize(ngrams, sort=True)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    bits = np.zeros((len(texts), len(trees)))
    for lang_index, tree in enumerate(trees):
        bits[non_empty_rows, lang_index] = np.add.reduceat(
            _ngram_code_lengths(unique_ngrams, tree)[inverse_indices],
            offsets[non_empty_rows],
        )
    return bits
