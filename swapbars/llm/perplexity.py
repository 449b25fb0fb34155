"""Filter documents by perplexity under a model trained on reference text, with one threshold per language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapbars.llm.frames import RowKeys, materialize, text_or_empty
from swapbars.llm.kneser_ney import TrigramModel, train_trigram_model
from swapbars.scale.joins import join_null_safe, prepare_lookup_table
from swapbars.scale.scratch import StagingSlot, scratch_scope

_HISTOGRAM_BINS_PER_BIT = 1024


@dataclass(frozen=True)
class HeldOutModels:
    """One model per fold, each trained on the reference texts of all other folds."""

    models: list[TrigramModel]

    def score(self, texts: DataFrame, waves: int = 2) -> DataFrame:
        """Score each text like ``TrigramModel.score``, using the model that was not trained on its fold."""
        fold = _assign_fold(len(self.models))
        fold_scores = (
            model.score(texts.filter(fold == fold_id), waves)
            for fold_id, model in enumerate(self.models)
        )
        return reduce(DataFrame.union, fold_scores)


def train_held_out_models(reference: DataFrame, n_folds: int = 2) -> HeldOutModels:
    """Train k-fold models for scoring a corpus that contains the reference texts.

    A single model would memorize its training texts. Their perplexity would be a small fraction of that of similar
    texts and would bias the quantiles downward. Folds are assigned by text hash, so exact duplicates are held out
    together.
    """
    if n_folds < 2:
        raise ValueError("holding texts out takes at least two folds")
    return HeldOutModels(
        [
            train_trigram_model(reference.filter(_assign_fold(n_folds) != fold_id))
            for fold_id in range(n_folds)
        ]
    )


def filter_by_perplexity(
    docs: DataFrame, model: TrigramModel | HeldOutModels, quantile: float = 0.9
) -> DataFrame:
    """Score every document and mark it as kept if its perplexity is at most the given quantile for its ``lang``.

    Quantiles are computed from a histogram of all documents, which avoids sorting a language in a single task. The
    ``threshold`` is the upper edge of the bin (0.07% wide) that contains the quantile, so ties are never split. A null
    language forms its own group. A document without words has a null perplexity and is not kept. If the documents
    include the reference texts, use a model from ``train_held_out_models``.

    Returns ``doc_id, lang, perplexity, threshold, kept``.
    """
    keys, result_slot = RowKeys(docs), StagingSlot()
    with scratch_scope():
        keyed_docs = docs.select(keys.column, "doc_id", "lang")
        scored = materialize(
            keyed_docs.join(model.score(keys.texts()), "key", "left"), result_slot
        )
    lang_window = Window.partitionBy("lang")
    thresholds = (
        scored.filter("bits_per_word IS NOT NULL")
        .groupBy(
            "lang",
            F.ceil(F.col("bits_per_word") * _HISTOGRAM_BINS_PER_BIT).alias("step"),
        )
        .count()
        .withColumn(
            "share",
            F.sum("count").over(lang_window.orderBy("step"))
            / F.sum("count").over(lang_window),
        )
        .filter(F.col("share") >= quantile)
        .groupBy("lang")
        .agg((F.min("step") / _HISTOGRAM_BINS_PER_BIT).alias("max_bits"))
    )
    return join_null_safe(
        scored, prepare_lookup_table(thresholds), ["lang"], "left"
    ).select(
        "doc_id",
        "lang",
        F.pow(F.lit(2.0), "bits_per_word").alias("perplexity"),
        F.pow(F.lit(2.0), "max_bits").alias("threshold"),
        F.coalesce(F.col("bits_per_word") <= F.col("max_bits"), F.lit(False)).alias(
            "kept"
        ),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.pmod(F.xxhash64(text_or_empty()), F.lit(n_folds))
