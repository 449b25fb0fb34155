"""Mix sources to target weights, using only SQL functions and without sorting documents.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as fit its
target, and the remainder is filled with documents whose hash is below a threshold. The threshold is found by radix
selection: a histogram of word counts by the hash's leading bits locates the bucket containing it, and only that
bucket's documents are rescanned using the next bits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapbars.llm.frames import materialize
from swapbars.llm.words import word_count
from swapbars.scale.joins import join_null_safe, prepare_lookup_table

_BUCKET_BITS = 11
_DRAW_BITS = 4 * _BUCKET_BITS

WeightFunction = Callable[[Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    return lambda source: F.coalesce(
        *(
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(float(default_weight)),
    )


def cyclic_weights(*cycle: float) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
        )

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled under each budget.

    A budget is a multiple of the total word count of ``docs``. It is split across sources by weight, with each source
    capped at ``max_repeats`` times its size and the excess redistributed to the others. Each source is within half a
    document of its target, and the mix for a smaller budget is a subset of the mix for a larger one.

    Null is treated as its own source. Empty documents add nothing to the word counts, and a source with no words or no
    positive weight contributes no documents. Duplicate rows have the same hash, so they are sampled together.

    Returns ``doc_id, size, source_size, target, taken, copies, source, budget``.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs, seed))
    return join_null_safe(
        doc_sizes,
        _compute_sampling_thresholds(doc_sizes, weights, budgets, max_repeats),
        ["source"],
        "inner",
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_num_copies() * F.col("size")).alias("taken"),
        _num_copies().alias("copies"),
        "source",
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by ``plan_mix``, with each row repeated as many times as it is sampled."""
    thresholds = _compute_sampling_thresholds(
        materialize(_compute_doc_sizes(docs, seed)), weights, [budget], max_repeats
    )
    rows = docs.select(F.struct("*").alias("row"), "source", _sampling_hash(seed))
    return (
        join_null_safe(rows, thresholds, ["source"], "inner")
        .select(
            "row", F.explode(F.array_repeat(F.lit(True), _num_copies().cast("int")))
        )
        .select("row.*")
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    ).alias("draw")


def _num_copies() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        _sampling_hash(seed),
    )


def _allocate_word_budgets(
    doc_sizes: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float],
    max_repeats: int,
) -> DataFrame:
    """Compute each source's target word count per budget. Windows run over one row per source, never over documents.

    Uses water-filling: sources saturate in order of cap / weight. For any assumed set of saturated sources, the words
    per unit weight left for the others are a lower bound on the true level, and the bound is exact for the correct set.
    """
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(F.try_divide("cap", "weight"), "source")
    saturated_words = F.coalesce(
        F.sum("cap").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    unsaturated_weight = F.sum("weight").over(
        budget_window.orderBy(F.try_divide("cap", "weight").desc(), F.desc("source"))
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weights(F.col("source")), F.lit(0.0)))
        .withColumn(
            "cap",
            F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(
                0
            ),
        )
        .withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "level",
            F.try_divide(
                F.col("budget") * F.sum("source_size").over(budget_window)
                - saturated_words,
                unsaturated_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                F.col("cap").cast("double"),
                F.max("level").over(budget_window) * F.col("weight"),
            ),
        )
        .select("budget", "source", "source_size", "target")
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float],
    max_repeats: int,
) -> DataFrame:
    """Compute, per budget and source, the full ``epochs`` and the hash ``threshold`` below which a row gets an extra copy."""
    search_state = prepare_lookup_table(
        _allocate_word_budgets(doc_sizes, weights, budgets, max_repeats)
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long"))
    )
    candidates = join_null_safe(
        doc_sizes.drop("doc_id"), search_state, ["source"], "inner"
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, 0, -_BUCKET_BITS):
        boundaries = prepare_lookup_table(
            _find_boundary_buckets(candidates, shift).drop("words")
        )
        bucketed_docs = candidates.select(
            "budget",
            "source",
            "size",
            "draw",
            F.shiftright("draw", shift).alias("prefix"),
        )
        candidates = materialize(
            join_null_safe(
                bucketed_docs, boundaries, ["budget", "source", "prefix"], "inner"
            )
        )
    round_up = (2 * F.col("wanted") > F.col("words")).cast("long")
    has_remainder = F.col("target") > F.col("epochs") * F.col("source_size")
    threshold = (
        F.when(has_remainder, F.col("prefix") + round_up)
        .otherwise(0)
        .alias("threshold")
    )
    return prepare_lookup_table(
        _find_boundary_buckets(candidates, 0).select(
            "budget", "source", "source_size", "target", "epochs", threshold
        )
    )


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the hash bucket where each cumulative word count reaches ``wanted``, and the words still needed from it."""
    group_cols = ["budget", "source", "source_size", "target", "epochs"]
    histogram = candidates.groupBy(
        *group_cols, "wanted", F.shiftright("draw", shift).alias("prefix")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("budget", "source").orderBy("prefix")
    ) - F.col("words")
    return (
        histogram.agg(F.sum("size").alias("words"))
        .withColumn("wanted", F.greatest("wanted", F.lit(0.0)) - preceding_words)
        .filter("wanted >= 0")
        .groupBy(*group_cols)
        .agg(F.max(F.struct("prefix", "wanted", "words")).alias("boundary"))
        .select(*group_cols, "boundary.*")
    )
