"""Group spelling variants under a canonical spelling chosen by corpus frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.llm.frames import materialize, materialize_and_aggregate
from swapbars.llm.variable_grams import GramIndexConfig, find_one_edit_pairs
from swapbars.llm.words import lowercase_ascii_column
from swapbars.scale.scratch import StagingSlot, scratch_scope

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of letters, with ASCII lowercased. A null text yields no rows."""
    tokens = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    word = F.col("word")
    return tokens.withColumn(
        "word",
        F.when(word.rlike("[A-Z]"), lowercase_ascii_column(word)).otherwise(word),
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
    index_config: GramIndexConfig = GramIndexConfig(),
) -> DataFrame:
    """Build a vocabulary from one row per ``word`` occurrence, and map each word to its canonical spelling.

    The vocabulary contains the words of at least ``min_length`` code points that occur ``n >= min_count`` times.
    Duplicate rows are all counted; null words, empty words and other columns are ignored. Two words are neighbours if
    their edit distance is 1. A word's ``form`` is its most frequent neighbour, with ties broken by code-point order,
    provided that neighbour occurs at least ``min_ratio`` times as often; otherwise it is null. The ``root`` is found by
    following ``form`` links transitively.

    Returns ``word, form, root, n, n_near, form_n``. An empty input produces no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    result_slot = StagingSlot()
    with scratch_scope():
        counts = (
            occurrences.filter(F.length("word") >= max(min_length, 1))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        vocabulary = materialize(counts.filter(F.col("n") >= min_count))
        neighbours = (
            find_one_edit_pairs(vocabulary, index_config)
            .selectExpr("stack(2, one.word, other, other.word, one) AS (word, near)")
            .groupBy("word")
            .agg(
                F.count("*").alias("n_near"),
                F.min(F.struct(-F.col("near.n"), "near.word", "near.n")).alias("best"),
            )
        )
        form = F.when(F.col("best.n") >= min_ratio * F.col("n"), F.col("best"))
        with_forms = vocabulary.join(neighbours, "word", "left").withColumns(
            {"form": form.word, "form_n": form.n}
        )
        words = materialize(with_forms.drop("best").fillna(0, ["n_near"]))
        with_roots = words.join(_roots(words), "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return materialize(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n"),
            result_slot,
        )


def _roots(words: DataFrame) -> DataFrame:
    """Return ``word, root`` for each word that has a form, using pointer jumping.

    Each iteration halves the chain length. Chains are short anyway, because word counts grow geometrically along them.
    """
    links = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    slot = StagingSlot()
    changed = True
    while changed:
        next_links = links.join(
            links.selectExpr("word AS root", "root AS onward"), "root", "left"
        )
        next_links = next_links.selectExpr(
            "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
        )
        links, changed = materialize_and_aggregate(next_links, "max(moved)", slot)
    return links.drop("moved")
