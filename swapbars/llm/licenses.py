"""Detect the licence of every file in a document tree, using only SQL functions.

Candidate passages are matched against licence templates by cosine similarity of sparse TF-IDF vectors of unigrams and
bigrams. A file that declares no licence inherits from the nearest ancestor directory that has a licence file.

IDF is computed over the templates' licences, so a file's declared licence does not depend on the other files. The
prefilter skips a passage only if its missing terms make it impossible to reach the threshold for any template.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapbars.llm.frames import materialize, get_shuffle_partitions, text_or_empty
from swapbars.llm.license_templates import DISTINGUISHING_TERM_PATTERN, TEMPLATES
from swapbars.scale.joins import join_group_aggregates, prepare_lookup_table
from swapbars.scale.scratch import StagingSlot, scratch_scope

UNRECOGNISED = "NOASSERTION"

_LICENSE_FAMILY_PATTERN = r"(?:mit|isc|bsd|apache|mpl|[al]?gpl)v?[0-9]*"
# Matches names such as LICENSE-APACHE-2.0.txt, MIT-LICENSE or COPYING.LESSER, but not source files like license_utils.py.
_LICENSE_FILE_PATTERN = (
    rf"(?i)(?:^|/)(?:{_LICENSE_FAMILY_PATTERN}[-_])?(?:(?:un)?licen[cs]e|copying)[0-9]*"
    rf"(?:\.(?:{_LICENSE_FAMILY_PATTERN}|lesser|lib))?(?:[-_][^/.]*+(?:\.[0-9][^/.]*+)*+)?(?:\.(?:txt|md|rst))?$"
)
_BLOCK_COMMENT_PATTERN = r"(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)"
_DOCSTRING_PATTERN = r"(?s)(\"{3}|'{3}).*?\1"
_LINE_COMMENTS_PATTERN = r"(?m)^(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++"
_BLANK_LINE_PATTERN = r"\n\s*\n"
_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[1-9][0-9]*+)?"

# Out-of-vocabulary terms, such as a copyright holder's name, get the same IDF as a term that occurs in every licence.
_OOV_IDF = math.log(2)
# In a licence file, only passages at the start, at the end or covering a large share of the file are considered.
# A template must also contain at least that share of the passage's terms.
_HEADING_CHARS = 400
_CLOSING_CHARS = 200
_LARGE_SHARE = 0.25


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Detect the licence of each ``doc_id, path, text`` row, given (licence identifier, template text) pairs.

    A file's declared ``license`` comes from its highest-scoring passage, so a full licence text outranks an "all rights
    reserved" line above it; ties are broken by identifier. A passage must contain a template's distinguishing terms,
    such as its version. Licence files are matched only on their start, end and large passages, because their clauses
    often mention other licences.

    ``origin`` is ``header``, ``license_file``, or ``inherited`` from the directory in ``inherited_from``, where "" is
    the root. Multiple licence files in one directory yield all their licences joined by AND. A licence file that
    matches no template yields ``NOASSERTION`` and still overrides the licences of parent directories. A file without a
    path inherits nothing, and one without text can only inherit. These columns are all null if no licence applies.

    Returns ``doc_id, path, license, origin, similarity, inherited_from``.
    """
    result_slot = StagingSlot()
    with scratch_scope():
        is_license_file = F.coalesce(
            F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
        )
        folders = F.filter(
            F.split(F.regexp_replace("path", "[^/]*$", ""), "/"),
            lambda name: ~name.isin("", "."),
        )
        template_vectors = _build_template_vectors(
            files.sparkSession.createDataFrame(
                list(templates), "license string, text string"
            )
        )
        file_passages = materialize(
            files.select(
                "doc_id",
                "path",
                F.array_join(folders, "/").alias("folder"),
                is_license_file.alias("is_license_file"),
                _extract_passages(
                    text_or_empty(),
                    is_license_file,
                    _build_similarity_prefilter(template_vectors, min_similarity),
                ).alias("passages"),
            ).withColumn("wording", F.xxhash64("passages", "is_license_file"))
        )
        file_licenses = materialize(
            file_passages.drop("passages").join(
                _match_declared_licenses(
                    file_passages, template_vectors, min_similarity
                ),
                "wording",
                "left",
            )
        )
        origin = (
            F.when(F.col("is_license_file"), "license_file")
            .when(F.col("own").isNotNull(), "header")
            .when(F.col("above").isNotNull(), "inherited")
        )
        is_inherited = F.col("origin") == "inherited"
        fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED).otherwise(
            F.col("above.license")
        )
        resolved = file_licenses.join(
            _resolve_inherited_licenses(file_licenses), "folder", "left"
        ).withColumn("origin", origin)
        report = resolved.select(
            "doc_id",
            "path",
            F.coalesce("own.license", fallback_license).alias("license"),
            "origin",
            F.when(is_inherited, F.col("above.similarity"))
            .otherwise(F.col("own.similarity"))
            .alias("similarity"),
            F.when(is_inherited, F.col("above.ancestor")).alias("inherited_from"),
        )
        return materialize(report, result_slot)


def _extract_passages(
    text: Column, is_license_file: Column, prefilter: Callable[[Column], Column]
) -> Column:
    """Extract the lines, paragraphs, comments and docstrings that pass ``prefilter``.

    For licence files, the full text is also a candidate. ``prefilter`` must be monotonic: if it accepts part of a
    text, it must accept the whole text.
    """
    passages = F.concat(
        F.split(text, "\n"),
        F.split(text, _BLANK_LINE_PATTERN),
        *(
            F.regexp_extract_all(text, F.lit(pattern), 0)
            for pattern in (
                _BLOCK_COMMENT_PATTERN,
                _DOCSTRING_PATTERN,
                _LINE_COMMENTS_PATTERN,
            )
        ),
        F.when(is_license_file, F.array(text)).otherwise(F.array()),
    )

    def is_eligible(passage: Column) -> Column:
        is_large = F.octet_length(passage) >= _LARGE_SHARE * F.octet_length(text)
        heading = F.left(text, F.length(passage) + _HEADING_CHARS)
        closing = F.right(text, F.lit(_CLOSING_CHARS))
        return (
            ~is_license_file
            | is_large
            | heading.contains(passage)
            | closing.contains(passage)
        )

    candidates = F.filter(
        F.array_distinct(passages),
        lambda passage: is_eligible(passage) & prefilter(passage),
    )
    return F.when(prefilter(text), candidates).otherwise(F.array())


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _terms(words: Column) -> Column:
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda one, two: F.concat(one, F.lit(" "), two),
    )
    return F.concat(words, F.slice(bigrams, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _build_template_vectors(templates: DataFrame) -> DataFrame:
    """Build an L2-normalised TF-IDF vector for each template.

    Returns ``template, license, term, idf, weight, norm, n_decisive``, where ``norm`` is the norm before scaling.
    """
    keyed_templates = templates.distinct().select(
        F.xxhash64("license", "text").alias("template"), "license", "text"
    )
    terms = keyed_templates.select(
        "template", "license", F.explode(_terms(_tokenize(F.col("text")))).alias("term")
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    tf_idf = (1 + F.log("count")) * F.col("idf")
    template_window = Window.partitionBy("template")
    return prepare_lookup_table(
        terms.groupBy(*terms.columns)
        .count()
        .withColumn(
            "idf",
            F.log1p(templates.select("license").distinct().count() / doc_frequency),
        )
        .withColumn(
            "is_decisive",
            F.col("term").rlike(rf"\A(?:{DISTINGUISHING_TERM_PATTERN})\z"),
        )
        .withColumn("n_decisive", F.count_if("is_decisive").over(template_window))
        .withColumn("norm", F.sqrt(F.sum(tf_idf * tf_idf).over(template_window)))
        .withColumn("weight", tf_idf / F.col("norm"))
        .drop("count")
    )


def _build_similarity_prefilter(
    template_vectors: DataFrame, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate that accepts every text that could reach ``min_similarity`` with some template.

    Cosine similarity is bounded above by the norm of the template vector restricted to the text's terms. A text can
    contain a bigram only if it contains the bigram's longer word, so the bigram's weight is assigned to that word and
    no bigrams need to be generated.
    """
    # The tolerance exceeds the rounding error of the similarity scores.
    min_squared_norm = max(min_similarity - 1e-6, 0) ** 2
    longer_word = F.array_max(
        F.transform(
            F.split("term", " "),
            lambda word: F.struct(F.length(word), word.alias("word")),
        )
    )
    # Each template starts with a penalty of 1 per distinguishing term, which only that term can offset.
    word_score = F.expr("sum(weight * weight + int(is_decisive)) AS square")
    word_scores = template_vectors.groupBy(
        "template", "n_decisive", longer_word.word.alias("word")
    ).agg(word_score)
    # Prefix filtering: a template's first words cannot reach the threshold even together, so a text must contain one
    # of the rest, the keywords. Short, common words sort first and distinguishing ones last, so keywords are selective.
    prefix_window = Window.partitionBy("template").orderBy(
        F.col("square") > 1, F.length("word"), "word"
    )
    rows = word_scores.withColumn(
        "is_key",
        F.sum("square").over(prefix_window) - F.col("n_decisive") >= min_squared_norm,
    ).collect()
    penalties = {row.template: -float(row.n_decisive) for row in rows}
    template_indices = {template: index for index, template in enumerate(penalties)}
    scores_by_word = {row.word: [0.0] * len(template_indices) for row in rows}
    keywords = {row.word for row in rows if row.is_key}
    for row in rows:
        scores_by_word[row.word][template_indices[row.template]] = row.square
    score_map = F.from_json(
        F.lit(json.dumps(scores_by_word)), "map<string, array<double>>"
    )

    def can_reach_threshold(words: Column) -> Column:
        known_words = F.array_distinct(
            F.filter(words, lambda word: word.isin(list(scores_by_word)))
        )
        upper_bounds = F.aggregate(
            known_words,
            F.lit(list(penalties.values())),
            lambda acc, word: F.zip_with(acc, score_map[word], _add),
        )
        return F.exists(words, lambda word: word.isin(keywords)) & (
            F.array_max(upper_bounds) >= min_squared_norm
        )

    # A single-element array binds the tokens to a lambda variable, so they are evaluated only once.
    return lambda text: F.exists(F.array(_tokenize(text)), can_reach_threshold)


def _add(one: Column, two: Column) -> Column:
    return one + two


def _match_declared_licenses(
    file_passages: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the declared licence for each ``wording`` (a hash of a file's passages), scoring duplicates only once."""
    passages = file_passages.select(
        "wording", "is_license_file", F.posexplode("passages").alias("place", "text")
    ).distinct()
    # Round so that floating-point summation order cannot decide ties.
    cosine = F.round(F.sum(F.col("own_weight") * F.col("weight")), 9)
    # Repartition by wording so the template join and all three aggregations need no further shuffle.
    return materialize(
        _build_passage_vectors(
            passages.repartition(get_shuffle_partitions(file_passages), "wording"),
            template_vectors,
        )
        .join(template_vectors, "term")
        .groupBy(
            "wording", "place", "license", "template", "norm", "n_decisive", "n_needed"
        )
        .agg(
            cosine.alias("similarity"),
            F.expr(
                "count_if(is_decisive) = n_decisive AND count(*) >= n_needed AS fits"
            ),
        )
        .filter((F.col("similarity") >= min_similarity) & F.col("fits"))
        .withColumn("support", F.round(F.col("similarity") * F.col("norm"), 6))
        .groupBy("wording", "place")
        .agg(
            F.min(
                F.struct(-F.col("similarity"), "license", "similarity", "support")
            ).alias("best")
        )
        .groupBy("wording")
        .agg(
            F.min(
                F.struct(-F.col("best.support"), "best.license", "best.similarity")
            ).alias("own")
        )
    )


def _build_passage_vectors(
    passages: DataFrame, template_vectors: DataFrame
) -> DataFrame:
    """Build an L2-normalised TF-IDF vector for each passage, as ``term, own_weight`` rows.

    ``n_needed`` is the minimum number of terms a template must share with the passage. Term frequencies and norms are
    computed within each row to avoid shuffling terms.
    """
    idf_by_term = dict(template_vectors.select("term", "idf").collect())
    idf_map = F.from_json(F.lit(json.dumps(idf_by_term)), "map<string, double>")
    terms, run_ends = F.col("terms"), F.col("stops")
    run_end_markers = F.transform(
        terms,
        lambda term, index: F.when(
            ~term.eqNullSafe(F.get(terms, index + 1)), index + 1
        ),
    )

    def compute_tf_idf(run_end: Column, run_index: Column) -> Column:
        term = terms[run_end - 1]
        count = run_end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
        # Map lookups in Spark are linear scans, so check set membership first.
        idf = F.when(term.isin(list(idf_by_term)), idf_map[term]).otherwise(_OOV_IDF)
        return F.struct(term.alias("term"), ((1 + F.log(count)) * idf).alias("raw"))

    # The explode calls block predicate pushdown, which would otherwise recompute the arrays for every term.
    return (
        passages.withColumn(
            "terms", F.explode(F.array(F.sort_array(_terms(_tokenize(F.col("text"))))))
        )
        .withColumn("stops", F.explode(F.array(F.array_compact(run_end_markers))))
        .withColumn("vector", F.transform(run_ends, compute_tf_idf))
        .withColumn(
            "length",
            F.sqrt(
                F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.raw * x.raw)
            ),
        )
        .withColumn(
            "n_needed",
            F.when(F.col("is_license_file"), _LARGE_SHARE * F.size("vector")).otherwise(
                0
            ),
        )
        .select("wording", "place", "n_needed", "length", F.inline_outer("vector"))
        .selectExpr(
            "wording", "place", "n_needed", "term", "raw / length AS own_weight"
        )
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return each ``folder``'s licence as ``above``, from the nearest ancestor (or itself) that has licence files."""
    licenses = F.sort_array(
        F.collect_set(F.coalesce("own.license", F.lit(UNRECOGNISED)))
    )
    folder_licenses = (
        file_licenses.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.array_join(licenses, " AND ").alias("license"),
            F.min("own.similarity").alias("similarity"),
        )
    )
    depths = F.sequence(F.lit(0), F.size(F.split("folder", "/")))
    ancestors = (
        file_licenses.select("folder")
        .distinct()
        .select("folder", F.explode(depths).alias("depth"))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    return materialize(
        join_group_aggregates(ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(
            F.max(F.struct("depth", "ancestor", "license", "similarity")).alias("above")
        )
    )
