"""Drop lines that match a template recurring across documents, using only SQL functions.

Lines are parsed like log messages, with a fixed-depth parse tree: the first level is the token count and each further
level is one leading token. Tokens containing a digit, ``@`` or ``://`` are masked as variables up front. Within a leaf,
a line's template keeps the tokens it shares with most similar lines and replaces the rest with ``<*>``.

Log parsers learn a leaf's templates incrementally. Here they are derived from per-position token counts instead, so
they do not depend on line order and no leaf has to fit in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm.frames import RowKeys, materialize, text_or_empty
from swapbars.llm.words import WHITESPACE_PATTERN
from swapbars.scale.joins import join_group_aggregates, prepare_lookup_table
from swapbars.scale.scratch import StagingSlot, scratch_scope

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*+"
_VARIANT_KEYS = ["leaf", "variant"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree depth and thresholds for detecting recurring templates."""

    leading_tokens: int = 2
    # Minimum percentage of a line's tokens that must be constant in its template.
    similarity_percent: int = 60
    min_documents: int = 5


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return ``doc_id, line_no, template, n_documents`` for each line (0-based) that ``drop_recurring_lines`` drops."""
    keys = RowKeys(docs)
    return (
        docs.select(keys.column, "doc_id")
        .join(_match_recurring_templates(keys, config), "key")
        .drop("key")
    )


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove all lines whose template occurs in at least ``min_documents`` documents.

    Blank lines and lines containing only variables are kept. Each document counts once, even if it repeats a template
    or its row is duplicated. Duplicates with different ids count separately, so deduplicate documents first. A null
    text has no lines and is returned as an empty string.

    Returns ``doc_id, n_lines, n_dropped, dropped_lines, clean_text``.
    """
    keys = RowKeys(docs)
    dropped_lines = (
        _match_recurring_templates(keys, config)
        .groupBy("key")
        .agg(F.collect_list("line_no").alias("dropped_lines"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    return (
        docs.select(keys.column, "doc_id", text_or_empty())
        .join(dropped_lines.hint("shuffle_hash"), "key", "left")
        .withColumn(
            "dropped_lines",
            F.coalesce(F.sort_array("dropped_lines"), F.array().cast("array<int>")),
        )
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            F.when(F.col("text") == "", 0)
            .otherwise(F.size("lines"))
            .cast("long")
            .alias("n_lines"),
            F.size("dropped_lines").cast("long").alias("n_dropped"),
            "dropped_lines",
            F.array_join(
                F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)),
                "\n",
            ).alias("clean_text"),
        )
    )


def _match_recurring_templates(keys: RowKeys, config: TemplateTreeConfig) -> DataFrame:
    """Return ``key, line_no, template, n_documents``, parsing each variant (a distinct line in a leaf) only once."""
    result_slot = StagingSlot()
    lines = _assign_lines_to_leaves(keys.texts(), config)
    with scratch_scope():
        frequent_leaves = prepare_lookup_table(
            lines.groupBy("leaf")
            .count()
            .filter(F.col("count") >= config.min_documents)
            .select("leaf")
        )
        masked_lines = lines.join(frequent_leaves, "leaf").select(
            "key", "line_no", "leaf", _mask_variables(F.col("line")).alias("line")
        )
        candidates = materialize(masked_lines.withColumn("variant", F.xxhash64("line")))
        variants = materialize(
            candidates.groupBy(*_VARIANT_KEYS, "line").agg(
                F.count_distinct("key").alias("n_documents")
            )
        )
        matched_lines = materialize(
            candidates.drop("line")
            .join(materialize(_extract_templates(variants, config)), _VARIANT_KEYS)
            .drop(*_VARIANT_KEYS)
        )
        doc_counts = matched_lines.groupBy("template").agg(
            F.count_distinct("key").alias("n_documents")
        )
        recurring_templates = doc_counts.filter(
            F.col("n_documents") >= config.min_documents
        )
        return materialize(
            join_group_aggregates(matched_lines, recurring_templates, ["template"]),
            result_slot,
        )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _mask_variables(tokens: Column) -> Column:
    return F.when(
        tokens.rlike("[0-9@:]"),
        F.regexp_replace(tokens, _VARIABLE_TOKEN_PATTERN, WILDCARD),
    ).otherwise(tokens)


def _assign_lines_to_leaves(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Split texts into lines, normalise their whitespace and hash each line's parse tree path into ``leaf``."""
    raw_line, line = F.col("raw"), F.col("line")
    has_irregular_whitespace = raw_line.contains("  ") | raw_line.rlike(r"[\x09-\x0D]")
    n_tokens = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    return (
        texts.select("key", F.posexplode(_split_lines()).alias("line_no", "raw"))
        .withColumn(
            "line",
            F.trim(
                F.when(
                    has_irregular_whitespace,
                    F.regexp_replace(raw_line, WHITESPACE_PATTERN, " "),
                ).otherwise(raw_line)
            ),
        )
        .withColumn(
            "leaf",
            F.xxhash64(
                n_tokens,
                _mask_variables(F.substring_index(line, " ", config.leading_tokens)),
            ),
        )
    )


def _extract_templates(variants: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Derive a template for each variant that shares enough tokens with other lines in its leaf.

    A token's support is its frequency at that position within the leaf. If a template needs at least k constant tokens,
    the k-th highest support estimates the size of the line's cluster (``family``). A token stays constant if its
    support is more than half the cluster size and at least ``min_documents``.
    """
    tokens = variants.select(
        *_VARIANT_KEYS,
        "n_documents",
        F.posexplode(F.split("line", " ")).alias("place", "token"),
    )
    tokens = tokens.withColumn("cell", F.xxhash64("leaf", "place", "token"))
    token_support = tokens.groupBy("cell").agg(F.sum("n_documents").alias("support"))
    variant_supports = (
        join_group_aggregates(
            tokens,
            token_support.filter(F.col("support") >= config.min_documents),
            ["cell"],
        )
        .groupBy(*_VARIANT_KEYS)
        .agg(F.collect_list(F.struct("place", "support")).alias("supports"))
    )
    min_constant_tokens = F.ceil(
        F.size("tokens") * config.similarity_percent / 100
    ).cast("int")
    cluster_size = F.get(
        F.sort_array("supports.support", asc=False), min_constant_tokens - 1
    )
    template_tokens = F.map_zip_with(
        F.map_from_arrays(F.sequence(F.lit(0), F.size("tokens") - 1), "tokens"),
        F.map_from_entries("supports"),
        lambda _, token, support: F.when(
            2 * support > F.col("family"), token
        ).otherwise(WILDCARD),
    )
    return (
        variants.join(variant_supports, _VARIANT_KEYS)
        .withColumn("tokens", F.split("line", " "))
        .withColumn("family", F.explode(F.array_compact(F.array(cluster_size))))
        .select(
            *_VARIANT_KEYS,
            F.array_join(F.map_values(template_tokens), " ").alias("template"),
        )
        .filter(F.trim(F.replace("template", F.lit(WILDCARD))) != "")
    )
