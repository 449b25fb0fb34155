"""Queries that run each corpus operator with its production parameters, given a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars.llm import (
    decontamination,
    language_id,
    line_rules,
    line_templates,
    mixing,
    near_duplicates,
    repeats,
)
from swapbars.llm.frames import read_table
from swapbars.llm.perplexity import filter_by_perplexity, train_held_out_models
from swapbars.llm.resampling import importance_resample
from swapbars.llm.sketches import SimilarityConfig
from swapbars.llm.token_store import TokenStore, with_checksums
from swapbars.llm.tokenizing import read_tokenizer
from swapbars.scale.joins import prepare_lookup_table
from swapbars.scale.scratch import create_scratch_folder

SOURCE_WEIGHTS = mixing.cyclic_weights(1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words taken per document for a corpus-sized budget and cyclic source weights of 1, 2 and 3."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).drop(
        "budget"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% flagged as ``held_out``."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_id_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
        "kept",
    )


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that fail the line rules, and return each document with its counts and filter decision."""
    return line_rules.clean_lines(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's location, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, folder, "documents"),
        read_tokenizer(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return with_checksums(store.documents())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_near_duplicates(
        read_table(spark, folder, "documents"), config
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    items = decontamination.split_question_answer(
        read_table(spark, folder, "benchmark")
    )
    return decontamination.find_leaks(read_table(spark, folder, "documents"), items)


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using held-out models of high-quality, non-toxic documents."""
    docs = read_table(spark, folder, "documents")
    reference_ids = (
        read_table(spark, folder, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
    return filter_by_perplexity(
        docs,
        train_held_out_models(
            docs.join(prepare_lookup_table(reference_ids), "doc_id", "semi")
        ),
    )


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 200 bytes or more, and return each document's removal counts and a hash of what remains."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and score against the benchmark, with ranks for the sampled 25%."""
    return importance_resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
