"""Prepare raw documents for training: language filtering, deduplication, decontamination, mixing and tokenization.

Every stage takes a Spark session, the previous stage's output, and the input table directory. All stages process full
texts of any length and return an empty result for empty input. Stages that return documents preserve the input schema,
including any extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapbars.llm import decontamination, language_id, mixing, near_duplicates
from swapbars.llm.frames import read_table, materialize
from swapbars.llm.queries import EOS_TOKEN_ID, SOURCE_WEIGHTS, TOKENIZER_FILE
from swapbars.llm.sketches import SimilarityConfig
from swapbars.llm.token_store import TokenStore, with_checksums
from swapbars.llm.tokenizing import read_tokenizer
from swapbars.scale.scratch import StagingSlot, create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop the documents it cannot classify.

    Texts that are null, empty, contain no letters, or tie between two languages are dropped. A null ``lang`` only
    excludes a row from training; if no row is labelled, all rows are dropped. Duplicate rows get the same result.
    """
    return language_id.drop_unidentified(
        docs, language_id.train_language_id_model(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the smallest ID.

    Null IDs sort last. Identical rows are reduced to one, except that texts with no words never count as duplicates.
    """
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Matching uses only the text, so duplicate rows get the same result. Null and empty texts are kept, and null or
    empty benchmark items never match.
    """
    return decontamination.drop_contaminated(
        docs,
        decontamination.split_question_answer(read_table(spark, sf_dir, "benchmark")),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source's share of words matches its weight.

    A null source is treated as a separate source and sorts last. Null and empty texts count as zero words. Sampling is
    hash-based, so reruns are deterministic and duplicate rows are sampled identically.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a token store and return the documents read back from it. Without ``output``, it is session-scoped.

    A null or empty text is encoded as just the EOS token. Documents are written in ID order, including duplicate rows.
    """
    store = TokenStore(spark, output or create_scratch_folder(spark, "tokens"))
    store.write(docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID)
    return with_checksums(store.documents())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    staging_slot = StagingSlot()
    *transform_stages, (_, write_fn) = STAGES
    for _, transform_fn in transform_stages:
        with scratch_scope():
            docs = materialize(transform_fn(spark, docs, sf_dir), staging_slot)
    return write_fn(spark, docs, sf_dir, output)
