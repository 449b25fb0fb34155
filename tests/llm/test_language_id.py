"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from swapbars.llm import language_id, queries
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import documents, random_text, read_sample_rows

SYLLABLES = {"north": "sk or un dt vä gr", "south": "la mé io ra ci ño"}


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    return compute_code_length(count(training_texts, order), text, order)


def iter_byte_contexts(text: str, order: int):
    padded = b"\n" * order + text.encode()
    for position in range(order, len(padded)):
        yield [
            padded[position - length : position] for length in range(order, -1, -1)
        ], padded[position]


def count(training_texts, order: int) -> dict[bytes, Counter]:
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for contexts, byte in iter_byte_contexts(text, order):
            for context in contexts:
                context_counts[context][byte] += 1
    return context_counts


def compute_code_length(
    context_counts: dict[bytes, Counter], text: str, order: int
) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text, order):
        excluded = set()
        for byte_counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(8)
    ]
    return [
        *rows,
        (8, "s", "north"),
        (9, None, "mute"),
        (10, "", "mute"),
        (11, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return language_id.train_language_id_model(documents(spark, labelled))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, labelled, order):
    rng = random.Random(3)
    texts = [
        "",
        "s",
        "la",
        "\0😀 new\nbytes",
        *(random_text(rng, 20, syllables) for syllables in SYLLABLES.values()),
        "",
    ]
    trained_model = language_id.train_language_id_model(
        documents(spark, labelled), order
    )
    code_lengths_df = (
        documents(spark, enumerate(texts))
        .coalesce(1)
        .select("text", trained_model.code_lengths(F.col("text")))
    )
    assert trained_model.languages == list(SYLLABLES)
    for text, bits in code_lengths_df.collect():
        training_sets = (
            [row[1] for row in labelled if row[2] == lang] for lang in SYLLABLES
        )
        assert bits == pytest.approx(
            [
                reference_bits(training_texts, text, order)
                for training_texts in training_sets
            ]
        )


def test_predicts_language_of_held_out_documents(
    spark, sample_tables, sample_documents
):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = to_dicts(queries.predicted_languages(spark, sample_tables))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] and row["kept"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row["score"] <= 1 for row in rows
    )


def test_handles_edge_case_rows_and_unknown_languages(spark, model):
    rng = random.Random(4)
    mostly_south = f"{random_text(rng, 20_000, SYLLABLES['north'])} {random_text(rng, 2000, SYLLABLES['south']) * 150}"
    rows = [
        (None, "lamé raio"),
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "Жёлтый"),
        (5, mostly_south, "north"),
    ]
    docs_df = documents(spark, [*rows, (6, "skor undt"), (6, "skor undt")])
    predictions = to_sorted_tuples(
        language_id.identify_languages(docs_df, model),
        "doc_id",
        "kept",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions[1:4]] == [(False, "und", 0.0)] * 3
    assert [(row[0], row[2]) for row in predictions if row[1]] == [
        (None, "south"),
        (5, "south"),
        *[(6, "north")] * 2,
    ]
    identified_df = language_id.drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns and to_sorted_tuples(
        identified_df, "doc_id"
    ) == [(None,), (5,), (6,), (6,)]
    assert language_id.identify_languages(documents(spark, []), model).isEmpty()


def test_ties_break_alphabetically_and_are_rejected(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions_df = language_id.identify_languages(
        docs_df, language_id.train_language_id_model(docs_df)
    )
    assert (
        to_sorted_tuples(predictions_df, "lang_pred", "score", "kept")
        == [("a", 0.5, False)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = language_id.train_language_id_model(documents(spark, []))
    predictions_df = language_id.identify_languages(
        documents(spark, [(1, "a")]), empty_model
    )
    assert to_sorted_tuples(predictions_df) == [(1, "und", 0.0, None, False)]


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(3, 10**6), (100, 4500)])
def test_large_corpus_is_sampled_and_code_lengths_match_reference(
    spark, labelled, max_rows, max_bytes
):
    rng = random.Random(5)
    long_docs = [(20 + n, random_text(rng, 400 + 100 * n), "wordy") for n in range(2)]
    docs_df = documents(spark, [*labelled, *long_docs, *[labelled[0]] * 50])
    sample = to_sorted_tuples(
        language_id.sample_training_data(docs_df, max_rows, max_bytes)
    )
    assert sample == to_sorted_tuples(
        language_id.sample_training_data(docs_df.repartition(5), max_rows, max_bytes)
    )
    training_sets = {
        lang: [text for label, text in sample if label == lang]
        for lang in (*SYLLABLES, "wordy")
    }
    for texts in training_sets.values():
        assert 0 < len(texts) == len(set(texts)) <= max_rows
        assert len("".join(texts).encode()) <= max_bytes / 3 or texts == [
            long_docs[0][1]
        ]

    trained_model = language_id.train_language_id_model(docs_df, 4, max_rows, max_bytes)
    for text, bits in (
        documents(spark, labelled[:16])
        .select("text", trained_model.code_lengths(F.col("text")))
        .collect()
    ):
        assert bits == pytest.approx(
            [reference_bits(texts, text, 4) for texts in training_sets.values()]
        )


def test_sample_table_predictions_match_reference_coder(spark, plain_or_odd_tables):
    rows = read_sample_rows(plain_or_odd_tables, "documents", "doc_id", "text", "lang")
    training_sets = defaultdict(set)
    for doc_id, text, lang in rows:
        if text and lang and zlib.crc32(str(doc_id).encode()) % 5:
            training_sets[lang].add(text)
    predictions = to_sorted_tuples(
        queries.predicted_languages(spark, plain_or_odd_tables),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    counts_by_lang = {lang: count(texts, 4) for lang, texts in training_sets.items()}
    for doc_id, *predicted in predictions[::7]:
        text = text_by_id[doc_id] or ""
        (min_bits, best_lang), *_ = code_lengths = sorted(
            (compute_code_length(context_counts, text, 4), lang)
            for lang, context_counts in counts_by_lang.items()
        )
        expected = [
            best_lang,
            pytest.approx(1 / sum(2 ** (min_bits - bits) for bits, _ in code_lengths)),
        ]
        assert predicted == (expected if any(map(str.isalpha, text)) else ["und", 0])
