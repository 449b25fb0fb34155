"""End-to-end tests that each pipeline stage passes its filtered output to the next stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from swapbars.llm.token_store import TokenStore
from tests.chains import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, random_text, read_sample_rows


def save_tables(spark, folder, rows, benchmark_items) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    frame(spark, "item_id LONG, text STRING", enumerate(benchmark_items)).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_expected_rows_and_remaining_rows_are_tokenized(
    spark, tmp_path
):
    rng = random.Random(23)
    benchmark_item = random_text(rng, 30)
    clean_rows = [(n, random_text(rng, 100), "xx", "abc"[n % 3]) for n in range(36)]
    expected_drops = {
        "language_id": [(40, None), (41, "12345"), (42, "Совсем другой язык")],
        "near_dedup": [
            clean_rows[0],
            (43, clean_rows[1][1]),
            (44, f"{clean_rows[2][1]} more"),
            (None, clean_rows[3][1]),
        ],
        "decontamination": [
            (45, f"{random_text(rng, 90)} {benchmark_item} {random_text(rng, 90)}")
        ],
    }
    folder = save_tables(
        spark,
        tmp_path,
        [*clean_rows, *(row for rows in expected_drops.values() for row in rows)],
        [benchmark_item],
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs_df, folder).write.parquet(str(tmp_path / stage_name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        assert docs_df.schema == input_df.schema
        if stage_name in expected_drops:
            dropped_ids = Counter(to_sorted_tuples(input_df, "doc_id")) - Counter(
                to_sorted_tuples(docs_df, "doc_id")
            )
            assert dropped_ids == Counter(row[:1] for row in expected_drops[stage_name])
    assert to_sorted_tuples(docs_df.groupBy("source").count()) == [
        ("a", 6),
        ("b", 12),
        ("c", 18),
    ]

    result_df = corpus_pipeline.run(spark, folder, str(tmp_path / "tokens"))
    assert to_sorted_tuples(result_df, "doc_id") == to_sorted_tuples(docs_df, "doc_id")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    )
    assert TokenStore(spark, str(tmp_path / "tokens")).documents().count() == 36


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, save_tables(spark, tmp_path, [], [])).isEmpty()


def test_handles_empty_texts_long_texts_and_language_ties(spark, tmp_path):
    rng = random.Random(28)
    rows = [(n, random_text(rng, 100), "xx", None) for n in range(5)] + [
        (5, random_text(rng, 300_000)),
        (6, "", "xx"),
        (7, " \n"),
    ]
    rows += [
        (8 + n, "жили были дед и баба", lang) for n, lang in enumerate(("yy", "zz"))
    ]
    token_counts = to_sorted_tuples(
        corpus_pipeline.run(spark, save_tables(spark, tmp_path, rows, [None, ""])),
        "doc_id",
        "n_tokens",
    )
    assert [doc_id for doc_id, _ in token_counts] == list(range(6)) and token_counts[
        -1
    ][1] > 300_000


def test_deduplicates_and_decontaminates_sample_tables(spark, plain_or_odd_tables):
    texts = dict(read_sample_rows(plain_or_odd_tables, "documents", "doc_id", "text"))
    retained_texts = [
        texts[doc_id]
        for (doc_id,) in set(
            to_sorted_tuples(corpus_pipeline.run(spark, plain_or_odd_tables), "doc_id")
        )
    ]
    assert len(texts) / 2 < len(retained_texts) == len(set(retained_texts)) and all(
        retained_texts
    )
    benchmark_items = [
        item
        for (item,) in read_sample_rows(plain_or_odd_tables, "benchmark", "text")
        if item
    ]
    assert not any(item in text for item in benchmark_items for text in retained_texts)
