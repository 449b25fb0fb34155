"""Check that IDs read from a token store match the tokenizer's output for the full texts."""

from __future__ import annotations

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swapbars.llm import grammar, queries, tokenizing
from swapbars.llm.token_store import TokenStore
from swapbars.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, random_text

EDGE_CASE_FRAGMENTS = [
    *"ab1.,!' \n\t\r\v\0\x1c\x85    　é中😀",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizing.read_tokenizer(queries.TOKENIZER_FILE)


def reference_token_ids(definition: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize("memory", [2000, 1 << 20])
@pytest.mark.parametrize(
    "changes",
    [{}, {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}}],
)
def test_word_cache_does_not_change_token_ids(definition, changes, memory, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", memory)
    rng = random.Random(7)
    patched_definition = json.dumps(json.loads(definition) | changes)
    encoder = tokenizing.Encoder(patched_definition)
    for n_texts in (0, 20, 1000, 1000):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
                for _ in range(n_texts)
            ),
        ]
        ids, lengths = encoder.encode(pa.array(texts), 0)
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == reference_token_ids(patched_definition, texts)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 60)),
        max_size=8,
    ),
    st.sampled_from([4, 61_440, 100_000]),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(runs, n_terminals, data):
    ids = np.array(
        [
            -token_id % n_terminals
            for pattern, n_repeats in runs
            for token_id in pattern * n_repeats
        ],
        np.uint32,
    )
    compressed = grammar.compress(ids, n_terminals)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert compressed.decode_all().tolist() == ids.tolist()
    assert compressed.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("unit", [[7], [1, 2, 3, 4, 5]])
def test_nested_rules_compress_periodic_sequence(unit):
    compressed = grammar.compress(np.array(unit * 50_000), 10)
    assert (
        len(compressed.sequence) + len(compressed.rules) < 100
        and compressed.expansion_lengths.max() > 4000
    )


def test_grammar_decodes_when_symbol_space_is_exhausted():
    ids = np.random.default_rng(8).integers(0, 90, 400_000)
    compressed = grammar.compress(ids, 61_440)
    assert (
        compressed.sequence.max() == 65_535 and (compressed.decode_all() == ids).all()
    )


def test_edge_case_rows_round_trip_in_order_across_partitions_and_shards(
    spark, definition, tmp_path
):
    rng = random.Random(9)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "!"),
        (2, "twice"),
        (2, "twice"),
        (3, random_text(rng, 60_000)),
    ]
    rows += [(n, random_text(rng, 50)) for n in range(10, 200, 3)]
    store = TokenStore(spark, str(tmp_path / "tokens"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            documents(spark, rows[::-1]), definition, end_id=0, shard_bytes=1000
        )
    assert store.shards().count() > store.shards().select("part").distinct().count() > 1

    expected = reference_token_ids(definition, [text for _, text in rows])
    offsets = accumulate(map(len, expected), initial=0)
    assert to_sorted_tuples(store.documents()) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    stream = np.concatenate(expected).astype("<u4")
    for start, stop in [
        (0, 1),
        (4, 5000),
        (len(stream) - 3000, len(stream) + 9),
        (7, 7),
    ]:
        assert (
            b"".join(ids for _, ids in to_sorted_tuples(store.between(start, stop)))
            == stream[start:stop].tobytes()
        )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, rows), definition, end_id=0)


def test_partition_count_depends_on_input_size_not_session_config(
    spark, definition, tmp_path
):
    rng = random.Random(10)
    store = TokenStore(spark, str(tmp_path / "tokens"))
    texts = [random_text(rng, 100) for _ in range(400)]
    low_parallelism_conf = {
        SHUFFLE_PARTITIONS: 2,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with temporary_settings(spark, low_parallelism_conf):
        store.write(
            documents(spark, enumerate(texts)),
            definition,
            0,
            part_bytes=sum(map(len, texts)) // 16,
        )
    assert (
        max(
            n
            for _, n in to_sorted_tuples(
                store.shards().groupBy("part").agg(F.sum(F.size("doc_ids")))
            )
        )
        <= 40
    )
    expected = [
        np.array(ids, "<u4").tobytes() for ids in reference_token_ids(definition, texts)
    ]
    assert [
        ids for _, ids in to_sorted_tuples(store.documents(), "start", "ids")
    ] == expected


def test_empty_table_produces_empty_store(spark, definition, tmp_path):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(documents(spark, []), definition, end_id=0)
    assert store.documents().isEmpty()


def test_sample_table_checksums_match_reference(
    spark, definition, sample_tables, sample_documents
):
    rows = sorted(sample_documents, key=lambda row: row["doc_id"])
    expected = reference_token_ids(definition, [row["text"] for row in rows])
    offsets = accumulate(map(len, expected), initial=0)
    assert to_sorted_tuples(queries.stored_token_ids(spark, sample_tables)) == [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(rows, offsets, expected)
    ]
