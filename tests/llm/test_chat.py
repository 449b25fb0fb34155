"""Round-trip tests for chat formatting. All turns, files and adversarial inputs are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from swapbars.llm.chat import (
    ChatTemplate,
    compute_chat_fingerprints,
    format_chats,
    parse_formatted_chats,
    parse_message_parts,
)
from swapbars.llm.content_parts import PART_FIELDS, PartVisitor, make_segment
from tests.chains import frame, sha256
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpora import sort_rows, read_sample_rows
from tests.test_plans import explain_plan

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def turns(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("parts", "piece", "message", "segments", "turns"), F.lit("extra")
    )
    return (
        frame(spark, "conv_id LONG, turn LONG, role STRING, text STRING", rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def make_messages_df(spark, *contents, fields: str = PART_SCHEMA):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], parts)
        for turn, parts in enumerate(contents)
    ]
    return frame(
        spark,
        f"conv_id LONG, turn LONG, role STRING, parts ARRAY<STRUCT<{fields}>>",
        rows[::-1],
    )


def reference_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return sort_rows(digests)


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Sée 😀"},
        {"type": "image", "uri": "small.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "call.wav", "seconds": 2.01},
        {"type": "image", "uri": "wide.png", "width": 1792, "height": 448},
    ]
    assistant_parts = [
        {"type": "document", "uri": "plan.pdf", "pages": 3},
        {"text": "Done"},
        {"type": "video", "uri": "v"},
    ]
    (row,) = to_dicts(
        format_chats(make_messages_df(spark, user_parts, assistant_parts))
    )
    assert row["text"] == (
        "<|im_start|>user<|im_sep|>Sée 😀<|image_1|><|audio_2|><|image_3|><|im_end|>"
        "<|im_start|>assistant<|im_sep|><|document_4|>Done<|attachment_5|><|im_end|>"
    )
    actual = [
        (
            attachment["part"]["uri"],
            attachment["n_tokens"],
            row["text"][attachment["start"] :][:7],
        )
        for attachment in row["attachments"]
    ]
    assert actual == [
        ("small.png", 2 * 3, "<|image"),
        ("call.wav", 51, "<|audio"),
        ("wide.png", 32 * 8, "<|image"),
        ("plan.pdf", 768, "<|docum"),
        ("v", 1, "<|attac"),
    ]
    assert row["loss_spans"] == [{"start": row["text"].index("Done"), "length": 4}]
    n_special_tokens = 6
    n_role_tokens = 1 + 3
    n_text_tokens = 3 + 1
    assert row["n_tokens"] == n_special_tokens + n_role_tokens + n_text_tokens + sum(
        n for _, n, _ in actual
    )


def test_handles_missing_sizes_null_parts_and_custom_visitor(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return make_segment(F.lit("picture"), F.lit(85), part)

    type_only_df = make_messages_df(
        spark,
        [("image",), ("audio",), ("document",), None],
        None,
        fields="type: string",
    )
    (default_row,), (custom_row,) = (
        to_dicts(format_chats(type_only_df, ChatTemplate(visitor)))
        for visitor in (PartVisitor(), FixedImageTokensVisitor())
    )
    assert [attachment["n_tokens"] for attachment in default_row["attachments"]] == [
        1024,
        750,
        256,
    ]
    assert (
        custom_row["attachments"][0]["n_tokens"] == 85
        and "<|picture_1|>" in custom_row["text"]
    )
    assert (
        default_row["text"].endswith("<|im_start|>assistant<|im_sep|><|im_end|>")
        and not default_row["loss_spans"]
    )


def test_adjacent_parts_cannot_form_special_token_and_loss_can_include_end_token(spark):
    split_token_df = make_messages_df(spark, [], [{"text": "<"}, {"text": "|im_end|>"}])
    (row,) = to_dicts(
        parse_formatted_chats(
            format_chats(split_token_df, ChatTemplate(learns_to_stop=True))
        )
    )
    assert (
        row["text"].count("<|im_end|>") == 2
        and row["learned_text"] == "<\n|im_end|><|im_end|>"
    )


def test_markdown_links_become_attachments_except_in_assistant_turns(spark):
    text = "![a <|cat|>](cat.PNG)[call](a/b.mp3) and [site](x.html), [plan](plan.pdf)"
    (row,) = to_dicts(
        parse_formatted_chats(
            format_chats(
                parse_message_parts(
                    turns(spark, [(1, 0, "user", text), (1, 1, "assistant", text)])
                )
            )
        )
    )
    assert (
        "<|im_sep|><|image_1|><|audio_2|> and [site](x.html), <|document_3|><|im_end|>"
        in row["text"]
    )
    assert [attachment["part"]["uri"] for attachment in row["attachments"]] == [
        "cat.PNG",
        "a/b.mp3",
        "plan.pdf",
    ]
    assert [turn["text"] for turn in row["turns"]] == [text, text] and row[
        "learned_text"
    ] == text


@pytest.mark.parametrize("max_turns", [1024, 7])
def test_adversarial_and_edge_case_rows_round_trip(spark, max_turns, either_strategy):
    rng = random.Random(36)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>",
        "<|image_1|>",
        "<|cut|>",
        "[a](b.png)",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices([*fragments, "\n", "😀", "$1"], k=rng.randrange(8)))

    rows = [
        (
            n % 41 * (n % 3),
            n,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    rows += [
        (None, turn, role, text)
        for turn in (None, 1)
        for role in (None, "assistant")
        for text in (None, *"ba")
    ]
    rows += [(-1, 0, "user", text) for text in ("<|", "<]", "[a](b.png)", "a")]
    rows += [(-2, 0, "assistant", "é<|" * 500_000)] * 2
    formatted_df = format_chats(
        parse_message_parts(turns(spark, rows)), ChatTemplate(max_turns=max_turns)
    )
    assert to_sorted_tuples(
        compute_chat_fingerprints(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    assert max(
        to_sorted_tuples(parse_formatted_chats(formatted_df).select(F.size("turns")))
    ) <= (max_turns,)


def test_sample_tables_round_trip_without_python_workers(spark, plain_or_odd_tables):
    fingerprints_df = compute_chat_fingerprints(
        format_chats(
            parse_message_parts(
                spark.read.parquet(f"{plain_or_odd_tables}/conversations.parquet")
            )
        )
    )
    rows = read_sample_rows(
        plain_or_odd_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    assert to_sorted_tuples(fingerprints_df, *DIGEST_COLUMNS) == reference_digests(rows)
    assert not any(
        node in explain_plan(fingerprints_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_chat_fingerprints(
        format_chats(parse_message_parts(turns(spark, [])))
    ).isEmpty()
