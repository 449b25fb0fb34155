"""Conversations as training text, with a loss mask and a list of attachments. All of it is SQL.

A turn is written ``<|im_start|>role<|im_sep|>content<|im_end|>``. In the content, text is escaped and each attachment
is a placeholder such as ``<|image_1|>``, whose number is its place in the list. So every ``<|`` in the result begins a
control string of the template, and no message can forge a turn or an attachment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm.content_parts import (
    PartVisitor,
    part,
    parse_markdown_parts,
    make_segment,
    unescape,
)
from swapbars.llm.frames import text_or_empty
from swapbars.scale.crowding import find_skewed_groups
from swapbars.scale.ordered import WindowFrame, OrderedGroups, Sum

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

_PLACEHOLDER_PATTERN = r"\A<\|[a-z]+_([0-9]+)\|>"


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    Attributes:
        learned_roles: The roles whose text lies under the loss mask. Placeholders never do.
        learns_to_stop: Whether the mask also covers the control string that ends their turns.
        max_turns: A longer conversation is written as several consecutive pieces, so no task holds all of it.
    """

    visitor: PartVisitor = PartVisitor()
    learned_roles: Sequence[str] = ("assistant",)
    learns_to_stop: bool = False
    max_turns: int = 1024


def parse_message_parts(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` as messages with typed ``parts``. A null text is empty.

    Markdown links to media become attachments, except in the learned roles, which must learn to write them.
    """
    text = text_or_empty()
    as_written = F.when(
        F.col("role").isin(*template.learned_roles),
        F.array(part(type=F.lit("text"), text=text)),
    )
    return turns.select(
        "conv_id",
        "turn",
        "role",
        as_written.otherwise(parse_markdown_parts(text)).alias("parts"),
    )


def format_chats(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Write the messages ``conv_id, turn, role, parts`` of each conversation in the order of ``turn``.

    Parts are structs with any of the ``PART_FIELDS``; a line break separates two texts in a row. A null turn comes
    last, equal turns are ordered by role and content, and repeated rows all stay. A null role is empty, null parts are
    none, and the rows with a null id are one conversation. Other columns are ignored; an empty table gives no rows.

    Returns ``conv_id, piece, n_pieces, text, loss_spans, attachments, n_tokens``. Pieces count from 0 and each stands
    alone. Spans are ``start, length`` in code points from 0. An attachment is its ``part``, the ``start`` of its
    placeholder and the ``n_tokens`` that this expands to, which the piece's ``n_tokens`` includes.
    """
    fields = messages.schema["parts"].dataType.elementType.fieldNames()
    parts = F.transform(
        F.coalesce("parts", F.array()),
        lambda it: part(**{name: it[name] for name in fields}),
    )
    role = F.coalesce("role", F.lit("")).alias("role")
    turns = messages.select(
        "conv_id", F.struct("turn", role, parts.alias("parts")).alias("message")
    )
    keyed = F.transform(
        F.collect_list("message"),
        lambda it: F.struct(_message_sort_key(it), it.alias("message")),
    )
    listed = F.flatten(
        F.transform(
            F.sort_array(keyed).message,
            lambda it: _build_message_segments(it, template),
        )
    )
    pieces = (
        _split_long_conversations(turns, template.max_turns)
        .groupBy("conv_id", "piece", "n_pieces")
        .agg(listed.alias("segments"))
    )

    def numbered(it: Column, n_before: Column) -> Column:
        placeholder = F.format_string("<|%s_%d|>", it.text, n_before + 1)
        return it.withField(
            "text", F.when(it.attachment.isNull(), it.text).otherwise(placeholder)
        )

    def span(it: Column) -> Column:
        return F.struct(it.start.alias("start"), F.length(it.text).alias("length"))

    def reference(it: Column) -> Column:
        return F.struct(
            it.attachment.alias("part"),
            it.start.alias("start"),
            it.n_tokens.alias("n_tokens"),
        )

    segments = F.col("segments")
    counts = _exclusive_prefix_sums(
        F.transform(segments, lambda it: it.attachment.isNotNull().cast("int"))
    )
    starts = _exclusive_prefix_sums(F.transform(segments, lambda it: F.length(it.text)))
    return (
        pieces.withColumn("segments", F.zip_with(segments, counts, numbered))
        .withColumn(
            "segments",
            F.zip_with(
                segments, starts, lambda it, start: it.withField("start", start)
            ),
        )
        .select(
            "conv_id",
            "piece",
            "n_pieces",
            F.array_join(segments.text, "").alias("text"),
            F.transform(
                F.filter(segments, lambda it: it.is_learned & (it.text != "")), span
            ).alias("loss_spans"),
            F.transform(
                F.filter(segments, lambda it: it.attachment.isNotNull()), reference
            ).alias("attachments"),
            F.aggregate(
                segments.n_tokens, F.lit(0).cast("long"), lambda total, n: total + n
            ).alias("n_tokens"),
        )
    )


def parse_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Add what the ``text`` of each piece says: its ``turns`` as ``role, text``, and its ``learned_text``.

    Both are unescaped. A placeholder reads as the text that its attachment stands for, if it has one.
    """

    def restored(stretch: Column) -> Column:
        number = F.regexp_extract(stretch, _PLACEHOLDER_PATTERN, 1).try_cast("int")
        rest = F.when(number.isNull(), stretch).otherwise(
            F.regexp_replace(stretch, _PLACEHOLDER_PATTERN, "")
        )
        return F.concat_ws(
            "", F.element_at("attachments", number).part.text, unescape(rest)
        )

    def turn(written: Column) -> Column:
        content = F.substring_index(
            F.substring_index(written, ROLE_END, -1), TURN_END, 1
        )
        text = F.array_join(F.transform(F.split(content, r"(?=<\|)"), restored), "")
        return F.struct(
            unescape(F.substring_index(written, ROLE_END, 1)).alias("role"),
            text.alias("text"),
        )

    turns = F.transform(F.array_remove(F.split("text", rf"\Q{TURN_START}\E"), ""), turn)
    learned = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring("text", span.start + 1, span.length)),
    )
    return formatted.withColumns(
        {"turns": turns, "learned_text": F.array_join(learned, "")}
    )


def compute_chat_fingerprints(formatted: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what ``read_back`` finds, to be compared with the source.

    ``turns_sha256`` hashes each turn's role and text, both followed by a line break, and ``loss_sha256`` the learned
    text. SQL hashes only whole values, so the text of a conversation in several pieces must fit into one.
    """
    lines = F.transform(
        "turns", lambda it: F.concat(it.role, F.lit("\n"), it.text, F.lit("\n"))
    )
    is_whole = F.col("n_pieces") == 1

    def total(value: Column, name: str) -> Column:
        return F.sum(value).alias(name)

    def digest(text: Column, name: str) -> Column:
        held = F.sort_array(
            F.collect_list(
                F.struct("piece", F.when(is_whole, F.sha2(text, 256)).otherwise(text))
            )
        )
        joined = F.array_join(held.col2, "")
        return F.when(is_whole, joined).otherwise(F.sha2(joined, 256)).alias(name)

    per_conversation = parse_formatted_chats(formatted).groupBy("conv_id", "n_pieces")
    return per_conversation.agg(
        total(F.size("turns"), "n_turns"),
        digest(F.array_join(lines, ""), "turns_sha256"),
        total(F.length("learned_text"), "loss_chars"),
        digest(F.col("learned_text"), "loss_sha256"),
        total(F.length("text"), "formatted_chars"),
        total(F.size("attachments"), "n_attachments"),
        total(F.col("n_tokens"), "n_tokens"),
    ).drop("n_pieces")


def _message_sort_key(message: Column) -> Column:
    return F.struct(
        message.turn.isNull(),
        message.turn,
        message.role,
        F.array_join(message.parts.text, ""),
    )


def _build_message_segments(message: Column, template: ChatTemplate) -> Column:
    """The segments of one message, each with whether it ``is_learned``."""
    is_learned = message.role.isin(*template.learned_roles)
    never = F.lit(False)

    def is_text(it: Column) -> Column:
        return F.coalesce(it.type, F.lit("text")) == "text"

    def set_apart(it: Column, place: Column) -> Column:
        # Without this, the end of one text and the start of the next could spell a control string.
        follows_text = (
            (place > 0) & is_text(it) & is_text(F.get(message.parts, place - 1))
        )
        return F.when(
            follows_text, it.withField("text", F.concat_ws("", F.lit("\n"), it.text))
        ).otherwise(it)

    def visited(it: Column) -> Column:
        return template.visitor.visit(it).withField(
            "is_learned", is_learned & is_text(it)
        )

    def control(text: str, learned: Column = never) -> Column:
        return make_segment(F.lit(text), F.lit(1)).withField("is_learned", learned)

    role = template.visitor.visit_text(part(text=message.role)).withField(
        "is_learned", never
    )
    return F.concat(
        F.array(control(TURN_START), role, control(ROLE_END)),
        F.transform(F.transform(message.parts, set_apart), visited),
        F.array(control(TURN_END, is_learned & F.lit(template.learns_to_stop))),
    )


def _split_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``piece`` and ``n_pieces``. Only long conversations are numbered, each by as many tasks as it needs."""
    whole = turns.selectExpr("*", "0L AS piece", "1L AS n_pieces")
    crowd = find_skewed_groups(turns, ["conv_id"], max_turns)
    if crowd is None:
        return whole
    long = turns.filter(crowd.condition).withColumns(
        {"chat": F.struct("conv_id"), "key": _message_sort_key(F.col("message"))}
    )
    counted = OrderedGroups.of(long, ["chat"], ["key", "message"]).fold(
        place=Sum("1"), size=Sum("1", WindowFrame.WHOLE)
    )
    cut = counted.rows.selectExpr(
        *turns.columns,
        f"(place - 1) DIV {max_turns}",
        f"(size - 1) DIV {max_turns} + 1",
    )
    return whole.filter(f"NOT {crowd.condition}").union(cut)


def _exclusive_prefix_sums(values: Column) -> Column:
    """For each value of an array, the sum of those before it."""
    return F.aggregate(
        values,
        F.array(F.lit(0)),
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
        lambda sums: F.slice(sums, 1, F.size(sums) - 1),
    )
