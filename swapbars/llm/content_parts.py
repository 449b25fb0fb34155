"""The typed parts of a chat message, and the visitor that turns each into a segment of text. All of it is SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTACHMENT_TYPES = ("image", "audio", "document")
# An attachment's ``text`` is what stood for it in a plain message. Sizes that are unknown or don't apply are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# File name extensions by which a link counts as an attachment.
_EXTENSION_PATTERNS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "wav|mp3|flac|ogg|m4a",
    "document": "pdf|docx?|pptx?|epub",
}
_ATTACHMENT_LINK_PATTERN = (
    rf"!?\[[^\[\]\n]*+\]\(([^\s()<|]+\.(?i:{'|'.join(_EXTENSION_PATTERNS.values())}))\)"
)
_SPLIT_MARKER = "<|cut|>"


def part(**fields: Column) -> Column:
    """A part with the given ones of the ``PART_FIELDS``."""
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(kind).alias(name)
            for name, kind in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Text without ``<|``, with which all control strings begin. ``<`` and ``|`` get one more backslash between."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The reverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_markdown_parts(text: Column) -> Column:
    """A text as parts, in which links to images, recordings and documents are attachments. Their texts add up to it."""

    def typed(piece: Column) -> Column:
        uri = F.nullif(
            F.regexp_extract(piece, rf"\A{_ATTACHMENT_LINK_PATTERN}\z", 1), F.lit("")
        )
        kind = F.lit("text")
        for name, extensions in _EXTENSION_PATTERNS.items():
            kind = F.when(uri.rlike(rf"(?i)\.(?:{extensions})\z"), name).otherwise(kind)
        return part(type=kind, text=unescape(piece), uri=uri)

    pieces = F.split(
        F.regexp_replace(
            escape(text), _ATTACHMENT_LINK_PATTERN, f"{_SPLIT_MARKER}$0{_SPLIT_MARKER}"
        ),
        rf"\Q{_SPLIT_MARKER}\E",
    )
    with_links = F.transform(F.array_remove(pieces, ""), typed)
    return F.when(text.contains("]("), with_links).otherwise(
        F.array(part(type=F.lit("text"), text=text))
    )


def make_segment(
    text: Column, n_tokens: Column, attachment: Column | None = None
) -> Column:
    """A stretch of formatted text and its number of tokens. For an ``attachment`` the text names its placeholder."""
    attached = F.when(F.lit(False), part()) if attachment is None else attachment
    return F.struct(
        text.alias("text"),
        n_tokens.cast("long").alias("n_tokens"),
        attached.alias("attachment"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Turns a part into a ``segment``, by its type. Override a method to suit another model's encoder.

    Attributes:
        bytes_per_token: From this the tokens of a text are estimated, as no tokenizer runs here.
        patch_pixels: An image takes a token for each square of this side that it touches.
        max_image_side: Larger images are scaled down to this, and one of unknown size is taken to fill the square.
        default_seconds: The length of a recording that states none. A document that states none has one page.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    max_image_side: int = 896
    tokens_per_second: int = 25
    default_seconds: float = 30.0
    tokens_per_page: int = 256

    def visit(self, it: Column) -> Column:
        """The segment of any part. A null part, or one without a type, is text."""
        visited = F.when(it.type.isNull() | (it.type == "text"), self.visit_text(it))
        for kind in ATTACHMENT_TYPES:
            visited = visited.when(it.type == kind, getattr(self, f"visit_{kind}")(it))
        return visited.otherwise(self.visit_unknown(it))

    def visit_text(self, it: Column) -> Column:
        """The text, escaped; a null one is empty."""
        text = F.coalesce(it.text, F.lit(""))
        return make_segment(
            escape(text), F.ceil(F.octet_length(text) / self.bytes_per_token)
        )

    def visit_image(self, it: Column) -> Column:
        """A placeholder for a token per patch."""
        sides = [
            _positive_or_default(side, self.max_image_side).cast("long")
            for side in (it.width, it.height)
        ]
        longest = F.greatest(*sides, F.lit(self.max_image_side))
        across, down = (
            F.ceil(side * self.max_image_side / (longest * self.patch_pixels))
            for side in sides
        )
        return make_segment(F.lit("image"), across * down, it)

    def visit_audio(self, it: Column) -> Column:
        """A placeholder for a token per frame."""
        seconds = _positive_or_default(it.seconds, self.default_seconds)
        return make_segment(
            F.lit("audio"), F.ceil(seconds * self.tokens_per_second), it
        )

    def visit_document(self, it: Column) -> Column:
        """A placeholder for a fixed number of tokens per page."""
        return make_segment(
            F.lit("document"),
            _positive_or_default(it.pages, 1).cast("long") * self.tokens_per_page,
            it,
        )

    def visit_unknown(self, it: Column) -> Column:
        """A placeholder of one token, so that a part of any other type keeps its place and its reference."""
        return make_segment(F.lit("attachment"), F.lit(1), it)


def _positive_or_default(size: Column, default: float) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(default)
