"""Event layouts: how a family of dexes encodes a swap, and which amounts enter and leave the pool.

A layout is plain data. Decoding, validation, volumes, nets and sides all follow from it, so supporting
another dex takes one ``Layout`` value and one row in the protocols table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class PayloadWord:
    """One 32-byte word of a payload, holding an integer of at most ``bits`` bits."""

    name: str
    bits: int = 256
    signed: bool = False

    @property
    def sql_type(self) -> str:
        """Narrow words become INT. All others become exact base-10 text, as no numeric type holds them."""
        return "INT" if self.bits < 32 else "STRING"


@dataclass(frozen=True)
class TokenFlow:
    """SQL over a layout's words for the raw amounts of one token that enter and leave the pool.

    The token's volume is ``|inflow| + |outflow|`` and its net is ``inflow - outflow``.
    """

    inflow: str
    outflow: str = "'0'"


@dataclass(frozen=True)
class SwapLayout:
    """The swap event of a family of dexes.

    Attributes:
        name: The value of ``layout`` in the protocols table.
        words: The payload, in order. Further payload is ignored.
        flows: The volume rules of token0 and token1.
        has_parties: Whether the event must name its sender and recipient in the second and third topic.
        valid_if: A SQL condition that a swap must meet beyond its words' ranges. It names words in
            braces, as in ``{sold_index} != {bought_index}``.
    """

    name: str
    words: tuple[PayloadWord, ...]
    flows: tuple[TokenFlow, TokenFlow]
    has_parties: bool = False
    valid_if: str = "true"


V2 = SwapLayout(
    name="v2",
    words=(
        PayloadWord("amount0_in"),
        PayloadWord("amount1_in"),
        PayloadWord("amount0_out"),
        PayloadWord("amount1_out"),
    ),
    flows=(
        TokenFlow("amount0_in", "amount0_out"),
        TokenFlow("amount1_in", "amount1_out"),
    ),
    has_parties=True,
)

V3 = SwapLayout(
    name="v3",
    words=(
        PayloadWord("amount0", signed=True),
        PayloadWord("amount1", signed=True),
        PayloadWord("sqrt_price_x96", bits=160),
        PayloadWord("liquidity", bits=128),
        PayloadWord("tick", bits=24, signed=True),
    ),
    flows=(TokenFlow("amount0"), TokenFlow("amount1")),
)

BUILT_IN_LAYOUTS = (V2, V3)


def get_word_column_types(layouts: Sequence[SwapLayout]) -> dict[str, str]:
    """The name and SQL type of every word column that the layouts fill."""
    types: dict[str, str] = {}
    for layout in layouts:
        for word in layout.words:
            if types.setdefault(word.name, word.sql_type) != word.sql_type:
                raise ValueError(f"layouts disagree about the type of {word.name!r}")
    return types


def dispatch_by_layout(
    layouts: Sequence[SwapLayout], rule: Callable[[SwapLayout], str | None]
) -> str:
    """SQL that applies to each row the rule of its ``layout``; null where the layout has no rule."""
    branches = [
        f"WHEN '{layout.name}' THEN {sql}"
        for layout in layouts
        if (sql := rule(layout))
    ]
    return f"CASE layout {' '.join(branches)} END" if branches else "NULL"
