"""Exact arithmetic on token amounts, which can have up to 78 digits, beyond Spark's 38-digit decimal precision.

Amounts are stored as base-10 strings. For arithmetic, each is split into three signed decimal limbs of 26 digits.
Limbs are summed independently, so Spark's built-in ``sum`` works with map-side partial aggregation, and each limb's
12 digits of headroom allow summing a trillion maximum values. Carries are propagated once, when a result is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass

from swapbars.functions import let

DECIMAL_DIGITS = 38
_LIMB_TYPE = f"DECIMAL({DECIMAL_DIGITS}, 0)"
_LIMB_DIGITS = 26
_BASE = f"{10**_LIMB_DIGITS}BD"
_PADDED_DIGITS = DECIMAL_DIGITS + 2 * _LIMB_DIGITS


def is_integer(text: str) -> str:
    """Check whether a string consists solely of an optional minus sign and 1 to 78 ASCII digits."""
    return rf"({text} = '0' OR {text} RLIKE r'\A-?[0-9]{{1,78}}\z')"


def integer_or_default(text: str, default: str) -> str:
    """Return the string if it is a valid integer, otherwise ``default``."""
    return f"if({is_integer(text)}, {text}, {default})"


def is_wide(text: str) -> str:
    """Check whether an integer exceeds Spark's maximum decimal precision."""
    significant_digits = f"length(trim(LEADING '-0' FROM {text}))"
    return f"(octet_length({text}) > {DECIMAL_DIGITS} AND {significant_digits} > {DECIMAL_DIGITS})"


def magnitude(text: str) -> str:
    """Return the absolute value of an integer string."""
    return f"replace({text}, '-', '')"


def compare(left: str, right: str) -> str:
    """Return -1, 0 or 1 if ``left`` is less than, equal to or greater than ``right``, respectively."""
    # Rounding preserves order, so digits only need comparing when both values round to the same double.
    double_cmp = f"nullif(signum(double({left}) - double({right})), 0)"
    padded_left = _zero_pad(left)
    padded_right = _zero_pad(right)
    digit_cmp = f"signum(double({left})) * (int({padded_left} > {padded_right}) - int({padded_left} < {padded_right}))"
    # Fast path: most amounts are compared with '0', where the leading characters determine the result.
    return f"""CASE WHEN {right} = '0' AND {left} >= '1' THEN 1
                    WHEN {right} = '0' AND {left} >= '-1' AND {left} < '0' THEN -1
                    WHEN {left} = '0' AND {right} >= '1' THEN -1
                    ELSE int(coalesce({double_cmp}, {digit_cmp}))
               END"""


def add(left: str, right: str) -> str:
    """Return the exact sum of two integer strings. Inputs and result have no leading zeros."""
    return f"""CASE WHEN {right} = '0' THEN {left}
                    WHEN {left} = '0' THEN {right}
                    ELSE {(Limbs.parse(left) + Limbs.parse(right)).text()}
               END"""


def subtract(left: str, right: str) -> str:
    """Return the exact difference of two integer strings. Inputs and result have no leading zeros."""
    return f"""CASE WHEN {right} = '0' THEN {left}
                    WHEN {left} = '0' AND {right} >= '1' THEN concat('-', {right})
                    ELSE {(Limbs.parse(left) - Limbs.parse(right)).text()}
               END"""


def scaled_sort_key(digits: str, decimals: str) -> str:
    """Build an exact sort key for ``digits / 10^decimals``. ``digits`` must have no sign or leading zeros."""
    exponent = f"if({digits} = '0', NULL, length({digits}) - {decimals})"
    return f"named_struct('exponent', {exponent}, 'digits', rpad({digits}, {_PADDED_DIGITS}, '0'))"


@dataclass(frozen=True)
class Limbs:
    """SQL expressions representing the integer ``high * 10^52 + mid * 10^26 + low``. Each limb has its own sign."""

    high: str
    mid: str
    low: str

    @classmethod
    def parse(cls, text: str) -> Limbs:
        """Split an integer string into limbs."""

        def extract_limb(start: int, size: int, single_limb_value: str) -> str:
            digits = f"substring({_zero_pad(text)}, {start}, {size})"
            signed_limb = (
                f"CAST(concat(if({text} < '0', '-', ''), {digits}) AS {_LIMB_TYPE})"
            )
            return f"if(octet_length({text}) <= {_LIMB_DIGITS}, CAST({single_limb_value} AS {_LIMB_TYPE}), {signed_limb})"

        return cls(
            high=extract_limb(1, DECIMAL_DIGITS, single_limb_value="0"),
            mid=extract_limb(-2 * _LIMB_DIGITS, _LIMB_DIGITS, single_limb_value="0"),
            low=extract_limb(-_LIMB_DIGITS, _LIMB_DIGITS, single_limb_value=text),
        )

    @classmethod
    def of(cls, struct_expr: str) -> Limbs:
        """Unpack the limbs from a struct produced by ``packed`` or ``settled``."""
        return cls(f"{struct_expr}.high", f"{struct_expr}.mid", f"{struct_expr}.low")

    def each(self, func: Callable[[str], str]) -> Limbs:
        """Apply a linear operation, such as ``sum``, to each limb."""
        return Limbs(*map(func, astuple(self)))

    def __add__(self, other: Limbs) -> Limbs:
        return Limbs(*(f"({a} + {b})" for a, b in zip(astuple(self), astuple(other))))

    def __sub__(self, other: Limbs) -> Limbs:
        return Limbs(*(f"({a} - {b})" for a, b in zip(astuple(self), astuple(other))))

    def packed(self) -> str:
        """Pack the limbs into a struct so they can be stored in one column."""
        return (
            f"named_struct('high', {self.high}, 'mid', {self.mid}, 'low', {self.low})"
        )

    def settled(self) -> str:
        """Return a normalized struct, with carries propagated and one sign across limbs. These compare numerically."""
        is_normalized = (
            f"{self.high} = 0 AND {self.mid} = 0 AND abs({self.low}) < {_BASE}"
        )
        return f"if({is_normalized}, {self.packed()}, {self._settle()})"

    def approximate(self) -> str:
        """Convert normalized limbs (see ``settled``) to a double."""
        base = f"1E{_LIMB_DIGITS}"
        return f"((double({self.high}) * {base} + double({self.mid})) * {base} + double({self.low}))"

    def text(self) -> str:
        """Format the exact value as a base-10 string without leading zeros."""
        lower_limbs = ", ".join(
            f"lpad(string(abs(s.{limb})), {_LIMB_DIGITS}, '0')"
            for limb in ("mid", "low")
        )
        digits = f"regexp_replace(concat(string(abs(s.high)), {lower_limbs}), '^0+(?=.)', '')"
        signed_digits = (
            f"concat(if(least(s.high, s.mid, s.low) < 0, '-', ''), {digits})"
        )
        multi_limb_text = let("s", Limbs.of("limbs")._settle(), signed_digits)
        return let(
            "limbs",
            self.packed(),
            f"if(limbs.high = 0 AND limbs.mid = 0, string(limbs.low), {multi_limb_text})",
        )

    def _settle(self) -> str:
        normalized_negative = let(
            "positive",
            (ZERO - Limbs.of("floored"))._floor(),
            (ZERO - Limbs.of("positive")).packed(),
        )
        return let(
            "floored",
            self._floor(),
            f"if(floored.high < 0, {normalized_negative}, floored)",
        )

    def _floor(self) -> str:
        """Propagate carries so that both lower limbs are in ``[0, base)`` and the high limb holds the sign."""
        x = Limbs.of("x")
        after_low_carry = _propagate_carry(
            self.packed(),
            x.low,
            Limbs(x.high, f"{x.mid} + carry", f"{x.low} - carry * {_BASE}"),
        )
        return _propagate_carry(
            after_low_carry,
            x.mid,
            Limbs(f"{x.high} + carry", f"{x.mid} - carry * {_BASE}", x.low),
        )


ZERO = Limbs(*[f"CAST(0 AS {_LIMB_TYPE})"] * 3)


def _propagate_carry(struct_expr: str, limb: str, adjusted: Limbs) -> str:
    """Return ``struct_expr`` if ``limb`` is in ``[0, base)``, otherwise ``adjusted``.

    Binds the SQL variables ``x`` to the struct and ``carry`` to ``floor(limb / base)``.
    """
    carry = f"if({limb} < 0, ({limb} + 1) DIV {_BASE} - 1, {limb} DIV {_BASE})"
    return let(
        "x",
        struct_expr,
        f"if({limb} >= 0 AND {limb} < {_BASE}, x, {let('carry', carry, adjusted.packed())})",
    )


def _zero_pad(text: str) -> str:
    return f"lpad({magnitude(text)}, {_PADDED_DIGITS}, '0')"
