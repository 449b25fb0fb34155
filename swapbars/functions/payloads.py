"""ABI decoding of event payloads and call results, which are hex strings of big-endian 256-bit words."""

WORD_BYTES = 32
WORD_BITS = 256


def to_bytes(text: str) -> str:
    """Decode a hex payload to bytes, returning null unless it is ``0x`` plus an even number of hex digits."""
    return f"if(startswith({text}, '0x') AND octet_length({text}) % 2 = 0, unhex(substring({text}, 3)), NULL)"


def word_at(payload: str, index: int) -> str:
    """Return the bytes of the payload word at a zero-based index."""
    return f"substring({payload}, {index * WORD_BYTES + 1}, {WORD_BYTES})"


def has_words(payload: str, count: int) -> str:
    """Check whether a payload contains at least ``count`` complete words."""
    return f"length({payload}) >= {count * WORD_BYTES}"


def fits(word: str, bits: int, signed: bool = False) -> str:
    """Check whether a word's value fits in an integer of the given bit width."""
    if bits == WORD_BITS:
        return "true"
    if not signed:
        return f"{word} < {word_literal(2**bits)}"
    bound = 2 ** (bits - 1)
    return f"({word} < {word_literal(bound)} OR {word} >= {word_literal(-bound)})"


def word_literal(value: int) -> str:
    """Encode an integer as a one-word binary literal in two's complement."""
    return f"X'{value % 2**WORD_BITS:064x}'"


def word_to_decimal_string(word: str, signed: bool = False) -> str:
    """Convert a word to an exact base-10 string.

    ``conv`` handles up to 64 bits. Larger values use Java's BigInteger, so evaluation stays in the JVM.
    """
    conv_expr = f"conv(hex(substring({word}, -8)), 16, {-10 if signed else 10})"
    hex_string = f"concat('0x', hex({word}))"
    if signed:
        is_negative = f"{word} >= {word_literal(2 ** (WORD_BITS - 1))}"
        hex_string = f"if({is_negative}, concat('-0x', {_twos_complement(f'hex({word})')}), {hex_string})"
    big_integer_expr = f"java_method('org.apache.commons.lang3.math.NumberUtils', 'createBigInteger', {hex_string})"
    return f"if({fits(word, 64, signed)}, {conv_expr}, {big_integer_expr})"


def _twos_complement(digits: str) -> str:
    """Negate hex digits in two's complement: the last non-zero digit d becomes 16 - d, and earlier digits 15 - d."""
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM {digits}))"
    return (
        f"concat(translate(substring({digits}, 1, {last_nonzero_pos} - 1), '0123456789ABCDEF', 'FEDCBA9876543210'), "
        f"translate(substring({digits}, {last_nonzero_pos}), '123456789ABCDEF', 'FEDCBA987654321'))"
    )


def word_to_int(word: str) -> str:
    """Convert a word to an INT. The value must already be known to fit."""
    return f"int(conv(hex(substring({word}, -8)), 16, -10))"


def quantity(text: str) -> str:
    """Parse a JSON-RPC quantity (``0x`` plus hex digits) as a BIGINT, returning null if malformed or too large."""
    digits = rf"regexp_extract({text}, r'\A0x0*([0-9a-fA-F]{{1,16}})\z', 1)"
    return f"try_cast(conv({digits}, 16, 10) AS BIGINT)"


def to_quantity(number: str) -> str:
    """Format a number as a JSON-RPC quantity."""
    return f"format_string('0x%x', {number})"


def decode_small_uint(payload: str, bits: int) -> str:
    """Decode a call result as an unsigned integer of fewer than 32 bits, returning null if missing or out of range."""
    word = word_at(payload, 0)
    return (
        f"if({has_words(payload, 1)} AND {fits(word, bits)}, {word_to_int(word)}, NULL)"
    )


def decode_string(payload: str) -> str:
    """Decode a call result as an ABI string (one-word offset, byte length, UTF-8 bytes), returning null if malformed."""
    offset = word_at(payload, 0)
    size = word_at(payload, 1)
    has_valid_header = f"{has_words(payload, 2)} AND {offset} = {word_literal(WORD_BYTES)} AND {fits(size, 31)}"
    is_complete = f"{word_to_int(size)} <= length({payload}) - {2 * WORD_BYTES}"
    text = f"try_validate_utf8(string(substring({payload}, {2 * WORD_BYTES + 1}, {word_to_int(size)})))"
    return f"if({has_valid_header}, if({is_complete}, {text}, NULL), NULL)"
