"""SQL helpers for account and contract addresses. A normalized address is ``0x`` plus 40 lowercase hex digits."""

ZERO_ADDRESS = "0x" + "0" * 40


def normalize_address(text: str) -> str:
    """Trim and lowercase an address, returning null if the result is invalid."""
    cleaned = f"lower(trim({text}))"
    return rf"if({cleaned} RLIKE r'\A0x[0-9a-f]{{40}}\z', {cleaned}, NULL)"


def normalize_nonzero_address(text: str) -> str:
    """Like ``normalize_address``, but also null for the zero address, which factories return when no pool exists."""
    return f"nullif({normalize_address(text)}, '{ZERO_ADDRESS}')"


def from_word(word_hex: str) -> str:
    """Extract the address from the low 20 bytes of a topic or other hex word."""
    return f"concat('0x', substring({word_hex}, -40))"


def to_word(address: str) -> str:
    """Encode an address as a zero-padded word of 64 hex digits, without the ``0x`` prefix."""
    return f"lpad(substring({address}, 3), 64, '0')"


def strip_hex_prefix(text: str) -> str:
    """Strip the optional ``0x`` prefix from a hex string. Digests are computed over hashes in this form."""
    return f"if(startswith({text}, '0x'), substring({text}, 3), {text})"
