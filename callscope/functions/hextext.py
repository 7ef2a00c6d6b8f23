"""Conversions between bytes and the hex strings used in reports and exports."""


def hex_digits(data: str) -> str:
    """Encode bytes as lowercase hex without a prefix."""
    return f"lower(hex({data}))"


def to_hex(data: str, upper: bool = False) -> str:
    """Encode bytes as a `0x`-prefixed hex string."""
    digits = f"hex({data})" if upper else hex_digits(data)
    return f"concat('0x', {digits})"


def from_hex(text: str) -> str:
    """Decode an even-length hex string with an optional `0x` prefix. Return null for any other input."""
    return f"CASE WHEN octet_length({text}) % 2 = 0 THEN unhex({_strip_hex_prefix(text)}) END"


def from_sized_hex(text: str, size: int) -> str:
    """Decode like `from_hex`, but return null unless the string encodes exactly `size` bytes."""
    digits = _strip_hex_prefix(text)
    return f"CASE WHEN octet_length({digits}) = {2 * size} THEN unhex({digits}) END"


def address_join_key(address: str) -> str:
    """Convert a case-insensitive, `0x`-prefixed hex string to a binary join key, or null if it is malformed.

    Lists and lookups store addresses as strings. Converting those lets the much larger call tables join
    on their 20-byte addresses without formatting them as hex.
    """
    normalized = f"lower({address})"
    return f"CASE WHEN startswith({normalized}, '0x') THEN {from_hex(normalized)} END"


def _strip_hex_prefix(text: str) -> str:
    return f"if(startswith({text}, '0x'), substring({text}, 3), {text})"
