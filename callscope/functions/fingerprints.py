"""Fixed-size hash keys for rows that are too wide to shuffle."""


def hash_values(*values: str) -> str:
    """Compute a null-safe SHA-256 hash of string or binary values, with null distinct from any other value.

    Each value is length-prefixed, so different rows never produce the same hash input.
    """
    length_prefixed = (
        f"coalesce(concat(binary(concat(string(octet_length({value})), ':')), binary({value})), X'00')"
        for value in values
    )
    return f"unhex(sha2(concat({', '.join(length_prefixed)}), 256))"
