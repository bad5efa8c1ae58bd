"""Byte encodings of wide-column store cells.

Counters are stored as 8-byte big-endian signed integers; score columns as ASCII
decimal text. Both directions are built-in expressions (hex, conv, unhex).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex of ASCII decimal text: an optional '-' (2D) and digits '0'-'9' (30-39).
DECIMAL_TEXT_HEX = r"^(2D)?(3[0-9])+$"


def decode_counter(value: Column | str) -> Column:
    """Exactly eight bytes, big-endian two's complement; anything else is null."""
    value = F.col(value) if isinstance(value, str) else value
    signed = F.conv(F.hex(value), 16, -10).try_cast("bigint")
    return F.when(F.octet_length(value) == 8, signed)


def encode_counter(n: Column | str) -> Column:
    """A bigint as its eight big-endian bytes."""
    n = F.col(n) if isinstance(n, str) else n
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def decode_decimal_text(value: Column | str, to_type: str) -> Column:
    """ASCII decimal digits with an optional leading '-', cast to ``to_type``; else null."""
    value = F.col(value) if isinstance(value, str) else value
    # Checked on the hex form, so bytes that are not text never reach a decoder.
    is_decimal = F.hex(value).rlike(DECIMAL_TEXT_HEX)
    return F.when(is_decimal, F.decode(value, "US-ASCII").try_cast(to_type))


def encode_decimal_text(n: Column | str) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return F.encode(n.cast("string"), "US-ASCII")
