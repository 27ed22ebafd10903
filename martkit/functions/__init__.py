"""Column expressions shared by the operators; all run inside the JVM except ``nfc``."""

from martkit.functions.text import (
    DECIMAL_PATTERN,
    cast_int,
    first_token,
    is_blank,
    is_decimal,
    is_missing,
    lowercase,
    nfc,
    parse_decimal,
    round_half_even,
    split_item,
    split_once,
)

__all__ = [
    "DECIMAL_PATTERN",
    "cast_int",
    "first_token",
    "is_blank",
    "is_decimal",
    "is_missing",
    "lowercase",
    "nfc",
    "parse_decimal",
    "round_half_even",
    "split_item",
    "split_once",
]
