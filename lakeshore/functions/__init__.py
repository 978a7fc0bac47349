"""Column expressions shared by the operators."""

from lakeshore.functions.text import (
    first_int,
    is_decimal_text,
    is_int_text,
    parse_float,
    parse_int,
    trim_blanks,
    trim_spaces,
    unicode_strip_lower,
)

__all__ = [
    "first_int",
    "is_decimal_text",
    "is_int_text",
    "parse_float",
    "parse_int",
    "trim_blanks",
    "trim_spaces",
    "unicode_strip_lower",
]
