"""Column expressions: number parsing, chart labels and text forms of values."""

from chartprep.functions.numbers import (
    NUMBER_PATTERN,
    INFINITY_PATTERN,
    INTEGER_PATTERN,
    strip_numeric_symbols,
    strip_outer_space,
    is_number_text,
    parse_number,
    is_integer_literal,
    nan_to_null,
    is_finite,
)
from chartprep.functions.text import quote, as_text, NA_TOKENS

__all__ = [
    "NUMBER_PATTERN", "INFINITY_PATTERN", "INTEGER_PATTERN", "strip_numeric_symbols",
    "strip_outer_space", "is_number_text", "parse_number", "is_integer_literal", "nan_to_null",
    "is_finite", "quote", "as_text",
    "NA_TOKENS",
]
