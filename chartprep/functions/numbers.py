"""Parsing of number-like text, as a spreadsheet cleaner does it.

Cleaning removes every ``$``, ``,`` and ``%`` and then outer white space, so ``12%`` becomes
``12`` (not 0.12) and ``1,5`` becomes ``15``.  What remains is a number only when it is a plain
decimal literal or a signed ``inf`` / ``infinity``.  Spark's ``try_cast`` alone is too generous
(it accepts ``1d``, ``1f`` and hexadecimal floats), so it is gated by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal: sign, digits with optional point and fraction (or point and
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed infinity, in any letter case.
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
# Either of the two, in one pattern.
_NUMBER_OR_INFINITY = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
# An integer literal (the value must also fit in 64 bits).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The Unicode white-space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, the spaces U+2000 to U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c) -> Column:
    """Remove leading and trailing white space, including tabs and Unicode spaces.

    A plain trim over the white-space characters (no pattern matching), so long text costs
    only its outer spaces.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_numeric_symbols(c) -> Column:
    """Remove every ``$``, ``,`` and ``%``, then outer white space. Null stays null."""
    return strip_outer_space(F.translate(_col(c), "$,%", ""))


def is_number_text(stripped) -> Column:
    """True when already-stripped text is a number; false for null."""
    return F.coalesce(_col(stripped).rlike(_NUMBER_OR_INFINITY), F.lit(False))


def parse_number(stripped) -> Column:
    """The double value of already-stripped text, or null when it is not a number."""
    s = _col(stripped)
    return F.when(is_number_text(s), s.try_cast("double"))


def is_integer_literal(stripped) -> Column:
    """True when already-stripped text is an integer literal that fits in 64 bits."""
    s = _col(stripped)
    return F.coalesce(s.rlike(INTEGER_PATTERN) & s.try_cast("long").isNotNull(), F.lit(False))


def nan_to_null(c) -> Column:
    """Treat NaN as missing: NaN becomes null, everything else is kept (infinities included)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_finite(c) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )
