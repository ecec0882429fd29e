"""Strict number parsing and the two ways means are printed in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only: no spaces, no fraction, no exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as NaN or Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text to bigint, or null unless it is a sign and digits that fit in 64 bits."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Text to int under the same rule as :func:`parse_long`, null outside 32 bits."""
    as_long = parse_long(c)
    return F.when(as_long.between(_INT_MIN, _INT_MAX), as_long.cast("int"))


def parse_double(c: Column | str) -> Column:
    """Text to a finite double, or null for words, NaN, infinities and empty text."""
    col = _col(c)
    value = col.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(col.rlike(DECIMAL_PATTERN) & finite, value)


def format_half_up(c: Column | str) -> Column:
    """Two decimals from the shortest decimal form, halves rounded up (3.775 -> 3.78).

    This is Java's ``%.2f``. Null stays null.
    """
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string("%.2f", col))


def format_half_even(c: Column | str) -> Column:
    """Two decimals from the exact binary value, ties to even (3.775 -> 3.77, 3.125 -> 3.12).

    This is Python's ``'%.2f'`` formatting. Null stays null.
    """
    col = _col(c)
    return F.regexp_replace(F.format_number(col, 2), ",", "")
