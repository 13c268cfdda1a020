"""Strict text-to-number parsing that yields null instead of failing.

ANSI mode makes a plain ``cast`` raise on bad input, and a lenient cast accepts
text such as ``' 12'`` or ``'1e3'``.  These helpers accept exactly the forms the
jobs document and give null for everything else, including overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits.  ``\z`` is the very end, where ``$``
# would also accept a line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal integer (no spaces)."""
    return _col(c).rlike(INT_PATTERN)


def int_text(c: Column | str, to: str = "bigint") -> Column:
    """The integer written in the text, or null when it is not one or overflows."""
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast(to))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_text(c: Column | str, to: str = "double") -> Column:
    """The decimal number written in the text, or null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(to))
