"""Numeric conventions: truncated means, cents and unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: str, denominator: str) -> Column:
    """Integer division truncated toward zero (``-7 div 2`` is ``-3``).

    Takes column names so the SQL ``div`` operator applies to exact integers.
    """
    return F.expr(f"`{numerator}` div `{denominator}`")


def whole_cents(price: Column | str) -> Column:
    """Price in dollars to whole cents: widened to double, times 100, rounded half
    away from zero.  A float such as 64.02 is stored as 64.0199966..., and plain
    truncation would give 6401; rounding restores 6402."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(p.cast("double") * F.lit(100.0), 0).cast("bigint")


def round_half_up_whole(x: Column) -> Column:
    """Whole number with halves rounded toward positive infinity:
    -2.5 gives -2 and 2.5 gives 3."""
    return F.floor(x + F.lit(0.5))


def fahrenheit(celsius: Column | str, digits: int | None = 2) -> Column:
    """Celsius widened to double, times 1.8 plus 32, optionally rounded half away
    from zero."""
    c = F.col(celsius) if isinstance(celsius, str) else celsius
    f = c.cast("double") * F.lit(1.8) + F.lit(32.0)
    return f if digits is None else F.round(f, digits)


def kilometres_per_hour(knots: Column | str, digits: int | None = 2) -> Column:
    """Knots widened to double times 1.852, optionally rounded."""
    k = F.col(knots) if isinstance(knots, str) else knots
    v = k.cast("double") * F.lit(1.852)
    return v if digits is None else F.round(v, digits)
