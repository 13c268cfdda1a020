"""Key conventions for row keys and date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest signed 64-bit integer, 2^63 - 1; reversed times count down from it
# so that the newest event sorts first.
MAX_LONG = 9223372036854775807


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reversed_time(ms: Column | str) -> Column:
    """``2^63 - 1 - t``: equal-width keys that sort newest first."""
    return F.lit(MAX_LONG).cast("bigint") - _col(ms)


def time_key(ms: Column | str, reverse: bool = False) -> Column:
    """A 19-digit key that sorts like the time (``reverse=False``) or newest
    first (``2^63 - 1 - t``, ``reverse=True``) as text."""
    t = reversed_time(ms) if reverse else _col(ms)
    return F.lpad(t.cast("string"), 19, "0")


def time_from_key(key: Column | str, reverse: bool = False) -> Column:
    """Epoch milliseconds decoded from a key made by :func:`time_key`."""
    t = _col(key).try_cast("bigint")
    return F.lit(MAX_LONG).cast("bigint") - t if reverse else t


def text_before_last(c: Column | str, sep: str) -> Column:
    """Text before the last ``sep``; the whole text when ``sep`` is absent."""
    c = _col(c)
    tail = F.substring_index(c, sep, -1)
    head_len = F.length(c) - F.length(tail) - F.lit(len(sep))
    return F.when(F.instr(c, sep) == 0, c).otherwise(c.substr(F.lit(1), head_len))


def text_after_last(c: Column | str, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, -1)


def year_suffix(date: Column | str) -> Column:
    """The text after the last '/' of a date such as ``07/14/15``: ``'15'``."""
    return F.substring_index(_col(date), "/", -1)
