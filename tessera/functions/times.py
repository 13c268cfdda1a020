"""Epoch-millisecond times as UTC text, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ms: Column | str, fmt: str) -> Column:
    """Epoch milliseconds as UTC wall time, in a pattern of yyyy, MM, dd, HH, mm, ss and SSS.

    Every part comes from whole days or milliseconds, never through the session
    zone, in which some wall times don't exist.
    """
    ms = _col(ms)
    day, rest = utc_day(ms), F.pmod(ms, F.lit(MS_PER_DAY))
    parts = {"yyyy": (F.year(day), 4), "MM": (F.month(day), 2), "dd": (F.day(day), 2), "HH": (utc_hour(ms), 2),
             "mm": (F.floor(rest / 60_000) % 60, 2), "ss": (F.floor(rest / 1000) % 60, 2), "SSS": (rest % 1000, 3)}
    pieces = [F.lpad(parts[p][0].cast("string"), parts[p][1], "0") if p in parts else F.lit(p)
              for p in re.split("(yyyy|MM|dd|HH|mm|ss|SSS)", fmt) if p]
    return F.concat(*pieces)


def utc_text_to_ms(text: Column | str, fmt: str) -> Column:
    """UTC wall-time text back to epoch milliseconds (null when it does not parse)."""
    # A timestamp without time zone keeps the wall time that the text gives.
    wall = F.to_timestamp_ntz(F.when(F.try_to_timestamp(_col(text), F.lit(fmt)).isNotNull(), _col(text)), F.lit(fmt))
    since = wall - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    days, seconds = F.extract(F.lit("DAY"), since), F.extract(F.lit("SECOND"), since)
    minutes = F.extract(F.lit("HOUR"), since) * 60 + F.extract(F.lit("MINUTE"), since)
    return days.cast("bigint") * MS_PER_DAY + minutes.cast("bigint") * 60_000 + (seconds * 1000).cast("bigint")


def utc_day(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ms: Column | str) -> Column:
    """The UTC hour, 0 to 23, of an epoch-millisecond time."""
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
