"""Sum up each pump's visits from lines ``pump, date, technician, description``.

The lines of a pump come together, oldest visit first and those without a date
before all others.  One line per pump is written: visits, visits without a
technician, the most days between two visits, and date, technician and description
of the last visit.  Of several on the last date, the last description counts, then
the last technician.
"""

import datetime as dt
import itertools
import sys

from tessera.operators.pipe import read_field, write_field


def summary(pump: str, visits) -> list:
    count = unsigned = 0
    longest = before = last = None
    for _, date, technician, description in visits:
        count += 1
        unsigned += technician is None
        if date is None:
            continue
        day = dt.date.fromisoformat(date)
        if before is not None:
            longest = max(longest or 0, (day - before).days)
        before = day
        # Code points sort as UTF-8 bytes do.
        visit = (date, description is not None, description or "", technician is not None, technician or "")
        last = visit if last is None else max(last, visit)
    date, _, description, signed, technician = last or (None, False, None, False, None)
    return [pump, count, unsigned, longest, date, technician if signed else None, description]


def main() -> None:
    rows = ([read_field(field) for field in line.decode().removesuffix("\n").split("\t")] for line in sys.stdin.buffer)
    for pump, visits in itertools.groupby(rows, key=lambda row: row[0]):
        fields = (write_field(None if value is None else str(value)) for value in summary(pump, visits))
        sys.stdout.buffer.write("\t".join(fields).encode() + b"\n")


if __name__ == "__main__":
    main()
