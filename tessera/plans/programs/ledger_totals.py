"""Reduce sorted ``path<TAB>label<TAB>surplus`` lines to one line per path:
``path, total, lines, truncated mean, minimum, maximum``.

Rows of one path arrive together, so only the running totals of the current
path are kept in memory.
"""

import sys


def _emit(path, total, lines, lo, hi):
    quotient = abs(total) // lines
    mean = quotient if total >= 0 else -quotient
    sys.stdout.write(f"{path}\t{total}\t{lines}\t{mean}\t{lo}\t{hi}\n")


def main() -> None:
    current = None
    total = lines = 0
    lo = hi = None
    for raw in sys.stdin:
        raw = raw.rstrip("\n")
        if not raw:
            continue
        path, _label, value = raw.split("\t")
        value = int(value)
        if path != current:
            if current is not None:
                _emit(current, total, lines, lo, hi)
            current, total, lines, lo, hi = path, 0, 0, value, value
        total += value
        lines += 1
        lo = min(lo, value)
        hi = max(hi, value)
    if current is not None:
        _emit(current, total, lines, lo, hi)


if __name__ == "__main__":
    main()
