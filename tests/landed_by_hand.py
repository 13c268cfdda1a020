"""Plain-Python readings of the landed files, used to check the Spark jobs."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
LABEL = re.compile(r"^([0-9]{4}|TQ)$")


def files(tables_dir: str, kind: str) -> list[tuple[str, bytes]]:
    t = pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist()
    return [(r["path"], r["content"]) for r in t if r["kind"] == kind]


def lines(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def voters(tables_dir: str):
    valid, reasons = [], {}
    for _, content in files(tables_dir, "voters"):
        for line in lines(content.decode("utf-8"), "\n"):
            f = [x for x in line.split(",") if x != ""]
            if len(f) != 6:
                reason = "field_count"
            elif not INT.match(f[2]):
                reason = "age_not_integer"
            elif not 16 <= int(f[2]) <= 120:
                reason = "bad_age"
            else:
                valid.append((f[3], int(f[2])))
                continue
            reasons[reason] = reasons.get(reason, 0) + 1
    by_party: dict = {}
    for party, age in valid:
        by_party.setdefault(party, []).append(age)
    stats = {p: (len(a), min(a), max(a), trunc_div(sum(a), len(a))) for p, a in by_party.items()}
    return stats, reasons


def ledger_rows(tables_dir: str):
    out = []
    for path, content in files(tables_dir, "receipts"):
        for line in lines(content.decode("utf-8"), "\n"):
            f = re.split(r"\s+", line.strip()) if line.strip() else [""]
            if len(f) >= 4 and LABEL.match(f[0]) and INT.match(f[3]):
                out.append((path, f[0], int(f[3])))
    return out


def budget_rows(tables_dir: str):
    out = []
    for path, content in files(tables_dir, "budget_export"):
        for line in lines(content.decode("utf-16"), "\r\n"):
            f = line.split("\t")

            def clean(i):
                if i >= len(f):
                    return None
                v = f[i].replace('"', "").replace(",", "")
                return int(v) if INT.match(v) else None

            if LABEL.match(f[0]) and clean(3) is not None:
                out.append((path, f[0], clean(1), clean(2), clean(3)))
    return out


def university_pairs(tables_dir: str):
    out = []
    for _, content in files(tables_dir, "universities"):
        pieces = content.decode("utf-8").split("))")[:-1]
        for p in pieces:
            rec = p + "))"
            if "verbal" in rec and "math" in rec and "%" not in rec:
                def value(word):
                    rest = rec[rec.index(word) + len(word):].split("\n", 1)[0]
                    m = re.search(r"-?[0-9]+", rest)
                    return int(m.group(0)) if m else None
                x, y = value("verbal"), value("math")
                if x is not None and y is not None:
                    out.append((x, y))
    return out


def hourly_cells(tables_dir: str):
    out = []
    for _, content in files(tables_dir, "hourly"):
        for line in lines(content.decode("utf-8"), "\n"):
            key = line[0:11] + line[12:14] + line[15:17]
            for i in range(1, 25):
                out.append((key, "readings", f"v{i:02d}", line[7 * i + 11:7 * i + 17].strip(" ")))
    return out


def trade_lines(tables_dir: str):
    out = []
    for _, content in files(tables_dir, "trades_text"):
        for line in lines(content.decode("utf-8"), "\n"):
            f = re.split(r" *, *", line)
            if len(f) == 4 and DEC.match(f[1]) and INT.match(f[2]) and INT.match(f[3]):
                out.append((f[0], float(f[1]), int(f[2]), int(f[3])))
    return out


def _float32(text):
    import struct
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def wind(tables_dir: str):
    out = []
    for path, content in files(tables_dir, "wind"):
        station = re.match(r"^wind_(.*)\.csv$", path.rsplit("/", 1)[-1]).group(1)
        for line in lines(content.decode("utf-8"), "\r"):
            f = line.split(",")
            year = int(f[0]) if INT.match(f[0]) else None
            knots = None if f[2] == "NULL" or not DEC.match(f[2]) else _float32(f[2])
            out.append((station, year, f[1], knots))
    return out


def locations(tables_dir: str):
    out = []
    for _, content in files(tables_dir, "location"):
        for line in lines(content.decode("utf-8"), "\n"):
            s, la, lo = line.split(",")
            out.append((s, int(la), int(lo)))
    return out


def temperatures(tables_dir: str):
    out = []
    for _, content in files(tables_dir, "temperature"):
        for line in lines(content.decode("utf-8"), "\n"):
            s, y, m, c = line.split(",")
            out.append((s, int(y) if INT.match(y) else None, m, _float32(c) if DEC.match(c) else None))
    return out


def approx(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
