"""Trade layouts on generated trades (made up for the test): round trips,
agreement between layouts, and range bounds at exact trade times."""

import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import trades as T

DAY = 86_400_000
BASE = 1_709_510_400_000  # 2024-03-04 00:00 UTC

trade_rows = st.lists(st.tuples(
    st.sampled_from(["QVTX", "AB", "QVTX_X"]),
    st.integers(0, 9999).map(lambda c: c / 100.0),
    st.integers(0, 20_000),
    st.integers(0, 40).map(lambda k: BASE + k * 7 * 3_600_000 + k % 3)), max_size=30)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def _collapsed(rows):
    best = {}
    for sym, price, vol, t in rows:
        k = (sym, t)
        cand = (_f32(price), vol)
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: (round(p * 100), v) for k, (p, v) in best.items()}


def _df(spark, rows):
    return spark.createDataFrame(rows, "symbol string, price float, volume bigint, time_ms bigint")


@SETTINGS
@given(rows=trade_rows)
def test_both_layouts_round_trip(spark, rows):
    want = {(s, t, c / 100.0, v) for (s, t), (c, v) in _collapsed(rows).items()}
    df = _df(spark, rows)
    tall = {tuple(r) for r in T.tall_to_trades(T.trades_to_tall(df)).collect()}
    flat = {tuple(r) for r in T.flat_to_trades(T.trades_to_flat(df)).collect()}
    assert tall == want and flat == want


@SETTINGS
@given(rows=trade_rows, a=st.integers(0, 40), b=st.integers(0, 40))
def test_tall_range_is_half_open(spark, rows, a, b):
    times = sorted({t for _, _, _, t in rows}) or [BASE]
    start = times[min(a, len(times) - 1)]
    end = max(start, times[min(b, len(times) - 1)])
    got = [r.time_ms for r in T.tall_trades_between(T.trades_to_tall(_df(spark, rows)), "QVTX", start, end).collect()]
    want = sorted({t for (s, t) in _collapsed(rows) if s == "QVTX" and start < t <= end}, reverse=True)
    assert got == want


@SETTINGS
@given(rows=trade_rows, a=st.integers(0, 12), b=st.integers(0, 12))
def test_flat_range_takes_whole_days(spark, rows, a, b):
    start, end = BASE + a * DAY // 2, BASE + b * DAY // 2
    d0, d1 = start // DAY, end // DAY
    got = {r.time_ms for r in T.flat_trades_between(T.trades_to_flat(_df(spark, rows)), "QVTX", start, end).collect()}
    days = {d0} if d0 == d1 else set(range(d0, d1))
    want = {t for (s, t) in _collapsed(rows) if s == "QVTX" and t // DAY in days}
    assert got == want
