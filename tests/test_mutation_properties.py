"""Whole mutation logs on generated stores against a one-at-a-time replay.

Stores and logs are made up for the test, with few keys and timestamps so that
equal times, deletes of every scope, missing counters and null expectations
all occur.  As in the stored log, only deletes carry no value.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import cells as C

CELL_SCHEMA = "tbl string, row_key string, family string, qualifier string, ts bigint, seq bigint, value string"
LOG_SCHEMA = ("tbl string, row_key string, family string, qualifier string, ts bigint, seq bigint, "
              "op string, value string, expected string")

values = st.sampled_from(["0", "3", "10", "x"])
expectations = st.sampled_from(["0", "3", "10", "x", None])
cells_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["f", "g"]),
                              st.sampled_from(["x", "y"]), st.integers(0, 3), values), max_size=10)
ops_st = st.lists(st.tuples(
    st.sampled_from(["put", "delete", "increment", "check_put"]), st.sampled_from(["a", "b"]),
    st.sampled_from(["f", "g", None]), st.sampled_from(["x", "y", None]), st.integers(0, 5),
    values, expectations), max_size=12)


def _as_int(v):
    if v is None:
        return None
    digits = v[1:] if v[:1] in ("+", "-") else v
    return int(v) if digits.isascii() and digits.isdigit() else None


def _replay(cells, log):
    store = {}

    def put(col, ts, seq, value):
        cur = store.setdefault(col, {})
        if ts not in cur or seq > cur[ts][0]:
            cur[ts] = (seq, value)

    def newest_ts(col, ts):
        return max([ts, *store.get(col, {})])

    def latest(col):
        versions = store.get(col, {})
        return versions[max(versions)][1] if versions else None

    for c in cells:
        put(c[:4], c[4], c[5], c[6])
    for tbl, rk, fam, q, ts, seq, op, value, expected in log:
        col = (tbl, rk, fam, q)
        if op == "put":
            put(col, ts, seq, value)
        elif op == "delete":
            for c in list(store):
                if c[:2] == (tbl, rk) and (fam is None or (c[2] == fam and (q is None or c[3] == q))):
                    store[c] = {t: v for t, v in store[c].items() if t > ts}
        elif op == "increment":
            cur = latest(col)
            base = 0 if cur is None else _as_int(cur)
            delta = _as_int(value)
            if base is not None and delta is not None:
                put(col, newest_ts(col, ts), seq, str(base + delta))
        elif expected == latest(col):
            put(col, newest_ts(col, ts), seq, value)
    return sorted(((c + (t, s, v)) for c, vs in store.items() for t, (s, v) in vs.items()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(cells=cells_st, ops=ops_st)
def test_apply_mutations_matches_replay(spark, cells, ops):
    store = [("t", rk, f, q, ts, i + 1, v) for i, (rk, f, q, ts, v) in enumerate(cells)]
    log = []
    for i, (op, rk, f, q, ts, value, expected) in enumerate(ops):
        if op != "delete" and (f is None or q is None):
            continue
        if op == "delete" and f is None:
            q = None
        seq = 1000 + i
        log.append(("t", rk, f, q, ts, seq, op, None if op == "delete" else value,
                    expected if op == "check_put" else None))
    got = C.apply_mutations(spark.createDataFrame(store, CELL_SCHEMA), spark.createDataFrame(log, LOG_SCHEMA))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _replay(store, log)
