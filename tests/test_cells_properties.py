"""Cell operators against plain-Python versions on generated stores.

The stores are made up for the test: few keys, families and timestamps, so
equal timestamps, repeated columns and deletes of every scope are common.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import cells as C

SCHEMA = "tbl string, row_key string, family string, qualifier string, ts bigint, seq bigint, value string"

cell_rows = st.lists(st.tuples(
    st.sampled_from(["t1", "t2"]), st.sampled_from(["a", "b", "B", "c d"]),
    st.sampled_from(["f", "g"]), st.sampled_from(["x", "y"]),
    st.integers(0, 4), st.sampled_from(["1", "7", "12", "x", "-3"])), min_size=0, max_size=25)

delete_rows = st.lists(st.tuples(
    st.sampled_from(["t1", "t2"]), st.sampled_from(["a", "b", "c d"]),
    st.sampled_from(["f", "g", None]), st.sampled_from(["x", "y", None]), st.integers(0, 4)),
    min_size=0, max_size=6)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


def _cells(spark, rows):
    numbered = [(t, r, f, q, ts, i + 1, v) for i, (t, r, f, q, ts, v) in enumerate(rows)]
    return spark.createDataFrame(numbered, SCHEMA), numbered


def _versions(numbered):
    best = {}
    for t, r, f, q, ts, seq, v in numbered:
        k = (t, r, f, q, ts)
        if k not in best or seq > best[k][0]:
            best[k] = (seq, v)
    return best


@SETTINGS
@given(rows=cell_rows)
def test_latest_cells(spark, rows):
    df, numbered = _cells(spark, rows)
    want = {}
    for t, r, f, q, ts, seq, v in numbered:
        k = (t, r, f, q)
        if k not in want or (ts, seq) > want[k][:2]:
            want[k] = (ts, seq, v)
    got = {(x.tbl, x.row_key, x.family, x.qualifier): (x.ts, x.seq, x.value)
           for x in C.latest_cells(df).collect()}
    assert got == want


@SETTINGS
@given(rows=cell_rows, n=st.integers(1, 4))
def test_cell_versions(spark, rows, n):
    df, numbered = _cells(spark, rows)
    per_col = {}
    for (t, r, f, q, ts), (seq, v) in _versions(numbered).items():
        per_col.setdefault((t, r, f, q), []).append((ts, seq, v))
    want = set()
    for col, vs in per_col.items():
        for i, (ts, seq, v) in enumerate(sorted(vs, reverse=True)[:n]):
            want.add(col + (ts, seq, v, i + 1))
    got = {tuple(x) for x in C.cell_versions(df, n).collect()}
    assert got == want


@SETTINGS
@given(rows=cell_rows)
def test_retention_idempotent_and_partition_free(spark, rows):
    df, _ = _cells(spark, rows)
    limits = {"f": 2}
    once = C.retain_versions(df, limits, 1)
    assert sorted(once.collect()) == sorted(C.retain_versions(once, limits, 1).collect())
    assert sorted(once.collect()) == sorted(C.retain_versions(df.repartition(3), limits, 1).collect())


@SETTINGS
@given(rows=cell_rows, deletes=delete_rows)
def test_delete_cells(spark, rows, deletes):
    df, numbered = _cells(spark, rows)
    dels = spark.createDataFrame(deletes, "tbl string, row_key string, family string, qualifier string, ts bigint")
    want = []
    for c in numbered:
        t, r, f, q, ts = c[:5]
        hit = any(dt == t and dr == r and (df_ is None or (df_ == f and (dq is None or dq == q))) and ts <= dts
                  for dt, dr, df_, dq, dts in deletes)
        if not hit:
            want.append(c)
    assert sorted(tuple(x) for x in C.delete_cells(df, dels).collect()) == sorted(want)


@SETTINGS
@given(rows=cell_rows, minimum=st.integers(0, 10))
def test_row_filter_keeps_rows_without_the_column(spark, rows, minimum):
    from tessera.functions import int_text

    df, numbered = _cells(spark, rows)
    latest = {}
    for t, r, f, q, ts, seq, v in numbered:
        k = (t, r, f, q)
        if k not in latest or (ts, seq) > latest[k][:2]:
            latest[k] = (ts, seq, v)
    failing = set()
    for (t, r, f, q), (_, _, v) in latest.items():
        if (f, q) == ("f", "x"):
            ok = v.lstrip("-").isdigit() and int(v) >= minimum
            if not ok:
                failing.add((t, r))
    want = {k + x for k, x in latest.items() if (k[0], k[1]) not in failing}
    for few_versions in (False, True):
        got = C.filter_rows_by_column(df, "f", "x", lambda v: int_text(v) >= minimum, few_versions=few_versions).collect()
        assert len(got) == len(want) and {tuple(x) for x in got} == want


@pytest.mark.parametrize("parts", [1, 5])
def test_latest_cells_ignores_partitioning(spark, tables, parts):
    from tessera.plans import store

    base = C.latest_cells(store.store_cells(spark, tables))
    other = C.latest_cells(store.store_cells(spark, tables).repartition(parts))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


@SETTINGS
@given(rows=cell_rows)
def test_retention_with_an_unlimited_family(spark, rows):
    df, numbered = _cells(spark, rows)
    per_col = {}
    for (t, r, f, q, ts), (seq, v) in _versions(numbered).items():
        per_col.setdefault((t, r, f, q), []).append((ts, seq, v))
    want = set()
    for col, vs in per_col.items():
        keep = len(vs) if col[2] == "f" else 1
        for ts, seq, v in sorted(vs, reverse=True)[:keep]:
            want.add(col + (ts, seq, v))
    got = {tuple(x) for x in C.retain_versions(df, {"f": None}, 1).collect()}
    assert got == want


requests_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["1", "2", "3", None]),
                                 st.sampled_from(["1", "2", "3"])), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=cell_rows, reqs=requests_st, width=st.sampled_from([2, 5, 1 << 20]))
def test_check_and_put_matches_a_fold(spark, rows, reqs, width):
    df, _ = _cells(spark, [(t, r, f, q, ts, v) for t, r, f, q, ts, v in rows])
    # Made-up check-and-put requests for the test, mostly on one hot column.
    requests = spark.createDataFrame(
        [("t1", rk, "f", "x", 10 + i, 100 + i, v, e) for i, (rk, e, v) in enumerate(reqs)],
        "tbl string, row_key string, family string, qualifier string, ts bigint, seq bigint, "
        "value string, expected string")
    current = {r["row_key"]: r["value"] for r in C.latest_cells(df).where("tbl = 't1' AND family = 'f' AND qualifier = 'x'").collect()}
    want = []
    for i, (rk, expected, value) in enumerate(reqs):
        applied = expected == current.get(rk)
        current[rk] = value if applied else current.get(rk)
        want.append(("t1", rk, "f", "x", 10 + i, 100 + i, value, applied, current[rk]))
    got = C.conditional_update(df, requests, range_width=width)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)
