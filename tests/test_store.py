import pytest

from tessera.operators import cells as C
from tessera.plans import store as st
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (st.latest_store_cells, st.LATEST_CELLS_SQL),
    (st.cell_versions_top3, st.CELL_VERSIONS_TOP3_SQL),
    (st.retain_family_versions, st.RETAIN_FAMILY_VERSIONS_SQL),
    (st.get_store_rows, st.GET_STORE_ROWS_SQL),
    (st.customer_selected_columns, st.CUSTOMER_SELECTED_COLUMNS_SQL),
    (st.scan_cart_key_range, st.SCAN_CART_KEY_RANGE_SQL),
    (st.first_cart_rows, st.FIRST_CART_ROWS_SQL),
    (st.count_store_rows, st.COUNT_STORE_ROWS_SQL),
    (st.cart_cells_qualifier_prefix, st.CART_CELLS_QUALIFIER_PREFIX_SQL),
    (st.cart_cells_value_at_least, st.CART_CELLS_VALUE_AT_LEAST_SQL),
    (st.customers_as_table, st.CUSTOMERS_AS_TABLE_SQL),
    (st.customers_by_city_pattern, st.CUSTOMERS_BY_CITY_PATTERN_SQL),
    (st.cart_key_ranges, st.CART_KEY_RANGES_SQL),
    (st.upsert_store_puts, st.UPSERT_STORE_PUTS_SQL),
    (st.delete_store_cells, st.DELETE_STORE_CELLS_SQL),
    (st.increment_stock_counters, st.INCREMENT_STOCK_COUNTERS_SQL),
    (st.store_version_profile, st.STORE_VERSION_PROFILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_store_jobs_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_store_jobs_on_odd_rows(spark, tables_odd, job, sql):
    assert_same_rows(job(spark, tables_odd), tables_odd, sql)


def test_retention_is_idempotent(spark, tables):
    once = C.retain_versions(st.store_cells(spark, tables), st.FAMILY_VERSION_LIMITS, 1)
    twice = C.retain_versions(once, st.FAMILY_VERSION_LIMITS, 1)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_nest_cart_rows_holds_every_version(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.row_key: r.cells for r in st.nest_cart_rows(spark, tables).collect()}
    _, rows = duckdb_rows(tables, "SELECT row_key, family, qualifier, ts, seq, value "
                                  "FROM store_cells WHERE tbl = 'cart'")
    want: dict = {}
    best: dict = {}
    for rk, fam, q, ts, seq, value in rows:
        k = (rk, fam, q, ts)
        if k not in best or seq > best[k][0]:
            best[k] = (seq, value)
    for (rk, fam, q, ts), (_, value) in best.items():
        want.setdefault(rk, {}).setdefault(fam, {}).setdefault(q, {})[ts] = value
    assert got == want


def _check_and_put_by_hand(tables):
    _, cells = duckdb_rows(tables, "SELECT tbl, row_key, family, qualifier, ts, seq, value FROM store_cells")
    latest: dict = {}
    for tbl, rk, fam, q, ts, seq, value in cells:
        k = (tbl, rk, fam, q)
        if k not in latest or (ts, seq) > latest[k][0]:
            latest[k] = ((ts, seq), value)
    _, reqs = duckdb_rows(tables, "SELECT seq, tbl, row_key, family, qualifier, value, expected "
                                  "FROM store_mutations WHERE op = 'check_put' ORDER BY seq")
    current = {k: v for k, (_, v) in latest.items()}
    out = []
    for seq, tbl, rk, fam, q, value, expected in reqs:
        k = (tbl, rk, fam, q)
        cur = current.get(k)
        ok = expected == cur
        if ok:
            current[k] = value
        out.append((seq, tbl, rk, fam, q, ok, current.get(k)))
    return sorted(out)


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_conditional_updates_follow_sequence(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in st.conditional_stock_updates(spark, folder).collect())
    assert got == _check_and_put_by_hand(folder)


def _replay_by_hand(tables):
    """Apply the mutation log to the store one mutation at a time."""
    _, cells = duckdb_rows(tables, "SELECT tbl, row_key, family, qualifier, ts, seq, value FROM store_cells")
    store: dict = {}
    for tbl, rk, fam, q, ts, seq, value in cells:
        cur = store.setdefault((tbl, rk, fam, q), {})
        if ts not in cur or seq > cur[ts][0]:
            cur[ts] = (seq, value)
    _, log = duckdb_rows(tables, "SELECT tbl, row_key, family, qualifier, ts, seq, op, value, expected "
                                 "FROM store_mutations ORDER BY seq")

    def latest(col):
        versions = store.get(col, {})
        if not versions:
            return None
        ts = max(versions)
        return versions[ts][1]

    def as_int(v):
        if v is None:
            return None
        digits = v[1:] if v[:1] in ("+", "-") else v
        return int(v) if digits.isascii() and digits.isdigit() else None

    def put(col, ts, seq, value):
        cur = store.setdefault(col, {})
        if ts not in cur or seq > cur[ts][0]:
            cur[ts] = (seq, value)

    def newest_ts(col, ts):
        return max([ts, *store.get(col, {})])

    for tbl, rk, fam, q, ts, seq, op, value, expected in log:
        col = (tbl, rk, fam, q)
        if op != "delete" and None in (fam, q, value):
            continue
        if op == "put":
            put(col, ts, seq, value)
        elif op == "delete":
            for c in list(store):
                if c[0] == tbl and c[1] == rk and (fam is None or (c[2] == fam and (q is None or c[3] == q))):
                    store[c] = {t: v for t, v in store[c].items() if t > ts}
        elif op == "increment":
            cur = latest(col)
            base = 0 if cur is None else as_int(cur)
            delta = as_int(value)
            if base is not None and delta is not None:
                put(col, newest_ts(col, ts), seq, str(base + delta))
        elif op == "check_put":
            if expected == latest(col):
                put(col, newest_ts(col, ts), seq, value)
    return sorted(((c + (ts, seq, v)) for c, versions in store.items() for ts, (seq, v) in versions.items()),
                  key=repr)


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_whole_log_matches_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted((tuple(r) for r in st.apply_store_mutations(spark, folder).collect()), key=repr)
    assert got == _replay_by_hand(folder)


def test_deletes_without_broadcast_match(spark, tables):
    cells = st.store_cells(spark, tables)
    deletes = st.mutations(spark, tables, "delete")
    broadcast = C.delete_cells(cells, deletes)
    shuffled = C.delete_cells(cells, deletes, broadcast_rows=0)
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_bucketed_store_needs_no_shuffle_of_cells(spark, tables):
    cells = st.store_cells(spark, tables)
    spark.sql("CREATE DATABASE IF NOT EXISTS tessera_test")
    name = C.publish_bucketed(cells, "tessera_test.store_cells", 8)
    published = spark.table(name)
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        C.latest_cells(published).explain()
    assert "Exchange" not in buf.getvalue() and "FileScan" in buf.getvalue()
    assert sorted(C.latest_cells(published).collect()) == sorted(C.latest_cells(cells).collect())
    deletes = st.mutations(spark, tables, "delete")
    assert sorted(C.delete_cells(published, deletes).collect()) == sorted(C.delete_cells(cells, deletes).collect())


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_busy_columns_in_many_ranges_give_the_same_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    cells, requests = st.store_cells(spark, folder), st.mutations(spark, folder, "check_put")
    got = C.conditional_update(cells, requests, range_width=3).select(
        "seq", "tbl", "row_key", "family", "qualifier", "applied", "value_after")
    assert sorted(tuple(r) for r in got.collect()) == _check_and_put_by_hand(folder)
    log = spark.read.parquet(f"{folder}/store_mutations.parquet")
    applied = C.apply_mutations(cells, log, range_width=5).select("tbl", "row_key", "family", "qualifier", "ts", "seq", "value")
    assert sorted((tuple(r) for r in applied.collect()), key=repr) == _replay_by_hand(folder)
