import math

import pytest

from tessera.plans import hourly, ledgers, trade_files, universities, voters, weather
from tests import landed_by_hand as ref

FOLDERS = ["tables", "tables_odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_voter_age_by_party(spark, folder):
    stats, _ = ref.voters(folder)
    got = {r.party: (r.voters, r.min_age, r.max_age, r.mean_age)
           for r in voters.voter_age_by_party(spark, folder).collect()}
    assert got == stats


def test_voter_reject_counts(spark, folder):
    _, reasons = ref.voters(folder)
    got = {r.reason: r.lines for r in voters.voter_reject_counts(spark, folder).collect()}
    assert got == reasons


def test_voter_cells_and_age_stats(spark, folder):
    cells = voters.voter_tsv_to_cells(spark, folder)
    assert cells.columns == ["row_key", "family", "qualifier", "value"]
    want_cells = []
    per_key: dict = {}
    for _, content in ref.files(folder, "voters_tsv"):
        for line in ref.lines(content.decode("utf-8"), "\n"):
            f = line.split("\t")
            if len(f) != 6:
                continue
            names = ["cf1:name", "cf2:age", "cf2:party", "cf3:contribution_amount", "cf3:voter_number"]
            for name, v in zip(names, f[1:]):
                fam, q = name.split(":")
                want_cells.append((f[0], fam, q, v))
                per_key.setdefault(f[0], {}).setdefault(name, set()).add(v)
    assert sorted(tuple(r) for r in cells.collect()) == sorted(want_cells)
    by_party: dict = {}
    for cols in per_key.values():
        ages, parties = cols.get("cf2:age", set()), cols.get("cf2:party", set())
        if len(ages) == 1 and len(parties) == 1:
            age = next(iter(ages))
            if ref.INT.match(age):
                by_party.setdefault(next(iter(parties)), []).append(int(age))
    want = {p: (len(a), min(a), max(a), ref.trunc_div(sum(a), len(a))) for p, a in by_party.items()}
    got = {r.party: (r.voters, r.min_age, r.max_age, r.mean_age)
           for r in voters.voter_cell_age_stats(spark, folder).collect()}
    assert got == want


def _ledger_expect(folder):
    per: dict = {}
    for path, label, v in ref.ledger_rows(folder):
        per.setdefault(path, []).append((v, label))
    return per


def test_budget_surplus_extremes(spark, folder):
    want = {}
    for path, rows in _ledger_expect(folder).items():
        lo = min(rows)
        hi_v = max(v for v, _ in rows)
        hi_label = min(lab for v, lab in rows if v == hi_v)
        want[path] = (len(rows), lo[0], lo[1], hi_v, hi_label, sum(v for v, _ in rows) / len(rows))
    got = {r.path: (r.lines, r.min_surplus, r.min_label, r.max_surplus, r.max_label, r.mean_surplus)
           for r in ledgers.budget_surplus_extremes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:5] == want[k][:5] and math.isclose(got[k][5], want[k][5])


def test_budget_surplus_totals_through_program(spark, folder):
    want = {}
    for path, rows in _ledger_expect(folder).items():
        vs = [v for v, _ in rows]
        want[path] = (sum(vs), len(vs), ref.trunc_div(sum(vs), len(vs)), min(vs), max(vs))
    got = {r.path: (r.total, r.lines, r.mean_surplus, r.min_surplus, r.max_surplus)
           for r in ledgers.budget_surplus_totals(spark, folder).collect()}
    assert got == want


def test_budget_export_cleanup(spark, folder):
    got = sorted(tuple(r) for r in ledgers.budget_export_cleanup(spark, folder).collect())
    assert got == sorted(ref.budget_rows(folder))
    assert got, "the export should hold yearly rows"


def test_university_stats_and_correlation(spark, folder):
    pairs = ref.university_pairs(folder)
    xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
    got = {r.attribute: (r.records, r.min_value, r.max_value, r.mean_value)
           for r in universities.university_attribute_stats(spark, folder).collect()}
    if pairs:
        assert got["verbal"] == (len(xs), min(xs), max(xs), ref.trunc_div(sum(xs), len(xs)))
        assert got["math"] == (len(ys), min(ys), max(ys), ref.trunc_div(sum(ys), len(ys)))
        mx, my = ref.trunc_div(sum(xs), len(xs)), ref.trunc_div(sum(ys), len(ys))
        sxx = sum((x - mx) ** 2 for x in xs)
        syy = sum((y - my) ** 2 for y in ys)
        sxy = sum((x - mx) * (y - my) for x, y in pairs)
        row = universities.university_score_correlation(spark, folder).collect()[0]
        assert (row.records, row.sxx, row.syy, row.sxy) == (len(pairs), sxx, syy, sxy)
        assert math.isclose(row.correlation, sxy / math.sqrt(sxx * syy))


def test_hourly_bulk_load(spark, folder):
    got = sorted(tuple(r) for r in hourly.hourly_readings_bulk_load(spark, folder).collect())
    assert got == sorted(ref.hourly_cells(folder))


def test_trade_file_ingest(spark, folder):
    got = sorted(tuple(r) for r in trade_files.trade_file_ingest(spark, folder).collect())
    assert got == sorted(ref.trade_lines(folder))


def _rows_match(got, want):
    got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(ref.approx(a, b) for a, b in zip(g, w)), (g, w)


def test_weather_tables_load(spark, folder):
    got = [tuple(r) for r in weather.weather_tables_load(spark, folder).collect()]
    _rows_match(got, ref.wind(folder))
    assert spark.table("weather.location").count() == len(ref.locations(folder))
    weather.weather_tables_load(spark, folder)
    assert spark.table("weather.wind").count() == len(got)


def test_windy_station_readings(spark, folder):
    loc = ref.locations(folder)
    want = [(s, y, m, k, la, lo) for s, y, m, k in ref.wind(folder)
            if y is not None and y > 2012 and k is not None and k > 15
            for s2, la, lo in loc if s2 == s]
    _rows_match([tuple(r) for r in weather.windy_station_readings(spark, folder).collect()], want)


def test_weather_joined_units(spark, folder):
    loc = ref.locations(folder)
    temps = ref.temperatures(folder)
    want = []
    for s, y, m, k in ref.wind(folder):
        for s2, la, lo in loc:
            if s2 != s:
                continue
            for ts, ty, tm, c in temps:
                if (ts, ty, tm) == (s, y, m):
                    f = None if c is None else round(c * 1.8 + 32, 2)
                    kph = None if k is None else round(k * 1.852, 2)
                    want.append((s, y, m, c, f, k, kph, la, lo))
    got = [tuple(r) for r in weather.weather_joined_units(spark, folder).collect()]
    assert len(got) == len(want)
    _rows_match([(g[0], g[1], g[2], g[3], g[5], g[7], g[8]) for g in got],
                [(w[0], w[1], w[2], w[3], w[5], w[7], w[8]) for w in want])


def test_temperature_reports(spark, folder):
    temps = ref.temperatures(folder)
    row = weather.temperature_year_summary(spark, folder).collect()[0]
    assert row.readings == sum(1 for t in temps if t[3] is not None)
    vals = [t[3] for t in temps if t[1] == 1970 and t[3] is not None]
    assert (row.mean_celsius_1970 is None and not vals) or math.isclose(row.mean_celsius_1970, sum(vals) / len(vals))
    whole = weather.temperature_whole_fahrenheit(spark, folder).collect()
    assert len(whole) == len(temps)
    for r in whole:
        if r.celsius is not None:
            assert r.fahrenheit == math.floor(float(r.celsius) * 1.8 + 32 + 0.5)


def test_temperature_wide_to_long_keeps_nulls(spark, folder):
    rows = weather.temperature_wide_to_long(spark, folder).collect()
    records = sum(len(ref.lines(c.decode("utf-8"), "\r")) for _, c in ref.files(folder, "temperature_wide"))
    assert len(rows) == 12 * records
    assert [r.month for r in rows[:12]] == list(weather.MONTHS)


def test_wind_knots_renamed(spark, folder):
    got = [tuple(r) for r in weather.wind_knots_renamed(spark, folder).collect()]
    _rows_match(got, ref.wind(folder))


def test_preview_holds_rows_of_the_table(spark, folder):
    rows = weather.temperature_rows(spark, folder)
    preview = weather.preview_rows(spark, folder)
    assert preview.count() == min(20, rows.count()) and preview.exceptAll(rows).count() == 0


def test_loaded_temperature_is_an_external_table(spark, folder):
    weather.weather_tables_load(spark, folder)
    table = spark.table(f"{weather.DATABASE}.temperature")
    assert table.count() == len(ref.temperatures(folder))
    kind = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {weather.DATABASE}.temperature").collect()}
    assert kind["Type"] == "EXTERNAL"
