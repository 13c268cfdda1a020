import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import trades as T
from tessera.plans import trades as tr
from tests.oracle import assert_same_rows

CASES = [
    (tr.trades_to_tall, tr.TRADES_TO_TALL_SQL, False),
    (tr.tall_to_trades, tr.TALL_TO_TRADES_SQL, False),
    (tr.trades_to_flat, tr.TRADES_TO_FLAT_SQL, False),
    (tr.flat_to_trades, tr.FLAT_TO_TRADES_SQL, False),
    (tr.tall_trades_between, tr.TALL_TRADES_BETWEEN_SQL, True),
    (tr.flat_trades_between, tr.FLAT_TRADES_BETWEEN_SQL, False),
    (tr.tall_trades_key_prefix, tr.TALL_TRADES_KEY_PREFIX_SQL, False),
    (tr.tall_trades_key_substring, tr.TALL_TRADES_KEY_SUBSTRING_SQL, False),
    (tr.tall_trades_min_volume, tr.TALL_TRADES_MIN_VOLUME_SQL, False),
    (tr.tall_volume_cells_above, tr.TALL_VOLUME_CELLS_ABOVE_SQL, False),
    (tr.flat_evening_volume_cells, tr.FLAT_EVENING_VOLUME_CELLS_SQL, False),
    (tr.symbol_price_stats, tr.SYMBOL_PRICE_STATS_SQL, False),
    (tr.daily_price_stats, tr.DAILY_PRICE_STATS_SQL, False),
    (tr.trade_times_as_text, tr.TRADE_TIMES_AS_TEXT_SQL, False),
    (tr.tall_symbol_mean_price, tr.TALL_SYMBOL_MEAN_PRICE_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_trade_jobs_match_sql(spark, tables, job, sql, ordered):
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_trade_jobs_on_odd_rows(spark, tables_odd, job, sql, ordered):
    assert_same_rows(job(spark, tables_odd), tables_odd, sql, ordered=ordered)


def test_layouts_decode_to_the_same_trades(spark, tables):
    tall = tr.tall_to_trades(spark, tables)
    flat = tr.flat_to_trades(spark, tables)
    assert tall.exceptAll(flat).count() == 0 and flat.exceptAll(tall).count() == 0


def test_volume_filter_shuffles_cells_once(spark, tables):
    """One shuffle collapses the trades, the other brings the cells of a row together."""
    plan = tr.tall_trades_min_volume(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


def test_volume_filter_on_null_and_repeated_keys(spark):
    rows = [(None, 1, 5.0, 9000), (None, 2, 6.0, 10), ("A", 1, 5.0, 9000), ("A", 1, 5.0, 9000), ("A", 2, 7.0, None), ("A", 3, None, 8000)]
    cells = T.trades_to_tall(spark.createDataFrame(rows, "symbol string, time_ms long, price float, volume long"))
    once, twice = (C.filter_rows_by_column(cells, T.TALL_FAMILY, "vol", lambda v: v.cast("long") >= 8000, few_versions=few)
                   .select("row_key", "qualifier", "ts", "value").collect() for few in (True, False))
    key = T.tall_key
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice)) == [
        (key("A", 3), "vol", 3, "8000"), (key("A", 2), "price", 2, "700"), (key("A", 1), "price", 1, "500"), (key("A", 1), "vol", 1, "9000")]


def test_tall_key_matches_known_value():
    assert T.tall_key("AMZN", 1381396363000) == "AMZN_9223370655458412807"


def test_stats_rerun_is_idempotent(spark, tables):
    first = tr.symbol_price_stats(spark, tables)
    cells = tr.tall_cells(spark, tables)
    with_stats = cells.unionByName(T.stats_to_cells(first, "symbol", "CF1", 0))
    again = T.symbol_price_stats(with_stats)
    assert sorted(first.collect()) == sorted(again.collect())


def test_time_text_round_trip_in_other_session_zone(spark, tables):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = tr.trade_times_as_text(spark, tables).limit(50).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    import datetime as dt
    for r in rows:
        want = dt.datetime.fromtimestamp(r.time_ms / 1000, dt.timezone.utc).strftime("%m/%d/%Y %H:%M:%S")
        assert r.time_text == want and r.back_ms == (r.time_ms // 1000) * 1000


def test_equal_range_bounds_fetch_one_day(spark, tables):
    cells = tr.flat_cells(spark, tables)
    same_day = T.flat_trades_between(cells, "QVTX", 1709647200000, 1709650000000)
    assert same_day.where(F.to_date(F.timestamp_millis("time_ms")) != F.lit("2024-03-05")).count() == 0
    assert same_day.count() > 0
