import random
from collections import Counter

import pytest

from tessera.operators.similarity import similar_items
from tessera.plans import auctions as au
from tessera.plans import incidents as inc
from tessera.plans import ratings as ra
from tessera.plans import sensors as se
from tests.oracle import assert_same_rows

CASES = [
    (au.auction_activity_summary, au.AUCTION_ACTIVITY_SUMMARY_SQL),
    (au.bids_per_auction, au.BIDS_PER_AUCTION_SQL),
    (au.auction_bid_count_stats, au.AUCTION_BID_COUNT_STATS_SQL),
    (au.bid_stats_per_auction, au.BID_STATS_PER_AUCTION_SQL),
    (au.auction_item_overview, au.AUCTION_ITEM_OVERVIEW_SQL),
    (au.item_price_describe, au.ITEM_PRICE_DESCRIBE_SQL),
    (inc.incident_top_counts, inc.INCIDENT_TOP_COUNTS_SQL),
    (inc.incidents_by_year, inc.INCIDENTS_BY_YEAR_SQL),
    (inc.incidents_in_year, inc.INCIDENTS_IN_YEAR_SQL),
    (inc.address_join_kinds, inc.ADDRESS_JOIN_KINDS_SQL),
    (ra.ratings_overview, ra.RATINGS_OVERVIEW_SQL),
    (ra.movie_rating_summary, ra.MOVIE_RATING_SUMMARY_SQL),
    (ra.most_active_raters, ra.MOST_ACTIVE_RATERS_SQL),
    (ra.ratings_per_user_stats, ra.RATINGS_PER_USER_STATS_SQL),
    (ra.similar_movies, ra.SIMILAR_MOVIES_SQL),
    (se.pump_day_stats, se.PUMP_DAY_STATS_SQL),
    (se.pump_day_psi_moments, se.PUMP_DAY_PSI_MOMENTS_SQL),
    (se.psi_values_by_pump_day, se.PSI_VALUES_BY_PUMP_DAY_SQL),
    (se.sensor_pump_view, se.SENSOR_PUMP_VIEW_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_reports_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_reports_on_odd_rows(spark, tables_odd, job, sql):
    assert_same_rows(job(spark, tables_odd), tables_odd, sql)


def test_approx_raters_within_bound(spark, tables):
    from tests.oracle import duckdb_rows
    got = {r.movie_id: r.approx_raters for r in ra.approx_raters_per_movie(spark, tables).collect()}
    _, exact = duckdb_rows(tables, "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1")
    assert len(got) == len(exact)
    for movie, n in exact:
        assert abs(got[movie] - n) <= 0.1 * n + 1


def test_salted_join_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from tessera.operators.relational import hot_keys, salted_join

    # Made-up readings for the test: one pump holds most rows, one pump is unknown.
    rows = [("HOT", i % 7, float(i)) for i in range(3000)] + [("cold", 1, 1.0), ("cold", 2, 2.0),
                                                              ("nobody", 3, 3.0), ("HOT", 0, 0.0)]
    big = spark.createDataFrame(rows, "resid string, d int, psi double")
    small = spark.createDataFrame([("HOT", "a"), ("cold", "b"), ("spare", "c")], "resid string, vendor string")
    assert [r.resid for r in hot_keys(big, ["resid"], 1000).collect()] == ["HOT"]
    for how in ("inner", "left"):
        salted = salted_join(big, small, "resid", how, salts=8, min_rows=1000)
        plain = big.join(small, "resid", how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    parts = salted_join(big, small, "resid", "inner", salts=8, min_rows=1000) \
        .groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= 1


def test_sensor_lookup_falls_back_to_salted_join(spark, tables):
    from tessera.operators.relational import lookup_join

    r, p = se.readings(spark, tables), se.pumps(spark, tables)
    small = lookup_join(r, p, "resid", "inner")
    salted = lookup_join(r, p, "resid", "inner", max_rows=5, hot_min_rows=100)
    assert small.count() == salted.count()
    assert small.exceptAll(salted).count() == 0 and salted.exceptAll(small).count() == 0


def test_ranked_counts_break_ties_with_null_first(spark):
    from tessera.operators.relational import ranked_value_counts

    # Made-up districts and categories for the test, with ties and nulls.
    rows = [("N", "a"), ("N", "a"), (None, "b"), (None, "b"), ("S", "b"), ("S", "c"), ("E", None)]
    df = spark.createDataFrame(rows, "district string, category string")
    got = [tuple(r) for r in ranked_value_counts(df, {"district": 3, "category": 2}, "n")
           .orderBy("dimension", "rank").collect()]
    assert got == [("category", 1, "b", 3), ("category", 2, "a", 2),
                   ("district", 1, None, 2), ("district", 2, "N", 2), ("district", 3, "S", 2)]


def test_similar_items_do_not_depend_on_parts(spark):
    # Made-up likes: one user likes every item, others a few.
    likes = spark.range(60).selectExpr("0L AS user", "id AS item").unionByName(
        spark.range(400).selectExpr("1 + id % 40 AS user", "(id * id) % 60 AS item").distinct())
    whole = sorted(map(tuple, similar_items(likes, 5).collect()))
    assert len(whole) == 300
    assert sorted(map(tuple, similar_items(likes, 5, part_items=7).collect())) == whole


@pytest.mark.parametrize("slots", [1, 3, 40, 1 << 16])
def test_frequent_values_among_many(spark, slots):
    from tessera.operators.relational import ranked_value_counts
    rng = random.Random(slots)
    rows = [(rng.choice([None, "a", "b"]), str(int(rng.paretovariate(0.4)) % 5000), "one") for _ in range(4000)]
    df = spark.createDataFrame(rows, "few string, many string, single string")
    limits = {"few": 5, "many": 30, "single": 1}
    want = []
    for i, (name, limit) in enumerate(limits.items()):
        best = sorted(Counter(r[i] for r in rows).items(), key=lambda c: (-c[1], c[0] is not None, c[0]))[:limit]
        want += [(name, rank, value, n) for rank, (value, n) in enumerate(best, 1)]
    assert sorted(map(tuple, ranked_value_counts(df, limits, slots=slots).collect())) == sorted(want)
    assert ranked_value_counts(df.limit(0), limits, slots=slots).count() == 0


def test_distinct_counts_of_whole_numbers(spark):
    from tessera.operators.stats import distinct_counts
    rows = [(v, w) for v in (None, 0, 1, -1, 32768, 32769, -32768, 2**62, -(2**62), 1) for w in (None, 7, 8)]
    df = spark.createDataFrame(rows, "v long, w int")
    assert tuple(distinct_counts(df, {"v": "vs", "w": "ws"}, "n").first()) == (30, 8, 2)
    assert tuple(distinct_counts(df.limit(0), {"v": "vs", "w": "ws"}, "n").first()) == (0, 0, 0)
    assert tuple(distinct_counts(df.where("v IS NULL"), {"v": "vs", "w": "ws"}, "n").first()) == (3, 0, 2)


def test_pairs_of_items_are_counted_by_blocks(spark):
    from tessera.operators.similarity import shared_users
    # Made-up likes: two users like every item.
    pairs = shared_users(spark.range(80).selectExpr("id % 2 AS user", "id div 2 AS item"), part_items=10)
    assert pairs.rdd.getNumPartitions() == 10
    assert {frozenset(r[:2]): r[2] for r in pairs.collect()} == {frozenset((a, b)): 2 for a in range(40) for b in range(a)}


def test_tasks_grow_in_number_not_in_size(spark):
    from tessera.operators.relational import bounded_tasks
    assert bounded_tasks(spark.range(1000), ["id"], rows=90).rdd.getNumPartitions() == 12
    assert bounded_tasks(spark.range(1000), ["id"], rows=90, most=5).rdd.getNumPartitions() == 5
    assert bounded_tasks(spark.range(0), ["id"]).count() == 0
