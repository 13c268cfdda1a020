import pytest

from tessera.plans import flights as fl
from tests.oracle import assert_same_rows

CASES = [
    (fl.cancellations_by_code, fl.CANCELLATIONS_BY_CODE_SQL, True),
    (fl.carrier_delay_summary, fl.CARRIER_DELAY_SUMMARY_SQL, False),
    (fl.longest_arrival_delays, fl.LONGEST_ARRIVAL_DELAYS_SQL, True),
    (fl.longest_carrier_delays, fl.LONGEST_CARRIER_DELAYS_SQL, True),
    (fl.fastest_flights, fl.FASTEST_FLIGHTS_SQL, True),
    (fl.carrier_delays_from_cells, fl.CARRIER_DELAYS_FROM_CELLS_SQL, False),
    (fl.carrier_prefix_report, fl.CARRIER_PREFIX_REPORT_SQL, False),
    (fl.flights_as_typed_cells, fl.FLIGHTS_AS_TYPED_CELLS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_reports_match_sql(spark, tables, job, sql, ordered):
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_reports_on_odd_rows(spark, tables_odd, job, sql, ordered):
    assert_same_rows(job(spark, tables_odd), tables_odd, sql, ordered=ordered)


def test_flight_cells_round_trip(spark, tables):
    """Every non-null flight field comes back from its cell."""
    from pyspark.sql import functions as F

    cells = fl.flights_as_cells(spark, tables)
    flights = fl.one_row_per_flight(fl.flights(spark, tables))
    n_fields = flights.select(sum(F.col(c).isNotNull().cast("int") for c in fl.FLIGHT_CELLS.values())
                              .alias("n")).agg(F.sum("n")).collect()[0][0]
    assert cells.count() == n_fields


def test_flights_that_differ_in_departure_stay_apart(spark, tables):
    """Two flights of one number, day and route keep their own delays, compared as numbers."""
    from pyspark.sql import functions as F

    one = fl.flights(spark, tables).where("arrdelay IS NOT NULL").limit(1).withColumn("arrdelay", F.lit(95.0))
    again = one.withColumn("arrdelay", F.lit(120.0))
    later = again.withColumn("crsdeptime", F.col("crsdeptime") + 100).withColumn("arrdelay", F.lit(7.0))
    delays = fl.one_row_per_flight(one.unionByName(again).unionByName(later)).select("arrdelay").collect()
    assert sorted(r["arrdelay"] for r in delays) == [7.0, 120.0]


def test_carrier_report_over_cells_equals_the_report_over_flights(spark, tables):
    from_cells = {r["carrier"]: r[2:] for r in fl.carrier_delays_from_cells(spark, tables).collect()}
    assert from_cells == {r["carrier"]: r[2:] for r in fl.carrier_delay_summary(spark, tables).collect()}


def test_flights_are_sorted_before_they_become_cells(spark, tables_small):
    keys = fl._in_key_order(fl.flights(spark, tables_small)).select("row_key").rdd.glom().collect()
    assert all(part == sorted(part) for part in keys)
