"""Pump sensor reports over the stored readings (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pipe import PYTHON, pipe_rows
from tessera.operators.relational import lookup_join
from tessera.operators.stats import group_stats, population_moments
from tessera.sources.tables import read_table

MEASURES = ("hz", "disp", "flo", "sedppm", "psi", "chlppm")
LOW_PSI = 5.0
VIEW_NAME = "sensor_pump"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def pumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pumps")


def maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pump_maintenance")


def pump_day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum, minimum and mean of the six measures per pump and date."""
    return group_stats(readings(spark, tables_dir), ["resid", "date"], MEASURES,
                       ("max", "min", "avg"))


PUMP_DAY_STATS_SQL = "SELECT resid, date, " + ", ".join(
    f"max({m}) AS {m}_max, min({m}) AS {m}_min, avg({m}) AS {m}_avg" for m in MEASURES
) + " FROM sensor_readings GROUP BY resid, date"


def pump_day_psi_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, population standard deviation and extremes of psi per pump
    and date."""
    return population_moments(readings(spark, tables_dir), ["resid", "date"], "psi")


PUMP_DAY_PSI_MOMENTS_SQL = """
SELECT resid, date, count(psi) AS n, avg(psi) AS mean, stddev_pop(psi) AS stdev,
       max(psi) AS max_psi, min(psi) AS min_psi
FROM sensor_readings GROUP BY resid, date
"""


def sorted_values(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Every non-null value of each group in one ascending list, repeats kept.

    Values are first counted per (group, value) with partial aggregation, so a
    hot group shuffles one row per distinct value rather than one per reading;
    the list is then rebuilt from (value, count) pairs in sorted order.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.col(value)).alias("_n"))
    grouped = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(
            F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
        )).alias("_pairs"))
    return grouped.select(*keys, F.flatten(F.transform(
        "_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int")))).alias(name))


def psi_values_by_pump_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pressure values of each pump and date as one sorted list."""
    return sorted_values(readings(spark, tables_dir), ["resid", "date"], "psi", "psi_values")


PSI_VALUES_BY_PUMP_DAY_SQL = """
SELECT resid, date, coalesce(list_sort(list(psi) FILTER (WHERE psi IS NOT NULL)), []) AS psi_values
FROM sensor_readings GROUP BY resid, date
"""


def register_sensor_pump_view(spark: SparkSession, tables_dir: str, name: str = VIEW_NAME) -> str:
    """Register readings joined to pump details as a named view."""
    view = lookup_join(readings(spark, tables_dir), pumps(spark, tables_dir), "resid", "inner").select(
        "date", *MEASURES, "resid", "pump_type", "purchase_date", "service_date", "vendor",
        "longitude", "latitude")
    view.createOrReplaceTempView(name)
    return name


def sensor_pump_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and low-pressure readings per vendor and date, through the view."""
    view = register_sensor_pump_view(spark, tables_dir)
    return spark.sql(f"""
        SELECT vendor, date, count(*) AS readings, count_if(psi < {LOW_PSI}) AS alerts,
               count_if(psi < {LOW_PSI}) / count(*) AS alert_share
        FROM {view} GROUP BY vendor, date""")


SENSOR_PUMP_VIEW_SQL = """
SELECT vendor, date, count(*) AS readings, count(*) FILTER (WHERE psi < 5.0) AS alerts,
       (count(*) FILTER (WHERE psi < 5.0)) / count(*) AS alert_share
FROM sensor_readings r JOIN pumps p ON r.resid = p.resid GROUP BY vendor, date
"""


def us_date(text: str):
    """The date written as month/day/year, two-digit years from 2000 on; null for other text."""
    parts = [F.regexp_extract(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\z", i) for i in (1, 2, 3)]
    year = F.when(F.length(parts[2]) == 2, F.concat(F.lit("20"), parts[2])).otherwise(parts[2])
    return F.try_to_date(F.concat_ws("-", year, F.lpad(parts[0], 2, "0"), F.lpad(parts[1], 2, "0")), "yyyy-MM-dd")


def alerts_since_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pump, its low-pressure readings since the last maintenance and how soon they began.

    Readings are counted per pump and day before they meet the pumps, so a busy
    pump is a few rows in the join.
    """
    days = (readings(spark, tables_dir).groupBy("resid", us_date("date").alias("day"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("psi") < 5.0).alias("low")).where("day IS NOT NULL"))
    service = read_table(spark, tables_dir, "pump_maintenance").groupBy("resid").agg(
        F.max(us_date("event_date")).alias("last_service"))
    known = pumps(spark, tables_dir).select("resid", "vendor").join(service, "resid", "left")
    since = F.col("last_service").isNull() | (F.col("day") > F.col("last_service"))
    first = F.min(F.when(since & (F.col("low") > 0), F.col("day")))
    return known.join(days, "resid", "left").groupBy("resid", "vendor", "last_service").agg(
        F.coalesce(F.sum(F.when(since, F.col("n"))), F.lit(0)).alias("readings"),
        F.coalesce(F.sum(F.when(since, F.col("low"))), F.lit(0)).alias("alerts"),
        first.alias("first_alert"), F.date_diff(first, F.col("last_service")).alias("days_to_alert"))


ALERTS_SINCE_SERVICE_SQL = """
WITH s AS (SELECT resid, max(try_strptime(event_date, '%m/%d/%y')::DATE) AS last_service
           FROM pump_maintenance GROUP BY resid),
r AS (SELECT resid, psi, try_strptime(date, '%m/%d/%y')::DATE AS day FROM sensor_readings)
SELECT p.resid, p.vendor, s.last_service, count(r.day) AS readings, count(*) FILTER (WHERE r.psi < 5) AS alerts,
       min(r.day) FILTER (WHERE r.psi < 5) AS first_alert,
       (min(r.day) FILTER (WHERE r.psi < 5) - s.last_service)::INTEGER AS days_to_alert
FROM pumps p LEFT JOIN s ON p.resid = s.resid
LEFT JOIN r ON r.resid = p.resid AND r.day IS NOT NULL AND (s.last_service IS NULL OR r.day > s.last_service)
GROUP BY p.resid, p.vendor, s.last_service"""


# The program that sums up visits, run with the executors' Python from their installed package.
HISTORY_COMMAND = (PYTHON, "-m", "tessera.plans.programs.service_history")


def service_history_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pump its visits, unsigned visits, longest gap and last visit, by a program that reads text lines.

    The program gets each pump's visits in order of date and keeps only running values.
    """
    visits = read_table(spark, tables_dir, "pump_maintenance").select(
        "resid", us_date("event_date").alias("day"), "technician", "description")
    schema = ("resid string, visits bigint, unsigned bigint, longest_gap int, last_visit date, last_technician string, "
              "last_description string")
    return pipe_rows(spark, visits, HISTORY_COMMAND, schema, key=["resid"], order=["day"])


SERVICE_HISTORY_SQL = """
WITH v AS (SELECT resid, technician, description, try_strptime(event_date, '%m/%d/%y')::DATE AS day FROM pump_maintenance),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY resid ORDER BY day) AS gap FROM v WHERE day IS NOT NULL),
last AS (SELECT *, row_number() OVER (PARTITION BY resid ORDER BY day DESC, description DESC NULLS LAST, technician DESC NULLS LAST) AS n
         FROM v WHERE day IS NOT NULL)
SELECT v.resid, count(*) AS visits, count(*) FILTER (WHERE v.technician IS NULL) AS unsigned,
       (SELECT max(gap) FROM g WHERE g.resid = v.resid)::INTEGER AS longest_gap, l.day AS last_visit,
       l.technician AS last_technician, l.description AS last_description
FROM v LEFT JOIN last l ON l.resid = v.resid AND l.n = 1 GROUP BY v.resid, l.day, l.technician, l.description"""
