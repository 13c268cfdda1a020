"""Column helpers on their documented edge cases."""

from pyspark.sql import functions as F

from tessera.functions import (
    decimal_text,
    fahrenheit,
    int_text,
    kilometres_per_hour,
    round_half_up_whole,
    text_after_last,
    text_before_last,
    whole_cents,
    year_suffix,
)


def test_strict_number_parsing(spark):
    rows = ["12", "+12", "-12", " 12", "1e3", "12.5", ".5", "5.", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [(r.i, r.d) for r in df.select(int_text("t").alias("i"), decimal_text("t").alias("d")).collect()]
    assert got == [(12, 12.0), (12, 12.0), (-12, -12.0), (None, None), (None, None), (None, 12.5),
                   (None, 0.5), (None, 5.0), (None, None), (None, None), (None, 1e20)]


def test_cents_and_rounding(spark):
    df = spark.createDataFrame([(64.02, -2.5), (0.29, 2.5), (100.005, -0.5)], "p float, x double")
    got = df.select(whole_cents("p").alias("c"), round_half_up_whole(F.col("x")).alias("r")).collect()
    # 100.005 stored as a float is 100.00499725..., so it rounds down to 10000 cents.
    assert [r.c for r in got] == [6402, 29, 10000]
    assert [r.r for r in got] == [-2, 3, 0]


def test_unit_conversions(spark):
    df = spark.createDataFrame([(-40.0, 10.0), (None, None), (36.6, 15.5)], "c float, k float")
    got = df.select(fahrenheit("c").alias("f"), kilometres_per_hour("k").alias("kph")).collect()
    assert got[0].f == -40.0 and got[0].kph == 18.52
    assert got[1].f is None and got[1].kph is None
    assert got[2].f == 97.88 and got[2].kph == 28.71


def test_key_text_helpers(spark):
    df = spark.createDataFrame([("QVTX_9223", "07/14/15"), ("A_B_20240305", "2015"), ("plain", "1/2/13")],
                               "k string, d string")
    got = df.select(text_before_last("k", "_").alias("b"), text_after_last("k", "_").alias("a"),
                    year_suffix("d").alias("y")).collect()
    assert [tuple(r) for r in got] == [("QVTX", "9223", "15"), ("A_B", "20240305", "2015"),
                                       ("plain", "plain", "13")]


def test_a_line_break_is_no_part_of_a_number(spark):
    from tessera.functions import decimal_text, int_text

    rows = spark.createDataFrame([("9\n",), ("9\r",), ("9",)], "t string")
    got = rows.select(int_text("t").alias("i"), decimal_text("t").alias("d")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (9, 9.0)]


def test_utc_text_where_the_session_zone_skips_an_hour(spark):
    from tessera.functions.times import utc_text, utc_text_to_ms

    zone, ms = spark.conf.get("spark.sql.session.timeZone"), 1710037800123  # 02:30 UTC on 10 March 2024
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.range(1).select(utc_text(F.lit(ms), "MM/dd/yyyy HH:mm:ss.SSS").alias("t"))
        row = text.select("t", utc_text_to_ms("t", "MM/dd/yyyy HH:mm:ss.SSS").alias("ms")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("03/10/2024 02:30:00.123", ms)
