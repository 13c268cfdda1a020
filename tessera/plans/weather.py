"""Weather files loaded into catalog tables and joined into reports.

Wind files hold ``year,month,knots`` records ending in a bare carriage return,
one file per station named ``wind_<station>.csv``; location files hold
``station,latitude,longitude`` and temperature files
``station,year,month,celsius``; wide temperature files hold a station, a year
and twelve monthly values per bare-carriage-return record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import decimal_text, fahrenheit, int_text, kilometres_per_hour, \
    round_half_up_whole
from tessera.operators.relational import broadcast_if_small
from tessera.session import fresh_path, shared_dir
from tessera.sources.sinks import write_delimited, write_parquet
from tessera.sources.text import CR, LF, blob_lines, file_name, read_landed, read_text_lines

DATABASE = "weather"
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
WIND_NULL = "NULL"


def _fields(n: int):
    f = F.split(F.col("line"), ",", -1)
    return [F.try_element_at(f, F.lit(i + 1)) for i in range(n)]


def parse_wind(lines: DataFrame) -> DataFrame:
    """Wind records with the station taken from the file name."""
    year, month, knots = _fields(3)
    station = F.regexp_extract(file_name("path"), r"^wind_(.*)\.csv$", 1)
    knots_value = F.when(knots == WIND_NULL, F.lit(None)).otherwise(decimal_text(knots, "float"))
    return lines.select(station.alias("station"), int_text(year, "int").alias("year"),
                        month.alias("month"), knots_value.cast("float").alias("knots"))


def parse_location(lines: DataFrame) -> DataFrame:
    station, lat, lon = _fields(3)
    return lines.select(station.alias("station"), int_text(lat, "int").alias("latitude"),
                        int_text(lon, "int").alias("longitude"))


def parse_temperature(lines: DataFrame) -> DataFrame:
    """Monthly temperatures; an empty value is null."""
    station, year, month, celsius = _fields(4)
    return lines.select(station.alias("station"), int_text(year, "int").alias("year"),
                        month.alias("month"), decimal_text(celsius, "float").alias("celsius"))


def parse_wide_temperature(lines: DataFrame) -> DataFrame:
    """Wide yearly records: station, year and twelve monthly values."""
    f = _fields(14)
    return lines.select(f[0].alias("station"), int_text(f[1], "int").alias("year"),
                        *[decimal_text(f[i + 2], "float").alias(m) for i, m in enumerate(MONTHS)])


def wide_to_long(wide: DataFrame) -> DataFrame:
    """One row per station, year and month, keeping missing months as nulls."""
    return wide.unpivot(["station", "year"], list(MONTHS), "month", "celsius")


def _lines(spark: SparkSession, tables_dir: str, kind: str, sep: str) -> DataFrame:
    return blob_lines(read_landed(spark, f"{tables_dir}/landed_files.parquet", kind), sep)


def wind_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_wind(_lines(spark, tables_dir, "wind", CR))


def location_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_location(_lines(spark, tables_dir, "location", LF))


def temperature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_temperature(_lines(spark, tables_dir, "temperature", LF))


def load_tables(spark: SparkSession, wind: DataFrame, location: DataFrame, database: str = DATABASE,
                location_dir: str | None = None) -> str:
    """Create the database and (re)load its tables.

    ``location`` is appended to a managed table and ``wind`` into the station
    partitions of a partitioned table.  These two tables belong to this loader:
    it drops and recreates them first, so reloading never duplicates rows.
    """
    location_dir = location_dir or f"{shared_dir(spark)}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location_dir}'")
    spark.sql(f"DROP TABLE IF EXISTS {database}.location")
    spark.sql(f"CREATE TABLE {database}.location (station STRING, latitude INT, longitude INT) USING parquet")
    location.write.mode("append").insertInto(f"{database}.location")
    spark.sql(f"DROP TABLE IF EXISTS {database}.wind")
    spark.sql(f"CREATE TABLE {database}.wind (year INT, month STRING, knots FLOAT, station STRING) "
              "USING parquet PARTITIONED BY (station)")
    wind.select("year", "month", "knots", "station").write.mode("append").insertInto(f"{database}.wind")
    return database


def declare_external_temperature(spark: SparkSession, folder: str, database: str = DATABASE,
                                 glob: str | None = None) -> str:
    """Declare temperature CSV files below ``folder`` (optionally only those
    whose names match ``glob``) as an external table read in place.  The
    declaration belongs to this loader and is replaced on reload; the files
    are never touched."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.temperature")
    glob_option = f", pathGlobFilter '{glob}'" if glob else ""
    spark.sql(f"CREATE TABLE {database}.temperature (station STRING, year INT, month STRING, "
              f"celsius FLOAT) USING csv OPTIONS (path '{folder}', sep ',', nullValue '', "
              f"recursiveFileLookup 'true'{glob_option})")
    return f"{database}.temperature"


def weather_job(spark: SparkSession, input_folder: str, location_dir: str | None = None,
                database: str = DATABASE) -> str:
    """Job entry: load the weather files below ``input_folder`` into
    ``database``: locations appended to a table, wind appended into station
    partitions (station from each ``wind_<station>.csv`` name), temperature
    files declared as an external table read in place."""
    wind = parse_wind(read_text_lines(spark, input_folder, CR, glob="wind_*.csv"))
    location = parse_location(read_text_lines(spark, input_folder, LF, glob="location*.csv"))
    load_tables(spark, wind, location, database, location_dir or fresh_path(spark, f"{database}-db"))
    declare_external_temperature(spark, input_folder, database, glob="temperature*.csv")
    return database


def weather_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed weather files into the weather database; return the wind table.

    The temperature files are laid out as text, for an external table to read in place.
    """
    db = load_tables(spark, wind_rows(spark, tables_dir), location_rows(spark, tables_dir),
                     location_dir=fresh_path(spark, "weather-db"))
    folder = fresh_path(spark, "temperature-files")
    _lines(spark, tables_dir, "temperature", LF).select("line").write.text(folder)
    declare_external_temperature(spark, folder, db)
    return spark.table(f"{db}.wind").select("station", "year", "month", "knots")


def windy_readings(wind: DataFrame, location: DataFrame, min_year: int = 2012,
                   min_knots: float = 15.0) -> DataFrame:
    """Wind readings after ``min_year`` above ``min_knots`` with station
    coordinates; the filter runs before the join."""
    strong = wind.where((F.col("year") > min_year) & (F.col("knots") > min_knots))
    return strong.join(broadcast_if_small(location), "station", "inner").select(
        "station", "year", "month", "knots", "latitude", "longitude")


def windy_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind readings after 2012 stronger than 15 knots, with coordinates."""
    return windy_readings(wind_rows(spark, tables_dir), location_rows(spark, tables_dir))


def joined_units(wind: DataFrame, location: DataFrame, temperature: DataFrame) -> DataFrame:
    """Wind joined to location on station and to temperature on station, year
    and month, with Fahrenheit and km/h rounded to two decimals."""
    j = wind.join(broadcast_if_small(location), "station", "inner") \
        .join(temperature, ["station", "year", "month"], "inner")
    return j.select("station", "year", "month", "celsius", fahrenheit("celsius").alias("fahrenheit"),
                    "knots", kilometres_per_hour("knots").alias("kph"), "latitude", "longitude")


def weather_joined_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join wind, location and temperature; store as a table and a CSV export."""
    out = joined_units(wind_rows(spark, tables_dir), location_rows(spark, tables_dir),
                       temperature_rows(spark, tables_dir))
    path = write_parquet(out, fresh_path(spark, "weather-joined"))
    table = spark.read.parquet(path)
    write_delimited(table, fresh_path(spark, "weather-joined-csv"), ",")
    return table


def temperature_year_summary(spark: SparkSession, tables_dir: str, year: int = 1970) -> DataFrame:
    """Non-null monthly temperatures, and the mean temperature of one year."""
    t = temperature_rows(spark, tables_dir)
    c = F.col("celsius").cast("double")
    return t.agg(F.count(c).alias("readings"),
                 F.avg(F.when(F.col("year") == year, c)).alias(f"mean_celsius_{year}"))


def temperature_wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide yearly temperatures to monthly rows, stored as CSV text and merged
    into one file."""
    long = wide_to_long(parse_wide_temperature(_lines(spark, tables_dir, "temperature_wide", CR)))
    folder = write_delimited(long, fresh_path(spark, "temperature-long"), ",")
    merge_text_files(spark, folder, fresh_path(spark, "temperature-long-merged"))
    return long


def merge_text_files(spark: SparkSession, folder: str, output: str) -> str:
    """Merge the text files of ``folder`` into a single file in ``output``.

    The copy streams through one task; it is meant for exports whose consumer
    needs one file, not for intermediate data.
    """
    spark.read.text(folder).coalesce(1).write.text(output)
    return output


def temperature_whole_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperatures with Fahrenheit as a whole number, halves rounded up."""
    t = temperature_rows(spark, tables_dir)
    return t.select("station", "year", "month", "celsius",
                    round_half_up_whole(fahrenheit("celsius", None)).cast("bigint").alias("fahrenheit"))


def wind_knots_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite wind into a new table with knots renamed to windspeed (double)."""
    renamed = wind_rows(spark, tables_dir).select(
        "station", "year", "month", F.col("knots").cast("double").alias("windspeed"))
    return spark.read.parquet(write_parquet(renamed, fresh_path(spark, "wind-renamed")))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the loaded temperature table, in no order."""
    return temperature_rows(spark, tables_dir).limit(n)
