"""Flight delay and cancellation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import bounded_tasks, top_k
from tessera.sources.tables import read_table

def _tie_break():
    """Flight identity columns, used to make every top-k order total."""
    return [F.asc(c) for c in ("carrier", "flnum", "dofm", "origin", "dest")]


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def cancellations_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per cancellation code, fewest first, at most 100 codes."""
    f = flights(spark, tables_dir).where(F.col("cncl") == 1)
    counts = f.groupBy("cnclcode").agg(F.count(F.lit(1)).alias("cancellations"))
    return top_k(counts, [F.asc("cancellations"), F.asc_nulls_first("cnclcode")], 100) \
        .select("cancellations", "cnclcode")


CANCELLATIONS_BY_CODE_SQL = """
SELECT count(*) AS cancellations, cnclcode FROM flights WHERE cncl = 1
GROUP BY cnclcode ORDER BY cancellations ASC, cnclcode ASC NULLS FIRST LIMIT 100
"""


def carrier_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: cancelled flights, longest arrival and carrier-caused delay."""
    return flights(spark, tables_dir).groupBy("carrier").agg(
        F.count_if(F.col("cncl") == 1).alias("cancellations"),
        F.max("arrdelay").alias("max_arrdelay"),
        F.max("carrierdelay").alias("max_carrierdelay"),
    )


CARRIER_DELAY_SUMMARY_SQL = """
SELECT carrier, count(*) FILTER (WHERE cncl = 1) AS cancellations,
       max(arrdelay) AS max_arrdelay, max(carrierdelay) AS max_carrierdelay
FROM flights GROUP BY carrier
"""


def longest_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 flights with the longest arrival delay."""
    f = flights(spark, tables_dir).where(F.col("arrdelay").isNotNull())
    return top_k(f, [F.desc("arrdelay"), *_tie_break()], 20).select(
        "carrier", "flnum", "dofm", "origin", "dest", "arrdelay", "crselapsedtime",
        "airtime", "dist")


LONGEST_ARRIVAL_DELAYS_SQL = """
SELECT carrier, flnum, dofm, origin, dest, arrdelay, crselapsedtime, airtime, dist
FROM flights WHERE arrdelay IS NOT NULL
ORDER BY arrdelay DESC, carrier, flnum, dofm, origin, dest LIMIT 20
"""


def longest_carrier_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 flights with the longest delay attributed to the carrier."""
    f = flights(spark, tables_dir).where(F.col("carrierdelay").isNotNull())
    return top_k(f, [F.desc("carrierdelay"), *_tie_break()], 20).select(
        "carrier", "flnum", "dofm", "origin", "dest", "carrierdelay")


LONGEST_CARRIER_DELAYS_SQL = """
SELECT carrier, flnum, dofm, origin, dest, carrierdelay
FROM flights WHERE carrierdelay IS NOT NULL
ORDER BY carrierdelay DESC, carrier, flnum, dofm, origin, dest LIMIT 20
"""


def fastest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 flights with the highest average air speed in miles per hour.

    Zero or missing air time gives a null speed, sorted last, never an error.
    """
    f = flights(spark, tables_dir).withColumn(
        "airspeed",
        F.when(F.col("airtime") != 0,
               F.col("dist").cast("double") / F.col("airtime") * F.lit(60.0)))
    return top_k(f, [F.desc_nulls_last("airspeed"), *_tie_break()], 20).select(
        "carrier", "flnum", "dofm", "origin", "dest", "arrdelay", "crselapsedtime",
        "airtime", "dist", "airspeed")


FASTEST_FLIGHTS_SQL = """
SELECT carrier, flnum, dofm, origin, dest, arrdelay, crselapsedtime, airtime, dist,
       CASE WHEN airtime <> 0 THEN CAST(dist AS DOUBLE) / airtime * 60.0 END AS airspeed
FROM flights
ORDER BY airspeed DESC NULLS LAST, carrier, flnum, dofm, origin, dest LIMIT 20
"""


# Cell columns of the airline table: family:qualifier -> flight column.
FLIGHT_CELLS = {
    "delay:aircraftdelay": "aircraftdelay", "delay:arrdelay": "arrdelay",
    "delay:carrierdelay": "carrierdelay", "delay:depdelay": "depdelaymins",
    "delay:weatherdelay": "weatherdelay",
    "info:cncl": "cncl", "info:cnclcode": "cnclcode", "info:tailnum": "tailnum",
    "stats:airtime": "airtime", "stats:distance": "dist", "stats:elaptime": "crselapsedtime",
    "timing:arrtime": "arrtime", "timing:deptime": "deptime", "timing:dom": "dofm",
    "timing:dow": "dofw", "timing:month": "month",
}
# Version time of the loaded cells.
LOAD_TS = 0


FLIGHT_KEY = ("carrier", "month", "dofm", "flnum", "origin", "dest", "crsdeptime")
# Source columns whose cells hold text; all others hold numbers.
TEXT_CELLS = ("cnclcode", "tailnum", "dofm", "dofw")


def one_row_per_flight(rows: DataFrame) -> DataFrame:
    """Scheduled flights by ``row_key`` with the greatest value of each stored column.

    The key is carrier, month, day, flight number, origin, destination and scheduled
    departure, so a carrier's flights form one key range.  Repeats collapse here, as
    narrow rows combined before the shuffle, not as the sixteen cells each would become.
    """
    parts = [F.col(c).cast("bigint").cast("string") if c in ("month", "flnum", "crsdeptime") else F.col(c) for c in FLIGHT_KEY]
    return rows.groupBy(F.concat_ws("_", *parts).alias("row_key")).agg(
        *(F.max(c).alias(c) for c in dict.fromkeys(FLIGHT_CELLS.values())))


def _in_key_order(rows: DataFrame) -> DataFrame:
    """Flights by ``row_key``, sorted before each becomes sixteen cells."""
    return one_row_per_flight(rows).repartitionByRange("row_key").sortWithinPartitions("row_key")


def _write_cells(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Write cells in the order they come in, which is that of their keys."""
    from tessera.session import fresh_path

    path = fresh_path(spark, "flight-cells")
    cells.write.parquet(path)
    return spark.read.schema(cells.schema).parquet(path)


def store_flight_cells(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Flights as versioned text cells, written sorted by row key."""
    from tessera.operators.cells import to_cells

    return _write_cells(spark, to_cells(_in_key_order(rows), F.col("row_key"), dict(sorted(FLIGHT_CELLS.items())), LOAD_TS))


def flights_as_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flights in a wide-column layout with delay, info, stats and timing
    families.  Repeated flights collapse into one version of each cell."""
    return store_flight_cells(spark, flights(spark, tables_dir))


def flights_as_typed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same cells with numbers kept as numbers: each holds ``number`` or ``text``."""
    keyed = _in_key_order(flights(spark, tables_dir))
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    entries = []
    for name, column in sorted(FLIGHT_CELLS.items()):
        family, qualifier = name.split(":")
        own = {"text": F.col(column)} if column in TEXT_CELLS else {"number": F.col(column).cast("double")}
        entries.append(F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                                *(v.alias(k) for k, v in (none | own).items())))
    cells = keyed.select("row_key", F.explode(F.array(*entries)).alias("cell")).select("row_key", "cell.*")
    return _write_cells(spark, cells.where("number IS NOT NULL OR text IS NOT NULL"))


FLIGHTS_AS_TYPED_CELLS_SQL = """
WITH k AS (
  SELECT concat_ws('_', carrier, month, dofm, flnum, origin, dest, trunc(crsdeptime)::BIGINT) AS row_key, *
  FROM flights),
c AS (
  SELECT row_key, f.family, f.qualifier, f.number, f.text
  FROM k, LATERAL (VALUES
    ('delay', 'aircraftdelay', aircraftdelay, NULL), ('delay', 'arrdelay', arrdelay, NULL),
    ('delay', 'carrierdelay', carrierdelay, NULL), ('delay', 'depdelay', depdelaymins, NULL),
    ('delay', 'weatherdelay', weatherdelay, NULL), ('info', 'cncl', cncl::DOUBLE, NULL),
    ('info', 'cnclcode', NULL, cnclcode), ('info', 'tailnum', NULL, tailnum),
    ('stats', 'airtime', airtime, NULL), ('stats', 'distance', dist::DOUBLE, NULL),
    ('stats', 'elaptime', crselapsedtime, NULL), ('timing', 'arrtime', arrtime, NULL),
    ('timing', 'deptime', deptime, NULL), ('timing', 'dom', NULL, dofm), ('timing', 'dow', NULL, dofw),
    ('timing', 'month', month::DOUBLE, NULL)) f(family, qualifier, number, text))
SELECT row_key, family, qualifier, max(number) AS number, max(text) AS text FROM c
WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY row_key, family, qualifier
"""


FLIGHT_CELL_VIEW = "flight_cells_table"


def register_flight_cell_view(spark: SparkSession, cells: DataFrame, name: str = FLIGHT_CELL_VIEW) -> str:
    """Register a typed view over flight cells, mapping each column to its
    latest cell as the airline table's catalog entry does; SQL then runs over
    it like over any table.  Values were written as Spark's text for their
    type, so Spark's cast reads them back."""
    from tessera.operators.cells import cells_to_table

    mapping = {col: tuple(name_.split(":")) for name_, col in FLIGHT_CELLS.items()}
    table = cells_to_table(bounded_tasks(cells, ["row_key"]), mapping)
    doubles = ("aircraftdelay", "arrdelay", "carrierdelay", "depdelaymins", "weatherdelay", "airtime",
               "crselapsedtime", "arrtime", "deptime")
    typed = table.select(
        "row_key", F.substring_index("row_key", "_", 1).alias("carrier"),
        *[F.col(c).try_cast("double").alias(c) for c in doubles],
        F.col("cncl").try_cast("int").alias("cncl"), "cnclcode", "tailnum",
        F.col("dist").try_cast("int").alias("dist"), "dofm", "dofw",
        F.col("month").try_cast("int").alias("month"))
    typed.createOrReplaceTempView(name)
    return name


def carrier_delays_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-carrier cancellations and longest delays computed with SQL over the
    flight cell table (through its typed view)."""
    view = register_flight_cell_view(spark, flights_as_cells(spark, tables_dir))
    return spark.sql(f"""
        SELECT carrier, count_if(cncl = 1) AS cancellations, max(arrdelay) AS max_arrdelay,
               max(carrierdelay) AS max_carrierdelay
        FROM {view} GROUP BY carrier""")


_ONE_PER_FLIGHT = """k AS (
  SELECT carrier, max(cncl) AS cncl, max(arrdelay) AS arrdelay, max(carrierdelay) AS carrierdelay
  FROM flights GROUP BY carrier, month, dofm, flnum, origin, dest, trunc(crsdeptime))"""

CARRIER_DELAYS_FROM_CELLS_SQL = f"""
WITH {_ONE_PER_FLIGHT}
SELECT carrier, count(*) FILTER (WHERE cncl = 1) AS cancellations, max(arrdelay) AS max_arrdelay,
       max(carrierdelay) AS max_carrierdelay FROM k GROUP BY carrier
"""


CARRIER_KEY_PREFIX = "QA"


def carrier_prefix_report(spark: SparkSession, tables_dir: str, prefix: str = CARRIER_KEY_PREFIX) -> DataFrame:
    """Cancellations, longest arrival delay and longest carrier delay of the
    flights whose cell-table row key starts with a carrier prefix, in SQL with
    a ``LIKE`` prefix filter over the typed view of the flight cells.  Only flights
    that the prefix can reach are stored as cells."""
    carrier = prefix.split("_")[0]
    reached = F.col("carrier") == carrier if "_" in prefix else F.col("carrier").startswith(carrier)
    view = register_flight_cell_view(spark, store_flight_cells(spark, flights(spark, tables_dir).where(reached)))
    pattern = prefix.replace("%", "\\\\%").replace("_", "\\\\_") + "%"
    return spark.sql(f"""
        SELECT '{prefix}' AS prefix, count_if(cncl = 1) AS cancellations,
               max(arrdelay) AS max_arrdelay, max(carrierdelay) AS max_carrierdelay
        FROM {view} WHERE row_key LIKE '{pattern}'""")


CARRIER_PREFIX_REPORT_SQL = f"""
WITH {_ONE_PER_FLIGHT}
SELECT 'QA' AS prefix, count(*) FILTER (WHERE cncl = 1) AS cancellations, max(arrdelay) AS max_arrdelay,
       max(carrierdelay) AS max_carrierdelay FROM k WHERE starts_with(carrier || '_', 'QA')
"""


# A connection leaves this many minutes after the first flight is due, at least and at most.
CONNECTION_MINUTES = (30, 120)


def _minutes(clock: str):
    """Minutes of the day of an hhmm clock time."""
    whole = F.col(clock).cast("int")
    return F.floor(whole / 100).cast("int") * 60 + whole % 100


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, the scheduled connections between flights and how many of them delays broke.

    Flights are first counted by airport, day, scheduled and actual minute, so a hub
    joins a bounded number of rows with itself, however many flights it has.  Half-hour
    slots make the join one of equal keys.
    """
    rows = flights(spark, tables_dir).where(F.coalesce(F.col("cncl") != 1, F.lit(True)))
    slot, (least, most) = 30, CONNECTION_MINUTES
    landed = (rows.where("arrdelay IS NOT NULL AND crsarrtime >= crsdeptime")
              .groupBy("month", "dofm", F.col("dest_id").alias("airport_id"), _minutes("crsarrtime").alias("due"),
                       (_minutes("crsarrtime") + F.col("arrdelay")).alias("arrived")).agg(F.count("*").alias("n")))
    left = (rows.where("depdelaymins IS NOT NULL")
            .groupBy("month", "dofm", F.col("org_id").alias("airport_id"), _minutes("crsdeptime").alias("leaves"),
                     (_minutes("crsdeptime") + F.col("depdelaymins")).alias("left")).agg(F.count("*").alias("m")))
    slots = F.explode(F.sequence(F.floor((F.col("due") + least) / slot), F.floor((F.col("due") + most) / slot)))
    pairs = (landed.withColumn("slot", slots)
             .join(left.withColumn("slot", F.floor(F.col("leaves") / slot)), ["month", "dofm", "airport_id", "slot"])
             .where((F.col("leaves") - F.col("due")).between(least, most)))
    count = F.col("n") * F.col("m")
    return pairs.groupBy("airport_id").agg(
        F.sum(count).alias("connections"), F.sum(F.when(F.col("arrived") > F.col("left"), count).otherwise(0)).alias("missed")
    ).withColumn("missed_share", F.col("missed") / F.col("connections"))


MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT *, (crsarrtime::INT // 100) * 60 + crsarrtime::INT % 100 AS arr, (crsdeptime::INT // 100) * 60 + crsdeptime::INT % 100 AS dep
  FROM flights WHERE cncl <> 1)
SELECT a.dest_id AS airport_id, count(*) AS connections,
       count(*) FILTER (WHERE a.arr + a.arrdelay > b.dep + b.depdelaymins) AS missed,
       count(*) FILTER (WHERE a.arr + a.arrdelay > b.dep + b.depdelaymins) / count(*) AS missed_share
FROM f a JOIN f b ON a.month = b.month AND a.dofm = b.dofm AND a.dest_id = b.org_id AND b.dep - a.arr BETWEEN 30 AND 120
WHERE a.arrdelay IS NOT NULL AND b.depdelaymins IS NOT NULL AND a.crsarrtime >= a.crsdeptime
GROUP BY a.dest_id"""
