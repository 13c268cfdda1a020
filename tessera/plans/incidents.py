"""Police incident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import year_suffix
from tessera.functions.registry import register_pandas_function, register_sql_function
from tessera.operators.relational import ranked_value_counts, repartition_by_key
from tessera.session import fresh_path
from tessera.sources.sinks import write_json, write_parquet
from tessera.sources.tables import read_table

# Top-k list lengths per reported column.
TOP_COUNTS = {"pddistrict": 5, "address": 5, "category": 3, "resolution": 10}

YEAR_FUNCTION = "incident_year"


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def incident_top_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent districts, addresses, categories and resolutions, in one
    pass; the top resolutions are also written as JSON lines."""
    ranked = ranked_value_counts(incidents(spark, tables_dir), TOP_COUNTS, "incidents")
    ranked = spark.read.parquet(write_parquet(ranked, fresh_path(spark, "top-counts")))
    write_json(ranked.where(F.col("dimension") == "resolution").orderBy("rank"),
               fresh_path(spark, "top-resolutions"))
    return ranked


INCIDENT_TOP_COUNTS_SQL = """
WITH s AS (
  SELECT 'pddistrict' AS dimension, pddistrict AS value FROM incidents
  UNION ALL SELECT 'address', address FROM incidents
  UNION ALL SELECT 'category', category FROM incidents
  UNION ALL SELECT 'resolution', resolution FROM incidents),
c AS (SELECT dimension, value, count(*) AS incidents FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension
        ORDER BY incidents DESC, value ASC NULLS FIRST) AS rank FROM c)
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, incidents FROM r
WHERE rank <= CASE dimension WHEN 'pddistrict' THEN 5 WHEN 'address' THEN 5
                             WHEN 'category' THEN 3 ELSE 10 END
"""


def register_year_function(spark: SparkSession, name: str = YEAR_FUNCTION) -> str:
    """Register the year extraction as a SQL function usable in SELECT, WHERE and
    GROUP BY.  It is a SQL-bodied function, so it is inlined into the plan and
    runs as generated JVM code, not as Python."""
    return register_sql_function(spark, name, "d STRING", "STRING", "substring_index(d, '/', -1)")


def incidents_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows per year (text after the last '/'), largest count first."""
    fn = register_year_function(spark)
    incidents(spark, tables_dir).createOrReplaceTempView("tessera_incidents")
    return spark.sql(f"""
        SELECT {fn}(date) AS year, count(*) AS incidents FROM tessera_incidents
        GROUP BY {fn}(date) ORDER BY incidents DESC, year ASC""")


INCIDENTS_BY_YEAR_SQL = """
SELECT split_part(date, '/', -1) AS year, count(*) AS incidents FROM incidents
GROUP BY 1 ORDER BY incidents DESC, year ASC
"""


def incidents_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident row of 2014, and vandalism rows of 2015, tagged."""
    df = incidents(spark, tables_dir).withColumn("_year", year_suffix("date"))
    selection = (F.when(F.col("_year") == "14", F.lit("all_14"))
                 .when((F.col("_year") == "15") & (F.col("category") == "VANDALISM"),
                       F.lit("vandalism_15")))
    return df.select(selection.alias("selection"), "category", "address", "resolution", "date") \
        .where(F.col("selection").isNotNull())


INCIDENTS_IN_YEAR_SQL = """
SELECT 'all_14' AS selection, category, address, resolution, date FROM incidents
WHERE split_part(date, '/', -1) = '14'
UNION ALL
SELECT 'vandalism_15', category, address, resolution, date FROM incidents
WHERE split_part(date, '/', -1) = '15' AND category = 'VANDALISM'
"""


def address_join_kinds(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Inner, left and right joins on address between the categories reported at
    each address in 2013 and the districts reported at each address in 2015.

    The three joins come from one full outer join over both sides partitioned by
    address: matched pairs belong to all three kinds, unmatched left rows to the
    left join and unmatched right rows to the right join.
    """
    df = incidents(spark, tables_dir).withColumn("_year", year_suffix("date"))
    left = df.where(F.col("_year") == "13").select("category", "address").distinct()
    right = df.where(F.col("_year") == "15").select("pddistrict", "address").distinct()
    left = repartition_by_key(left.withColumn("_l", F.lit(True)), ["address"], partitions)
    right = repartition_by_key(right.withColumn("_r", F.lit(True)), ["address"], partitions)
    joined = left.join(right, "address", "full_outer")
    matched = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    kinds = (F.when(matched, F.array(F.lit("inner"), F.lit("left"), F.lit("right")))
             .when(F.col("_l").isNotNull(), F.array(F.lit("left")))
             .otherwise(F.array(F.lit("right"))))
    return joined.select(F.explode(kinds).alias("kind"), "address", "category", "pddistrict")


ADDRESS_JOIN_KINDS_SQL = """
WITH l AS (SELECT DISTINCT category, address FROM incidents WHERE split_part(date, '/', -1) = '13'),
r AS (SELECT DISTINCT pddistrict, address FROM incidents WHERE split_part(date, '/', -1) = '15')
SELECT 'inner' AS kind, l.address, category, pddistrict FROM l JOIN r ON l.address = r.address
UNION ALL
SELECT 'left', l.address, category, pddistrict FROM l LEFT JOIN r ON l.address = r.address
UNION ALL
SELECT 'right', r.address, category, pddistrict FROM l RIGHT JOIN r ON l.address = r.address
"""


def streets_of(address: str | None) -> list[str]:
    """The streets that an address names: one for a block, two for a corner."""
    parts = ((part.split("BLOCK OF ", 1)[-1]).strip() for part in (address or "").upper().split("/"))
    return sorted(set(filter(None, parts)))


def street_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences, incidents and the most frequent category per street, ranked by incidents.

    The address function is Python, called from SQL on batches of addresses.
    """
    function = register_pandas_function(spark, "streets_of", lambda addresses: addresses.map(streets_of), "array<string>")
    incidents(spark, tables_dir).select("address", "category", "incidentnum").createOrReplaceTempView("tessera_incidents")
    # Places are counted over the different numbers of incidents, of which there are few.
    return spark.sql(f"""
        WITH placed AS (SELECT {function}(address) AS streets, category, incidentnum FROM tessera_incidents),
        named AS (SELECT street, category, incidentnum FROM placed LATERAL VIEW explode(streets) AS street),
        kinds AS (SELECT street, category, count(*) AS n FROM named GROUP BY street, category),
        top AS (SELECT street, sum(n) AS offences, min(struct(-n, category)).category AS top_category FROM kinds GROUP BY street),
        busy AS (SELECT street, count(DISTINCT incidentnum) AS incidents FROM named GROUP BY street),
        sizes AS (SELECT incidents, count(*) AS streets FROM busy GROUP BY incidents),
        places AS (SELECT incidents, 1 + sum(streets) OVER (ORDER BY incidents DESC) - streets AS place FROM sizes)
        SELECT street, offences, incidents, top_category, place FROM top JOIN busy USING (street) JOIN places USING (incidents)""")


STREET_INCIDENTS_SQL = r"""
WITH named AS (SELECT DISTINCT n, category, incidentnum,
    trim(regexp_replace(part, '^.*?BLOCK OF ', ''), ' ' || chr(9) || chr(10) || chr(13)) AS street
  FROM (SELECT row_number() OVER () AS n, category, incidentnum, unnest(string_split(upper(address), '/')) AS part FROM incidents)),
kinds AS (SELECT street, category, count(*) AS c FROM named WHERE street <> '' GROUP BY 1, 2),
top AS (SELECT street, category, row_number() OVER (PARTITION BY street ORDER BY c DESC, category) AS r FROM kinds),
totals AS (SELECT street, count(*) AS offences, count(DISTINCT incidentnum) AS incidents FROM named WHERE street <> '' GROUP BY street)
SELECT t.street, offences, incidents, category AS top_category, rank() OVER (ORDER BY incidents DESC) AS place
FROM totals t JOIN top ON top.street = t.street AND r = 1"""
