"""Route-graph analytics over flights: airports as vertices, routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as G
from tessera.sources.tables import read_table

TOLERANCE = 0.1


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights").select("org_id", "origin", "dest_id", "dist")


def route_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport id in flights, named by origin code or 'nowhere'."""
    return G.build_vertices(_flights(spark, tables_dir))


def route_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct origin, destination and distance triples."""
    return G.build_edges(_flights(spark, tables_dir))


def _graph(spark, tables_dir):
    f = _flights(spark, tables_dir)
    return G.build_vertices(f), G.build_edges(f)


def route_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports, routes and routes longer than 1000 miles."""
    return G.graph_size(*_graph(spark, tables_dir))


def route_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every route with both airport names."""
    return G.triplets(*_graph(spark, tables_dir))


def longest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 longest routes as text labels."""
    return G.longest_routes(*_graph(spark, tables_dir), k=10)


def airport_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-, out- and total degree of every airport, counting routes."""
    return G.degrees(route_graph_edges(spark, tables_dir))


def top_degree_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three airports with most incoming, outgoing and total routes."""
    return G.top_degree(*_graph(spark, tables_dir), k=3)


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalised PageRank of every airport with tolerance 0.1."""
    return G.pagerank(*_graph(spark, tables_dir), tol=TOLERANCE)


def top_ranked_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 airports with the highest PageRank, with names."""
    vertices, edges = _graph(spark, tables_dir)
    return G.top_ranked(vertices, G.pagerank(vertices, edges, tol=TOLERANCE), 10)


def shortest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest trip between any two airports, changing planes as needed."""
    return G.shortest_trips(route_graph_edges(spark, tables_dir))


_VERTICES_CTE = """vertices AS (
  SELECT id, coalesce(min(name), 'nowhere') AS name FROM (
    SELECT org_id AS id, origin AS name FROM flights
    UNION ALL SELECT dest_id, NULL FROM flights) GROUP BY id)"""
_EDGES_CTE = "edges AS (SELECT DISTINCT org_id AS src, dest_id AS dst, dist FROM flights)"
_DEGREES_CTE = f"""{_EDGES_CTE}, degrees AS (
  SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
         CAST(sum(i) + sum(o) AS BIGINT) AS degree FROM (
    SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges) GROUP BY id)"""

ROUTE_GRAPH_VERTICES_SQL = f"WITH {_VERTICES_CTE} SELECT * FROM vertices"
ROUTE_GRAPH_EDGES_SQL = f"WITH {_EDGES_CTE} SELECT * FROM edges"
ROUTE_GRAPH_SIZE_SQL = f"""WITH {_VERTICES_CTE}, {_EDGES_CTE}
SELECT (SELECT count(*) FROM vertices) AS vertices, (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM edges WHERE dist > 1000) AS long_edges"""
ROUTE_TRIPLETS_SQL = f"""WITH {_VERTICES_CTE}, {_EDGES_CTE}
SELECT e.src, e.dst, e.dist, s.name AS src_name, d.name AS dst_name
FROM edges e LEFT JOIN vertices s ON e.src = s.id LEFT JOIN vertices d ON e.dst = d.id"""
LONGEST_ROUTES_SQL = f"""WITH {_VERTICES_CTE}, {_EDGES_CTE}
SELECT e.src, e.dst, e.dist, 'Distance ' || e.dist || ' from ' || s.name || ' to ' || d.name AS label
FROM edges e LEFT JOIN vertices s ON e.src = s.id LEFT JOIN vertices d ON e.dst = d.id
ORDER BY e.dist DESC, e.src, e.dst LIMIT 10"""
AIRPORT_DEGREES_SQL = f"WITH {_DEGREES_CTE} SELECT * FROM degrees"
TOP_DEGREE_AIRPORTS_SQL = f"""WITH {_VERTICES_CTE}, {_DEGREES_CTE},
per AS (SELECT 'in' AS direction, id, in_degree AS degree FROM degrees
        UNION ALL SELECT 'out', id, out_degree FROM degrees
        UNION ALL SELECT 'total', id, degree FROM degrees),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY degree DESC, id) AS rank FROM per)
SELECT direction, CAST(rank AS INTEGER) AS rank, r.id, v.name, degree
FROM r LEFT JOIN vertices v ON r.id = v.id WHERE rank <= 3"""
