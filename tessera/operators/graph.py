"""Property graphs as two DataFrames: ``vertices(id, name)`` and
``edges(src, dst, dist)``.

There is no graph library in the plan: every graph algorithm is a sequence of
joins and aggregations, and iterative ones checkpoint their state each round so
lineage stays short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small

DEFAULT_NAME = "nowhere"


def build_vertices(flights: DataFrame, default_name: str = DEFAULT_NAME) -> DataFrame:
    """Every airport id seen as origin or destination, named by the smallest
    origin code recorded for it, or ``default_name`` when only a destination.

    One pass: both endpoints are exploded and grouped once.
    """
    ends = flights.select(F.explode(F.array(
        F.struct(F.col("org_id").alias("id"), F.col("origin").alias("name")),
        F.struct(F.col("dest_id").alias("id"), F.lit(None).cast("string").alias("name")),
    )).alias("e")).select("e.id", "e.name")
    return ends.groupBy("id").agg(F.coalesce(F.min("name"), F.lit(default_name)).alias("name"))


def build_edges(flights: DataFrame) -> DataFrame:
    """Distinct ``(src, dst, dist)`` routes: many flights make one edge."""
    return flights.select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"), "dist").distinct()


def graph_size(vertices: DataFrame, edges: DataFrame, long_dist: int = 1000) -> DataFrame:
    """One row: vertex count, edge count and edges longer than ``long_dist``.

    Both inputs are tagged and counted in one aggregation over their union.
    """
    tagged = vertices.select(F.lit(1).alias("_v"), F.lit(0).alias("_e"), F.lit(0).alias("_l")).unionByName(
        edges.select(F.lit(0).alias("_v"), F.lit(1).alias("_e"),
                     (F.col("dist") > long_dist).cast("int").alias("_l")))
    return tagged.agg(F.sum("_v").cast("bigint").alias("vertices"), F.sum("_e").cast("bigint").alias("edges"),
                      F.sum("_l").cast("bigint").alias("long_edges")) \
        .select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("vertices", "edges", "long_edges")])


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every edge with the names of both endpoints."""
    names = broadcast_if_small(vertices)
    src = names.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    dst = names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return edges.join(src, "src", "left").join(dst, "dst", "left") \
        .select("src", "dst", "dist", "src_name", "dst_name")


def longest_routes(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest routes with a text label; the top ``k`` edges are
    chosen before names are joined, so only ``k`` rows meet the vertices."""
    top = edges.orderBy(F.desc("dist"), F.asc("src"), F.asc("dst")).limit(k)
    named = _name_edges(vertices, top)
    label = F.format_string("Distance %d from %s to %s", F.col("dist"), F.col("src_name"), F.col("dst_name"))
    return named.select("src", "dst", "dist", label.alias("label")) \
        .orderBy(F.desc("dist"), F.asc("src"), F.asc("dst"))


def _name_edges(vertices: DataFrame, few_edges: DataFrame) -> DataFrame:
    """Names for a bounded set of edges: the edges are broadcast to the vertices."""
    ids = few_edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    names = vertices.join(F.broadcast(ids), "id", "left_semi")
    src = names.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    dst = names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return few_edges.join(F.broadcast(src), "src", "left").join(F.broadcast(dst), "dst", "left")


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every endpoint, counting edges."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    d = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                               F.sum("o").cast("bigint").alias("out_degree"))
    return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def top_degree(vertices: DataFrame, edges: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-degree vertices per direction (in, out, total), ties
    by smaller id, with names."""
    d = degrees(edges)
    per_dir = d.select("id", F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("total").alias("direction"), F.col("degree").alias("degree")),
    )).alias("d")).select("d.direction", "id", "d.degree")
    w = Window.partitionBy("direction").orderBy(F.desc("degree"), F.asc("id"))
    top = per_dir.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = vertices.join(F.broadcast(top.select("id").distinct()), "id", "left_semi")
    return top.join(F.broadcast(names), "id", "left").select(
        "direction", F.col("rank").cast("int"), "id", "name", "degree")


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.1, reset: float = 0.15) -> DataFrame:
    """Unnormalised delta PageRank.

    Every vertex starts with ``rank = delta = reset``.  Each round, vertices
    with ``delta > tol`` send ``delta / out_degree`` along every out-edge; then
    every vertex sets ``delta = (1 - reset) * received`` (0 if nothing) and adds
    it to its rank.  Rounds repeat until no vertex has ``delta > tol``, which
    they reach because each passes on less than the one before.  A directed
    3-cycle ends at 0.47799375 per vertex.

    Each round's state is checkpointed to the session's checkpoint folder; one
    small count per round decides whether to continue.
    """
    if not (0 < reset <= 1 and tol > 0):
        raise ValueError("pagerank ends only with a reset above 0, at most 1, and a tolerance above 0")
    damping = 1.0 - reset
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("_w"))
    weighted = weighted.checkpoint()
    state = vertices.select("id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta")).checkpoint()
    while True:
        senders = state.where(F.col("delta") > tol).select(F.col("id").alias("src"), "delta")
        if senders.limit(1).count() == 0:
            break
        received = weighted.join(senders, "src").groupBy("dst").agg(
            F.sum(F.col("delta") * F.col("_w")).alias("_in"))
        new_delta = F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
        state = state.join(received.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta")).checkpoint()
    return state.select("id", "rank")


def top_ranked(vertices: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked vertices, ties by smaller id, with names."""
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    named = top.join(vertices.join(F.broadcast(top.select("id")), "id", "left_semi"), "id", "left")
    return named.select("id", "name", "rank").orderBy(F.desc("rank"), F.asc("id"))


def shortest_trips(edges: DataFrame) -> DataFrame:
    """The shortest chain of edges between every ordered pair of different vertices it connects.

    Per pair: ``miles``, the least total distance; ``legs``, the fewest edges among the
    chains of that distance; ``direct_miles``, the shortest edge of the pair itself, or
    null.  Edges with a null or negative distance take no part.

    Each round lengthens only the trips that the last round found or improved by one
    edge, so the work is that of the improvements, and the rounds end with the longest
    shortest trip.  A pair's known and new trips meet in one aggregation, where equal
    ones leave the pair as it was.  Each round's trips are checkpointed.
    """
    direct = edges.where((F.col("dist") >= 0) & (F.col("src") != F.col("dst"))).groupBy("src", "dst").agg(
        F.min("dist").alias("direct_miles")).checkpoint()
    legs = broadcast_if_small(direct.select(F.col("src").alias("stop"), F.col("dst").alias("end"), "direct_miles"))
    trips = direct.select("src", "dst", F.col("direct_miles").cast("bigint").alias("miles"), F.lit(1).alias("legs"),
                          F.lit(True).alias("improved"))
    while True:
        fresh = trips.where("improved")
        if fresh.limit(1).count() == 0:
            break
        longer = fresh.join(legs, F.col("dst") == F.col("stop")).where(F.col("src") != F.col("end")).select(
            "src", F.col("end").alias("dst"), (F.col("miles") + F.col("direct_miles")).alias("miles"),
            (F.col("legs") + 1).alias("legs"), F.lit(True).alias("improved"))
        known = trips.withColumn("improved", F.lit(False))
        trips = known.unionByName(longer).groupBy("src", "dst").agg(
            F.min(F.struct("miles", "legs", "improved")).alias("best")).select("src", "dst", "best.*").checkpoint()
    return trips.join(direct, ["src", "dst"], "left").select("src", "dst", "miles", "legs", "direct_miles")
