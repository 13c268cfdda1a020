import heapq
import math

import pytest

from tessera.operators import graph as G
from tessera.plans import routes as rt
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (rt.route_graph_vertices, rt.ROUTE_GRAPH_VERTICES_SQL, False),
    (rt.route_graph_edges, rt.ROUTE_GRAPH_EDGES_SQL, False),
    (rt.route_graph_size, rt.ROUTE_GRAPH_SIZE_SQL, False),
    (rt.route_triplets, rt.ROUTE_TRIPLETS_SQL, False),
    (rt.longest_routes, rt.LONGEST_ROUTES_SQL, True),
    (rt.airport_degrees, rt.AIRPORT_DEGREES_SQL, False),
    (rt.top_degree_airports, rt.TOP_DEGREE_AIRPORTS_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_route_jobs_match_sql(spark, tables, job, sql, ordered):
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_route_jobs_on_odd_rows(spark, tables_odd, job, sql, ordered):
    assert_same_rows(job(spark, tables_odd), tables_odd, sql, ordered=ordered)


def _small_graph(spark):
    # Made-up flights for the test: a three-airport cycle, one flight repeated.
    flights = spark.createDataFrame(
        [(1, "SFO", 2, "ORD", 1800), (2, "ORD", 3, "DFW", 800), (3, "DFW", 1, "SFO", 1400),
         (3, "DFW", 1, "SFO", 1400)],
        "org_id bigint, origin string, dest_id bigint, dest string, dist int")
    return G.build_vertices(flights), G.build_edges(flights)


def test_three_airport_cycle(spark):
    vertices, edges = _small_graph(spark)
    size = G.graph_size(vertices, edges).collect()[0]
    assert tuple(size) == (3, 3, 2)
    ranks = {r.id: r.rank for r in G.pagerank(vertices, edges, 0.1).collect()}
    assert all(math.isclose(v, 0.47799375, rel_tol=1e-12) for v in ranks.values()) and len(ranks) == 3
    label = G.longest_routes(vertices, edges, 1).collect()[0].label
    assert label == "Distance 1800 from SFO to ORD"


def _pagerank_by_hand(vertices, edges, tol=0.1, reset=0.15):
    out: dict = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while any(x > tol for x in delta.values()):
        recv = {v: 0.0 for v in vertices}
        for v, x in delta.items():
            if x > tol:
                for d in out.get(v, []):
                    recv[d] += x / len(out[v])
        delta = {v: (1 - reset) * recv[v] for v in vertices}
        rank = {v: rank[v] + delta[v] for v in vertices}
    return rank


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_pagerank_matches_hand_computation(spark, request, which):
    folder = request.getfixturevalue(which)
    _, vs = duckdb_rows(folder, rt.ROUTE_GRAPH_VERTICES_SQL)
    _, es = duckdb_rows(folder, rt.ROUTE_GRAPH_EDGES_SQL)
    want = _pagerank_by_hand([v[0] for v in vs], [(e[0], e[1]) for e in es])
    got = {r.id: r.rank for r in rt.airport_pagerank(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
    top = rt.top_ranked_airports(spark, folder).collect()
    expect = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [r.id for r in top] == [k for k, _ in expect]


def _trips_by_hand(edges):
    """Dijkstra from every airport over the shortest route of each pair."""
    direct = {}
    for src, dst, dist in edges:
        if dist is not None and dist >= 0 and src != dst:
            direct[src, dst] = min(dist, direct.get((src, dst), dist))
    out: dict = {}
    for (src, dst), dist in direct.items():
        out.setdefault(src, []).append((dst, dist))
    trips = {}
    for start in out:
        done, queue = set(), [(0, 0, start)]
        while queue:
            miles, legs, at = heapq.heappop(queue)
            if at in done:
                continue
            done.add(at)
            if at != start:
                trips[start, at] = (miles, legs, direct.get((start, at)))
            for dst, dist in out.get(at, []):
                heapq.heappush(queue, (miles + dist, legs + 1, dst))
    return trips


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_shortest_trips_match_hand_computation(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.src, r.dst): (r.miles, r.legs, r.direct_miles) for r in rt.shortest_trips(spark, folder).collect()}
    assert got == _trips_by_hand(duckdb_rows(folder, rt.ROUTE_GRAPH_EDGES_SQL)[1])


def test_shortest_trips_on_odd_routes(spark):
    # Made-up routes: a detour shorter than its direct route, one of equal length, a free
    # leg, a loop, a negative and a missing distance, and airports without a trip back.
    rows = [(1, 2, 10), (2, 3, 10), (1, 3, 50), (1, 3, 20), (3, 4, 0), (4, 3, 0), (2, 2, 1), (4, 1, -5), (4, 5, None), (6, 7, 3)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint, dist int")
    got = {(r.src, r.dst): (r.miles, r.legs, r.direct_miles) for r in G.shortest_trips(edges).collect()}
    assert got == _trips_by_hand(rows)
    assert got[1, 3] == (20, 1, 20) and got[1, 4] == (20, 2, None)
    assert G.shortest_trips(edges.limit(0)).count() == 0
