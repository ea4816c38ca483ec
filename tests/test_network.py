"""Check the graph jobs against reference implementations in plain Python."""

import heapq
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.builders import make_flight, make_message, write_export
from tests.support import assert_same_rows, query
from travel_mart.plans import network
from travel_mart.plans.records_sql import FEED_RECORDS
from travel_mart.plans.trips_sql import confirmed
from travel_mart.session import preferring

ROUTES_SQL = """
SELECT origin_airport, destination_airport, {cost}, origin_country = 'Netherlands' FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND {usable}
"""


@pytest.fixture(params=["sample", "awkward"])
def export(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("large_table_plans")
    return request.getfixturevalue(request.param)


def dijkstra(routes: list[tuple]) -> list[tuple]:
    """Return (home airport, destination airport, cost, legs) for each shortest path."""
    adjacency = defaultdict(list)
    for source, target, cost, _ in routes:
        adjacency[source].append((target, cost))
    shortest = {}
    queue = sorted({(0, 0, code, code) for code, _, _, is_home in routes if is_home})
    while queue:
        cost, legs, home, code = heapq.heappop(queue)
        if (home, code) not in shortest:
            shortest[home, code] = (cost, legs)
            for target, edge_cost in adjacency[code]:
                heapq.heappush(queue, (cost + edge_cost, legs + 1, home, target))
    return [(*endpoints, *distance) for endpoints, distance in shortest.items()]


def expected_fewest_legs(export: str) -> list[tuple]:
    routes = query(ROUTES_SQL.format(cost=1, usable="true"), export)
    paths_by_airport = {code: [] for route in routes for code in route[:2]}
    for home, code, _, legs in dijkstra(routes):
        paths_by_airport[code].append((legs, home))
    return [
        (code, *min(paths, default=(None, None)))
        for code, paths in paths_by_airport.items()
    ]


def expected_components(export: str) -> list[tuple]:
    components = {}
    for (party,) in query(
        f"WITH {FEED_RECORDS} SELECT passenger_list FROM records", export
    ):
        ucis = {entry["uci"] for entry in party or [] if entry} - {None}
        merged = set().union(*[components.get(uci, {uci}) for uci in ucis])
        components |= dict.fromkeys(merged, merged)
    return [
        (uci, min(component), len(component)) for uci, component in components.items()
    ]


def test_fewest_legs(spark, export):
    result = network.fewest_legs_from_home(spark, export)
    assert_same_rows(result.collect(), expected_fewest_legs(export))


def test_fewest_legs_handles_long_path_and_unreachable_airports(spark, tmp_path):
    routes = [*pairwise("HABCDEFGIJKLM"), ("X", "Y"), ("Y", "Y"), ("M", "H")]
    flights = [
        make_flight(
            src + dst, origin_airport=src, destination_airport=dst, origin_country=None
        )
        for src, dst in routes
    ]
    flights[0]["origin_country"] = "Netherlands"
    export = write_export(tmp_path, flights=flights)

    result = network.fewest_legs_from_home(spark, export).collect()
    assert_same_rows(result, expected_fewest_legs(export))
    assert {("M", 12, "H"), ("Y", None, None)} <= set(result)


def test_shortest_flying_time(spark, export):
    duration_sql = "(epoch_us(arrival_ts) - epoch_us(departure_ts)) // 1000000"
    routes = query(
        ROUTES_SQL.format(cost=duration_sql, usable="arrival_ts > departure_ts"), export
    )
    expected = [path for path in dijkstra(routes) if path[0] != path[1]]
    assert_same_rows(network.shortest_flying_time(spark, export).collect(), expected)


def test_airport_rank_matches_reference_pagerank(spark, export):
    edges = query(
        f"""SELECT origin_airport, destination_airport, count(*) FROM {confirmed()}
        WHERE origin_airport <> destination_airport GROUP BY ALL""",
        export,
    )
    codes = {code for edge in edges for code in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(codes, 1 / len(codes))
    for _ in range(20):
        dangling_mass = sum(scores[code] for code in codes if not out_weights[code])
        contributions = dict.fromkeys(codes, dangling_mass / len(codes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            code: 0.15 / len(codes) + 0.85 * contributions[code] for code in codes
        }

    expected = [(code, scores[code], out_weights[code]) for code in codes]
    assert_same_rows(network.airport_rank(spark, export).collect(), expected)


def test_travel_circles_match_connected_components(spark, export):
    assert_same_rows(
        network.travel_circles(spark, export).collect(), expected_components(export)
    )


@pytest.mark.usefixtures("large_table_plans")
def test_travel_circles_handle_long_chain_hub_and_isolated_vertex(spark, tmp_path):
    chain = Random(5).sample([f"C{number}" for number in range(300)], 300)
    parties = [
        *pairwise(chain),
        *[("HUB", f"{prefix}{n}") for n in range(50) for prefix in "AZ"],
    ]
    parties += [("alone", "alone", None), ("é", "z")]
    messages = [
        make_message("2025-01-01", [{"uci": uci} for uci in party], [])
        for party in parties
    ]
    export = write_export(tmp_path, booking_events=messages)

    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result = network.travel_circles(spark, export).collect()
    assert_same_rows(result, expected_components(export))
    assert {row[1:] for row in result} == {
        ("C0", 300),
        ("A0", 101),
        ("alone", 1),
        ("z", 2),
    }
