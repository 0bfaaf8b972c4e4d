"""Tests for graph operators and graph-based reports against Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlake.operators import graphs
from flightlake.operators.graphs import connected_components, page_rank, shortest_paths
from flightlake.plans import flights, sql
from flightlake.storage import checkpointed
from tests.compare import assert_same_rows, get_physical_plan, rows, run_sql


def reference_components(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes) | set(neighbours)
    components = set()
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        unvisited -= members
        components.add(frozenset(members))
    return components


def reference_page_rank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 500)[0].tolist()))


def reference_distances(edges, start):
    distances = {node: math.inf for edge in edges for node in edge[:2]} | {start: 0}
    for _ in distances:
        for source, target, weight in edges:
            distances[target] = min(distances[target], distances[source] + weight)
    return {
        node: None if distance == math.inf else distance
        for node, distance in distances.items()
    }


def random_edges(num_nodes, max_edges):
    rng = random.Random(3)
    pairs = {tuple(rng.sample(range(num_nodes), 2)) for _ in range(max_edges)}
    return [(source, target, rng.randint(1, 9)) for source, target in sorted(pairs)]


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    chain = random.Random(5).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, 2001 + leaf) for leaf in range(300)),
        (3000, 3000),
    ]
    edges += [edge[:2] for edge in random_edges(300, 200)] * 2
    members = defaultdict(set)
    for node, component in rows(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), edges_per_task
        )
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == reference_components([], edges)
    assert all(component in nodes for component, nodes in members.items())


def test_star_graph_job_count_does_not_grow_with_task_count(spark):
    sc = spark.sparkContext
    star_df = spark.range(1, 401).selectExpr("id AS a", "0L AS b")

    def count_jobs(edges_per_task):
        job_group = f"hub-{edges_per_task}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            labels = rows(connected_components(star_df, edges_per_task))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(node for node, _ in labels) == list(range(401))
        assert len({component for _, component in labels}) == 1
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    jobs_with_2_tasks = count_jobs(edges_per_task=200)
    jobs_with_40_tasks = count_jobs(edges_per_task=10)
    assert 0 < jobs_with_40_tasks <= jobs_with_2_tasks


def test_connected_components_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_ROWS", 0)
    edges = [(f"n{a}", f"n{b}") for a, b, _ in random_edges(100, 70)]
    members = defaultdict(set)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == reference_components([], edges)


def test_page_rank_across_multiple_partitions(spark):
    edges = random_edges(20, 30)
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    scores = dict(
        rows(page_rank(edges_df, damping=0.5, tolerance=1e-7, edges_per_task=20))
    )
    assert scores == pytest.approx(reference_page_rank(edges, damping=0.5), rel=1e-6)


def test_shortest_paths_across_multiple_partitions(spark):
    edges = random_edges(30, 60)
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    expected = reference_distances(edges, edges[0][0])
    assert None in expected.values()
    assert (
        dict(rows(shortest_paths(edges_df, edges[0][0], edges_per_task=25))) == expected
    )


def test_small_graph_uses_multiple_partitions_and_shuffles_edges_once(
    spark, monkeypatch
):
    shuffles = []

    def spy_checkpointed(df):
        shuffles.append(
            re.findall(
                r"Arguments: hashpartitioning\((\w+)#\w+, (\d+)\)",
                get_physical_plan(df),
            )
        )
        return checkpointed(df)

    monkeypatch.setattr(graphs, "checkpointed", spy_checkpointed)
    chain_df = spark.range(10).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    assert dict(rows(shortest_paths(chain_df, 0))) == {node: node for node in range(11)}
    assert shuffles[1:] == [[("target", "2")] * 8] * 2


def test_route_network_rank_matches_reference(spark, data_dir):
    legs = [
        (origin, destination, 1)
        for _, origin, destination, _ in rows(run_sql(flights.LEGS_SQL, data_dir))
    ]
    departures = Counter(leg[0] for leg in legs)
    arrivals = Counter(leg[1] for leg in legs)
    expected = [
        (node, departures[node], arrivals[node], score)
        for node, score in reference_page_rank(legs).items()
    ]
    assert_same_rows(flights.route_network_rank(spark, data_dir), expected)


def test_routes_from_main_hub_match_reference(spark, data_dir):
    legs = [
        (origin, destination, int(seconds))
        for _, origin, destination, seconds in rows(run_sql(flights.LEGS_SQL, data_dir))
    ]
    departures = Counter(leg[0] for leg in legs)
    hub = min(departures, key=lambda node: (-departures[node], node))
    min_hops = reference_distances([(*leg[:2], 1) for leg in legs], hub)
    min_seconds = reference_distances(legs, hub)
    expected = [(node, hub, min_hops[node], min_seconds[node]) for node in min_hops]
    assert_same_rows(flights.routes_from_main_hub(spark, data_dir), expected)


def test_fleet_groups_match_reference(spark, data_dir):
    address_callsigns = rows(
        run_sql("SELECT DISTINCT icao24, callsign FROM state_vectors", data_dir)
    )
    edges = [
        (address, ("callsign", callsign.strip()))
        for address, callsign in address_callsigns
        if callsign and callsign.strip()
    ]
    components = reference_components(
        [address for address, _ in address_callsigns], edges
    )
    fleets = [
        [node for node in component if isinstance(node, str)]
        for component in components
    ]
    expected = [
        (address, min(fleet), len(fleet)) for fleet in fleets for address in fleet
    ]
    assert_same_rows(flights.fleet_groups(spark, data_dir), expected)


def test_discovered_airfields_match_reference(spark, data_dir):
    query = f"SELECT latitude, longitude, icao24 FROM state_vectors WHERE on_ground AND {sql.IS_MAPPABLE}"
    cells = defaultdict(list)
    for report in rows(run_sql(query, data_dir)):
        cells[math.floor(report[0] * 64), math.floor(report[1] * 64)].append(report)
    neighbour_pairs = [
        (cell, (cell[0] + i, cell[1] + j))
        for cell in cells
        for i in (-1, 0, 1)
        for j in (-1, 0, 1)
    ]
    expected = []
    for component in reference_components(
        cells, [pair for pair in neighbour_pairs if pair[1] in cells]
    ):
        lats, lons, addresses = zip(
            *(report for cell in component for report in cells[cell])
        )
        bounding_box = (min(lats), max(lats), min(lons), max(lons))
        expected.append(
            (
                *min(component),
                len(component),
                len(lats),
                len(set(addresses)),
                *bounding_box,
            )
        )
    assert_same_rows(flights.discover_airfields(spark, data_dir), expected)
