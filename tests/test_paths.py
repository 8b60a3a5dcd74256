"""Road distances against Dijkstra's algorithm on the whole graph."""

from __future__ import annotations

import heapq
import random

from conftest import data_dir

from stopwise.operators.paths import nearest_sources
from stopwise.plans import network, road_access
from stopwise.plans.facilities import healthcare_targets


def dijkstra(edges, starts):
    links = {}
    for a, b, length in edges:
        links.setdefault(a, []).append((b, length))
        links.setdefault(b, []).append((a, length))
    queue, done = [(0, source, node) for node, source in starts], {}
    heapq.heapify(queue)
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in done:
            done[node] = distance, source
            for other, length in links.get(node, ()):
                heapq.heappush(queue, (distance + length, source, other))
    return done


def test_random_graphs_in_small_blocks(spark):
    rng = random.Random(9)
    nodes = [(f"N{i}", rng.random(), rng.random()) for i in range(120)]
    # Parallel edges, loops, edges of length 0, equal distances, and parts without a start.
    edges = [(f"N{rng.randrange(100)}", f"N{rng.randrange(100)}", rng.choice([0, 1, 1, 2, 5])) for _ in range(110)]
    edges += [(f"N{i}", f"N{i + 1}", 3) for i in range(100, 118)]
    starts = [("N3", "b"), ("N3", "a"), ("N50", "c"), ("N77", "a"), ("N77", "d")]
    tables = [spark.createDataFrame(nodes, "node string, x double, y double"), spark.createDataFrame(edges, "a string, b string, length long")]
    found = nearest_sources(*tables, spark.createDataFrame(starts, "node string, source string"), block_nodes=7)
    assert {r.node: (r.distance, r.source) for r in found.collect()} == dijkstra(edges, starts)
    assert nearest_sources(*tables, spark.createDataFrame([], "node string, source string")).count() == 0


def test_distances_equal_dijkstra(spark):
    base = data_dir("sf0.001")
    stops, edges = network.stops_for(spark, base).collect(), network.graph_for(spark, base)[1]
    starts = []
    for place in road_access.utm(healthcare_targets(spark, base)).collect():
        nearest = min(stops, key=lambda s: ((s.ux - place.ux) ** 2 + (s.uy - place.uy) ** 2, s.node_id))
        starts.append((nearest.node_id, place.source_key))
    want = dijkstra([(e.from_node, e.to_node, round(e.length * 1000)) for e in edges.collect()], starts)
    found = {r.node_id: r for r in road_access.road_distance_to_healthcare(spark, base).collect()}
    assert found.keys() == {s.node_id for s in stops}
    for node, row in found.items():
        distance, source = want.get(node, (None, None))
        assert row.source_key == source
        assert row.road_distance_km == (None if distance is None else distance / 1e6)
    assert 0 < len(want)
