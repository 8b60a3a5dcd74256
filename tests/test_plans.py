"""Table jobs on small hand-made rows with known answers, and against cross-check SQL in DuckDB."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from stopwise.plans import demand, facilities, network
from stopwise.plans.features import neighbour_density, radius_sums
from tests.conftest import data_dir

ROAD_SCHEMA = ("feature_seq bigint, segment_ref string, geometry_type string, coordinates string, street_name string,"
               " road_class string, speed_limit int, volume string, distance string, length double,"
               " last_edited timestamp")


def _roads(spark, rows):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(seq, ref, kind, coords, None, None, 50, vol, None, None, t + dt.timedelta(days=day))
         for seq, ref, kind, coords, vol, day in rows], ROAD_SCHEMA)


def test_graph_nodes_edges_and_degree(spark):
    a, b, c = [-123.40, 48.40], [-123.39, 48.41], [-123.38, 48.42]
    rows = [
        (0, "r0", "LineString", json.dumps([a, b]), "1,234", 0),
        (1, "r1", "MultiLineString", json.dumps([[a, c]]), "12", 0),
        (2, "r2", "LineString", json.dumps([b, c, b]), "n/a", 0),
        (3, "r3", "LineString", json.dumps([c]), None, 0),
    ]
    nodes, edges = network.road_graph(_roads(spark, rows))
    n = {r["node_id"] for r in nodes.collect()}
    assert n == {"N0", "N1"}
    e = {r["edge_id"]: r for r in edges.collect()}
    assert set(e) == {"E0", "E2"}
    assert (e["E0"]["from_node"], e["E0"]["to_node"]) == ("N0", "N1")
    assert e["E2"]["from_node"] == e["E2"]["to_node"] == "N1"
    assert e["E0"]["volume"] == 0.0 and e["E2"]["volume"] == 0.0
    deg = {r["node_id"]: r["route_connections"] for r in network.node_degree(nodes, edges).collect()}
    assert deg == {"N0": 1, "N1": 3}


def _duck(sf: str, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir(sf), t + '.parquet')}')")
    return con


def test_road_graph_nodes_match_sql(spark):
    for sf in ("sf0.01", "odd"):
        got = {r["node_id"]: (r["x"], r["y"]) for r in network.road_graph_nodes(spark, data_dir(sf)).collect()}
        want = {r[0]: (r[1], r[2]) for r in _duck(sf, ["road_segments"]).execute(network.ROAD_GRAPH_NODES_SQL).fetchall()}
        assert set(got) == set(want)
        for k, (x, y) in want.items():
            assert got[k][0] == pytest.approx(x, abs=2e-6) and got[k][1] == pytest.approx(y, abs=2e-6)


def test_school_registry_matches_sql(spark):
    cols = ["OBJECTID", "OCCUPANT_NAME", "LOCALITY", "SCHOOL_TYPE", "ENROLMENT", "longitude", "latitude"]
    for sf in ("sf0.01", "sf0.1", "odd"):
        for fn, sql in ((facilities.school_registry_upsert, facilities.SCHOOL_REGISTRY_SQL),
                        (facilities.bbox_filter, facilities.BBOX_FILTER_SQL)):
            got = sorted(tuple(r) for r in fn(spark, data_dir(sf)).select(*cols).collect())
            want = sorted(_duck(sf, ["school_responses"]).execute(
                f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
            assert got == want


def test_facility_tables_match_sql(spark):
    for sf in ("sf0.01", "odd"):
        got = {(r[0], r[1]): r for r in facilities.facility_tables(spark, data_dir(sf)).collect()}
        want = {(r[0], r[1]): r for r in _duck(sf, ["healthcare_features", "school_responses"]).execute(
            facilities.FACILITY_TABLES_SQL).fetchall()}
        assert set(got) == set(want)
        for k, w in want.items():
            g = got[k]
            assert (g[2], g[3]) == (w[2], w[3])
            for a, b in ((g[4], w[4]), (g[5], w[5])):
                assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def test_facility_value_counts_match_sql(spark):
    for sf in ("sf0.01", "odd"):
        got = sorted(tuple(r) for r in facilities.facility_value_counts(spark, data_dir(sf)).collect())
        want = sorted(_duck(sf, ["healthcare_features", "school_responses"]).execute(
            facilities.FACILITY_VALUE_COUNTS_SQL).fetchall())
        assert got == want


def test_layer_schema_audit_matches_sql(spark):
    got = sorted(map(tuple, demand.layer_schema_audit(spark, data_dir("odd")).collect()))
    want = sorted(_duck("odd", ["demand_layer_features"]).execute(demand.LAYER_SCHEMA_AUDIT_SQL).fetchall())
    assert got == want


def test_school_pages_rejected_and_merged(spark):
    # Made-up service pages for the test: two rounds, a replay, an error object and a cut-off body.
    def page(rid, when, feats, status=200):
        body = json.dumps({"features": feats})
        return (rid, "https://example.invalid/q", when, status, body)

    f1 = {"attributes": {"OBJECTID": 1, "OCCUPANT_NAME": "A ", "LOCALITY": "X", "SCHOOL_TYPE": "Public",
                         "ENROLMENT": 10, "EDIT_DATE": 1_600_000_000_000}, "geometry": {"x": -123.4, "y": 48.45}}
    f1b = json.loads(json.dumps(f1))
    f1b["attributes"]["OCCUPANT_NAME"] = "A new"
    f2 = {"attributes": {"OBJECTID": 2, "OCCUPANT_NAME": "B", "LOCALITY": None, "SCHOOL_TYPE": None,
                         "ENROLMENT": None, "EDIT_DATE": 1_600_000_000_000}, "geometry": {"rings": [[[0, 0]]]}}
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    rows = [page(0, t0, [f1, f2]), page(0, t0, [f1, f2]), page(1, t1, [f1b]),
            (2, "u", t1, 200, '{"error": {"code": 400}}'), (3, "u", t1, 200, '{"features": [{"attr'),
            (4, "u", t1, 504, "")]
    pages = spark.createDataFrame(rows, "response_id bigint, request_url string, requested_at timestamp,"
                                        " http_status int, body string")
    reg = {r["OBJECTID"]: r for r in facilities.school_registry(pages).collect()}
    assert reg[1]["OCCUPANT_NAME"] == "A new" and reg[1]["last_seen"] == t1
    assert reg[2]["longitude"] is None and reg[2]["last_seen"] == t0
    bad = {r["response_id"] for r in facilities.rejected_pages(pages).collect()}
    assert bad == {2, 3, 4}
    assert facilities.in_box(facilities.school_registry(pages)).count() == 1


def test_radius_sums_and_density(spark):
    stops = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.0), ("c", 5000.0, 0.0)],
                                  "node_id string, ux double, uy double")
    dens = {r["node_id"]: r["bus_stop_density_per_km2"] for r in neighbour_density(stops).collect()}
    assert dens["c"] == 0.0
    assert dens["a"] == pytest.approx(1 / 3.141592653589793)
    tgt = spark.createDataFrame([("t", 499.0, 0.0, 1), ("t", 499.0, 0.0, 1), ("t", 0.0, 1500.0, 4)],
                                "kind string, rx double, ry double, w bigint")
    sums = {r["node_id"]: r for r in radius_sums(stops, tgt, ["t"]).collect()}
    assert (sums["a"]["t_500"], sums["a"]["t_1000"], sums["a"]["t_2000"]) == (2, 2, 6)
    assert sums["c"]["t_2000"] == 0
