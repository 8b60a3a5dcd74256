"""Layer refresh from saved pages, against a plain reading of each download. All pages of the first test are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from conftest import data_dir

from stopwise.plans.service_layers import read_layers, refresh_layers, service_layer_refresh
from stopwise.sources.tables import read_table

SCHEMA = "page_id long, download_id long, layer_url string, result_offset long, requested_at timestamp, http_status int, body string"


def body(ids, more, name="a", **extra):
    shape = {"type": "Polygon", "coordinates": [[[0.5, 1], [1, 1], [1, 2], [0.5, 1]]]}
    features = [{"type": "Feature", "geometry": shape if i % 2 else None, "properties": {"OBJECTID": i, "name": name}} for i in ids]
    return json.dumps({"features": features, **({"properties": {"exceededTransferLimit": True}} if more else {}), **extra})


class Service:
    def __init__(self):
        self.rows, self.clock = [], datetime(2024, 1, 1)

    def page(self, download, layer, offset, text, status=200):
        self.clock += timedelta(seconds=1)
        self.rows.append((len(self.rows), download, layer, offset, self.clock, status, text))


def names(table):
    return {(r.layer_url, r.object_id): (r.download_id, json.loads(r.properties)["name"]) for r in table.collect()}


def test_only_complete_downloads_replace_a_layer(spark, scratch_dir):
    s = Service()
    s.page(1, "http://a/0", 0, body([1, 2], True))
    s.page(1, "http://a/0", 2, body([3], False))
    s.page(2, "http://a/0", 0, body([1, 2], True, "b"))  # a later download that lacks its second page
    s.page(2, "http://a/0", 4, body([5], False, "b"))
    s.page(3, "http://b/0", 0, body([1, 2], True))  # cut off, then asked for again with a repeated object
    s.page(3, "http://b/0", 2, body([2, 3], True)[:-9])
    s.page(3, "http://b/0", 2, body([3], False, "old"))
    s.page(3, "http://b/0", 2, body([2, 3], True, "new"))
    s.page(3, "http://b/0", 4, "", 504)
    s.page(3, "http://b/0", 4, body([], False))
    s.page(4, "http://c/0", 0, body([], True))  # promises more for ever
    s.page(5, "http://c/0", 0, '{"error": {"code": 400}}')
    pages = spark.createDataFrame([*s.rows, s.rows[0]], SCHEMA)
    refresh_layers(pages, scratch_dir)
    first = {("http://a/0", i): (1, "a") for i in (1, 2, 3)} | {("http://b/0", 1): (3, "a"), ("http://b/0", 2): (3, "new"), ("http://b/0", 3): (3, "new")}
    assert names(read_layers(spark, scratch_dir)) == first
    shapes = {r.object_id: (r.geometry_type, r.rings) for r in read_layers(spark, scratch_dir).where("layer_url = 'http://a/0'").collect()}
    assert shapes[2] == (None, None) and shapes[1] == ("Polygon", [[[0.5, 1.0], [1.0, 1.0], [1.0, 2.0], [0.5, 1.0]]])
    report = {r.layer_url: (r.features, r.failure) for r in spark.read.parquet(f"{scratch_dir}/report").collect()}
    assert report == {"http://a/0": (3, None), "http://b/0": (3, None), "http://c/0": (None, "no complete download")}
    reasons = [r.reject_reason for r in spark.read.parquet(f"{scratch_dir}/quarantine").orderBy("page_id").collect()]
    assert reasons == ["no features array, or cut off", "http status 504", "error object"]

    s.page(2, "http://a/0", 2, body([3, 4], True, "b"))  # the missing page arrives
    s.rows = [r for r in s.rows if r[1] == 2]
    refresh_layers(spark.createDataFrame(s.rows, SCHEMA), scratch_dir)
    second = {k: v for k, v in first.items() if k[0] != "http://a/0"} | {("http://a/0", i): (2, "b") for i in (1, 2, 3, 4, 5)}
    assert names(read_layers(spark, scratch_dir)) == second
    refresh_layers(pages, scratch_dir)  # an older complete download changes nothing
    assert names(read_layers(spark, scratch_dir)) == second


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages(spark, folder):
    base = data_dir(folder)
    downloads = {}
    for row in {r.page_id: r for r in read_table(spark, base, "feature_service_pages").collect()}.values():
        own = downloads.setdefault(row.layer_url, {}).setdefault(row.download_id, {"began": [], "pages": {}})
        own["began"].append(row.requested_at)
        try:
            doc = json.loads(row.body) if row.http_status == 200 else None
        except (TypeError, ValueError):
            doc = None
        if isinstance(doc, dict) and isinstance(doc.get("features"), list):
            order = (row.requested_at, row.page_id)
            if row.result_offset not in own["pages"] or own["pages"][row.result_offset][0] < order:
                own["pages"][row.result_offset] = order, doc
    want = {}
    for layer, found in downloads.items():
        complete = []
        for download, own in found.items():
            at, objects = 0, {}
            while at in own["pages"]:
                doc = own["pages"][at][1]
                objects |= {f["properties"]["OBJECTID"]: f for f in doc["features"] if (f.get("properties") or {}).get("OBJECTID") is not None}
                if (doc.get("properties") or {}).get("exceededTransferLimit") is not True:
                    complete.append((min(own["began"]), download, objects))
                    break
                if not doc["features"]:
                    break
                at += len(doc["features"])
        if complete:
            _, download, objects = max(complete, key=lambda c: c[:2])
            want |= {(layer, i): (download, f) for i, f in objects.items()}
    rows = service_layer_refresh(spark, base).collect()
    assert len(rows) == len(want) > 0
    for row in rows:
        download, feature = want[row.layer_url, row.object_id]
        assert (row.download_id, json.loads(row.properties)) == (download, feature["properties"])
        shape = feature["geometry"]
        rings = shape and (shape["coordinates"] if shape["type"] == "Polygon" else [r for part in shape["coordinates"] for r in part])
        assert (row.geometry_type, row.rings) == (shape and shape["type"], rings)
