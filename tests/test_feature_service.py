"""Paging through a feature service, with saved pages standing in for the network."""

from __future__ import annotations

import json

from stopwise.sources import feature_service as fs
from tests.conftest import data_dir


def _fake_service():
    # Made-up pages for the test: a layer of 5 features served 2 per page.
    feats = [{"attributes": {"OBJECTID": i}} for i in range(5)]

    def fetch(url):
        offset = int(url.split("resultOffset=")[1].split("&")[0])
        chunk = feats[offset:offset + 2]
        return 200, json.dumps({"features": chunk, "exceededTransferLimit": offset + 2 < len(feats)})
    return fetch


def test_iterate_pages_stops_at_last_page():
    pages = list(fs.iterate_pages("https://example.invalid/layer/0", _fake_service(), page_size=2))
    assert [p[1] for p in pages] == [0, 2, 4]
    assert sum(len(json.loads(p[3])["features"]) for p in pages) == 5


def test_data_source_reads_one_partition_per_layer(spark):
    class Saved(fs.FeatureServiceSource):
        fetch = staticmethod(_fake_service())

        @classmethod
        def name(cls):
            return "feature_service_saved"

    spark.dataSource.register(Saved)
    urls = ["https://example.invalid/a/0", "https://example.invalid/b/0"]
    df = spark.read.format("feature_service_saved").option("urls", json.dumps(urls)).option("page_size", "2").load()
    rows = df.collect()
    assert len(rows) == 6
    report = {r["layer_url"]: r for r in fs.ingest_pages(
        df.withColumn("response_id", df["page_offset"] * 10 + (df["request_url"].contains("/b/")).cast("int"))
    ).collect()}
    assert report["https://example.invalid/a/0"]["features"] == 5
    assert report["https://example.invalid/a/0"]["reached_last_page"]


def test_ingest_stores_every_layer(spark):
    base = data_dir("sf0.001")
    report = {r["layer_url"]: r for r in fs.feature_service_ingest(spark, base).collect()}
    pages = fs.read_table(spark, base, "feature_service_pages").dropDuplicates(["page_id"])
    counts = {r["layer_url"]: r["count"] for r in pages.groupBy("layer_url").count().collect()}
    assert {url: report[url]["pages"] for url in counts} == counts
    assert len(report) > len(counts)  # and the schools
    assert all(r["features"] > 0 for r in report.values() if r["accepted_pages"])
