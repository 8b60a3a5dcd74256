"""Rules that small hand-made rows show: paging, zone classes, clipping outside the mask, stale results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from stopwise.plans.cache import reuse
from stopwise.plans.context import zone_class
from stopwise.sources.feature_service import iterate_pages


def answers(*pages):
    bodies = iter(pages)
    return lambda url: (200, json.dumps(next(bodies)))


def test_paging_reads_to_the_end_of_a_layer():
    more = {"features": [1, 2], "exceededTransferLimit": True}
    got = list(iterate_pages("http://layer", answers(more, more, {"features": [3]}), page_size=2))
    assert [offset for _, offset, _, _ in got] == [0, 2, 4]


def test_paging_fails_when_the_offset_does_not_advance():
    with pytest.raises(ValueError, match="empty"):
        list(iterate_pages("http://layer", answers({"features": [], "exceededTransferLimit": True})))


def test_two_family_zones_are_residential(spark):
    row = spark.createDataFrame([("Two Family Zone",)], "title string").select(zone_class(F.col("title"))).first()
    assert row[0] == "residential"


def test_derived_tables_follow_new_input(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/a.parquet")
    count = lambda: spark.read.parquet(f"{scratch_dir}/*.parquet").count()
    assert reuse(spark, scratch_dir, "rows", count) == 3
    spark.range(4).write.parquet(f"{scratch_dir}/b.parquet")
    assert reuse(spark, scratch_dir, "rows", count) == 7
