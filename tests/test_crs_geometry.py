"""Projections against published control values, and planar measures against hand results."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.functions import crs
from stopwise.functions.geometry import area_centroid, contains_point, parse_geometry


def test_utm_control_points():
    x, y = crs.utm_forward(np.array([-123.0, -123.0]), np.array([0.0, 45.0]))
    assert x[0] == pytest.approx(500000.0, abs=1e-6)
    assert y[0] == pytest.approx(0.0, abs=1e-6)
    assert y[1] == pytest.approx(4982950.400, abs=1e-3)


def test_utm_round_trip():
    lon = np.array([-123.3656, -124.9, -121.1])
    lat = np.array([48.4284, 49.9, 47.0])
    x, y = crs.utm_forward(lon, lat)
    back_lon, back_lat = crs.utm_inverse(x, y)
    assert np.allclose(back_lon, lon, atol=1e-8)
    assert np.allclose(back_lat, lat, atol=1e-8)


def test_mercator_round_trip_and_spark_agrees(spark):
    lon, lat = -123.3656, 48.4284
    x, y = crs.mercator_forward(np.array([lon]), np.array([lat]))
    assert x[0] == pytest.approx(-13732995.773, abs=1e-3)
    assert y[0] == pytest.approx(6178423.566, abs=1e-3)
    df = spark.createDataFrame([(lon, lat)], "longitude double, latitude double")
    sx, sy = crs.mercator_forward(F.col("longitude"), F.col("latitude"))
    row = df.select(sx.alias("x"), sy.alias("y")).first()
    assert row["x"] == pytest.approx(x[0], abs=1e-6)
    bl, bt = crs.mercator_inverse(np.array([x[0]]), np.array([y[0]]))
    assert bl[0] == pytest.approx(lon) and bt[0] == pytest.approx(lat)


def test_albers_spark_matches_numpy(spark):
    lon, lat = -123.3656, 48.4284
    ax, ay = crs.albers_forward(np.array([lon]), np.array([lat]))
    df = spark.createDataFrame([(lon, lat)], "longitude double, latitude double")
    row = crs.with_projected(df, "longitude", "latitude", "ax", "ay", "albers").first()
    assert row["ax"] == pytest.approx(ax[0], abs=1e-6)
    assert row["ay"] == pytest.approx(ay[0], abs=1e-6)
    # BC Albers puts Victoria about 1.2e6 m east, 3.8e5 m north.
    assert 1.19e6 < ax[0] < 1.20e6 and 3.82e5 < ay[0] < 3.84e5


@pytest.mark.parametrize("reverse", [False, True])
def test_area_centroid_with_hole(spark, reverse):
    shell = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    if reverse:
        shell, hole = shell[::-1], hole[::-1]
    df = spark.createDataFrame([("Polygon", json.dumps([shell, hole]))], "geometry_type string, coordinates string")
    parsed = df.withColumn("parts", parse_geometry("geometry_type", "coordinates"))
    row = parsed.select(area_centroid("parts").alias("m")).first()["m"]
    assert row["area"] == pytest.approx(15.0)
    assert row["cx"] == pytest.approx(61 / 30)
    assert row["cy"] == pytest.approx(61 / 30)


def test_point_in_polygon_boundary_is_outside(spark):
    square = json.dumps([[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]], [[0.5, 0.5], [1, 0.5], [1, 1], [0.5, 1], [0.5, 0.5]]])
    pts = [(1.5, 1.5, True), (2.0, 1.0, False), (0.75, 0.75, False), (1.0, 0.75, False), (3.0, 1.0, False)]
    df = spark.createDataFrame([("Polygon", square, x, y, e) for x, y, e in pts],
                               "geometry_type string, coordinates string, px double, py double, expected boolean")
    out = df.withColumn("parts", parse_geometry("geometry_type", "coordinates")).select(
        contains_point("parts", "px", "py").alias("inside"), "expected").collect()
    assert [r["inside"] for r in out] == [r["expected"] for r in out]
