"""Clipping by trapezoid moments against hand-computed shapes."""

from __future__ import annotations

import json
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stopwise.plans.census import clip_census, clipped_moments, polygons


def _poly(rings):
    return json.dumps(rings)


def _square(x0, y0, x1, y1, ccw=True):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring if ccw else ring[::-1]


def _census_rows(spark, rows):
    data = [
        (1.0, 0, "DA", 10, 10, i, pop, i, 1, 1, 1.0, 1, "Polygon", _poly(rings))
        for i, pop, rings in rows
    ]
    return spark.createDataFrame(
        data,
        "a double, q int, t string, dw bigint, hh bigint, id bigint, pop bigint, name bigint, rgid bigint,"
        " rpid bigint, ruid double, rguid bigint, geometry_type string, coordinates string")


def _mask(spark, polys):
    return spark.createDataFrame(
        [(i, f"m{i}", "Polygon", _poly(r)) for i, r in enumerate(polys)],
        "boundary_id bigint, municipality string, geometry_type string, coordinates string")


def test_square_cut_by_square(spark):
    census = _census_rows(spark, [(1, 100, [_square(0, 0, 2, 2)])])
    mask = _mask(spark, [[_square(1, 1, 3, 3)]])
    row = clip_census(census, mask).collect()[0]
    assert row["area_sq_m"] == pytest.approx(1.0)
    assert row["centroid_long"] == pytest.approx(1.5)
    assert row["centroid_lat"] == pytest.approx(1.5)
    assert row["pop"] == 100


@pytest.mark.parametrize("ccw", [True, False])
def test_concave_mask_with_hole_and_winding(spark, ccw):
    # L-shaped mask with a square hole; the subject covers the corner region.
    l_shape = [[0, 0], [4, 0], [4, 2], [2, 2], [2, 4], [0, 4], [0, 0]]
    if not ccw:
        l_shape = l_shape[::-1]
    hole = _square(0.5, 0.5, 1.5, 1.5, ccw=not ccw)
    census = _census_rows(spark, [
        (1, 5, [_square(1, 1, 3, 3, ccw)]),      # overlaps L arm, corner and hole
        (2, 6, [_square(3, 3, 4, 4)]),           # in the notch: outside
        (3, 7, [_square(2.5, 0.5, 3.5, 1.5)]),   # wholly inside
        (4, 8, [_square(4, 0, 5, 1)]),           # only touches the mask
    ])
    mask = _mask(spark, [[l_shape, hole]])
    rows = {r["id"]: r for r in clip_census(census, mask).collect()}
    assert set(rows) == {1, 3}
    # Subject (1,1)-(3,3) ∩ L = (1,1)-(3,2) plus (1,2)-(2,3) minus hole part (1,1)-(1.5,1.5)
    assert rows[1]["area_sq_m"] == pytest.approx(2.0 + 1.0 - 0.25)
    cx = (2.0 * 2.0 + 1.0 * 1.5 - 0.25 * 1.25) / 2.75
    cy = (2.0 * 1.5 + 1.0 * 2.5 - 0.25 * 1.25) / 2.75
    assert rows[1]["centroid_long"] == pytest.approx(cx)
    assert rows[1]["centroid_lat"] == pytest.approx(cy)
    assert rows[3]["area_sq_m"] == 1.0
    assert rows[3]["centroid_long"] == 3.0


def test_subject_hole_and_two_masks(spark):
    subject = [_square(0, 0, 4, 4), _square(1, 1, 3, 3, ccw=False)]
    census = _census_rows(spark, [(1, 1, subject)])
    mask = _mask(spark, [[_square(-1, -1, 2, 5)], [_square(2, -1, 5, 2)]])
    row = clip_census(census, mask).collect()[0]
    # Left half of the frame (x<2): 8 - 2 = 6; bottom-right quarter: 4 - 1 = 3.
    assert row["area_sq_m"] == pytest.approx(9.0)


def test_never_exceeds_unclipped_area_on_real_tables(spark):
    import os
    from tests.conftest import data_dir
    from stopwise.functions.geometry import area_centroid
    base = data_dir("sf0.01")
    census = spark.read.parquet(os.path.join(base, "census_areas.parquet"))
    mask = spark.read.parquet(os.path.join(base, "municipal_boundaries.parquet"))
    clipped = clip_census(census, mask)
    full = polygons(census, "id").select("id", area_centroid("parts").alias("f"))
    bad = clipped.join(full, "id").filter(F.col("area_sq_m") > F.col("f.area") * (1 + 1e-9)).count()
    assert bad == 0
    assert clipped.count() > 0


def test_overlapping_masks_count_once(spark):
    census = _census_rows(spark, [(1, 1, [_square(0, 0, 1, 1)]), (2, 1, [_square(2, 0, 4, 2)])])
    mask = _mask(spark, [[_square(-1, -1, 2, 2)], [_square(0, 0, 3, 3)], [_square(0, 0, 3, 3)], [_square(9, 9, 10, 10)]])
    rows = {r["id"]: r for r in clip_census(census, mask).collect()}
    assert rows[1]["area_sq_m"] == pytest.approx(1.0, abs=1e-12)
    assert rows[2]["area_sq_m"] == pytest.approx(2.0, abs=1e-12)
    assert rows[2]["centroid_long"] == pytest.approx(2.5)


def test_union_area_of_random_triangles(spark):
    rng = random.Random(6)
    triangles = [[(rng.randrange(12), rng.randrange(12)) for _ in range(3)] for _ in range(14)]
    triangles = [t for t in triangles if (t[1][0] - t[0][0]) * (t[2][1] - t[0][1]) != (t[2][0] - t[0][0]) * (t[1][1] - t[0][1])]
    sides = [(p, q) for t in triangles for p, q in zip(t, t[1:] + t[:1])]

    def at(side, x):
        (x1, y1), (x2, y2) = side
        return y1 + Fraction(y2 - y1) * (x - x1) / (x2 - x1)

    cuts = {Fraction(p[0]) for p, _ in sides}
    for a in sides:
        for b in sides:
            slope = [Fraction(q[1] - p[1], q[0] - p[0]) if q[0] != p[0] else None for p, q in (a, b)]
            if None not in slope and slope[0] != slope[1]:
                cuts.add((b[0][1] - a[0][1] + slope[0] * a[0][0] - slope[1] * b[0][0]) / (slope[0] - slope[1]))
    area, cuts = Fraction(0), sorted(c for c in cuts if 0 <= c <= 12)
    for x, following in zip(cuts, cuts[1:]):
        middle, reach = (x + following) / 2, Fraction(-1)
        gaps = [sorted(at(s, middle) for s in zip(t, t[1:] + t[:1]) if min(s[0][0], s[1][0]) < middle < max(s[0][0], s[1][0])) for t in triangles]
        for low, high in sorted(g for g in gaps if g):
            area += max(high - max(low, reach), 0) * (following - x)
            reach = max(reach, high)
    census = _census_rows(spark, [(1, 1, [_square(-1, -1, 13, 13)])])
    row = clip_census(census, _mask(spark, [[[list(v) for v in [*t, t[0]]]] for t in triangles])).collect()[0]
    assert row["area_sq_m"] == pytest.approx(float(area), rel=1e-9)
