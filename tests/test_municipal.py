"""Lines and polygons inside municipalities, against exact rational arithmetic over all pairs."""

from __future__ import annotations

import json
import random
from fractions import Fraction

from conftest import data_dir

from stopwise.functions.geometry import parse_geometry
from stopwise.operators.overlap import interior_overlaps
from stopwise.plans import municipal
from stopwise.sources.tables import read_table

SQUARE = [[0, 0], [8, 0], [8, 8], [0, 8], [0, 0]]
HOLE = [[2, 2], [2, 6], [6, 6], [6, 2], [2, 2]]


def exact(ring):
    return [(Fraction(x), Fraction(y)) for x, y in ring]


def edges(part):
    for ring in map(exact, part):
        yield from ((p, q) for p, q in zip(ring, ring[1:] + ring[:1]) if p != q)


def gaps(part, x):
    """The inside of a polygon on the vertical line at ``x``, which passes through no vertex."""
    ys = sorted(p[1] + (q[1] - p[1]) * (x - p[0]) / (q[0] - p[0]) for p, q in edges(part) if (p[0] > x) != (q[0] > x))
    return list(zip(ys[::2], ys[1::2]))


def crossings(a, b):
    """Where two edges cross or end on each other, as shares of the first."""
    (p, q), (r, s) = a, b
    dx, dy, ex, ey = q[0] - p[0], q[1] - p[1], s[0] - r[0], s[1] - r[1]
    turn = dx * ey - dy * ex
    if turn:
        t, u = ((r[0] - p[0]) * ey - (r[1] - p[1]) * ex) / turn, ((r[0] - p[0]) * dy - (r[1] - p[1]) * dx) / turn
        return [t] if 0 <= t <= 1 and 0 <= u <= 1 else []
    if (r[0] - p[0]) * dy != (r[1] - p[1]) * dx:
        return []
    return [t for v in (r, s) if 0 <= (t := ((v[0] - p[0]) * dx + (v[1] - p[1]) * dy) / (dx * dx + dy * dy)) <= 1]


def strictly_inside(part, point):
    x, y = point
    odd = False
    for p, q in edges(part):
        if (q[0] - p[0]) * (y - p[1]) == (q[1] - p[1]) * (x - p[0]) and min(p[0], q[0]) <= x <= max(p[0], q[0]) and min(p[1], q[1]) <= y <= max(p[1], q[1]):
            return False
        if (p[1] > y) != (q[1] > y) and x < p[0] + (q[0] - p[0]) * (y - p[1]) / (q[1] - p[1]):
            odd = not odd
    return odd


def areas_overlap(a, b):
    xs = {v[0] for part in (a, b) for e in edges(part) for v in e}
    xs |= {p[0] + t * (q[0] - p[0]) for p, q in edges(a) for other in edges(b) for t in crossings((p, q), other)}
    xs = sorted(xs)
    return any(max(low, other) < min(high, top) for x, y in zip(xs, xs[1:])
               for low, high in gaps(a, (x + y) / 2) for other, top in gaps(b, (x + y) / 2))


def line_enters(line, mask):
    points = exact(line)
    if any(strictly_inside(mask, p) for p in points):
        return True
    for p, q in zip(points, points[1:]):
        if p != q:
            cuts = sorted({Fraction(0), Fraction(1), *(t for e in edges(mask) for t in crossings((p, q), e))})
            if any(strictly_inside(mask, (p[0] + (s + t) / 2 * (q[0] - p[0]), p[1] + (s + t) / 2 * (q[1] - p[1]))) for s, t in zip(cuts, cuts[1:])):
                return True
    return False


def belongs(kind, shape, mask):
    if kind == "LineString":
        return line_enters(shape, mask)
    if kind == "MultiLineString":
        return any(line_enters(line, mask) for line in shape)
    return any(areas_overlap(part, mask) for part in ([shape] if kind == "Polygon" else shape))


def shape_table(spark, shapes, key):
    rows = [(i, kind, json.dumps(shape) if shape is not None else None) for i, (kind, shape) in enumerate(shapes)]
    table = spark.createDataFrame(rows, f"{key} long, geometry_type string, coordinates string")
    return table.selectExpr("*", "geometry_type LIKE '%Polygon' AS is_area").withColumn("parts", parse_geometry("geometry_type", "coordinates"))


def test_overlaps_equal_exact_arithmetic(spark):
    rng = random.Random(11)
    masks = [[SQUARE, HOLE], [[[10, 0], [16, 3], [13, 9], [10, 0]]], [[[20, 0], [26, 0], [26, 6], [23, 2], [20, 6], [20, 0]]]]
    shapes = [
        ("Polygon", [HOLE]), ("Polygon", [SQUARE, HOLE]), ("Polygon", [SQUARE]), ("Polygon", masks[1]),  # fills the hole; equal; around
        ("Polygon", [[[8, 0], [10, 0], [10, 8], [8, 8]]]), ("Polygon", [[[10, 0], [16, 3], [16, 0], [10, 0]]]),  # share an edge only
        ("Polygon", [[[12, 1], [14, 2], [14, 0], [12, 1]]]), ("LineString", [[10, 0], [13, 1.5], [16, 3]]),  # on a slanted edge
        ("Polygon", [[[-5, -5], [40, -5], [40, 20], [-5, 20]]]), ("Polygon", [[[3, 3], [4, 3], [4, 4], [3, 3]]]),  # around all; in the hole
        ("LineString", [[3, 3]]), ("LineString", [[1, 1]]), ("LineString", [[20, 6], [23, 2], [26, 6]]), ("LineString", [[20, 3], [26, 3]]),
        ("MultiLineString", [[[30, 30], [31, 31]], [[2, 2], [2, 6]]]), ("MultiLineString", [[[30, 30], [31, 31]], [[2, 0], [2, 8]]]),
        ("MultiPolygon", [[[[30, 0], [31, 0], [31, 1]]], [[[7, 7], [9, 7], [9, 9]]]]), ("Polygon", None), ("LineString", []),
    ]
    for _ in range(500):  # few distinct coordinates, so that many vertices and edges touch
        x, y, reach = rng.randrange(-1, 24), rng.randrange(-1, 9), rng.choice([1, 2, 4, 8])
        p, q, r = points = [[x + rng.randint(0, reach) / rng.choice([1, 2]), y + rng.randint(0, reach)] for _ in range(3)]
        flat = (q[0] - p[0]) * (r[1] - p[1]) == (q[1] - p[1]) * (r[0] - p[0])
        shapes.append(("LineString", points) if flat or rng.random() < 0.5 else ("Polygon", [points]))
    want = {(i, m) for i, (kind, shape) in enumerate(shapes) for m, mask in enumerate(masks) if shape and belongs(kind, shape, mask)}
    polygons = shape_table(spark, [("Polygon", m) for m in masks], "mask")
    found = {tuple(r) for r in interior_overlaps(shape_table(spark, shapes, "id"), polygons.select("mask", "parts"), "id", "mask").collect()}
    assert found == want
    assert 150 < len(want) < len(shapes)


def test_extract_equals_exact_arithmetic(spark):
    base = data_dir("sf0.001")
    boundaries = [(r.boundary_id, json.loads(r.coordinates)) for r in read_table(spark, base, "municipal_boundaries").collect()]
    boxes = {b: (min(v[0] for v in p[0]), max(v[0] for v in p[0]), min(v[1] for v in p[0]), max(v[1] for v in p[0])) for b, p in boundaries}
    want = set()
    for layer, key in municipal.SHAPE_LAYERS.items():
        for row in read_table(spark, base, layer).where("coordinates IS NOT NULL").collect():
            shape = json.loads(row.coordinates)
            flat = [shape]
            while isinstance(flat[0][0], list):
                flat = [v for part in flat for v in part]
            for boundary, mask in boundaries:
                x0, x1, y0, y1 = boxes[boundary]
                near = max(v[0] for v in flat) > x0 and min(v[0] for v in flat) < x1 and max(v[1] for v in flat) > y0 and min(v[1] for v in flat) < y1
                if near and belongs(row.geometry_type, shape, mask):
                    want.add((boundary, layer, str(row[key])))
    found = {tuple(r) for r in municipal.municipal_extract(spark, base).collect()}
    assert {r for r in found if r[1] in municipal.SHAPE_LAYERS} == want
    assert len(found) > len(want)  # facilities too


def test_written_layers_keep_all_columns(spark, scratch_dir):
    base = data_dir("sf0.001")
    layers = {name: read_table(spark, base, name) for name in municipal.SHAPE_LAYERS}
    facilities = municipal.facility_tables(spark, base)
    kept = municipal.features_inside(layers, facilities, read_table(spark, base, "municipal_boundaries"))
    municipal.write_extract(kept, layers, facilities, scratch_dir)
    for name, layer in layers.items():
        written = spark.read.parquet(f"{scratch_dir}/{name}")
        assert set(written.columns) == {*layer.columns, "boundary_id"}
        assert written.count() == kept.where(kept.layer == name).count() > 0
