"""Planar geometry as Spark SQL column expressions.

A geometry is held as ``parts``: ``array<array<array<struct<x:double,y:double>>>>``
- parts, then rings, then vertices. Ring 0 of a part is the shell and later
rings are holes; a line is one open ring and a point one vertex. Every
function here is a column expression built from Spark's higher-order functions
(``transform``, ``aggregate``, ``zip_with``, ``exists``), so whole layers are
measured inside the JVM with no Python on the executors.

Measures are planar in whatever coordinate system the vertices are in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERTEX = "named_struct('x', try_element_at({v}, 1), 'y', try_element_at({v}, 2))"


def _vertex(v: str) -> str:
    return VERTEX.format(v=v)


def parse_geometry(kind: str, coordinates: str) -> Column:
    """GeoJSON ``type`` and ``coordinates`` text to the ``parts`` array.

    Unknown types and text that does not parse give null. Each branch parses
    the text once and binds the result (see ``bind_sql``).
    """
    k, c = f"`{kind}`", f"`{coordinates}`"

    def parsed(schema: str, name: str, body: str) -> str:
        return f"transform(array(from_json({c}, '{schema}')), {name} -> IF({name} IS NULL, NULL, {body}))[0]"

    expr = f"""
    CASE {k}
      WHEN 'Point' THEN {parsed('array<double>', 'pt_', f"array(array(array({_vertex('pt_')})))")}
      WHEN 'LineString' THEN {parsed('array<array<double>>', 'ln_',
                                     f"array(array(transform(ln_, v -> {_vertex('v')})))")}
      WHEN 'MultiLineString' THEN {parsed('array<array<array<double>>>', 'ml_',
                                          f"transform(ml_, l -> array(transform(l, v -> {_vertex('v')})))")}
      WHEN 'Polygon' THEN {parsed('array<array<array<double>>>', 'pg_',
                                  f"array(transform(pg_, r -> transform(r, v -> {_vertex('v')})))")}
      WHEN 'MultiPolygon' THEN {parsed('array<array<array<array<double>>>>', 'mp_',
                                       f"transform(mp_, p -> transform(p, r -> transform(r, v -> {_vertex('v')})))")}
    END"""
    return F.expr(expr)


def _ring_moments_sql(ring: str, ox: str, oy: str) -> str:
    """Signed area and first moments of a ring about the origin (ox, oy).

    The ring is treated as closed whether or not its last vertex repeats the
    first. Returns ``struct<a, mx, my>``; the centroid is ``(mx / a, my / a)``
    relative to the origin.
    """
    nxt = f"concat(slice({ring}, 2, greatest(size({ring}) - 1, 0)), slice({ring}, 1, 1))"
    return f"""
    IF(size({ring}) < 3, named_struct('a', 0D, 'mx', 0D, 'my', 0D),
      aggregate(
        zip_with({ring}, {nxt}, (p, q) -> named_struct(
            'c', (p.x - {ox}) * (q.y - {oy}) - (q.x - {ox}) * (p.y - {oy}),
            'sx', (p.x - {ox}) + (q.x - {ox}),
            'sy', (p.y - {oy}) + (q.y - {oy}))),
        named_struct('a', 0D, 'mx', 0D, 'my', 0D),
        (acc, e) -> named_struct('a', acc.a + e.c / 2D,
                                 'mx', acc.mx + e.sx * e.c / 6D,
                                 'my', acc.my + e.sy * e.c / 6D)))"""


def area_centroid_sql(parts: str) -> str:
    """SQL for ``struct<area, cx, cy>`` of a polygonal ``parts`` column.

    Shells count positive and holes negative whatever their winding. Moments
    are taken about the first vertex to keep precision on small shapes. A
    zero-area geometry gives a null centroid.
    """
    ox = f"{parts}[0][0][0].x"
    oy = f"{parts}[0][0][0].y"
    rings = (
        f"flatten(transform({parts}, part -> transform(part, (ring, i) -> "
        f"named_struct('hole', i > 0, 'm', {_ring_moments_sql('ring', ox, oy)}))))"
    )
    total = f"""aggregate({rings}, named_struct('a', 0D, 'mx', 0D, 'my', 0D),
        (acc, r) -> named_struct(
          'a', acc.a + abs(r.m.a) * IF(r.hole, -1D, 1D),
          'mx', acc.mx + r.m.mx * signum(r.m.a) * IF(r.hole, -1D, 1D),
          'my', acc.my + r.m.my * signum(r.m.a) * IF(r.hole, -1D, 1D)))"""
    return f"""
    IF({parts} IS NULL OR size({parts}) = 0 OR size({parts}[0]) = 0 OR size({parts}[0][0]) = 0, NULL,
      aggregate(array({total}), CAST(NULL AS STRUCT<area: DOUBLE, cx: DOUBLE, cy: DOUBLE>),
        (acc, t) -> named_struct('area', t.a,
                                 'cx', IF(t.a = 0D, NULL, {ox} + t.mx / t.a),
                                 'cy', IF(t.a = 0D, NULL, {oy} + t.my / t.a))))"""


def bind_sql(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` inside ``body``.

    Catalyst may inline a projected column into every place that reads it;
    inside per-vertex lambdas that repeats the whole projection per vertex.
    Binding it as the element of a one-element array keeps it to one
    evaluation per row.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def area_centroid(parts: str) -> Column:
    """Planar area and area-weighted centroid of a polygon column."""
    return F.expr(bind_sql(f"`{parts}`", "geom_", area_centroid_sql("geom_")))


def bbox(parts: str) -> Column:
    """``struct<xmin, xmax, ymin, ymax>`` over all vertices; null if none."""
    v = "verts_"
    body = (
        f"IF(size({v}) = 0, NULL, named_struct("
        f"'xmin', array_min(transform({v}, p -> p.x)), 'xmax', array_max(transform({v}, p -> p.x)),"
        f"'ymin', array_min(transform({v}, p -> p.y)), 'ymax', array_max(transform({v}, p -> p.y))))"
    )
    flat = f"filter(flatten(flatten(`{parts}`)), p -> p.x IS NOT NULL AND p.y IS NOT NULL)"
    return F.expr(bind_sql(flat, v, body))


def _ring_test_sql(ring: str, px: str, py: str) -> str:
    """``struct<odd, on>``: odd crossing parity of a ray to +x, and on-boundary."""
    nxt = f"concat(slice({ring}, 2, greatest(size({ring}) - 1, 0)), slice({ring}, 1, 1))"
    return f"""
    aggregate(zip_with({ring}, {nxt}, (a, b) -> named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y)),
      named_struct('odd', false, 'on', false),
      (acc, e) -> named_struct(
        'odd', acc.odd != coalesce(((e.ay > {py}) != (e.by > {py}))
               AND ({px} < (e.bx - e.ax) * ({py} - e.ay) / (e.by - e.ay) + e.ax), false),
        'on', acc.on OR (
               (e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax) = 0D
               AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
               AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))))"""


def contains_point_sql(parts: str, px: str, py: str) -> str:
    """SQL boolean: the point is strictly inside some part's shell and in none of
    its holes; a point on any ring boundary is outside."""
    shell = _ring_test_sql("part[0]", px, py)
    hole = _ring_test_sql("h", px, py)
    return f"""
    coalesce(exists({parts}, part -> size(part) > 0
        AND {shell}.odd AND NOT {shell}.on
        AND forall(slice(part, 2, greatest(size(part) - 1, 0)),
                   h -> NOT {hole}.odd AND NOT {hole}.on)), false)"""


def contains_point(parts: str, px: str, py: str) -> Column:
    """Strict point-in-polygon test of columns ``px``, ``py`` against ``parts``."""
    return F.expr(contains_point_sql(f"`{parts}`", f"`{px}`", f"`{py}`"))


def line_length(vertices: str) -> Column:
    """Summed segment lengths of an open polyline ``array<struct<x,y>>``."""
    v = f"`{vertices}`"
    return F.expr(
        f"IF(size({v}) < 2, 0D, aggregate(zip_with(slice({v}, 1, size({v}) - 1), slice({v}, 2, size({v}) - 1),"
        f" (a, b) -> hypot(b.x - a.x, b.y - a.y)), 0D, (s, d) -> s + d))"
    )


def linestring_wkt(vertices: str) -> Column:
    """WKT ``LINESTRING (x y, ...)`` of a polyline."""
    v = f"`{vertices}`"
    return F.expr(
        f"concat('LINESTRING (', array_join(transform({v}, p -> concat(cast(p.x AS STRING), ' ',"
        f" cast(p.y AS STRING))), ', '), ')')"
    )
