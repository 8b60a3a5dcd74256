"""Polygon clipping by trapezoid decomposition, as Spark SQL expressions.

The area and centroid of ``P ∩ M`` (a subject polygon P cut by a mask M) are
additive moments, so no intersection polygon has to be built. Each directed
mask edge e spans a trapezoid T_e between the edge and a horizontal base line
below the region of interest. For every point p above the base line,

    1_M(p) = Σ_e s_e · 1_{T_e}(p),   s_e = ±1,

the sign saying whether the edge runs along the top (+) or the bottom (-) of
the mask, which follows from its x direction and its ring's orientation. The
moments of P ∩ M are therefore the signed sum of the moments of P ∩ T_e, and
each T_e is convex, so P ∩ T_e is one Sutherland-Hodgman pass per side
(Sutherland and Hodgman, 1974) even when P is concave. Any number of
non-overlapping mask polygons, concave shells and holes are handled.

All of it is plain column SQL over ``array<struct<x,y>>`` rings, evaluated in
the JVM; no Python runs per row.
"""

from __future__ import annotations


def next_ring_sql(ring: str) -> str:
    """The ring rotated by one vertex, so ``zip_with`` pairs each edge."""
    return f"concat(slice({ring}, 2, greatest(size({ring}) - 1, 0)), slice({ring}, 1, 1))"


def open_ring_sql(ring: str) -> str:
    """Drop a repeated closing vertex."""
    return (
        f"IF(size({ring}) > 1 AND {ring}[0].x = element_at({ring}, -1).x "
        f"AND {ring}[0].y = element_at({ring}, -1).y, slice({ring}, 1, size({ring}) - 1), {ring})"
    )


def clip_half_plane_sql(ring: str, a: str, b: str, c: str) -> str:
    """Sutherland-Hodgman pass keeping the part of ``ring`` with a·x + b·y <= c."""
    fp = f"(({a}) * p.x + ({b}) * p.y - ({c}))"
    fq = f"(({a}) * q.x + ({b}) * q.y - ({c}))"
    cut = (
        f"named_struct('x', p.x + (q.x - p.x) * {fp} / ({fp} - {fq}), "
        f"'y', p.y + (q.y - p.y) * {fp} / ({fp} - {fq}))"
    )
    empty = "CAST(array() AS ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>)"
    return f"""
    IF(size({ring}) < 3, {empty}, flatten(zip_with({ring}, {next_ring_sql(ring)}, (p, q) ->
      CASE WHEN {fq} <= 0D THEN IF({fp} > 0D, array({cut}, q), array(q))
           WHEN {fp} <= 0D THEN array({cut})
           ELSE {empty} END)))"""


def ring_moments_sql(ring: str) -> str:
    """``struct<a, mx, my>``: signed area and first moments about the origin."""
    return f"""
    IF(size({ring}) < 3, named_struct('a', 0D, 'mx', 0D, 'my', 0D),
      aggregate(
        zip_with({ring}, {next_ring_sql(ring)}, (p, q) -> named_struct(
            'c', p.x * q.y - q.x * p.y, 'sx', p.x + q.x, 'sy', p.y + q.y)),
        named_struct('a', 0D, 'mx', 0D, 'my', 0D),
        (acc, e) -> named_struct('a', acc.a + e.c / 2D,
                                 'mx', acc.mx + e.sx * e.c / 6D,
                                 'my', acc.my + e.sy * e.c / 6D)))"""
