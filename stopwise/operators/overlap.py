"""Which lines and polygons reach into which polygons, decided exactly on their edges.

A feature belongs to a polygon if some point of it lies strictly inside; touching the edge is not enough. Pairs are
found by bounding box, and edges that meet by grid cell, so work follows the length of the shared outline and not
the product of both sizes. Three kinds of points then decide:

* Where edges of a pair meet, each is split there. A piece runs inside, outside or along the other's outline, so one point in
  its middle tells where it is. Pieces that run along are left out, whatever rounding says about them.
* A ring or line that meets no edge of the other lies on one side of it: one vertex decides.
* Areas whose outlines coincide have no such point. Each part of an area therefore also gives a point of its interior.

Polygons are compared both ways, so a feature around a whole polygon is found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.geometry import bbox, bind_sql, contains_point
from stopwise.session import materialize

# Coordinates closer than this, in their own unit, are the same place (a ten-thousandth of a millimetre in degrees).
TOLERANCE = 1e-12


def _levels(df: DataFrame, box: str) -> DataFrame:
    """Adds ``_own``, the level of the grid on which a box covers at most 2 x 2 cells; cells of level L are 2**L wide."""
    size = F.greatest(F.col(box)["xmax"] - F.col(box)["xmin"], F.col(box)["ymax"] - F.col(box)["ymin"])
    return df.where(F.col(box)["xmin"].isNotNull()).withColumn("_own", F.ceil(F.log2(F.greatest(size, F.lit(1e-9)))).cast("int"))


def box_pairs(left: DataFrame, right: DataFrame, left_box: str, right_box: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """All pairs whose boxes meet, each once, among rows that agree in ``keys``.

    Every box lies on its own grid level and on the coarser levels that the other side uses; a pair meets on the
    coarser of its two levels. Other column names must differ.
    """
    left, right = _levels(left, left_box), _levels(right, right_box)
    used = [[r[0] for r in df.select("_own").distinct().collect()] for df in (left, right)]

    def cells(df: DataFrame, box: str, others: list[int], name: str) -> DataFrame:
        coarser = F.filter(F.array(*[F.lit(v) for v in others]).cast("array<int>"), lambda v: v > F.col("_own"))
        b, size = F.col(box), F.pow(F.lit(2.0), F.col("_level"))
        return (
            df.withColumn("_level", F.explode(F.concat(F.array("_own"), coarser)))
            .withColumn("_x", F.explode(F.sequence(F.floor(b["xmin"] / size), F.floor(b["xmax"] / size))))
            .withColumn("_y", F.explode(F.sequence(F.floor(b["ymin"] / size), F.floor(b["ymax"] / size))))
            .withColumnRenamed("_own", name)
        )

    a, b, size = F.col(left_box), F.col(right_box), F.pow(F.lit(2.0), F.col("_level"))
    both = cells(left, left_box, used[1], "_left").join(cells(right, right_box, used[0], "_right"), ["_level", "_x", "_y", *keys])
    x, y = F.greatest(a["xmin"], b["xmin"]), F.greatest(a["ymin"], b["ymin"])
    meet = (x <= F.least(a["xmax"], b["xmax"])) & (y <= F.least(a["ymax"], b["ymax"]))
    once = (F.col("_level") == F.greatest("_left", "_right")) & (F.floor(x / size) == F.col("_x")) & (F.floor(y / size) == F.col("_y"))
    return both.where(meet & once).drop("_level", "_x", "_y", "_left", "_right")


def _rings(shapes: DataFrame, key: str) -> DataFrame:
    """One row per ring or line: ``key``, ``ring`` (part and number) and its ``vertices``; rings of areas are closed."""
    rings = shapes.select(key, "is_area", F.posexplode("parts").alias("_part", "_rings")).select(
        key, "is_area", "_part", F.posexplode("_rings").alias("_number", "vertices"))
    whole = F.filter("vertices", lambda v: v["x"].isNotNull() & v["y"].isNotNull())
    closed = F.when(F.col("is_area"), F.concat("vertices", F.slice("vertices", 1, 1))).otherwise(F.col("vertices"))
    return rings.withColumn("vertices", whole).where(F.size("vertices") > 0).select(
        key, F.struct("_part", "_number").alias("ring"), closed.alias("vertices"))


def _edges(shapes: DataFrame, key: str, name: str) -> DataFrame:
    """One row per edge: ``key``, ``{name}_ring``, ``name`` (number and end points) and ``{name}_box``."""
    pairs = F.expr(
        "filter(transform(sequence(0, greatest(size(vertices) - 2, 0)), i -> named_struct('i', i, 'x1', vertices[i].x,"
        " 'y1', vertices[i].y, 'x2', get(vertices, i + 1).x, 'y2', get(vertices, i + 1).y)), e -> e.x1 != e.x2 OR e.y1 != e.y2)")
    edges = _rings(shapes, key).select(key, F.col("ring").alias(f"{name}_ring"), F.explode(pairs).alias(name))
    e = F.col(name)
    box = F.struct(F.least(e["x1"], e["x2"]).alias("xmin"), F.greatest(e["x1"], e["x2"]).alias("xmax"),
                   F.least(e["y1"], e["y2"]).alias("ymin"), F.greatest(e["y1"], e["y2"]).alias("ymax"))
    return edges.withColumn(f"{name}_box", box)


def _range_on(edge: str, other: str) -> tuple[Column, Column, Column, Column]:
    """Where the line of ``other`` crosses ``edge``; where its end points lie along it; whether both lie on its line."""
    e, o = F.col(edge), F.col(other)
    dx, dy, ox, oy = e["x2"] - e["x1"], e["y2"] - e["y1"], o["x2"] - o["x1"], o["y2"] - o["y1"]
    square = dx * dx + dy * dy
    ends = [(o[f"x{i}"] - e["x1"], o[f"y{i}"] - e["y1"]) for i in (1, 2)]
    first, second = [(x * dx + y * dy) / square for x, y in ends]
    on_line = [F.abs(x * dy - y * dx) <= F.lit(TOLERANCE) * F.sqrt(square) for x, y in ends]
    crossing = F.try_divide(ends[0][0] * oy - ends[0][1] * ox, dx * oy - dy * ox)
    return crossing, F.least(first, second), F.greatest(first, second), on_line[0] & on_line[1]


def contacts(pairs: DataFrame) -> DataFrame:
    """Pairs of edges ``a`` and ``b`` that meet, with the stretch of each that does: ``on_a`` and ``on_b`` (start, end, along)."""
    at_a, low_a, high_a, b_on_a = _range_on("a", "b")
    at_b, low_b, high_b, a_on_b = _range_on("b", "a")
    along = b_on_a | a_on_b

    def stretch(edge: str, at: Column, low: Column, high: Column) -> tuple[Column, Column]:
        e = F.col(edge)
        near = F.lit(TOLERANCE) / F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
        start, end = F.when(along, low).otherwise(at), F.when(along, high).otherwise(at)
        found = F.struct(F.greatest(start, F.lit(0.0)).alias("start"), F.least(end, F.lit(1.0)).alias("end"), along.alias("along"))
        return found, (start <= 1.0 + near) & (end >= -near)

    on_a, meets_a = stretch("a", at_a, low_a, high_a)
    on_b, meets_b = stretch("b", at_b, low_b, high_b)
    return pairs.where(meets_a & meets_b).withColumns({"on_a": on_a, "on_b": on_b})


def piece_points(met: DataFrame, keys: list[str], edge: str, ring: str, stretch: str) -> DataFrame:
    """``keys`` and ``px``, ``py``: the middle of every piece of ``edge`` between two contacts that does not run along one."""
    s, e = F.col(stretch), F.col(edge)
    end = F.struct(s["end"].alias("t"), F.lit(None).cast("double").alias("reach"))
    ends = F.array(
        F.struct(F.lit(0.0).alias("t"), F.lit(None).cast("double").alias("reach")),
        F.struct(s["start"].alias("t"), F.when(s["along"], s["end"]).alias("reach")), end,
        F.struct(F.lit(1.0).alias("t"), F.lit(None).cast("double").alias("reach")),
    )
    order = Window.partitionBy(*keys, ring, edge).orderBy("_t.t")
    near = F.lit(10 * TOLERANCE) / F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
    split = met.select(*keys, ring, edge, F.explode(ends).alias("_t")).withColumns({
        "_next": F.lead("_t.t").over(order),
        "_reach": F.max("_t.reach").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    free = (F.col("_next") - F.col("_t.t") > near) & (F.col("_reach").isNull() | (F.col("_reach") < F.col("_next") - near))
    middle = (F.col("_t.t") + F.col("_next")) / 2
    return split.where(free).select(
        *keys, (e["x1"] + middle * (e["x2"] - e["x1"])).alias("px"), (e["y1"] + middle * (e["y2"] - e["y1"])).alias("py"))


def interior_points(shapes: DataFrame, key: str) -> DataFrame:
    """``key`` and a point strictly inside each part: midway between the two lowest vertex levels, in the first gap there."""
    edges = (
        "flatten(transform(part_, r -> zip_with(r, concat(slice(r, 2, greatest(size(r) - 1, 0)), slice(r, 1, 1)),"
        " (p, q) -> named_struct('p', p, 'q', q))))")
    levels = "array_sort(array_distinct(flatten(transform(part_, r -> transform(r, v -> v.y)))))"
    crossings = (
        "array_sort(transform(filter(edges_, e -> (e.p.y > y_) != (e.q.y > y_)),"
        " e -> e.p.x + (e.q.x - e.p.x) * (y_ - e.p.y) / (e.q.y - e.p.y)))")
    point = bind_sql(levels, "levels_", bind_sql(
        "(get(levels_, 0) + get(levels_, 1)) / 2", "y_", bind_sql(edges, "edges_", bind_sql(
            crossings, "xs_", "named_struct('x', (get(xs_, 0) + get(xs_, 1)) / 2, 'y', y_)"))))
    parts = shapes.where("is_area").select(key, F.explode("parts").alias("part_"))
    return parts.select(key, F.expr(point).alias("_p")).select(key, F.col("_p.x").alias("px"), F.col("_p.y").alias("py"))


def interior_overlaps(features: DataFrame, polygons: DataFrame, key: str, polygon_key: str) -> DataFrame:
    """Distinct pairs of ``key`` and ``polygon_key`` where part of the feature lies strictly inside the polygon.

    Both tables have ``parts``; ``features`` also has ``is_area``, true for polygons and false for lines. Shapes without
    vertices are in no pair, and a line of one vertex counts as that point.
    """
    shapes = materialize(features.select(key, "is_area", "parts").withColumn("_box", bbox("parts")))
    masks = materialize(polygons.select(polygon_key, F.lit(True).alias("is_area"), "parts").withColumn("_mask_box", bbox("parts")))
    pairs = materialize(box_pairs(shapes.select(key, "is_area", "_box"), masks.select(polygon_key, "_mask_box"), "_box", "_mask_box")
                        .select(key, polygon_key, "is_area").distinct())
    keys = [key, polygon_key]
    near = shapes.join(pairs.select(key).distinct(), key, "left_semi")
    met = materialize(contacts(box_pairs(
        _edges(near, key, "a").join(pairs.select(*keys), key), _edges(masks, polygon_key, "b"), "a_box", "b_box", (polygon_key,)
    ).select(*keys, "a_ring", "a", "b_ring", "b")))

    def free_vertices(df: DataFrame, own: str, ring: str, among: DataFrame) -> DataFrame:
        """A vertex of every ring that meets no edge of the other shape."""
        start = F.col("vertices")[0]
        rings = _rings(df, own).select(own, F.col("ring").alias(ring), start["x"].alias("px"), start["y"].alias("py"))
        return rings.join(among.select(*keys), own).join(met.select(*keys, ring).distinct(), [*keys, ring], "left_anti").select(*keys, "px", "py")

    areas = pairs.where("is_area")
    in_mask = (
        piece_points(met, keys, "a", "a_ring", "on_a")
        .unionByName(free_vertices(near, key, "a_ring", pairs))
        .unionByName(interior_points(near, key).join(areas.select(*keys), key).select(*keys, "px", "py"))
    )
    in_shape = (
        piece_points(met.join(areas.select(*keys), keys, "left_semi"), keys, "b", "b_ring", "on_b")
        .unionByName(free_vertices(masks, polygon_key, "b_ring", areas))
    )
    inside = contains_point("parts", "px", "py")
    found = in_mask.join(masks.select(polygon_key, "parts"), polygon_key).where(inside).select(*keys)
    around = in_shape.join(near.select(key, "parts"), key).where(inside).select(*keys)
    return found.unionByName(around).distinct()
