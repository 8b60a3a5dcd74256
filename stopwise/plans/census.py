"""Census areas: clip to the municipal boundaries, pick high-population areas,
and audit that census points lie inside the city.

Clipping keeps only what the feature table needs from the cut shape - its
planar area and centroid - and computes both as additive moments
(``stopwise.functions.clip``). Each census ring is joined to the mask edges
whose x-range overlaps it (an equi-join on x strips), each pair is clipped
and measured in SQL, and one ``groupBy(id)`` sums the signed moments. The
work per census area is bounded by the mask edges above it, not by the size
of either table. Attributes are not apportioned: a sliver keeps its full
population, as the census extract has always done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.functions.clip import clip_half_plane_sql, open_ring_sql, ring_moments_sql
from stopwise.functions.geometry import area_centroid, bbox, parse_geometry
from stopwise.operators import spatial
from stopwise.operators.overlap import box_pairs
from stopwise.operators.stats import exact_quantiles
from stopwise.plans.cache import reuse
from stopwise.session import materialize, written
from stopwise.sources.tables import read_table

CENSUS_COLUMNS = ["a", "q", "t", "dw", "hh", "id", "pop", "name", "rgid", "rpid", "ruid", "rguid"]

# An intersection smaller than this fraction of the unclipped area is
# floating-point noise from cancelling trapezoids (a shape that only touches
# the mask); one within it of the full area is the full shape.
RELATIVE_TOLERANCE = 1e-9


def polygons(df: DataFrame, key: str) -> DataFrame:
    """Rows with a parsed ``parts`` column and its bounding box."""
    return (
        df.withColumn("parts", parse_geometry("geometry_type", "coordinates"))
        .filter(F.col("parts").isNotNull())
        .withColumn("bbox", bbox("parts"))
    )


def _rings(df: DataFrame, key: str) -> DataFrame:
    """One row per ring: ``key``, ``hole``, the open ring and its signed area."""
    parts = df.select(key, F.posexplode("parts").alias("_pi", "_part"))
    rings = parts.select(key, F.posexplode("_part").alias("_ri", "_ring"))
    return (
        rings.withColumn("ring", F.expr(open_ring_sql("_ring")))
        .filter(F.size("ring") >= 3)
        .select(key, (F.col("_ri") > 0).alias("hole"), "ring")
    )


def union_edges(edges: DataFrame) -> DataFrame:
    """The edges of the union of polygons that may overlap, in the form of ``mask_edges``.

    A sweep in strips of x: edges are cut wherever one begins, ends or crosses another. Between two cuts they have an
    order from bottom to top, and a running count says how many polygons cover each gap. An edge piece bounds the
    union if there is no polygon on one side of it.
    """
    def height(e: str, x: str) -> Column:
        return F.expr(f"{e}ya + ({x} - {e}xa) * ({e}yb - {e}ya) / ({e}xb - {e}xa)")

    width = F.lit(float(edges.agg(F.avg(F.col("xb") - F.col("xa"))).first()[0] or 1.0))
    strips = materialize(
        edges.withColumn("strip", F.explode(F.sequence(F.floor(F.col("xa") / width), F.floor(F.col("xb") / width))))
        .withColumns({"x0": F.greatest("xa", F.col("strip") * width), "x1": F.least("xb", (F.col("strip") + 1) * width)})
        .where("x0 < x1"))
    other = strips.select("strip", *[F.col(c).alias(f"o_{c}") for c in ("xa", "ya", "xb", "yb", "x0", "x1")])
    both = strips.join(other, "strip").withColumns({"low": F.greatest("x0", "o_x0"), "high": F.least("x1", "o_x1")}).where("low < high")
    gaps = both.withColumns({"first": height("", "low") - height("o_", "low"), "last": height("", "high") - height("o_", "high")})
    crossings = gaps.where("first < 0 AND last > 0").select(
        "strip", (F.col("low") + (F.col("high") - F.col("low")) * F.col("first") / (F.col("first") - F.col("last"))).alias("x"))
    cuts = strips.select("strip", F.explode(F.array("x0", "x1")).alias("x")).unionByName(crossings).distinct()
    slabs = cuts.withColumn("next", F.lead("x").over(Window.partitionBy("strip").orderBy("x"))).where("next IS NOT NULL")
    pieces = strips.join(slabs, "strip").where("x0 <= x AND next <= x1").withColumns(
        {"y": height("", "x"), "next_y": height("", "next"), "middle": height("", "(x + next) / 2")})
    upwards = Window.partitionBy("strip", "x").orderBy("middle", "s", "xa", "ya", "xb", "yb").rowsBetween(Window.unboundedPreceding, 0)
    covered = pieces.withColumn("above", F.round(-F.sum("s").over(upwards)))
    return covered.where((F.col("above") == 0) != (F.col("above") + F.col("s") == 0)).select(
        "s", F.col("x").alias("xa"), F.col("y").alias("ya"), F.col("next").alias("xb"), F.col("next_y").alias("yb"))


def mask_edges(mask: DataFrame) -> DataFrame:
    """Directed edges of the union of all mask polygons with their trapezoid sign.

    ``s`` is +1 for an edge on the top side of the mask and -1 on the bottom,
    whatever the ring's winding; vertical edges bound no trapezoid and are
    dropped. Polygons whose boxes meet may overlap and are merged first.
    """
    shapes = polygons(mask, "boundary_id").select(F.monotonically_increasing_id().alias("shape"), "parts", "bbox")
    parts = materialize(shapes.select("shape", F.posexplode("parts").alias("part", "rings")).select(
        F.struct("shape", "part").alias("part"), F.array("rings").alias("parts")).withColumn("bbox", bbox("parts")))
    pairs = box_pairs(parts.select("part", "bbox"), parts.select(F.col("part").alias("other"), F.col("bbox").alias("box")), "bbox", "box")
    near = materialize(pairs.where("part != other").select("part").distinct())
    alone = ring_edges(parts.join(near, "part", "left_anti"), "part")
    together = materialize(ring_edges(parts.join(near, "part", "left_semi"), "part"))
    return alone if near.isEmpty() else alone.unionByName(union_edges(together))


def ring_edges(shapes: DataFrame, key: str) -> DataFrame:
    """The edges of every ring of ``shapes`` as in ``mask_edges``, without regard to overlaps."""
    rings = _rings(shapes, key)
    ring_sign = F.signum(F.expr(ring_moments_sql("ring")).getField("a"))
    edges = (
        rings.withColumn("_rs", ring_sign)
        .withColumn("_e", F.explode(F.expr(
            f"zip_with(ring, concat(slice(ring, 2, size(ring) - 1), slice(ring, 1, 1)),"
            f" (p, q) -> named_struct('x1', p.x, 'y1', p.y, 'x2', q.x, 'y2', q.y))")))
        .filter(F.col("_e.x1") != F.col("_e.x2"))
    )
    hole = F.when(F.col("hole"), F.lit(-1.0)).otherwise(F.lit(1.0))
    left_first = F.col("_e.x1") < F.col("_e.x2")
    return edges.select(
        (-F.signum(F.col("_e.x2") - F.col("_e.x1")) * F.col("_rs") * hole).alias("s"),
        F.when(left_first, F.col("_e.x1")).otherwise(F.col("_e.x2")).alias("xa"),
        F.when(left_first, F.col("_e.y1")).otherwise(F.col("_e.y2")).alias("ya"),
        F.when(left_first, F.col("_e.x2")).otherwise(F.col("_e.x1")).alias("xb"),
        F.when(left_first, F.col("_e.y2")).otherwise(F.col("_e.y1")).alias("yb"),
    )


def clipped_moments(subjects: DataFrame, mask: DataFrame, key: str = "id") -> DataFrame:
    """``key``, ``clip_area``, ``clip_cx``, ``clip_cy`` of each subject cut by the mask.

    ``subjects`` carries ``key`` and ``parts``; subjects that miss the mask are
    absent. Coordinates are shifted to each subject's first vertex before
    clipping, so slivers keep their precision.
    """
    rings = _rings(subjects.select(key, "parts"), key)
    origin = subjects.select(
        key, F.col("parts")[0][0][0]["x"].alias("_ox"), F.col("parts")[0][0][0]["y"].alias("_oy"))
    local = (
        rings.join(origin, key)
        .withColumn("ring", F.transform("ring", lambda v: F.struct(
            (v["x"] - F.col("_ox")).alias("x"), (v["y"] - F.col("_oy")).alias("y"))))
        .withColumn("_sign", F.signum(F.expr(ring_moments_sql("ring")).getField("a")))
        .withColumns({
            "_xmin": F.array_min(F.transform("ring", lambda v: v["x"])),
            "_xmax": F.array_max(F.transform("ring", lambda v: v["x"])),
            "_ymin": F.array_min(F.transform("ring", lambda v: v["y"])),
        })
    )
    edges = mask_edges(mask)
    # Strips of the typical ring width: each ring meets few strips, and a
    # pair is kept only in the first strip both sides share.
    width = local.agg(F.avg(F.col("_xmax") - F.col("_xmin")).alias("w")).first()["w"]
    width = max(float(width or 0.0), 1e-6)

    def strip(c):
        return F.floor((F.col(c) if isinstance(c, str) else c) / F.lit(width))

    ring_strips = local.withColumn(
        "_strip", F.explode(F.sequence(strip(F.col("_xmin") + F.col("_ox")),
                                        strip(F.col("_xmax") + F.col("_ox")))))
    edge_strips = edges.withColumn("_strip", F.explode(F.sequence(strip("xa"), strip("xb"))))
    pairs = (
        ring_strips.join(edge_strips, "_strip")
        .filter(F.col("_strip") == F.greatest(strip(F.col("_xmin") + F.col("_ox")), strip("xa")))
        .filter((F.col("xa") - F.col("_ox") < F.col("_xmax"))
                & (F.col("xb") - F.col("_ox") > F.col("_xmin"))
                & (F.greatest("ya", "yb") - F.col("_oy") > F.col("_ymin")))
        .withColumns({
            "_xa": F.col("xa") - F.col("_ox"), "_ya": F.col("ya") - F.col("_oy"),
            "_xb": F.col("xb") - F.col("_ox"), "_yb": F.col("yb") - F.col("_oy"),
        })
    )
    # Four half-planes of the trapezoid, one staged column each.
    staged = (
        pairs.withColumn("_c1", F.expr(clip_half_plane_sql("ring", "-1D", "0D", "-_xa")))
        .withColumn("_c2", F.expr(clip_half_plane_sql("_c1", "1D", "0D", "_xb")))
        .withColumn("_c3", F.expr(clip_half_plane_sql("_c2", "0D", "-1D", "-_ymin")))
        .withColumn("_c4", F.expr(clip_half_plane_sql(
            "_c3", "-(_yb - _ya)", "(_xb - _xa)", "(_ya * (_xb - _xa) - _xa * (_yb - _ya))")))
        .withColumn("_m", F.expr(ring_moments_sql("_c4")))
    )
    weight = F.col("s") * F.col("_sign") * F.when(F.col("hole"), F.lit(-1.0)).otherwise(F.lit(1.0))
    sums = staged.groupBy(key, "_ox", "_oy").agg(
        F.sum(weight * F.col("_m.a")).alias("_a"),
        F.sum(weight * F.col("_m.mx")).alias("_mx"),
        F.sum(weight * F.col("_m.my")).alias("_my"),
    )
    return sums.select(
        key,
        F.col("_a").alias("clip_area"),
        (F.col("_ox") + F.try_divide("_mx", "_a")).alias("clip_cx"),
        (F.col("_oy") + F.try_divide("_my", "_a")).alias("clip_cy"),
    )


def clip_census(census: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Census areas cut by the union of the boundary polygons (the census table)."""
    subjects = polygons(census, "id").withColumn("_full", area_centroid("parts"))
    moments = clipped_moments(subjects.select("id", "parts"), boundaries, "id")
    tol = F.lit(RELATIVE_TOLERANCE) * F.col("_full.area")
    whole = F.abs(F.col("clip_area") - F.col("_full.area")) <= tol
    return (
        subjects.join(moments, "id")
        .filter(F.col("clip_area") > tol)
        .select(
            *CENSUS_COLUMNS,
            F.when(whole, F.col("_full.cx")).otherwise(F.col("clip_cx")).alias("centroid_long"),
            F.when(whole, F.col("_full.cy")).otherwise(F.col("clip_cy")).alias("centroid_lat"),
            F.when(whole, F.col("_full.area")).otherwise(F.col("clip_area")).alias("area_sq_m"),
        )
    )


def census_table_for(spark: SparkSession, base: str) -> DataFrame:
    """The clipped census table of ``base``, built once per session."""
    return reuse(spark, base, "census_table", lambda: materialize(clip_census(
        read_table(spark, base, "census_areas"), read_table(spark, base, "municipal_boundaries"))))


def census_table(spark: SparkSession, base: str) -> DataFrame:
    """Clip census areas to the municipal boundaries; centroid and area of the cut shape."""
    return written(census_table_for(spark, base), "census-table")


def high_population(census: DataFrame, q: float = 0.75) -> DataFrame:
    """Rows whose pop is at or above the linearly interpolated ``q`` quantile.

    The threshold is a one-row aggregate joined back to every row, so the
    filter runs where the data is.
    """
    threshold = exact_quantiles(census, "pop", [q], names=["threshold"]).select("threshold")
    return (
        census.filter(F.col("pop").isNotNull())
        .crossJoin(F.broadcast(threshold))
        .filter(F.col("pop") >= F.col("threshold"))
        .select("id", "pop", "centroid_long", "centroid_lat", "threshold")
    )


def quantile_filter(spark: SparkSession, base: str) -> DataFrame:
    """High-population census areas: pop at or above the 75th percentile."""
    return high_population(census_table_for(spark, base))


# ------------------------------------------------------------------- audits
def boundary_polygons(spark: SparkSession, base: str) -> DataFrame:
    return polygons(read_table(spark, base, "municipal_boundaries"), "boundary_id").select(
        "boundary_id", "parts", "bbox")


def raw_census_centroids(census: DataFrame) -> DataFrame:
    """Planar centroid of every raw census polygon, in degrees."""
    return polygons(census, "id").withColumn("_m", area_centroid("parts")).select(
        "id", "pop", F.col("_m.cx").alias("centroid_long"), F.col("_m.cy").alias("centroid_lat"))


def points_inside(points: DataFrame, polys: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct point ids strictly inside some polygon (a spatial semi join)."""
    pairs = spatial.polygon_point_pairs(points.select("id", x, y), polys, (x, y))
    return pairs.select("id").distinct()


def _smallest_ids(ids: DataFrame, k: int = 3) -> DataFrame:
    """One row with the ``k`` smallest ids ascending; a distributed top-k."""
    top = ids.orderBy("id").limit(k)
    return top.agg(F.sort_array(F.collect_list("id")).alias("sample_ids"))


def _check_row(points: DataFrame, inside_ids: DataFrame, name: str) -> DataFrame:
    total = points.agg(F.count(F.lit(1)).alias("total"))
    inside = inside_ids.agg(F.count(F.lit(1)).alias("inside"))
    outside_ids = points.select("id").join(inside_ids, "id", "left_anti")
    sample = _smallest_ids(outside_ids)
    row = total.crossJoin(inside).crossJoin(sample)
    return row.select(
        F.lit(name).alias("check_name"),
        "total", "inside",
        (F.col("total") - F.col("inside")).alias("outside"),
        F.try_divide(F.lit(100.0) * (F.col("total") - F.col("inside")), F.col("total")).alias("pct_outside"),
        ((F.col("total") > 0) & (F.col("total") == F.col("inside"))).alias("passed"),
        F.coalesce("sample_ids", F.array().cast("array<bigint>")).alias("sample_ids"),
    )


def containment_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many raw census centroids fall outside every municipal boundary."""
    points = raw_census_centroids(read_table(spark, base, "census_areas"))
    inside = points_inside(points, boundary_polygons(spark, base), "centroid_long", "centroid_lat")
    return _check_row(points, inside, "polygon")


def census_outside_boundary(spark: SparkSession, base: str) -> DataFrame:
    """Raw census areas whose centroid lies inside no boundary (spatial anti join)."""
    points = raw_census_centroids(read_table(spark, base, "census_areas"))
    inside = points_inside(points, boundary_polygons(spark, base), "centroid_long", "centroid_lat")
    return points.join(inside, "id", "left_anti").select("id", "pop", "centroid_long", "centroid_lat")


def boundary_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Clipped census centroids against the boundaries, by polygon and by extent."""
    points = census_table_for(spark, base).select("id", "centroid_long", "centroid_lat")
    polys = boundary_polygons(spark, base)
    by_polygon = _check_row(points, points_inside(points, polys, "centroid_long", "centroid_lat"),
                            "polygon")
    extent = polys.agg(
        F.min("bbox.xmin").alias("_x0"), F.max("bbox.xmax").alias("_x1"),
        F.min("bbox.ymin").alias("_y0"), F.max("bbox.ymax").alias("_y1"))
    in_box = (
        points.crossJoin(F.broadcast(extent))
        .filter(F.col("centroid_long").between(F.col("_x0"), F.col("_x1"))
                & F.col("centroid_lat").between(F.col("_y0"), F.col("_y1")))
        .select("id").distinct()
    )
    by_extent = _check_row(points, in_box, "extent")
    both = by_polygon.unionByName(by_extent)
    verdict = both.agg(F.bool_and("passed").alias("_all"))
    overall = by_polygon.crossJoin(verdict).select(
        F.lit("overall").alias("check_name"), "total", "inside", "outside", "pct_outside",
        (F.col("passed") & F.col("_all")).alias("passed"), "sample_ids")
    return both.unionByName(overall)
