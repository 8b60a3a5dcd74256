"""Exact distributed spatial joins on planar coordinates.

Spark has no spatial index, and a bare distance condition plans as a nested
loop join. Every join here is an equi-join on grid-cell keys followed by an
exact test, so Catalyst plans a shuffle (or, once adaptive execution has
measured a small side, a broadcast) hash join and the work per key is bounded
by the data's density, not by its size.

* ``neighbour_pairs``: all pairs whose cells touch (the 3 x 3 block); it is
  complete for every pair closer than the cell size.
* ``within_polygon64``: the exact radius rule.
* ``nearest_k``: exact k nearest neighbours at any distance. Rows meet in
  blocks of close targets; boxes around the targets show which blocks a row
  has to visit, so far-off rows cost no more than others.
* ``polygon_point_pairs``: point-in-polygon candidates from a multi-level grid,
  where each polygon is stored at the level whose cell covers it in at most
  2 x 2 cells, so huge and tiny polygons both cost a few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stopwise.operators.boxes import closest, curve_order, wrap
from stopwise.operators.paths import z_order
from stopwise.session import materialize

# Half the angle of one side of the 64-sided buffer polygon (16 per quadrant).
POLYGON64_STEP = math.pi / 32.0

# Rows of either side that meet in one task of a nearest search, and how finely the right side is outlined for it.
BLOCK_ROWS = 32_768
OUTLINE_ROWS = 256
OUTLINE_BOXES = 32_768
POINTS_AT_ONCE = 8_192

_BLOCK = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def within_polygon64(dx: Column, dy: Column, radius: float) -> Column:
    """Strictly inside the regular 64-gon of circumradius ``radius`` with a
    vertex at angle 0, centred at the origin of (dx, dy).

    With s = pi/32 and theta = atan2(dy, dx), the test is
    d cos(theta - (floor(theta/s) + 0.5) s) < r cos(s/2); d = 0 is inside.
    """
    s = POLYGON64_STEP
    theta = F.atan2(dy, dx)
    d = F.hypot(dx, dy)
    mid = (F.floor(theta / s) + 0.5) * s
    return d * F.cos(theta - mid) < radius * math.cos(s / 2.0)


def with_cell(df: DataFrame, x: str, y: str, cell: float, prefix: str = "_c") -> DataFrame:
    return df.withColumns({
        f"{prefix}x": F.floor(F.col(x) / F.lit(float(cell))),
        f"{prefix}y": F.floor(F.col(y) / F.lit(float(cell))),
    })


def neighbour_pairs(
    left: DataFrame,
    right: DataFrame,
    cell: float,
    left_xy: tuple[str, str],
    right_xy: tuple[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pairs of left and right rows in touching grid cells of size ``cell``.

    The right side is replicated to its 3 x 3 neighbourhood and joined on the
    cell (and on any extra equality ``keys`` present on both sides); each pair
    appears once. Adds ``_dx``, ``_dy`` (right minus left) and ``_d``.
    Column names other than ``keys`` must differ between the two sides.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    lc = with_cell(left.filter(F.col(lx).isNotNull() & F.col(ly).isNotNull()), lx, ly, cell, "_l")
    shifts = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _BLOCK])
    rc = (
        with_cell(right.filter(F.col(rx).isNotNull() & F.col(ry).isNotNull()), rx, ry, cell, "_r")
        .withColumn("_s", F.explode(shifts))
        .withColumn("_lx", F.col("_rx") + F.col("_s.a"))
        .withColumn("_ly", F.col("_ry") + F.col("_s.b"))
        .drop("_s", "_rx", "_ry")
    )
    joined = lc.join(rc, ["_lx", "_ly", *keys], "inner").drop("_lx", "_ly")
    return joined.withColumns({
        "_dx": F.col(rx) - F.col(lx),
        "_dy": F.col(ry) - F.col(ly),
    }).withColumn("_d", F.hypot("_dx", "_dy"))


def _located(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows with finite coordinates."""
    return df.filter((F.abs(F.col(x)) < float("inf")) & (F.abs(F.col(y)) < float("inf")))


def _chunked(left: DataFrame, right: DataFrame, part: list[str], chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_chunk``: the left rows of a part are dealt to chunks, and each chunk gets the part's right rows."""
    sizes = left.groupBy(*part).count().collect()
    chunks = F.broadcast(left.sparkSession.createDataFrame(
        [(*r[:-1], math.ceil(r[-1] / chunk_rows)) for r in sizes], ", ".join(f"{c} int" for c in [*part, "_chunks"])))
    dealt = left.join(chunks, part).withColumn("_chunk", F.pmod(F.xxhash64(*left.columns), "_chunks").cast("int"))
    copied = right.join(chunks, part).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    return dealt.drop("_chunks"), copied.drop("_chunks")


def _to_blocks(left: DataFrame, left_xy: tuple[str, str], right: DataFrame, right_xy: tuple[str, str], k: int,
               farthest: float) -> DataFrame:
    """Each left row once for every block of right rows (``_block``) that can hold one of its ``k`` nearest.

    The right side is outlined by boxes of a few hundred rows or more, at most about ``OUTLINE_BOXES`` in all.
    """
    rx, ry = (F.col(c) for c in right_xy)
    in_block = Window.partitionBy("_kind", "_block").orderBy("_z", *right_xy)
    rows = max(OUTLINE_ROWS, k, math.ceil(right.count() / OUTLINE_BOXES))
    boxes = right.withColumn("_piece", F.floor((F.row_number().over(in_block) - 1) / rows)).groupBy("_kind", "_block", "_piece").agg(
        F.min(rx), F.max(rx), F.min(ry), F.max(ry), F.count(F.lit(1))).drop("_piece").collect()
    outlines = {}
    for kind in {b[0] for b in boxes}:
        block, *bounds, n = (np.array(c) for c in zip(*[b[1:] for b in boxes if b[0] == kind]))
        order = curve_order(bounds[0] + bounds[1], bounds[2] + bounds[3])
        outlines[kind] = block[order], wrap(*(v[order].astype(float) for v in bounds), n[order])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, kinds = (batch.column(c).to_numpy(zero_copy_only=False) for c in (*left_xy, "_kind"))
            for kind in np.unique(kinds):
                at = np.flatnonzero(kinds == kind)
                blocks, levels = outlines[kind]
                row, box = closest(levels, x[at], y[at], k, farthest)
                row, block = np.unique(np.stack([at[row], blocks[box]]), axis=1)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(block, pa.int32())],
                                                 names=[*batch.schema.names, "_block"])

    return left.mapInArrow(place, StructType([*left.schema.fields, StructField("_block", IntegerType())]))


def nearest_k(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    right_order: Sequence[str],
    k: int = 1,
    left_xy: tuple[str, str] = ("x", "y"),
    right_xy: tuple[str, str] = ("rx", "ry"),
    keys: Sequence[str] = (),
    ties: bool = False,
    max_distance: float | None = None,
    start_cell: float | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Exact k nearest right rows for every left row, at any distance.

    Ties are broken by ``right_order`` (ascending); with ``ties=True`` every
    right row at the minimum distance is returned instead (k is ignored). With
    ``max_distance``, only right rows at most that far count. Rows are
    matched only within equal ``keys``, of which there are few. Returns the left and right columns plus
    ``distance`` and ``rank`` (1 = nearest); left rows with no match are absent.

    The right side is cut into blocks of at most about ``block_rows`` close rows (close by cells of size ``start_cell``,
    by default as small as possible). Boxes around parts of the blocks show which blocks can hold a left row's
    nearest: mostly one, also for rows far from everything. Left rows go to these blocks, at most about ``block_rows``
    to a task, and meet only the right rows that can be among their nearest.
    """
    (lx, ly), (rx, ry), keys = left_xy, right_xy, list(keys)
    k = 1 if ties else k
    right = _located(right, rx, ry)
    kinds = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(rx), F.max(rx), F.min(ry), F.max(ry)).collect()
    kinds = [r for r in kinds if r["_n"] and None not in r[: len(keys)]]
    if not kinds:
        return _empty_result(left, right, left_key)
    kind = F.coalesce(*[F.when(reduce(and_, [F.col(c) == F.lit(r[c]) for c in keys], F.lit(True)), F.lit(i)) for i, r in enumerate(kinds)])
    left = _located(left, lx, ly).withColumn("_kind", kind).filter("_kind IS NOT NULL")
    right = right.withColumn("_kind", kind).filter("_kind IS NOT NULL")
    blocks = math.ceil(sum(r["_n"] for r in kinds) / block_rows)
    if blocks == 1:
        left, right = (df.withColumn("_block", F.lit(0)) for df in (left, right))
    else:  # stored, because the sampled bounds may differ when the plan runs again
        x0, x1, y0, y1 = (f(r[i] for r in kinds) for f, i in ((min, -4), (max, -3), (min, -2), (max, -1)))
        side = 65535.0 * max(start_cell or 0.0, max(x1 - x0, y1 - y0, 1e-9) / 65535.0)
        right = right.withColumn("_z", z_order(F.col(rx), F.col(ry), (x0, x0 + side), (y0, y0 + side)))
        right = materialize(right.repartitionByRange(blocks, "_kind", "_z", rx, ry).withColumn("_block", F.spark_partition_id()))
        left = materialize(_to_blocks(left, left_xy, right, right_xy, k, math.inf if max_distance is None else max_distance))
        right = right.drop("_z")
    part = ["_kind", "_block"]
    own, other = left.columns, [c for c in right.columns if c not in [*keys, *part]]
    schema = StructType([*left.schema.fields, *[right.schema[c] for c in other]])
    dealt, copied = _chunked(left, right, part, block_rows)
    farthest = math.inf if max_distance is None else float(max_distance)

    def meet(points: pa.Table, targets: pa.Table) -> pa.Table:
        first = [] if ties else [(c, "ascending") for c in right_order]
        targets = targets.take(pc.sort_indices(targets, [(rx, "ascending"), (ry, "ascending"), *first], null_placement="at_start"))
        tx, ty = (targets[c].to_numpy().astype(float) for c in right_xy)
        useful = np.ones(len(tx), bool)
        if not ties:  # only the first k rows of a place can be chosen
            useful[k:] = (tx[k:] != tx[:-k]) | (ty[k:] != ty[:-k])
        useful = np.flatnonzero(useful)
        useful = useful[curve_order(tx[useful], ty[useful])]
        tx, ty = tx[useful], ty[useful]
        levels = wrap(tx, tx, ty, ty, np.ones(len(tx), np.int64)) if len(tx) else []
        x, y = (points[c].to_numpy().astype(float) for c in left_xy)
        found = [(np.zeros(0, np.int64),) * 2]
        for start in range(0, len(x) if levels else 0, POINTS_AT_ONCE):
            point, item = closest(levels, x[start:start + POINTS_AT_ONCE], y[start:start + POINTS_AT_ONCE], k, farthest)
            found.append((point + start, useful[item]))
        point, item = (pa.array(np.concatenate(c)) for c in zip(*found))
        columns = [*points.select(own).take(point).columns, *targets.select(other).take(item).columns]
        return pa.table(columns, names=[*own, *other])

    group = [*part, "_chunk"]
    pairs = dealt.groupBy(*group).cogroup(copied.groupBy(*group)).applyInArrow(meet, schema).drop(*part)
    pairs = pairs.withColumn("distance", F.hypot(F.col(rx) - F.col(lx), F.col(ry) - F.col(ly)))
    if max_distance is not None:
        pairs = pairs.filter(F.col("distance") <= F.lit(farthest))
    row = Window.partitionBy(*left_key, *keys)
    if ties:
        nearest = pairs.withColumn("_least", F.min("distance").over(row)).filter("distance = _least").drop("_least")
        return nearest.withColumn("rank", F.lit(1))
    return pairs.withColumn("rank", F.row_number().over(row.orderBy("distance", *right_order))).filter(F.col("rank") <= k)


def _empty_like(left: DataFrame, right: DataFrame) -> DataFrame:
    """No rows, with the columns of both sides."""
    out = left.limit(0)
    for field in right.schema.fields:
        if field.name not in left.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


def _empty_result(left: DataFrame, right: DataFrame, left_key: Sequence[str]) -> DataFrame:
    return _empty_like(left, right).withColumns(
        {"distance": F.lit(None).cast("double"), "rank": F.lit(None).cast("int")})


def polygon_levels(polys: DataFrame, box: str = "bbox") -> DataFrame:
    """Store each polygon in the grid level whose cell covers its bounding box
    in at most 2 x 2 cells: level L has cells of size 2^L (L may be negative).
    Adds ``_lvl``, ``_px``, ``_py`` (one row per covered cell)."""
    b = F.col(box)
    size = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"])
    lvl = F.greatest(F.ceil(F.log2(F.greatest(size, F.lit(1e-12)))), F.lit(-40)).cast("int")
    cs = F.pow(F.lit(2.0), F.col("_lvl"))
    with_lvl = polys.filter(b.isNotNull() & b["xmin"].isNotNull()).withColumn("_lvl", lvl)
    return (
        with_lvl
        .withColumn("_px", F.explode(F.sequence(F.floor(b["xmin"] / cs), F.floor(b["xmax"] / cs))))
        .withColumn("_py", F.explode(F.sequence(F.floor(b["ymin"] / cs), F.floor(b["ymax"] / cs))))
    )


def polygon_point_pairs(
    points: DataFrame,
    polys: DataFrame,
    point_xy: tuple[str, str],
    parts: str = "parts",
    box: str = "bbox",
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Every (point, polygon) pair with the point strictly inside the polygon.

    Polygons go to their multi-level grid cells (``polygon_levels``); each
    point is replicated once per level in use (a short list read from the
    polygon table) and joined on (level, cell), then tested exactly.
    Column names must differ between the two sides.
    """
    from stopwise.functions.geometry import contains_point_sql

    px, py = point_xy
    cells = polygon_levels(polys, box)
    if levels is None:
        levels = sorted(r[0] for r in cells.select("_lvl").distinct().collect())
    if not levels:
        return _empty_like(points, polys)
    lv = F.explode(F.array(*[F.lit(int(v)) for v in levels]))
    pts = (
        points.filter(F.col(px).isNotNull() & F.col(py).isNotNull()
                      & ~F.isnan(px) & ~F.isnan(py))
        .withColumn("_lvl", lv)
        .withColumn("_cs", F.pow(F.lit(2.0), F.col("_lvl")))
        .withColumn("_px", F.floor(F.col(px) / F.col("_cs")))
        .withColumn("_py", F.floor(F.col(py) / F.col("_cs")))
        .drop("_cs")
    )
    pairs = pts.join(cells, ["_lvl", "_px", "_py"], "inner").drop("_lvl", "_px", "_py")
    b = F.col(box)
    cheap = (F.col(px) > b["xmin"]) & (F.col(px) < b["xmax"]) & (F.col(py) > b["ymin"]) & (F.col(py) < b["ymax"])
    return pairs.filter(cheap).filter(F.expr(contains_point_sql(f"`{parts}`", f"`{px}`", f"`{py}`")))
