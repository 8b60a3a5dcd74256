"""Grid joins against brute force, and the buffer and radius rules."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.operators.boxes import closest, curve_order, wrap
from stopwise.operators.spatial import nearest_k, neighbour_pairs, within_polygon64
from stopwise.operators.stats import dense_index, exact_quantiles, text_order_key


def _points(spark, rng, n, prefix, scale=1000.0, cluster=False):
    xy = rng.random((n, 2)) * scale
    if cluster:
        xy[: n // 3] = xy[: n // 3] * 0.01 + scale / 2  # a hot spot holding a third of the rows
    return spark.createDataFrame([(f"{prefix}{i:04d}", float(x), float(y)) for i, (x, y) in enumerate(xy)],
                                 f"{prefix}id string, {prefix}x double, {prefix}y double")


@pytest.mark.parametrize("k,cluster", [(1, False), (3, True)])
def test_nearest_k_equals_brute_force(spark, k, cluster):
    rng = np.random.default_rng(7)
    left = _points(spark, rng, 120, "l")
    right = _points(spark, rng, 90, "r", cluster=cluster)
    got = nearest_k(left, right, ["lid"], ["rid"], k=k, left_xy=("lx", "ly"), right_xy=("rx", "ry"),
                    start_cell=5.0).select("lid", "rid", "rank").collect()
    got = {(r["lid"], r["rank"]): r["rid"] for r in got}
    L = left.collect()
    R = right.collect()
    for lrow in L:
        d = sorted((math.hypot(r["rx"] - lrow["lx"], r["ry"] - lrow["ly"]), r["rid"]) for r in R)
        for rank in range(1, k + 1):
            assert got[(lrow["lid"], rank)] == d[rank - 1][1]


def test_nearest_ties_and_far_target(spark):
    left = spark.createDataFrame([("a", 0.0, 0.0), ("b", 9.0, 5.0)], "lid string, lx double, ly double")
    right = spark.createDataFrame([("r1", 1.0, 0.0), ("r2", -1.0, 0.0), ("r3", 21.0, 5.0)],
                                  "rid string, rx double, ry double")
    one = nearest_k(left, right, ["lid"], ["rid"], k=1, left_xy=("lx", "ly"), right_xy=("rx", "ry"),
                    start_cell=10.0)
    assert {r["lid"]: r["rid"] for r in one.collect()}["a"] == "r1"
    ties = nearest_k(left, right, ["lid"], ["rid"], ties=True, left_xy=("lx", "ly"), right_xy=("rx", "ry"),
                     start_cell=10.0).filter(F.col("lid") == "a")
    assert sorted(r["rid"] for r in ties.collect()) == ["r1", "r2"]
    capped = nearest_k(left, right, ["lid"], ["rid"], k=1, left_xy=("lx", "ly"), right_xy=("rx", "ry"),
                       max_distance=1.0)
    assert {r["lid"] for r in capped.collect()} == {"a"}


def test_far_rows_meet_few_targets(spark):
    """Rows far from all targets, crowded targets and repeated places, in many blocks; each row meets only a few targets."""
    rng = np.random.default_rng(5)
    places = np.round(rng.random((3000, 2)) * 1000)
    places[:1000] = np.round(places[:1000] / 100 + 400)
    points = np.concatenate([rng.random((200, 2)) * 1000, rng.random((200, 2)) * 1000 + 20000])
    left = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "lid int, lx double, ly double")
    right = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(places)], "rid int, rx double, ry double")
    found = nearest_k(left, right, ["lid"], ["rid"], k=3, left_xy=("lx", "ly"), block_rows=300)
    got = {(r["lid"], r["rank"]): r["rid"] for r in found.collect()}
    away = np.hypot(points[:, None, 0] - places[None, :, 0], points[:, None, 1] - places[None, :, 1])
    want = np.lexsort((np.broadcast_to(np.arange(3000), away.shape), away), axis=1)[:, :3]
    assert got == {(i, j + 1): want[i, j] for i in range(400) for j in range(3)}
    order = curve_order(*places.T)
    x, y = places[order].T
    point, _ = closest(wrap(x, x, y, y, np.ones(3000, int)), *points.T, 1)
    assert np.bincount(point).max() <= 1 + (away == away.min(axis=1, keepdims=True)).sum(axis=1).max()


def test_polygon64_rule(spark):
    s = math.pi / 64
    rows = [(499.7, 0.0, True), (499.7 * math.cos(s), 499.7 * math.sin(s), False), (0.0, 0.0, True),
            (499.0, 0.0, True), (500.0, 0.0, False)]
    df = spark.createDataFrame(rows, "dx double, dy double, expected boolean")
    out = df.select(within_polygon64(F.col("dx"), F.col("dy"), 500.0).alias("got"), "expected").collect()
    assert [r["got"] for r in out] == [r["expected"] for r in out]


def test_neighbour_pairs_complete_within_cell(spark):
    rng = np.random.default_rng(3)
    left = _points(spark, rng, 80, "l", scale=300.0)
    right = _points(spark, rng, 80, "r", scale=300.0, cluster=True)
    pairs = neighbour_pairs(left, right, 50.0, ("lx", "ly"), ("rx", "ry")).filter(F.col("_d") < 50.0)
    got = {(r["lid"], r["rid"]) for r in pairs.collect()}
    want = {(a["lid"], b["rid"]) for a in left.collect() for b in right.collect()
            if math.hypot(a["lx"] - b["rx"], a["ly"] - b["ry"]) < 50.0}
    assert got == want


def test_quantile_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v int")
    row = exact_quantiles(df, "v", [0.75, 0.5], names=["q75", "q50"]).first()
    assert row["q75"] == pytest.approx(4.75)
    assert row["q50"] == pytest.approx(2.5)


def test_quantiles_by_histogram_refinement_match_numpy(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.exponential(5.0, 300), [1e6], np.full(50, 2.0)])  # an outlier and a hot value
    groups = ["a" if i % 3 else "b" for i in range(len(vals))]
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.9], group=["g"], names=["a", "b", "c"],
                                              buckets=4, small=5).collect()}
    for key in ("a", "b"):
        sel = np.array([v for g, v in zip(groups, vals) if g == key])
        for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.9)):
            assert got[key][name] == pytest.approx(np.quantile(sel, p), rel=1e-12)
    one = exact_quantiles(df, "v", [0.75], names=["q"], buckets=4, small=5).first()
    assert one["q"] == pytest.approx(np.quantile(vals, 0.75), rel=1e-12)


def test_dense_index_is_global_and_weighted(spark):
    df = spark.createDataFrame([(float(v), f"k{v}.0") for v in [5, 1, 3, 2, 4]], "v double, k string")
    got = {r["k"]: r["i"] for r in dense_index(df, ["v", "k"], out="i", rows_per_bucket=2).collect()}
    assert got == {"k1.0": 0, "k2.0": 1, "k3.0": 2, "k4.0": 3, "k5.0": 4}
    w = df.withColumn("w", F.lit(2))
    got = {r["k"]: r["i"] for r in dense_index(w, ["v", "k"], out="i", weight="w", rows_per_bucket=2).collect()}
    assert got["k5.0"] == 8


def test_text_keys_number_in_text_order(spark):
    words = ["b", "ab", "abc", "abcdefghij", "abcdefghik", "Zed", " lead", "é", "e", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string").withColumn("_k", text_order_key(F.col("w")))
    got = sorted(dense_index(df, ["_k", "w"], out="i", rows_per_bucket=3).collect(), key=lambda r: r["i"])
    want = [r["w"] for r in spark.createDataFrame([(w,) for w in words], "w string").orderBy("w").collect()]
    assert [r["w"] for r in got] == want


def test_quantiles_and_positions_do_not_compute_their_input_again_and_again(spark):
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.range(50).selectExpr("double(id) AS v").mapInArrow(watched, "v double")
    assert exact_quantiles(df, "v", [0.5], names=["m"]).first()["m"] == 24.5
    assert seen.value == 50
    assert sorted(r["i"] for r in dense_index(df, ["v"], out="i").collect()) == list(range(50))
    assert seen.value == 150  # once to count the rows and once to number them
