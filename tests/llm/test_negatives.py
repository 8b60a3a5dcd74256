"""Hard negatives against a search over all pairs, on invented vectors."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stopwise.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, cell int"


def invented(rng):
    """Vectors around a few centres, copies among them, and rows that take no part."""
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(4), "x", 1) for i in range(500)]
    rows += [(500 + i, rows[3 * i][1], rng.randrange(4), None, None) for i in range(60)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")], 1), (903, [float("inf")] * 24, 2), (904, rows[0][1], None)]
    return rows + [(i, v, label, "x", 2) for i, v, label in [*odd, (None, rows[0][1], 1), (905, [0.0] * 24, 1), (910, [2.0, 1.0], 1)]]


def all_pairs(rows):
    whole = [(i, label, np.floor(256 * np.array(v + [0.0] * (24 - len(v)), np.float32).astype(float)).astype(int))
             for i, v, label, *_ in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    found = set()
    for a, own, q in whole:
        if a % 10 == 0:
            scored = sorted((-int(v @ q), i, label) for i, label, v in whole if i != a)
            for p, positive, _ in [s for s in scored if s[2] == own][:5]:
                near = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                found |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def test_equals_all_pairs(spark, monkeypatch):
    rows = invented(random.Random(7))
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = all_pairs(rows)
    assert len(want) > 300
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    monkeypatch.setattr(negatives, "CELL_ROWS", 40)  # many blocks of rows and of anchors
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(3)
    vectors = np.rint(rng.normal(0, 100, (400, 100))).astype(np.int64)
    vectors[:200] = vectors[0] + np.rint(rng.normal(0, 10, (200, 100))).astype(np.int64)
    turned = negatives.rotated(vectors)
    assert np.allclose(turned @ turned.T, vectors @ vectors.T)
    along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    across = np.sqrt((turned**2).sum(axis=1) - along**2)
    code = np.packbits(turned >= 0, axis=1).view(np.uint64)
    low, high = negatives.bounds(negatives.Rows(np.arange(400), np.zeros(400), vectors, code, along, across), turned[0])
    scores = vectors @ vectors[0]
    assert (low <= scores).all() and (scores <= high).all()
    assert (high[200:] < 0.8 * scores[:200].max()).mean() > 0.9


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0
    same = [(10, [1.0, 0.0], 1, "", 0), (10, [1.0, 0.0], 1, "", 0), (11, [1.0, 0.0], 1, "", 0), (12, [1.0, 0.0], 2, "", 0)]
    found = negatives.hard_negatives(spark.createDataFrame(same, SCHEMA), F.col("vec_id") == 10).collect()
    assert list(map(tuple, found)) == [(10, 11, 1, 12, 65536, 65536)]
