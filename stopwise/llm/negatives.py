"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of integer vectors. Every vector is rotated and coded with one
bit a dimension: the signs of its rotated components. The length of the vector along its
code, and across it, are stored with the code. For an anchor ``q``, bit counts give the
product of ``q`` with the code, and so the share of the score along it. By the
Cauchy-Schwarz inequality the rest is at most the product of what ``q`` and the vector have
across the code. These bounds always hold, so rows whose interval misses the wanted range
are left out without loss, and only the others are scored exactly.

Anchors are searched against all rows in cells: each cell takes a bounded block of anchors and a
bounded block of rows, and hands on only the best partners of each anchor.

Defined cases: rows with a null id, label or vector, or with a null or non-finite component, take no part.
A shorter vector counts as padded with zeros. Scores must fit 64-bit integers. An id that occurs
several times is several rows, none a partner of another; as an anchor it is searched once, with its
smallest label and vector. Equal scores come by the smaller id. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

# Rows, and anchors, that one cell takes at most on average; this bounds a task's memory.
CELL_ROWS = 50_000
LEAST_CELL_ROWS = 1_000
SEED = 20240229
# An anchor's components are counted with so many bits each.
PLANES = 5
# Covers the rounding of the bounds, as a share of the product of the lengths.
ROUNDING = 1e-9


class Rows(NamedTuple):
    """Some rows of one cell, an array per column."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    code: np.ndarray
    along: np.ndarray
    across: np.ndarray

    def take(self, wanted: np.ndarray) -> Rows:
        return Rows(*[column[wanted] for column in self])


def rotated(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` under a fixed random rotation: sign flips and a Hadamard transform, twice."""
    n, size = vectors.shape
    width = max(64, 1 << (size - 1).bit_length())
    out = np.zeros((n, width))
    out[:, :size] = vectors
    for flips in np.random.default_rng(SEED).choice([-1.0, 1.0], (2, width)):
        out = out * flips
        half = 1
        while half < width:
            pairs = out.reshape(n, width // (2 * half), 2, half)
            first, second = pairs[:, :, 0], pairs[:, :, 1]
            out = np.stack([first + second, first - second], axis=2).reshape(n, width)
            half *= 2
    return out / width


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def code_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Adds each vector's sign code and its lengths along and across the code."""
    turned = rotated(_matrix(batch.column("vector"), np.float64))
    words = np.packbits(turned >= 0, axis=1).view(np.int64)
    along = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
    across = np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0.0))
    codes = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], words.ravel())
    return pa.RecordBatch.from_arrays(
        [*batch.columns, codes, pa.array(along), pa.array(across)], names=[*batch.schema.names, "code", "along", "across"]
    )


def coded_vectors(vectors: DataFrame, anchor: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Columns id, label, is_anchor, integer vector, code, along and across of all rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = usable.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        whole.alias("vector"),
    )
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))
    return rows.mapInArrow(
        lambda batches: map(code_batch, (b for b in batches if b.num_rows)),
        "id bigint, label bigint, is_anchor boolean, vector array<bigint>, code array<bigint>, along double, across double",
    )


def bounds(rows: Rows, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of ``rows`` with an anchor, given rotated."""
    width = len(turned)
    low = turned.min()
    step = (turned.max() - low) / ((1 << PLANES) - 1) or 1.0
    levels = np.rint((turned - low) / step).astype(np.int64)
    lost = np.abs(turned - low - step * levels).sum() / math.sqrt(width)
    bits = np.packbits((levels >> np.arange(PLANES)[:, None] & 1).astype(bool), axis=1).view(np.uint64)
    common = sum(np.bitwise_count(rows.code & plane).sum(axis=1, dtype=np.int64) << k for k, plane in enumerate(bits))
    ones = np.bitwise_count(rows.code).sum(axis=1, dtype=np.int64)
    with_code = (low * (2 * ones - width) + step * (2 * common - levels.sum())) / math.sqrt(width)
    length = float(turned @ turned)
    rest = np.sqrt(np.maximum(length - np.maximum(np.abs(with_code) - lost, 0.0) ** 2, 0.0))
    slack = rows.along * lost + rows.across * rest + ROUNDING * math.sqrt(length) * (rows.along + rows.across)
    middle = rows.along * with_code
    return middle - slack, middle + slack


def first_places(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, equal ones by id."""
    return np.lexsort((ids, -scores))[:most]


def kth_largest(values: np.ndarray, k: int, otherwise: float) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else otherwise


def cell_positives(rows: Rows, anchors: dict[str, np.ndarray], most: int) -> list[tuple]:
    """(anchor, id, score) of the best rows with the anchor's own label."""
    found = []
    for label in np.unique(anchors["label"]):
        own = rows.take(rows.label == label)
        for i in np.flatnonzero(anchors["label"] == label):
            low, high = bounds(own, anchors["turned"][i])
            other = own.id != anchors["id"][i]
            near = other & (high >= kth_largest(low[other], most, -np.inf))
            ids, scores = own.id[near], own.vector[near] @ anchors["vector"][i]
            found += [(anchors["id"][i], ids[j], scores[j]) for j in first_places(ids, scores, most)]
    return found


def cell_negatives(rows: Rows, anchors: dict[str, np.ndarray], most: int, percent: int) -> list[tuple]:
    """(anchor, positive, its score, id, score) of the best rows of other labels within each positive's range."""
    found = []
    for i, positives in enumerate(anchors["positives"]):
        low, high = bounds(rows, anchors["turned"][i])
        other = rows.label != anchors["label"][i]
        near = np.zeros(len(other), bool)
        for top in {p["score"] for p in positives if p["score"] >= 0}:
            least = -(-percent * top // 100)
            surely = low[other & (low >= least) & (high <= top)]
            near |= other & (low <= top) & (high >= kth_largest(surely, most, least))
        ids, scores = rows.id[near], rows.vector[near] @ anchors["vector"][i]
        for p in positives:
            inside = np.flatnonzero((percent * p["score"] <= 100 * scores) & (scores <= p["score"]))
            best = inside[first_places(ids[inside], scores[inside], most)]
            found += [(anchors["id"][i], p["id"], p["score"], ids[j], scores[j]) for j in best]
    return found


def search_cells(rows: DataFrame, anchors: DataFrame, search: Callable[[Rows, dict], list[tuple]], names: list[str]) -> DataFrame:
    """``search`` applied to every block of rows with every block of anchors; ``names`` are the columns it gives."""
    n, m = rows.count(), anchors.count()
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, math.ceil(n / CELL_ROWS), min(tasks, n // LEAST_CELL_ROWS))
    anchor_blocks = max(1, math.ceil(m / CELL_ROWS))

    def dealt(df: DataFrame, own: int, other: int, row: int, anchor: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return df.select("*", block.alias("own"), every.alias("other")).withColumn(
            "cell", F.col("own") * F.lit(row) + F.col("other") * F.lit(anchor)
        ).drop("own", "other")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            block = Rows(
                left["id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], np.int64),
                _matrix(left["code"], np.int64).view(np.uint64), left["along"].to_numpy(), left["across"].to_numpy(),
            )
            vector = _matrix(right["vector"], np.int64)
            wanted = {"id": right["id"].to_numpy(), "label": right["label"].to_numpy(), "vector": vector, "turned": rotated(vector)}
            if "positives" in right.column_names:
                wanted["positives"] = right["positives"].to_pylist()
            found = search(block, wanted)
        columns = np.array(found, dtype=np.int64).reshape(-1, len(names)).T
        return pa.table([pa.array(column) for column in columns], names=names)

    left = dealt(rows.select("id", "label", "vector", "code", "along", "across"), row_blocks, anchor_blocks, anchor_blocks, 1)
    right = dealt(anchors, anchor_blocks, row_blocks, 1, anchor_blocks)
    return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(run, ", ".join(f"{name} bigint" for name in names))


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``anchor`` says which rows are anchors. Vectors become integers after multiplication by ``scale``. An
    anchor's positives are the ``positives`` rows of its label with the highest scores. For each, up to
    ``negatives`` rows of other labels are returned, highest scores first, whose score is at most that of the
    positive and at least ``percent`` hundredths of it.
    """
    rows = stored(coded_vectors(vectors, anchor, key, vector, label, scale), "coded_vectors")
    anchors = (
        rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
        .select("id", "first.label", "first.vector")
    )
    same = search_cells(rows, anchors, lambda r, a: cell_positives(r, a, positives), ["anchor_id", "id", "score"])
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = (
        same.withColumn("place", place).where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    anchors = stored(anchors.join(chosen, "id"), "anchors")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    other = search_cells(rows, anchors, lambda r, a: cell_negatives(r, a, negatives, percent), names)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        other.withColumn("rank", rank).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
