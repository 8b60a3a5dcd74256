"""Connected components of a link table.

Large tables are contracted first. In each round every node joins the neighbour that
comes first in a random order, drawn anew per round, and the links move to the joined
nodes. Long chains and large stars both shrink by a constant factor. A round is a grouped
minimum and two joins, stored on shared storage. Once the links left number at most
LOCAL_LINKS, one task joins them with a disjoint-set forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

LOCAL_LINKS = 500_000


def _ranked(node: str, draw: int) -> Column:
    return F.struct(F.xxhash64(F.lit(draw), F.col(node)).alias("order"), F.col(node).alias("node"))


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of all links in ``batches`` with the root of its tree."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], names=["node", "root"])


def connected(links: DataFrame, local_links: int = LOCAL_LINKS) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, both long)."""
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    steps: list[DataFrame] = []
    while links.count() > local_links:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_ranked("b", len(steps))).alias("first"))
        joined = first.select(F.col("a").alias("node"), F.least("first", _ranked("a", len(steps))).getField("node").alias("root"))
        steps.append(stored(joined, "joined"))
        moved = links.join(steps[-1].toDF("a", "ra"), "a").join(steps[-1].toDF("b", "rb"), "b").where("ra != rb")
        links = stored(moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    out = links.coalesce(1).mapInArrow(forest, "node bigint, root bigint")
    while steps:
        later = out.select(F.col("node").alias("root"), F.col("root").alias("last"))
        out = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return stored(out, "components")
