"""Shortest paths from the nearest of many starting nodes, on a graph of any size.

Nodes are cut into blocks of neighbouring places. In each round only blocks that got news are visited: they spread it
along their own edges and send what improved across to other blocks. So the number of rounds follows the
number of blocks on a path, not the number of edges. A block holds a bounded number of nodes, and improvements are
appended to storage round by round, so a lost executor costs one block of one round.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.session import materialize, scratch_path

BLOCK_NODES = 100_000
NEWS = "block int, node string, distance bigint, source string, to_block int"


def z_order(x: Column, y: Column, x_range: tuple[float, float], y_range: tuple[float, float]) -> Column:
    """A number that is close for close points: the interleaved bits of both coordinates."""
    def spread(c: Column, low: float, high: float) -> Column:
        v = F.floor((c - F.lit(low)) / F.lit((high - low) or 1.0) * F.lit(65535.0)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
        return v
    return spread(x, *x_range).bitwiseOR(F.shiftleft(spread(y, *y_range), 1))


def place_blocks(nodes: DataFrame, block_nodes: int, least: int | None = None) -> DataFrame:
    """``node`` and ``block``: ranges of the z-order with about equally many nodes each; by default at least one for each core."""
    seen = nodes.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if not seen[0]:
        return nodes.select("node", F.lit(0).alias("block"))
    least = least or nodes.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(seen[0] / block_nodes), min(seen[0], least))
    order = z_order(F.col("x"), F.col("y"), (seen[1], seen[2]), (seen[3], seen[4]))
    ranged = nodes.select("node", order.alias("_z")).repartitionByRange(blocks, "_z", "node")
    return materialize(ranged.select("node", F.spark_partition_id().alias("block")))


def spread_news(known: pa.Table, news: pa.Table) -> pa.Table:
    """One block: news travels along the block's edges in order of distance; gives improved nodes and news for other blocks."""
    best: dict[str, tuple[int, str]] = {}
    edges: dict[str, list[tuple[str, int, int]]] = {}
    for row in known.select(["node", "other", "other_block", "length", "distance", "source"]).to_pylist():
        node, other, block, length, distance, source = row.values()
        if other is not None:
            edges.setdefault(node, []).append((other, block, length))
        else:
            best[node] = min((distance, source), best.get(node, (distance, source)))
    queue = list(zip(*[news[name].to_pylist() for name in ("distance", "source", "node")]))
    own = news["block"][0].as_py()
    heapq.heapify(queue)
    improved, outside = set(), {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node in best and best[node] <= (distance, source):
            continue
        best[node] = distance, source
        improved.add(node)
        for other, block, length in edges.get(node, ()):
            further = distance + length, source
            if block == own:
                heapq.heappush(queue, (*further, other))
            else:
                outside[other, block] = min(further, outside.get((other, block), further))
    rows = [(own, node, *best[node], None) for node in improved]
    rows += [(own, node, *found, block) for (node, block), found in outside.items()]
    columns = list(zip(*rows)) or [()] * 5
    kinds = (pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int32())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "node", "distance", "source", "to_block"])


def nearest_sources(nodes: DataFrame, edges: DataFrame, starts: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``node``, ``distance`` and ``source`` for every node that can be reached from a start.

    ``nodes`` has ``node`` (text), ``x`` and ``y``; ``edges`` has ``a``, ``b`` and a whole ``length`` of at least 0, and can be
    travelled both ways; ``starts`` has ``node`` and ``source`` (text). Of equally near sources the smallest text is given.
    """
    spark = nodes.sparkSession
    blocks = place_blocks(nodes, block_nodes)
    both = edges.select("a", "b", "length").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "length"))
    shortest = both.where("a != b").groupBy("a", "b").agg(F.min("length").alias("length"))
    linked = shortest.join(blocks.toDF("a", "block"), "a").join(blocks.toDF("b", "other_block"), "b")
    graph_path, found_path = scratch_path(spark, "graph-blocks"), scratch_path(spark, "reached")
    linked.select("block", F.col("a").alias("node"), F.col("b").alias("other"), "other_block", "length").repartition(
        "block").write.partitionBy("block").parquet(graph_path)
    links = "node string, other string, other_block int, length bigint, block int"
    news = materialize(starts.join(blocks, "node").select("node", F.lit(0).cast("long").alias("distance"), "source", "block"))
    turn = 0
    while active := [row[0] for row in news.select("block").distinct().collect()]:
        known = spark.read.schema(links).parquet(graph_path).where(F.col("block").isin(active))
        if turn:
            before = spark.read.schema(NEWS).parquet(found_path).where(F.col("block").isin(active) & F.col("to_block").isNull())
            known = known.unionByName(before.drop("to_block"), allowMissingColumns=True)
        else:
            known = known.withColumns({"distance": F.lit(None).cast("long"), "source": F.lit(None).cast("string")})
        first = news.groupBy("block", "node").agg(F.min(F.struct("distance", "source")).alias("_n")).select("block", "node", "_n.*")
        spread = known.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(spread_news, NEWS)
        spread.write.parquet(f"{found_path}/turn={turn}")
        news = spark.read.schema(NEWS).parquet(f"{found_path}/turn={turn}").where("to_block IS NOT NULL").drop("block")
        news = news.withColumnRenamed("to_block", "block")
        turn += 1
    if not turn:
        return news.select("node", "distance", "source")
    reached = spark.read.schema(NEWS).parquet(found_path).where("to_block IS NULL")
    return reached.groupBy("node").agg(F.min(F.struct("distance", "source")).alias("_n")).select("node", "_n.*")
