"""Documents with nearly the same shingles: an exact size-aware Jaccard join.

A document is the set of its word shingles. Two documents link when their Jaccard
similarity reaches a threshold; the result is the connected component of each.
Equal sets are merged first. How the rest is joined depends on the set's size:

- **Small sets** list their subsets of the exact size that a link requires. Two sets
  with a common subset are linked, so no comparison follows and one link to the first
  owner of a subset replaces all pairs.
- **Large sets** would have too many subsets. Their shingles, in hash order, are cut into
  more blocks than the number of shingles by which linked sets can differ, so linked sets share whole
  blocks, and at least one more than there are spare ones. Each block has an inverted list of its
  owners. A set may therefore leave as many lists as it has spare blocks, and leaves the longest: those
  of passages that many documents share. A set that shares no more blocks than that has no link.

The boundary is the largest size at which listing subsets writes no more keys than
blocks do, plus the shingles that a comparison has to read again.

Lists are scanned in three passes. The centre of a list is its most connected owner. First
every owner is compared with the best connected of its centres, then with those of its
centres that are still in another component, and last with any such owner of its lists.
Only pairs are compared whose parity sketches allow a link: first of 256 bits, then of at
least a bit per shingle. Sketches never differ by more than the sets do, so no link is lost.
Comparisons are exact, on the whole sets.

Defined cases: a null text or one without words has no shingles and links with nothing.
A text with fewer words than a shingle is one shingle. Rows may repeat a key or lack it;
each input row gets one output row, and a component without any key has a null id.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.arrays import Slice, distinct, mix, slices, windows, words
from stopwise.llm.components import connected
from stopwise.llm.storage import stored

TOKEN_BITS = 48
CLASS_WIDTH = 1.6
# Nodes to compare are broadcast up to this number (40 MB); beyond it their sets are joined by shuffle.
MAX_BROADCAST_NODES = 5_000_000
# Keys are matched in so many passes, which divides the disk that their shuffles take.
KEY_PASSES = 2
# One spare block for so many shingles that can differ.
SPARE = 4
_SKETCH = ("s0", "s1", "s2", "s3")


def needed(n: int, m: int, percent: int) -> int:
    """How many shingles sets of these sizes must share to be linked."""
    return -(-percent * (n + m) // (100 + percent))


class Plan:
    """Size classes, blocks per class and the boundary between small and large sets."""

    def __init__(self, percent: int):
        self.percent = percent
        bounds = [4]
        while bounds[-1] < 1 << 40:
            bounds.append(int(bounds[-1] * CLASS_WIDTH) + 1)
        self.bounds = np.array(bounds)
        most = [max(2 * n - 2 * needed(n, n, percent), 2 * n - 1 - 2 * needed(n, n - 1, percent)) for n in self.bounds[1:] - 1]
        # One block more than can differ, and spare ones for empty blocks and long lists.
        self.spare = np.array([1 + m // SPARE for m in most])
        self.blocks = np.array(most) + 1 + self.spare
        small = 1
        while self.subset_keys(small + 1) <= self.block_keys(small + 1) + small + 1:
            small += 1
        self.small = small
        self.least_large = -(-percent * (small + 1) // 100)

    def partners(self, n: int) -> range:
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def subset_keys(self, n: int) -> float:
        drops = [n - needed(n, m, self.percent) for m in self.partners(n)]
        return float("inf") if max(drops) > 1 else sum(comb(n, d) for d in drops)

    def block_keys(self, n: int) -> int:
        return sum(int(self.blocks[c]) for c in self.classes(np.array([n]))[0] if c >= 0)

    def classes(self, n: np.ndarray) -> np.ndarray:
        """Each size's class, and the next one if a linked set may lie there (else -1)."""
        own = np.maximum(np.searchsorted(self.bounds, n, side="right") - 1, 0)
        reach = 100 * n >= self.percent * self.bounds[own + 1]
        return np.stack([own, np.where(reach, own + 1, -1)], axis=1)


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 48-bit hash of every distinct shingle, sorted."""
    found = words(part)
    count = np.bincount(found.row, minlength=len(part.offsets) - 1)
    hashes, first = windows(found, size)
    rows, all_hashes = [found.row[first]], [hashes]
    for short in range(1, size):
        hashes, first = windows(found, short)
        whole = count[found.row[first]] == short
        rows.append(found.row[first][whole])
        all_hashes.append(mix(hashes[whole] + np.uint64(short)))
    row = np.concatenate(rows).astype(np.uint64)
    code = distinct(row << np.uint64(TOKEN_BITS) | np.concatenate(all_hashes) >> np.uint64(64 - TOKEN_BITS))
    return (code >> np.uint64(TOKEN_BITS)).astype(np.int64), code & np.uint64((1 << TOKEN_BITS) - 1)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def fingerprints(row: np.ndarray, token: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, first position and 64-bit fingerprint of each row's set."""
    size = np.bincount(row, minlength=n)
    start = np.cumsum(size) - size
    return size, start, mix(_sums(mix(token), start, start + size) + size.astype(np.uint64))


def block_keys(
    size: np.ndarray, start: np.ndarray, token: np.ndarray, plan: Plan, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and key of every block of the given rows, in each of their size classes, and how many blocks each row can spare.

    The last bit of a key is that of the class, and says which column of spare blocks counts.
    """
    out_rows, out_keys = [], []
    spare = np.zeros((len(size), 2), np.int64)
    for column in range(2):
        kind = plan.classes(size[rows])[:, column]
        own, kind = rows[kind >= 0], kind[kind >= 0]
        if not len(own):
            continue
        length = size[own]
        at = np.repeat(start[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        values = token[at]
        which = np.repeat(np.arange(len(own)), length)
        block = ((values >> np.uint64(16)) * plan.blocks[kind].astype(np.uint64)[which] >> np.uint64(32)).astype(np.int64)
        begins = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (which[1:] != which[:-1])]))
        ends = np.append(begins[1:], len(values))
        seed = kind[which[begins]].astype(np.uint64) << np.uint64(32) | block[begins].astype(np.uint64)
        out_rows.append(own[which[begins]])
        parity = (kind & 1).astype(np.uint64)
        out_keys.append(mix(_sums(mix(values), begins, ends) ^ mix(seed)) & ~np.uint64(1) | parity[which[begins]])
        # With more empty blocks than spare ones, the empty blocks count as keys too.
        filled = np.bincount(which[begins], minlength=len(own))
        spare[own, kind & 1] = np.maximum(plan.spare[kind] - (plan.blocks[kind] - filled), 0)
        for i in np.flatnonzero(plan.blocks[kind] - filled > plan.spare[kind]):
            empty = np.setdiff1d(np.arange(plan.blocks[kind[i]]), block[begins][which[begins] == i])
            out_rows.append(np.full(len(empty), own[i]))
            out_keys.append(mix(mix(np.uint64(kind[i]) << np.uint64(32) | empty.astype(np.uint64))) & ~np.uint64(1) | parity[i])
    return np.concatenate(out_rows or [rows[:0]]), np.concatenate(out_keys or [token[:0]]), spare


def subset_keys(size: np.ndarray, start: np.ndarray, token: np.ndarray, plan: Plan, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows, keys, and whether the rows are the smaller side: one key per required subset."""
    code = mix(token)
    for n in np.unique(size[rows]).tolist():
        own = rows[size[rows] == n]
        values = code[start[own][:, None] + np.arange(n)]
        total = values.sum(axis=1, dtype=np.uint64)
        for m in plan.partners(n):
            if m > plan.small or m == 0:
                continue
            seed = mix(np.array([min(n, m) << 32 | max(n, m)], dtype=np.uint64))
            if needed(n, m, plan.percent) == n:
                yield own, mix(total ^ seed), n <= m
            else:
                yield np.repeat(own, n), mix((total[:, None] - values).ravel() ^ seed), n <= m


def wide_sketches(row: np.ndarray, token: np.ndarray, size: np.ndarray) -> pa.Array:
    """Per set the parities of its shingles by hash, as words; their number is a power of two, at least a bit per shingle."""
    bits = 1 << np.ceil(np.log2(np.maximum(size, 256))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    at = ends[row] + (mix(token) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=ends[-1]) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array((ends >> 6).astype(np.int32)), pa.array(np.packbits(odd, bitorder="little").view(np.int64)))


def _wide_difference(a: str, b: str) -> str:
    """SQL for the number of bits in which two wide sketches differ; one of twice the width is folded."""
    words = f"least(size({a}), size({b}))"
    fold = lambda x: f"if(size({x}) > {words}, zip_with(slice({x}, 1, {words}), slice({x}, {words} + 1, {words}), (p, q) -> p ^ q), {x})"
    return f"aggregate(zip_with({fold(a)}, {fold(b)}, (p, q) -> bit_count(p ^ q)), 0, (s, x) -> s + x)"


def profile(docs: DataFrame, key: str, text: str, size: int, plan: Plan) -> DataFrame:
    """Per row: key, set size, fingerprint ``node``, parity sketch and the keys to join on."""
    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n = len(part.offsets) - 1
                row, token = shingle_sets(part, size)
                count, start, node = fingerprints(row, token, n)
                bit = (mix(token) >> np.uint64(56)).astype(np.int64)
                sketch = np.bincount(row << 8 | bit, minlength=n << 8).reshape(n, 256) & 1
                sketch = np.packbits(sketch.astype(np.uint8), axis=1).view(np.int64)
                # Copies within the slice need no keys of their own.
                first = np.unique(node, return_index=True)[1]
                first = first[count[first] > 0]
                *blocks, spare = block_keys(count, start, token, plan, np.sort(first[count[first] >= plan.least_large]))
                subsets = list(subset_keys(count, start, token, plan, np.sort(first[count[first] <= plan.small])))
                low = [(r, k) for r, k, is_low in subsets if is_low]
                high = [(r, k) for r, k, is_low in subsets if not is_low]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(count), pa.array(node.view(np.int64))]
                    + [pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(4)]
                    + [wide_sketches(row, token, count)]
                    + [pa.array(spare[:, i]) for i in range(2)]
                    + [_lists(found, n) for found in ([blocks], low, high)],
                    names=["id", "n", "node", *_SKETCH, "wide", "spare0", "spare1", "blocks", "low", "high"],
                )

    schema = f"id {kind}, n bigint, node bigint, s0 bigint, s1 bigint, s2 bigint, s3 bigint"
    spares = "spare0 bigint, spare1 bigint"
    return rows.mapInArrow(run, f"{schema}, wide array<bigint>, {spares}, blocks array<bigint>, low array<bigint>, high array<bigint>")


def _lists(found: list[tuple[np.ndarray, np.ndarray]], n: int) -> pa.Array:
    if not found:
        return pa.array([None] * n, pa.list_(pa.int64()))
    row, keys = np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])
    order = np.argsort(row, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))


def compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """The linked ones among ``pairs`` (``a``, ``b``), by exact comparison of their sets."""
    side = lambda c: nodes.select(F.col("node").alias(c), *[F.col(x).alias(f"{c}_{x}") for x in ("n", "wide", *_SKETCH)])
    differ = " + ".join(f"bit_count(a_{s} ^ b_{s})" for s in _SKETCH)
    least = f"{percent} * (a_n + b_n)"
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.where(f"{100 + percent} * (a_n + b_n - ({differ})) >= 2 * {least} AND 100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
    pairs = pairs.where(f"{100 + percent} * (a_n + b_n - {_wide_difference('a_wide', 'b_wide')}) >= 2 * {least}")
    pairs = stored(pairs.select("a", "b", "a_n", "b_n"), "pairs")
    if pairs.isEmpty():
        return pairs.select("a", "b")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    few = np.sort(wanted.toPandas()["node"].to_numpy(dtype=np.int64)) if wanted.count() <= MAX_BROADCAST_NODES else None
    shared = docs.sparkSession.sparkContext.broadcast(few)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                row, token = shingle_sets(part, size)
                count, start, node = fingerprints(row, token, len(part.offsets) - 1)
                node = node.view(np.int64)
                keep = np.unique(node, return_index=True)[1]
                if shared.value is not None:
                    keep = keep[np.isin(node[keep], shared.value)]
                keep = keep[count[keep] > 0]
                sets = [token[start[i] : start[i] + count[i]].view(np.int64) for i in keep]
                yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    sets = docs.select(docs[text].alias("text")).mapInArrow(run, "node bigint, shingles array<bigint>")
    sets = stored(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "sets")
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    return both.where(f"{100 + percent} * size(array_intersect(sa, sb)) >= {least}").select("a", "b")


def _ordered(spokes: DataFrame) -> DataFrame:
    return spokes.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def without_longest(lists: DataFrame, rows: DataFrame) -> DataFrame:
    """``lists`` (``node`` and ``key``) without each node's longest lists, as many as it has spare blocks."""
    spare = rows.where("blocks IS NOT NULL").groupBy("node").agg(F.max("spare0").alias("spare0"), F.max("spare1").alias("spare1"))
    length = lists.groupBy("key").agg(F.count("*").alias("length"))
    place = F.row_number().over(Window.partitionBy("node", F.col("key").bitwiseAND(1)).orderBy(F.desc("length"), "key"))
    ranked = lists.join(length, "key").withColumn("place", place).join(spare, "node")
    return stored(ranked.where("place > if(key & 1 = 0, spare0, spare1)").select("node", "key"), "short-lists")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: key, ``n_shingles`` and ``component_id``, the smallest key in its component."""
    plan = Plan(percent)
    rows = stored(profile(docs, key, text, size, plan), "profile")
    nodes = stored(
        rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), *[F.max(c).alias(c) for c in ("n", "wide", *_SKETCH)]), "nodes"
    )

    # Small sets: everyone who has a subset links to its first owner of the smaller size.
    low = rows.select("node", F.explode("low").alias("key"))
    owners = low.groupBy("key").agg(F.min("node").alias("a"))
    members = low.unionByName(rows.select("node", F.explode("high").alias("key")))
    links = members.join(owners, "key").where("a != node").select("a", F.col("node").alias("b"))

    # Large sets: inverted lists of blocks with more than one distinct owner.
    blocks = rows.select("node", F.explode("blocks").alias("key"))
    passes = []
    for part in range(KEY_PASSES):
        some = blocks.where(f"pmod(key, {KEY_PASSES}) = {part}")
        shared = some.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x != y").select("key")
        passes.append(stored(some.join(shared, "key").distinct(), "lists"))
    lists = without_longest(reduce(DataFrame.unionByName, passes), rows)
    weight = lists.groupBy("node").agg(F.count("*").alias("weight"))
    centre = lists.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", F.col("node").alias("centre"))).alias("c"))
    lists = stored(lists.join(centre.select("key", "c.*"), "key"), "centred")
    spokes = stored(lists.where("node != centre").select("node", "centre", "weight").distinct(), "spokes")
    best = spokes.groupBy("node").agg(F.max(F.struct("weight", "centre")).getField("centre").alias("centre"))
    links = stored(links.unionByName(compared(_ordered(best), nodes, docs, text, size, percent)), "first-links")
    roots = connected(links)
    other = spokes.join(roots, "node", "left").join(roots.toDF("centre", "centre_root"), "centre", "left")
    other = other.where("coalesce(root, node) != coalesce(centre_root, centre)")
    links = stored(links.unionByName(compared(_ordered(other), nodes, docs, text, size, percent)), "second-links")

    # What is still apart: other owners of the same list in different components.
    rest = lists.where("node != centre").join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rest.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("key")
    rest = rest.join(apart, "key").join(nodes.drop("id"), "node").select("key", "node", "root", "n", "wide", *_SKETCH)
    differ = " + ".join(f"bit_count(l.{s} ^ r.{s})" for s in _SKETCH)
    bound = f"{100 + percent} * (l.n + r.n - ({{}})) >= {2 * percent} * (l.n + r.n)"
    possible = F.expr(
        f"l.key = r.key AND l.node < r.node AND l.root != r.root AND 100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n) "
        f"AND {bound.format(differ)} AND {bound.format(_wide_difference('l.wide', 'r.wide'))}"
    )
    rest = stored(rest, "apart")
    far = rest.alias("l").join(rest.alias("r"), possible).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    links = links.unionByName(compared(far, nodes, docs, text, size, percent))

    roots = connected(links)
    groups = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = groups.join(named, "root").select("node", "component_id")
    out = rows.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(groups, "node", "left")
    return out.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents in ``folder`` that share 90 % of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
