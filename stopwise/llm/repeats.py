"""Removes every byte that repeats a long string of an earlier document.

All strings of LENGTH bytes (windows) are compared exactly, across the whole corpus and at
every position, as a suffix array would, but ordered only as deep as needed: radix passes
from a coarse digit to a fine one, where a group with a single member ends early.

1. A window's first digit is its smallest hashed gram. Neighbouring windows mostly share it,
   so a text is a short list of runs instead of one entry per byte.
2. Within a digit, equal runs are equal in all their windows: a run that an earlier document
   has too is repeated as a whole.
3. Only where one digit has different runs, as at the edges of a copied passage, are single
   windows compared.

Runs that repeat within one batch are settled there, so a passage that many documents share
does not send all its copies to one task. Digits are worked through in PASSES parts, one stored before
the next, which bounds the disk that shuffles take. Strings count as equal if their 64-bit hashes and
their digits are.

Defined cases: a null text counts as empty, and texts shorter than a window stay whole. Rows
with the same key do not remove each other's bytes; rows without a key neither remove nor
lose any. Each input row gives one output row, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.arrays import Slice, all_hashes, range_hashes, running_sums, slices
from stopwise.llm.storage import stored

LENGTH = 50
GRAM = 20
# Keys are broadcast up to this number (40 MB); beyond it a shuffle join takes over.
MAX_BROADCAST = 5_000_000
PASSES = 2
ENTRY = "key bigint, start int, count int, digit bigint, content bigint"


def runs(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Row, first position, number of windows, digit and content hash of each run of windows."""
    sums = running_sums(part.data, lower=False)
    none = np.zeros(0, np.int64)
    if len(part.data) < length:
        return none, none, none, none, none, sums
    least = all_hashes(sums, GRAM)
    span, reach = length - GRAM + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    size = np.diff(part.offsets)
    own = np.maximum(size - length + 1, 0)
    row = np.repeat(np.arange(len(size)), own)
    place = np.arange(len(row)) - np.repeat(np.cumsum(own) - own - part.offsets[:-1], own)
    digit = least[place]
    begins = np.flatnonzero(np.concatenate([[True], (digit[1:] != digit[:-1]) | (row[1:] != row[:-1])])) if len(row) else none
    count = np.diff(np.append(begins, len(row)))
    start = place[begins]
    content = range_hashes(sums, start, start + count + length - 1) + count.astype(np.uint64)
    return row[begins], start, count, digit[begins], content, sums


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), ~column.is_null().to_numpy(zero_copy_only=False)


def _settled(key: np.ndarray, content: np.ndarray, digit: np.ndarray) -> np.ndarray:
    """True where another entry has the same content and digit and a smaller key."""
    order = np.lexsort((key, digit, content))
    own, ranged = content[order], digit[order]
    begins = np.concatenate([[True], (own[1:] != own[:-1]) | (ranged[1:] != ranged[:-1])])
    first = key[order][np.maximum.accumulate(np.where(begins, np.arange(len(own)), 0))] if len(own) else key
    out = np.zeros(len(key), dtype=bool)
    out[order] = key[order] > first
    return out


def _sent(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Entries of one batch, given as key, start, count, digit and content.

    An entry that is repeated for sure has a null ``content``; its digit is then arbitrary.
    """
    if not parts:
        return
    key, start, count, digit, content = (np.concatenate(x) for x in zip(*parts))
    done = _settled(key, content, digit)
    # Neighbouring entries that are settled leave as one.
    joined = np.zeros(len(key), dtype=bool)
    joined[1:] = done[1:] & done[:-1] & (key[1:] == key[:-1]) & (start[1:] == start[:-1] + count[:-1])
    first = np.flatnonzero(~joined)
    count = np.add.reduceat(count, first) if len(first) else count
    key, start, done, content = key[first], start[first], done[first], content[first]
    digit = np.where(done, content, digit[first])
    for at in range(0, len(key), 200_000):
        some = slice(at, at + 200_000)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key[some]),
                pa.array(start[some].astype(np.int32)),
                pa.array(count[some].astype(np.int32)),
                pa.array(digit[some].view(np.int64)),
                pa.array(content[some].view(np.int64), mask=done[some]),
            ],
            names=["key", "start", "count", "digit", "content"],
        )


def _all_runs(rows: DataFrame, length: int, turn: int) -> DataFrame:
    """Runs of all texts whose digit has this ``turn``: ``key``, ``start``, ``count``, ``digit``, ``content``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, known = _keys(batch.column(0))
            parts = []
            for part in slices(batch.column(1)):
                row, start, count, digit, content, _ = runs(part, length)
                keep = known[part.first + row] & (digit % np.uint64(PASSES) == turn)
                row, start, count, digit, content = (x[keep] for x in (row, start, count, digit, content))
                parts.append((keys[part.first + row], start - part.offsets[row], count, digit, content))
            yield from _sent(parts)

    return rows.mapInArrow(run, ENTRY)


def _single_windows(rows: DataFrame, length: int, owned: DataFrame) -> DataFrame:
    """The windows of the runs in ``owned``, in the same columns; a window keeps the digit of its run.

    Runs meet their text by key before they are taken apart, so only their own windows are sent.
    """
    lists = owned.groupBy("key").agg(F.collect_set(F.struct("start", "count", "content", "digit")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _ = _keys(batch.column(0))
            ends = batch.column(2).offsets.to_numpy()
            starts, counts, contents, digits = (x.to_numpy() for x in batch.column(2).values.flatten())
            parts = []
            for part in slices(batch.column(1)):
                n = len(part.offsets) - 1
                own = ends[part.first : part.first + n + 1]
                row = np.repeat(np.arange(n), np.diff(own))
                start, count, content, digit = (x[own[0] : own[-1]] for x in (starts, counts, contents, digits))
                start, count = start + part.offsets[row], count.astype(np.int64)
                sums = running_sums(part.data, lower=False)
                # Where a key repeats with another text, each text takes only the runs that it has.
                fits = np.flatnonzero(start + count + length - 1 <= part.offsets[row + 1])
                row, start, count, content, digit = (x[fits] for x in (row, start, count, content, digit))
                same = range_hashes(sums, start, start + count + length - 1) + count.astype(np.uint64) == content.view(np.uint64)
                order = np.flatnonzero(same)[np.argsort(start[same])]
                row, start, count, digit = (x[order] for x in (row, start, count, digit))
                start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                row, digit = np.repeat(row, count), np.repeat(digit, count).view(np.uint64)
                window = range_hashes(sums, start, start + length)
                parts.append((keys[part.first + row], start - part.offsets[row], np.ones(len(row), np.int64), digit, window))
            yield from _sent(parts)

    return rows.join(lists, "key").select("key", "text", "runs").mapInArrow(run, ENTRY)


def repeated_runs(rows: DataFrame, length: int) -> DataFrame:
    """``key``, ``start`` and ``count`` of runs of windows that an earlier document has."""
    digit = Window.partitionBy("digit")
    found = []
    for turn in range(PASSES):
        judged = (
            _all_runs(rows, length, turn)
            .withColumn("first", F.min("key").over(Window.partitionBy("digit", "content")))
            .withColumn("mixed", (F.min("content").over(digit) != F.max("content").over(digit)) & (F.min("key").over(digit) != F.max("key").over(digit)))
            .where("content IS NULL OR key > first OR mixed")
        )
        whole = (F.col("content").isNull() | F.expr("key > first")).alias("whole")
        judged = stored(judged.select("key", "start", "count", "digit", "content", whole, "mixed"), "runs")
        # Later copies of a run are settled, so its first owner stands for all of them.
        windows = _single_windows(rows, length, judged.where("mixed AND NOT whole"))
        windows = windows.withColumn("first", F.min("key").over(Window.partitionBy("digit", "content")))
        edges = stored(windows.where("content IS NULL OR key > first").select("key", "start", "count"), "edges")
        found += [judged.where("whole").select("key", "start", "count"), edges]
    return reduce(DataFrame.unionByName, found)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: key, ``n_bytes``, ``n_removed``, ``n_spans``, hash of the kept bytes, and the kept bytes."""
    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    spans = repeated_runs(rows, length).groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    spans = stored(spans, "spans")
    touched = spans.select("key")
    touched = F.broadcast(touched) if touched.count() <= MAX_BROADCAST else touched
    whole = rows.join(touched, "key", "left_anti").select("key", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    cut = rows.join(touched, "key", "left_semi").join(spans, "key").select("key", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = [_kept(t.encode(), s, length) for t, s in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                size, removed, count, digest, kept = zip(*out)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip((size, removed, count, digest, kept), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    same = whole.select(
        F.col("key").alias(key),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
        F.col("text").cast("binary").alias("kept"),
    )
    return cut.mapInArrow(run, schema).unionByName(same)


def _kept(data: bytes, spans: list[dict], length: int) -> tuple[int, int, int, str, bytes]:
    parts, reached, count = [], 0, 0
    for start, end in sorted((s["start"], s["start"] + s["count"] + length - 1) for s in spans):
        if start > reached or not count:
            parts.append(data[reached:start])
            count += 1
        reached = max(reached, end)
    kept = b"".join([*parts, data[reached:]])
    return len(data), len(data) - len(kept), count, hashlib.sha256(kept).hexdigest(), kept


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document in ``folder`` repeats earlier ones, and a hash of the rest."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
