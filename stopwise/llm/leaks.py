"""Benchmark decontamination by template: finds questions again after their values changed.

Words become templates: numbers, units after a number and names (capitalised
words inside a sentence) turn into typed placeholders, the rest into lower case
without punctuation. A capitalised word that opens a sentence may be a name or not,
so windows with one are compared both ways. Windows of template words are joined by
hash with those of the benchmark. A document leaks an item if enough of the item's windows occur in
it and the placeholders agree: one value of the item always meets the same value
in the document, as in "Anna has 3 apples" against "Omar has 7 apples". Values are
compared within one occurrence of the item, so a document that has it twice, with
other values each time, leaks it too.

Texts are read once. Each task keeps only windows whose hash passes a bitmap of
the benchmark's hashes, 4 MB per window size whatever the size of the benchmark; the real match is a
Spark hash join.

Windows with fewer than MIN_LITERALS words besides placeholders would match
anywhere as templates, so they are compared as written: items dense in numbers and
names are found as verbatim copies.

Defined cases: null and empty texts leak nothing, and items with fewer than
MIN_LITERALS words in all match nothing. Repeated rows of one key count once. Extra columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.arrays import IS_DIGIT, Slice, Words, bare, slices, small_latin, text_words, windows, words

WINDOW = 8
MIN_LITERALS = 5
# So many windows in a row span 13 words, the usual length for calling a passage copied.
MIN_WINDOWS = 6
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec secs min mins h hr hrs day days week weeks month months "
    "year years second seconds minute minutes hour hours metre metres meter meters mile miles gram grams litre litres liter "
    "liters percent dollar dollars euro euros cent cents usd eur gbp v w kw kwh hz mhz ghz kb mb gb tb degrees"
).split()
NUMBER, UNIT, NAME = (np.uint64(0x51ED270B0B5D1F17 * k & (1 << 64) - 1) for k in (1, 3, 5))
MAP_BITS = 22
# An occurrence of an item holds the matches that are shifted by the same number of words, or by about
# the same where words were added or left out: shifts are grouped by these widths, from two starting points.
SHIFTS = (16, 64)

# How an item is read: words that open a sentence as they are, or as names, or like the first but with
# windows of too few literal words as written.
PLAIN, NAMED, WRITTEN = 1, 2, 4
# Keeps hashes of windows as written apart from those of templates.
AS_WRITTEN = np.uint64(0x2545F4914F6CDD1D)

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".!?:;\n"]] = True


@functools.cache
def unit_hashes() -> np.ndarray:
    return np.sort(text_words(" ".join(UNITS))[1].hash)


def templates(part: Slice) -> tuple[Words, Words, np.ndarray, np.ndarray]:
    """Words as written, the same words as templates, which of them are placeholders, and which open a sentence like a name."""
    raw = words(part._replace(data=small_latin(part.data)), bare(part))
    if not len(raw.start):
        return raw, raw, np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    data, start = part.data, raw.start
    first = data[start]
    second = data[np.minimum(start + 1, len(data) - 1)]
    long = raw.end - start > 1
    number = IS_DIGIT[first]
    units = unit_hashes()
    unit = np.zeros(len(start), dtype=bool)
    unit[1:] = number[:-1] & (raw.row[1:] == raw.row[:-1])
    unit &= units[np.minimum(np.searchsorted(units, raw.hash), len(units) - 1)] == raw.hash
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    inside = np.zeros(len(start), dtype=bool)
    inside[1:] = (breaks[start[1:]] == breaks[raw.end[:-1]]) & (raw.row[1:] == raw.row[:-1])
    capital = (first >= ord("A")) & (first <= ord("Z")) & (second >= ord("a"))
    capital |= (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = capital & long & inside
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, raw.hash)))
    return raw, raw._replace(hash=template), number | unit | name, capital & long & ~inside


def cut_windows(part: Slice, known: dict[int, np.ndarray] | None) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Per window size: row, hash, place, readings and placeholder values of windows.

    With the bitmaps ``known`` only windows that may be in the benchmark are kept. Without them the
    slice holds benchmark items; one shorter than WINDOW is a single window of its own length.
    The lowest bit of a value is set where it opens a sentence.
    """
    raw, template, slot, opening = templates(part)
    named = template._replace(hash=np.where(opening, NAME, template.hash))
    written = raw._replace(hash=raw.hash ^ AS_WRITTEN)
    length = np.bincount(raw.row, minlength=len(part.offsets) - 1)
    value = raw.hash & ~np.uint64(1) | opening
    for size in range(MIN_LITERALS, WINDOW + 1) if known is None else known:
        for reading, found, slots in ((PLAIN, template, slot), (NAMED, named, slot | opening), (WRITTEN, written, slot)):
            hashes, first = windows(found, size)
            if known is not None:
                keep = known[size][hashes >> np.uint64(64 - MAP_BITS)]
            else:
                keep = (length[raw.row[first]] == size) | (size == WINDOW)
            hashes, first = hashes[keep], first[keep]
            within = first[:, None] + np.arange(size)
            opens = opening[within].any(axis=1)
            keep = size - slots[within].sum(axis=1) >= MIN_LITERALS
            if reading == NAMED:
                keep &= opens  # without such a word both readings are the same window
            elif reading == WRITTEN:
                keep = ~keep if known is None else np.ones(len(first), dtype=bool)
            hashes, first, within, opens = hashes[keep], first[keep], within[keep], opens[keep]
            values = np.where(slots[within] & (reading != WRITTEN), value[within], np.uint64(0))
            readings = np.where(opens, PLAIN | WRITTEN, PLAIN | NAMED | WRITTEN) if reading == PLAIN else np.full(len(first), reading)
            yield size, (raw.row[first], hashes, first - np.searchsorted(raw.row, raw.row[first]), readings, values)


def template_windows(texts: DataFrame, key: str, text: str, known: dict[int, np.ndarray] | None = None) -> DataFrame:
    """Columns ``id``, ``window``, ``place``, ``readings`` and ``slots`` of the windows that :func:`cut_windows` finds."""
    shared = texts.sparkSession.sparkContext.broadcast(known)
    rows = texts.select(texts[key].alias("id"), texts[text].alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                for size, (row, hashes, place, readings, values) in cut_windows(part, shared.value):
                    ends = pa.array(np.arange(len(row) + 1, dtype=np.int32) * size)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row + part.first)),
                            pa.array(hashes.view(np.int64)),
                            pa.array(place.astype(np.int32)),
                            pa.array(readings.astype(np.int32)),
                            pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64).ravel())),
                        ],
                        names=["id", "window", "place", "readings", "slots"],
                    )

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, window bigint, place int, readings int, slots array<bigint>")


def bitmaps(asked: DataFrame) -> dict[int, np.ndarray]:
    """Per window size that occurs, which leading bits occur among the benchmark's window hashes."""
    bits = asked.select(F.size("item_slots").alias("size"), F.shiftrightunsigned("window", 64 - MAP_BITS).alias("bits"))
    out: dict[int, np.ndarray] = {}
    for size, group in bits.distinct().toPandas().groupby("size"):
        out[int(size)] = np.zeros(1 << MAP_BITS, dtype=bool)
        out[int(size)][group["bits"].to_numpy()] = True
    return out


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of document key and benchmark item, with how much of the item was found and how."""
    asked = template_windows(benchmark, item, item_text).select(
        F.col("id").alias("item"), "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), "readings"
    )
    # Windows are counted within one reading of the whole item.
    reading = F.explode(F.expr(f"filter(array({PLAIN}, {NAMED}, {WRITTEN}), r -> readings & r != 0)")).alias("reading")
    totals = asked.select("item", "item_place", reading).groupBy("item", "reading").agg(F.count_distinct("item_place").alias("item_windows"))
    seen = template_windows(docs, key, text, bitmaps(asked)).drop("readings").withColumnRenamed("id", "doc")
    met = seen.join(asked, "window").where("doc IS NOT NULL").select("*", reading)
    shift = F.col("place") - F.col("item_place")
    groups = [(0, F.lit(0)), (1, shift), *((w + k, F.floor((shift + k * w // 2) / w).cast("int")) for w in SHIFTS for k in (0, 1))]
    met = met.withColumn("occurrence", F.explode(F.array(*[F.struct(F.lit(n).alias("width"), at.alias("at")) for n, at in groups])))
    # One row per pair of values that stand in the same slot; item value 0 stands for the window itself.
    pairs = F.expr(
        "concat(array(struct(0L AS a, 0L AS b, true AS inside)), filter(zip_with(item_slots, slots, (a, b) -> struct(a & -2L AS a, b & -2L AS b, a & 1L = 0 AS inside)), p -> p.a != 0))"
    )
    one = ["doc", "item", "reading", "occurrence"]
    values = met.select(*one, "item_place", F.explode(pairs).alias("pair")).select(*one, "item_place", "pair.*")
    values = values.groupBy(*one, "a").agg(
        F.count_distinct("item_place").alias("places"), F.min("b").alias("low"), F.max("b").alias("high"), F.max("inside").alias("inside")
    )
    # A word that only opens sentences and stays the same need not be a name, so it proves no agreement.
    values = values.where("inside OR low != high OR a != low")
    found = values.groupBy(*one).agg(
        F.max(F.when(F.col("a") == 0, F.col("places"))).alias("n_windows"),
        F.sum((F.col("a") != 0).cast("long")).alias("n_values"),
        F.sum(((F.col("a") != 0) & (F.col("low") != F.col("high"))).cast("long")).alias("n_conflicts"),
        F.sum(((F.col("a") != 0) & (F.col("low") == F.col("high")) & (F.col("a") != F.col("low"))).cast("long")).alias("n_changed"),
    )
    found = found.join(totals, ["item", "reading"]).where(f"n_windows >= least({MIN_WINDOWS}, item_windows) AND 4 * n_conflicts <= n_values")
    # The fullest occurrence is reported; among equals the one with the fewest conflicts, then changes.
    best = F.expr("max(struct(n_windows, -n_conflicts AS agreed, -n_changed AS kept, n_values, item_windows))").alias("best")
    return (
        found.groupBy("doc", "item")
        .agg(best)
        .select(
            F.col("doc").alias(key),
            F.col("item").alias(item),
            "best.n_windows",
            F.expr("best.n_windows / best.item_windows").alias("coverage"),
            "best.n_values",
            F.expr("-best.kept").alias("n_changed"),
            F.expr("-best.agreed").alias("n_conflicts"),
        )
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item of ``folder`` that a document repeats, also with other values."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
