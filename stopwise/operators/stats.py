"""Exact statistics and ordered numbering without a single-partition step.

* ``dense_index`` numbers rows 0..n-1 in a global order. Rows are cut into
  buckets of about a million rows, at bounds that Spark samples, so that
  crowded values get more buckets; per-bucket counts (one small row per
  bucket) give each bucket its offset, and rows are numbered inside their
  bucket. No window ever spans the whole table.
* ``exact_quantiles`` gives linearly interpolated quantiles (the usual
  ``(n - 1) p`` rule). Values are first reduced to (value, multiplicity), so
  a value repeated a billion times is one row; order statistics are then
  found by narrowing histograms, so no window holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.session import materialize

ROWS_PER_BUCKET = 1_000_000


def text_order_key(c: Column) -> Column:
    """A long that orders like the text's first 7 bytes (Spark compares text bytewise).

    Used as the numeric first order column of ``dense_index`` for text keys;
    the full text, as the next order column, breaks the remaining ties.
    """
    return F.conv(F.rpad(F.substring(F.hex(c), 1, 14), 14, "0"), 16, 10).cast("long")


def dense_index(
    df: DataFrame,
    order: Sequence[str],
    out: str = "index",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    weight: str | None = None,
) -> DataFrame:
    """Add ``out`` = 0-based position of each row in ascending ``order``.

    The order must be total (no two rows equal on every order column) for the
    numbering to be deterministic. With ``weight``, ``out`` is instead the sum
    of the weights of all earlier rows (a running total that excludes the row).
    """
    n = df.count()
    if not n:
        return df.withColumn(out, F.lit(None).cast("long"))
    buckets = math.ceil(n / rows_per_bucket)
    w = F.lit(1) if weight is None else F.col(weight)
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_w").over(within), F.lit(0))
    if buckets == 1:  # nothing comes before a single bucket, so its rows are read only once
        return df.withColumns({"_bucket": F.lit(0), "_w": w}).withColumn(out, before).drop("_bucket", "_w")
    # Stored, because the sampled bounds may differ when the plan runs again.
    tagged = materialize(df.repartitionByRange(buckets, *order).withColumn("_bucket", F.spark_partition_id())).withColumn("_w", w)
    counts = tagged.groupBy("_bucket").agg(F.sum("_w").alias("_cnt"))
    # At most `buckets` rows: a bounded table, numbered with one small window.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + before)
        .drop("_bucket", "_offset", "_w")
    )


QUANTILE_BUCKETS = 1024
QUANTILE_FINAL_VALUES = 100_000


def _select_ranks(counted: DataFrame, group: Sequence[str], targets: DataFrame,
                  buckets: int = QUANTILE_BUCKETS, small: int = QUANTILE_FINAL_VALUES) -> DataFrame:
    """The value at 0-based rank ``_r`` for every target row (group..., ``_t``, ``_r``).

    ``counted`` holds distinct values ``_v`` with multiplicity ``_c``. Each
    pass builds an equal-width histogram of the values still in a target's
    range, keeps the bucket holding the target rank, and narrows the range to
    that bucket's smallest and largest value; once a range holds at most
    ``small`` distinct values they are ranked directly. Every window spans one
    target's histogram (``buckets`` rows) or its final few values, never a
    whole group.
    """
    g = list(group)
    bounds = counted.groupBy(*g).agg(F.min("_v").alias("_gmin"), F.max("_v").alias("_gmax"),
                                     F.count(F.lit(1)).alias("_m"))
    widest = bounds.agg(F.max("_m").alias("m")).first()["m"]
    state = (targets.join(bounds, g) if g else targets.crossJoin(bounds)).select(
        *g, "_t", "_r", F.col("_gmin").alias("_lo"), F.col("_gmax").alias("_hi"), F.lit(0).cast("long").alias("_off"))
    while widest is not None and widest > small:
        joined = counted.join(state, g) if g else counted.crossJoin(state)
        cand = joined.filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
        b = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(buckets - 1))) \
            .otherwise(F.lit(0)).cast("int")
        hist = cand.withColumn("_b", b).groupBy(*g, "_t", "_r", "_off", "_b").agg(
            F.sum("_c").alias("_bc"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"),
            F.count(F.lit(1)).alias("_bm"))
        run = Window.partitionBy(*g, "_t").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = hist.withColumn("_end", F.col("_off") + F.sum("_bc").over(run))
        chosen = cum.filter((F.col("_end") - F.col("_bc") <= F.col("_r")) & (F.col("_r") < F.col("_end")))
        state = materialize(chosen.select(*g, "_t", "_r", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                                          (F.col("_end") - F.col("_bc")).alias("_off"), "_bm"))
        widest = state.agg(F.max("_bm").alias("m")).first()["m"]
        state = state.drop("_bm")
    joined = counted.join(state, g) if g else counted.crossJoin(state)
    cand = joined.filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    run = Window.partitionBy(*g, "_t").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = cand.withColumn("_end", F.col("_off") + F.sum("_c").over(run))
    hit = cum.filter((F.col("_end") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_end")))
    return hit.select(*g, "_t", F.col("_v").alias("_value"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
    names: Sequence[str] | None = None,
    buckets: int = QUANTILE_BUCKETS,
    small: int = QUANTILE_FINAL_VALUES,
) -> DataFrame:
    """Linearly interpolated quantiles of non-null, non-NaN ``value`` per group.

    For n values sorted ascending, h = (n - 1) p and the quantile is
    v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]). Groups with no
    values are absent. Returns ``group`` columns, ``n`` and one column per
    probability (named by ``names`` or ``q<p>``). Values are reduced to
    (value, multiplicity) first, so a value repeated a billion times is one
    row; the order statistics are then found by histogram refinement
    (``_select_ranks``), so no step holds a whole group in one task.
    """
    g = list(group)
    names = list(names or [f"q{str(p).replace('.', '_')}" for p in probs])
    v = F.col(value).cast("double")
    clean = df.select(*g, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Stored, because sizes, ranges and every pass read it; otherwise each would shuffle all values again.
    counted = materialize(clean.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))
    sizes = counted.groupBy(*g).agg(F.sum("_c").alias("n"))
    rows = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h).cast("long")
        rows.append(sizes.select(*g, F.lit(2 * i).alias("_t"), lo.alias("_r")))
        rows.append(sizes.select(*g, F.lit(2 * i + 1).alias("_t"), F.least(lo + 1, F.col("n") - 1).alias("_r")))
    targets = rows[0]
    for r in rows[1:]:
        targets = targets.unionByName(r)
    picked = _select_ranks(counted, g, targets, buckets, small)
    aggs = []
    for i in range(len(probs)):
        aggs += [F.max(F.when(F.col("_t") == 2 * i, F.col("_value"))).alias(f"_lo{i}"),
                 F.max(F.when(F.col("_t") == 2 * i + 1, F.col("_value"))).alias(f"_hi{i}")]
    wide = picked.groupBy(*g).agg(*aggs)
    res = sizes.join(wide, g) if g else sizes.crossJoin(wide)
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        res = res.withColumn(name, F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
        res = res.drop(f"_lo{i}", f"_hi{i}")
    return res
