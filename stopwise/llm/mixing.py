"""Mixing sources to target weights with hierarchical token budgets.

Documents form a tree: domain (by length), language, source. A total token
budget flows from the root to the leaves in proportion to the weights. A leaf
that cannot use its share (it holds too few tokens, even repeated for
``max_epochs``) leaves the rest to its siblings; only what a whole subtree
cannot use goes to the siblings of its parent. Each leaf then reads its
documents in a seeded order, epoch by epoch, up to its budget: whole epochs
first, then the longest prefix of one more epoch that fits.

Only sums per leaf and per slice of the seeded order are shuffled, never texts,
and the prefix of a leaf is found without gathering the leaf in one task.

Defined cases: null and empty texts have no tokens and are left out. Null
language or source is a branch of its own. Rows that repeat a key are taken or
left together. A weight that is not listed is 1; a weight of 0 gives a branch
no budget. Columns of the input pass through under their own names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

LEVELS = ("_domain", "_lang", "_source")

# Target weights by branch name, relative to the branch's siblings.
WEIGHTS: dict[str, dict[str, float]] = {
    "_domain": {"note": 1.0, "article": 4.0, "book": 5.0},
    "_lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    "_source": {},
}
ADDED = ("_epoch", "_tokens", "_domain")
MAX_EPOCHS = 2
SEED = 17
SLICES = 256
MAX_BROADCAST_LEAVES = 100_000


def _domain(text: Column) -> Column:
    size = F.length(text)
    return F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("book")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    value = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        value = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(value)
    return value


def share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` of each parent among its nodes by ``weight``, at most ``capacity`` each.

    Sorted by capacity per weight, the nodes that fill up come first. The rest
    divide what is left in proportion to their weights.
    """
    order = Window.partitionBy(*parent).orderBy(F.expr("capacity / weight"), *[c for c in LEVELS if c in nodes.columns and c not in parent])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    group = Window.partitionBy(*parent)
    return (
        nodes.where("weight > 0 AND capacity > 0")
        .withColumn("left_over", F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(after))
        .withColumn("full", F.expr("capacity * rest <= left_over * weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.expr("left_over / rest"))).over(group))
        .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("level")))
        .drop("left_over", "rest", "full", "level", "weight", "capacity")
    )


def leaf_budgets(leaves: DataFrame, total: Column, weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """Budget of every leaf; ``leaves`` has the level columns and ``tokens``.

    Leaves below a branch of weight 0 get nothing, so they add nothing to what the branches above can take.
    """
    plan = leaves.agg(total.cast("double").alias("budget"))
    for level in LEVELS:
        leaves = leaves.where(_weight(level, weights) > 0)
    for depth, level in enumerate(LEVELS, 1):
        above = list(LEVELS[: depth - 1])
        nodes = leaves.groupBy(*LEVELS[:depth]).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        nodes = nodes.join(plan, above) if above else nodes.crossJoin(plan)
        plan = share(nodes, above)
    return plan


def mix_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The selected documents, once per epoch they are read in, with ``_epoch`` and ``_tokens``.

    ``budget`` is in tokens (words); by default as many as the documents hold. Columns of ``docs`` that are named like an
    added one are replaced by it.
    """
    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c not in ADDED]).alias("_row"),
        docs[key].cast("string").alias("_key"),
        _domain(docs[text]).alias("_domain"),
        F.coalesce(docs[lang].cast("string"), F.lit("")).alias("_lang"),
        F.coalesce(docs[source].cast("string"), F.lit("")).alias("_source"),
        docs[text].alias("_text"),
    )
    counted = F.coalesce(F.regexp_count("_text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(packed.select("_key", *LEVELS, counted.alias("tokens")).where("tokens > 0"), "mix-sizes")
    leaves = stored(sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens")
    plan = leaves.join(leaf_budgets(leaves, total, weights, max_epochs), list(LEVELS))
    plan = plan.select(
        *LEVELS,
        F.least(F.floor(F.expr("budget / tokens + 1e-9")), F.lit(max_epochs)).cast("long").alias("epochs"),
        F.expr("budget - floor(budget / tokens + 1e-9) * tokens").alias("rest"),
    )
    plan = _small(stored(plan, "mix-plan"))

    # The prefix of the last epoch: sums per slice of the seeded order find the slice in
    # which the budget ends; only that slice of each leaf is then summed row by row.
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_key"))
    placed = sizes.join(plan, list(LEVELS)).where("rest > 0").withColumn("place", place)
    placed = placed.withColumn("slice", F.shiftrightunsigned("place", 64 - SLICES.bit_length() + 1)).withColumn(
        "place", F.expr("place ^ (-9223372036854775807L - 1)")
    )
    per_slice = placed.groupBy(*LEVELS, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy(*LEVELS).orderBy("slice")
    per_slice = per_slice.withColumn("reached", F.sum("tokens").over(upto))
    last = per_slice.where("reached > rest AND reached - tokens <= rest").select(
        *LEVELS, "slice", (F.col("rest") - F.col("reached") + F.col("tokens")).alias("room")
    )
    inside = placed.join(last, [*LEVELS, "slice"])
    run = Window.partitionBy(*LEVELS, "slice").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = inside.withColumn("reached", F.sum("tokens").over(run)).groupBy(*LEVELS).agg(
        F.max(F.when(F.col("reached") <= F.col("room"), F.col("place"))).alias("end")
    )
    ends = ends.join(last, list(LEVELS)).select(*LEVELS, F.col("slice").alias("end_slice"), "end")
    final = _small(stored(plan.join(ends, list(LEVELS), "left"), "mix-ends"))

    chosen = packed.where(counted > 0).join(final, list(LEVELS)).withColumn("place", place)
    chosen = chosen.withColumn("slice", F.shiftrightunsigned("place", 64 - SLICES.bit_length() + 1)).withColumn(
        "place", F.expr("place ^ (-9223372036854775807L - 1)")
    )
    partly = F.expr("rest > 0 AND (end_slice IS NULL OR slice < end_slice OR (slice = end_slice AND place <= end))")
    copies = F.col("epochs") + F.when(partly, 1).otherwise(0)
    return (
        chosen.where(copies > 0)
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
        .select("_row.*", "_epoch", counted.alias("_tokens"), "_domain")
    )


def _small(leaves: DataFrame) -> DataFrame:
    """Broadcast a table of leaves if its counted size allows it; else Spark joins by shuffle."""
    return F.broadcast(leaves) if leaves.count() <= MAX_BROADCAST_LEAVES else leaves


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` mixed to the target weights: one row per document and epoch."""
    mixed = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", F.col("_domain").alias("domain"), "lang", "source", F.col("_epoch").alias("epoch"), F.col("_tokens").alias("n_tokens"))
