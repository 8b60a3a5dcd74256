"""Quality rules: one threshold table, compiled into one projection.

Every measure is a built-in SQL expression over the words of the whole text, so
Spark evaluates the rules in a single pass over the rows, with no shuffle and no
user function. Adding a rule means adding a row to the table.

Defined cases: a null or empty text has no words, so it fails the base rules
and is not kept. Repeated rows are judged one by one. Extra columns are passed
on by :func:`kept_documents` and ignored by :func:`measure_quality`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have he in is it not of on or that the they this to was were with you "
    "aber auch auf aus bei das dem den der des die ein eine er für ich im ist mit nicht sich sie und von zu "
    "au ce dans de des du elle en est et il la le les mais ne par pas pour que qui se sur un une "
    "al como con de del el en es esta la las lo los no para pero por que se su un una y"
).split()


class Rule(NamedTuple):
    """Keep a text while ``low <= count / per <= high``; None leaves a side open."""

    name: str
    count: str
    per: str
    low: float | None
    high: float | None


# Bounds are inclusive. Stop words count only as written in lower case, so text in
# capitals or with symbols glued to its words has almost none.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 1.5, 20.0),
    Rule("symbol_ratio", "n_symbols", "n_words", None, 0.1),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.02, None),
    Rule("duplicate_line_ratio", "n_dup_lines", "n_lines", None, 0.5),
)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


def _measured(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the struct ``_m`` of counts."""
    spaced = F.coalesce(F.col(text), F.lit(""))
    for code in range(0x09, 0x0E):
        spaced = F.replace(spaced, F.lit(chr(code)), F.lit(" "))
    df = df.withColumn("_t", spaced)
    df = df.withColumn("_w", F.array_remove(F.split("_t", " "), ""))
    windows = f"slice(_w, 1, greatest(size(_w) - {WINDOW - 1}, 0))"
    following = ", ".join(f"_w[i + {k}]" for k in range(1, WINDOW))
    df = df.withColumn("_h", F.expr(f"transform({windows}, (w, i) -> xxhash64(w, {following}))"))
    # Only a text with repeated hashes goes on. Sorting (hash, position) pairs brings equal
    # windows together; a pair is one long whose low bits, as many as needed, hold the position.
    df = df.withColumn("_s", F.expr("shiftleft(1L, cast(ceil(log2(size(_w) + 2)) as int))"))
    df = df.withColumn(
        "_p",
        F.expr(
            "CASE WHEN size(array_distinct(_h)) < size(_h) "
            "THEN sort_array(transform(_h, (h, i) -> (h & ~(_s - 1)) | i)) ELSE cast(array() as array<bigint>) END"
        ),
    )
    same = " AND ".join(f"_w[cast(a & (_s - 1) as int) + {k}] = _w[cast(b & (_s - 1) as int) + {k}]" for k in range(WINDOW))
    df = df.withColumn(
        "_r",
        F.expr(
            "flatten(filter(zip_with(_p, slice(_p, 2, size(_p)), (a, b) -> "
            f"CASE WHEN (a & ~(_s - 1)) = (b & ~(_s - 1)) AND {same} "
            "THEN array(a & (_s - 1), b & (_s - 1)) END), p -> p IS NOT NULL))"
        ),
    )
    df = df.withColumn("_r", F.sort_array(F.array_distinct("_r")))
    df = df.withColumn("_l", F.expr(f"filter(split(coalesce(`{text}`, ''), '\\n'), l -> l RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')"))
    stop = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    counts = {
        "n_words": "size(_w)",
        "word_chars": "length(replace(_t, ' ', ''))",
        "n_symbols": f"size(split(_t, '{SYMBOLS}')) - 1",
        "n_dup_lines": "size(_l) - size(array_distinct(_l))",
        # Each repeated window adds its words up to the next repeated window.
        "n_repeat_words": f"aggregate(zip_with(_r, slice(_r, 2, size(_r)), (a, b) -> least(coalesce(b - a, {WINDOW}), {WINDOW})), "
        "0L, (s, x) -> s + x)",
        "n_lines": "size(_l)",
        "n_stop_words": f"size(filter(_w, w -> w IN ({stop})))",
    }
    packed = F.struct(*[F.expr(counts[c]).cast("long").alias(c) for c in _COUNTS])
    # explode of one element: a later filter on the counts stays above it, so Spark does not
    # copy these expressions into the filter and evaluate them again for every word.
    kept = [c for c in df.columns if c not in ("_t", "_w", "_h", "_s", "_p", "_r", "_l")]
    return df.select(*kept, F.explode(F.array(packed)).alias("_m"))


def compiled(rules: tuple[Rule, ...]) -> Column:
    """The whole threshold table as one boolean expression."""
    parts = []
    for rule in rules:
        parts += [f"{rule.count} >= {rule.low}D * {rule.per}"] if rule.low is not None else []
        parts += [f"{rule.count} <= {rule.high}D * {rule.per}"] if rule.high is not None else []
    return F.expr(" AND ".join(parts) or "true")


BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def measure_quality(df: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: the counts, ``base_failed`` and the verdict ``kept``."""
    out = _measured(df.select(df[key], df[text].alias("_text")), "_text").select(key, "_m.*")
    out = out.withColumn("base_failed", F.expr(BASE_FAILED))
    passed = ~F.col("base_failed") & F.coalesce(compiled(rules), F.lit(False))
    return out.select(key, *_COUNTS[:5], "base_failed", passed.alias("kept"), *_COUNTS[5:])


def kept_documents(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows that pass, with the columns of ``df``."""
    packed = df.select(F.struct(*[df[c] for c in df.columns]).alias("_row"), df[text].alias("_text"))
    judged = _measured(packed, "_text").select("_row", "_m.*")
    passed = ~F.expr(BASE_FAILED) & F.coalesce(compiled(rules), F.lit(False))
    return judged.where(passed).select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document in ``folder``."""
    return measure_quality(spark.read.parquet(f"{folder}/documents.parquet"))
