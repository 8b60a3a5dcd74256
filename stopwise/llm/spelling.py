"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Words at one edit are found by chunks. The longer word of a pair (by order, if equally long) is cut into two
disjoint chunks; one edit leaves one of them whole. It then stands in the other word as a positional gram,
shifted by the difference in length if the edit lies before it, and not at all otherwise. So words are joined
on the text of a chunk and of the grams at most one place away, and the pairs are verified. Short chunks are
shared by very many words. The key therefore also holds what the same rule leaves whole in the rest of the
word: one of its two halves. No list of words with one key is cut off.

Defined cases: null texts have no words. Repeated rows count each. Words of equal frequency are ordered by their
code points. Extra columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

# Letters of western languages; only A-Z have their small form put in place.
LETTERS = "[a-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word's form has to be so many times as frequent as the word.
DOMINANCE = 5


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per word of every text: ``key`` and ``word``, in small letters."""
    found = F.regexp_extract_all(F.translate(docs[text], CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))
    return docs.select(docs[key].alias("key"), F.explode(found).alias("word"))


def kept_parts(length: Column, shift: Column | int) -> list[tuple[Column, Column, Column, Column]]:
    """The parts that one edit can leave whole in a word of ``length``: start and size of a chunk and of a half of the rest.

    ``shift`` moves everything that lies behind the edit.
    """
    half = F.floor(length / 2)
    first, second = F.floor(half / 2), F.floor((length - half) / 2)
    zero = F.lit(0)
    return [
        (zero, half, half, second),  # edit in the last quarter
        (zero, half, half + second + shift, length - half - second),  # in the third
        (half + shift, length - half, zero, first),  # in the second
        (half + shift, length - half, first + shift, half - first),  # in the first
    ]


def part_keys(word: Column, length: Column, shift: Column | int) -> Column:
    """A hash for each way in which one edit can leave parts of a word whole."""
    parts = kept_parts(length, shift)
    return F.array(*[
        F.xxhash64(length, F.lit(way), F.substring(word, start + 1, size), F.substring(word, other + 1, rest))
        for way, (start, size, other, rest) in enumerate(parts)
    ])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words at one edit, each in both orders.

    ``words`` has distinct ``word`` values and their count ``n``; the pairs are ``word``, ``n``, ``near``, ``near_n``.
    """
    length = F.char_length("word")
    chunks = words.select(F.explode(part_keys(F.col("word"), length, 0)).alias("part"), "word", "n")
    # As the shorter word, or the first of two of equal length.
    grams = F.concat(part_keys(F.col("word"), length, 0), part_keys(F.col("word"), length + 1, -1))
    others = words.select(F.explode(grams).alias("part"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    shorter = (F.char_length("near") < length) | (F.col("near") < F.col("word"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = chunks.join(others, "part").where(shorter & one_edit).select("word", "n", "near", "near_n").distinct()
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned)


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each row of ``word``, ``form``, ``form_n``.

    Counts grow by DOMINANCE at every step, which bounds the length of the chains; each round doubles the steps taken.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = 1 + math.ceil(math.log(most, DOMINANCE))
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        later = found.select(F.col("word").alias("root"), F.col("root").alias("last"))
        found = stored(found.join(later, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "roots")
    return found


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Frequent words with their number of near words, their form and the root of their group.

    ``words`` has one row per occurrence, in column ``word``. A word's form is its most frequent near word, if
    that is at least DOMINANCE times as frequent; the root is found by following forms to the last.
    """
    long_enough = words.where(F.char_length("word") >= least_length)
    counts = stored(long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "word_counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    around = near_words(counts).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.order")
    found = stored(around.select("word", "n_near", F.when(form_n >= DOMINANCE * F.col("n"), F.struct(
        F.col("best.form").alias("form"), form_n.alias("form_n"))).alias("best")), "near_counts")
    chains = roots(found.where("best IS NOT NULL").select("word", "best.form", "best.form_n"))
    return (
        counts.join(found, "word", "left").join(chains, "word", "left")
        .select("word", "best.form", F.coalesce("root", "word").alias("root"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.form_n")
    )


def document_variants(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spelling variants among the words of all texts."""
    return spelling_variants(text_words(docs, key, text))
