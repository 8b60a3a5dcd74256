"""Exact operators against brute force on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stopwise.llm import leaks, mixing, packing, quality, repeats, similar
from stopwise.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts):
    """Documents with a column whose name clashes with one that the operators compute."""
    rows = [(i, t, "en" if i and i % 3 else None, f"s{(i or 0) % 2}", "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, edited copies, and odd rows."""
    rng = random.Random(4)
    out = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "One"), (5, "one two"), (None, "no key here at all"), (7, "ab " * 300)]
    for i in range(8, 260):
        if i > 20 and rng.random() < 0.6:
            words = (out[rng.randrange(8, len(out))][1]).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(30)}"
        else:
            words = [f"w{rng.randrange(30)}" for _ in range(rng.choice([4, 10, 14, 19, 25, 60, 200]))]
        out.append((i, " ".join(words).replace("w7 ", "W7\n")))
    return out


def test_quality_counts(spark, texts):
    def brute(text):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        return len(words), sum(map(len, words)), sum(lines.values()) - len(lines), len(covered)

    got = quality.measure_quality(table(spark, texts))
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got.collect())
    assert found == Counter((i, *brute(t)) for i, t in texts)
    assert got.where("base_failed AND kept").count() == 0
    assert quality.kept_documents(table(spark, texts)).columns == ["doc_id", "text", "lang", "source", "n_words"]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(spark, texts, size, percent):
    sets = {}
    for key, text in texts:
        words = WORD.findall((text or "").lower())
        sets[key] = set(zip(*[words[k:] for k in range(size)])) or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a is not None and b is not None and a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = similar.similar_groups(table(spark, texts), size=size, percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((k, len(s), group[k]) for k, s in sets.items())


def test_components_by_contraction_and_in_one_task(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)], "a long, b long")

    def sets(limit):
        groups = {}
        for row in connected(links, limit).collect():
            groups.setdefault(row.root, set()).add(row.node)
        return sorted(map(sorted, groups.values()))

    assert sets(40) == sets(10_000) == [list(range(301)), list(range(1000, 1200))]


@pytest.mark.parametrize("limit", [repeats.MAX_BROADCAST, 0])
def test_repeats(spark, texts, monkeypatch, limit):
    monkeypatch.setattr(repeats, "MAX_BROADCAST", limit)
    first = {}
    coded = [(i, (t or "").encode()) for i, t in texts]
    for key, data in coded:
        for p in range(len(data) - 49):
            if key is not None:
                first[data[p : p + 50]] = min(key, first.get(data[p : p + 50], key))
    expected = set()
    for key, data in coded:
        mask = bytearray(len(data))
        for p in range(len(data) - 49):
            if key is not None and first[data[p : p + 50]] < key:
                mask[p : p + 50] = b"\1" * 50
        kept = bytes(x for x, gone in zip(data, mask) if not gone)
        expected.add((key, len(data), sum(mask), len(re.findall(b"\1+", bytes(mask))), hashlib.sha256(kept).hexdigest()))
    got = repeats.without_repeats(table(spark, texts)).drop("kept")
    assert {tuple(r) for r in got.collect()} == expected


def test_packing_round_trip(spark, texts):
    ranks = packing.read_ranks()
    coder = packing.WordCoder(ranks)
    rows = packing.pack_documents(table(spark, texts), ranks, row_tokens=64).collect()
    parts = {}
    for row in rows:
        ids = np.frombuffer(row.token_ids, np.uint16)
        assert len(ids) == 64 and row.segment_ends[-1] <= 64
        for i, (doc, at) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            parts.setdefault(doc, {})[at] = ids[row.segment_ends[i] : row.segment_ends[i + 1]].tolist()
    end = max(ranks.values()) + 1
    for key, text in texts:
        ids = [x for _, part in sorted(parts[key].items()) for x in part]
        assert ids == [*coder.coder.encode_ordinary(text or ""), end]


def test_best_fit():
    rows = packing.pack([5, 4, 3, 6, 2, 25], 10)
    assert sorted(sum(n for *_, n in r) for r in rows) == [5, 10, 10, 10, 10]


def test_leaks_find_changed_values(spark):
    # Made-up questions: the second document changes every value, the third mixes them up.
    item = "On Monday the farmer told Anna that 12 apples cost 30 cents and that Anna should buy 12 apples before noon today."
    docs = [
        (1, "Some text first. " + item + " Then more."),
        (2, item.replace("Anna", "Omar").replace("12", "7").replace("30", "95")),
        (3, item.replace("told Anna", "told Omar").replace("12 apples cost", "7 apples cost")),
        (4, "A farmer sells apples in town every day and nobody asks what they cost before noon."),
        (5, None),
    ]
    benchmark = spark.createDataFrame([(9, item), (10, ""), (11, None)], "item_id long, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(table(spark, docs), benchmark).collect()}
    assert set(found) == {1, 2} and found[1].n_changed == 0 and found[2].n_changed == 3


def test_leaks_judge_each_occurrence(spark):
    # Made-up question, found as it is and again with other values; the second copy lacks a word.
    item = "On Monday the farmer told Anna that 12 apples cost 30 cents and that Anna should buy 12 apples before noon today."
    other = item.replace("Anna", "Omar").replace("12", "7").replace("30", "95").replace("On Monday", "Now")
    # A phrase of the question that comes twice, with another number each time.
    twice = "We saw that 4 boxes of red apples were sold at the market, then that 9 boxes of red apples were sold at the market."
    docs = [(1, f"{item} {other}"), (2, f"{other} Some text. {item}"), (3, twice)]
    benchmark = spark.createDataFrame([(9, item), (10, twice)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(table(spark, docs), benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9), (3, 10)}
    assert {(r.n_changed, r.n_conflicts, r.coverage) for r in found.values()} == {(0, 0, 1.0)}


def test_leaks_find_names_that_open_sentences(spark):
    # Made-up questions with a name at the start of the text or of each sentence.
    short = "Anna has 3 apples and buys 7 more at the market"
    long = "Anna picks 3 red apples from the old tree. Ben takes some of them home to his mother. Anna eats one. How many are left on the table?"
    docs = [
        (1, short.replace("Anna", "Omar")),
        (2, long.replace("Anna", "Omar").replace("Ben", "Lena").replace("3", "8")),
        (3, "so " + short.replace("Anna", "Omar").replace("7", "9")),
        (4, long.replace("How", "and how").replace("3", "8")),
    ]
    benchmark = spark.createDataFrame([(9, short), (10, long)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_changed) for r in leaks.find_leaks(table(spark, docs), benchmark).collect()}
    assert found == {(1, 9, 1), (2, 10, 3), (3, 9, 2), (4, 10, 1)}


def test_leaks_find_verbatim_copies_of_dense_items(spark):
    # Made-up questions that are nearly all names, numbers and units.
    runs = "Mia ran 5 km, Omar 7 km, Lena 9 km, Ben 12 km and Ida 4 km."
    sums = "12 + 7 + 31 + 5 + 88 = 143"
    docs = [(1, f"Some text. {runs} More text."), (2, f"See {sums}."), (3, f"it says {runs.lower()}"), (4, runs.replace("5", "6").replace("12", "3")), (5, "12 + 8 + 31 + 5 + 88 = 144")]
    benchmark = spark.createDataFrame([(9, runs), (10, sums), (11, "2 + 2 = 4")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in leaks.find_leaks(table(spark, docs), benchmark).collect()}
    assert found == {(1, 9, 1.0), (2, 10, 1.0), (3, 9, 1.0)}


def test_mixing_passes_shares_of_weight_0_on(spark):
    docs = [(i, "w " * 10, "en" if i < 100 else "de", f"s{i % 2}") for i in range(200)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    # English has one usable source with 500 tokens; German takes the rest of its share.
    weights = {"_source": {"s0": 1.0, "s1": 0.0}, "_lang": {"en": 3.0, "de": 1.0}}
    mixed = mixing.mix_documents(docs, weights=weights, budget=1_000, max_epochs=1)
    assert dict(mixed.groupBy("lang").agg({"_tokens": "sum"}).collect()) == {"en": 500, "de": 500}
    again = mixing.mix_documents(mixed, weights=weights, budget=1_000, max_epochs=1)  # has the added columns already
    assert again.select(*mixed.columns).count() == 100


def test_mixing_follows_weights(spark):
    docs = [(i, "word " * 20) for i in range(4000)]
    weights = {"_source": {"s0": 3.0, "s1": 1.0}}
    mixed = mixing.mix_documents(table(spark, docs + [(9000, None)]), weights=weights, budget=40_000)
    assert mixed.columns[:5] == ["doc_id", "text", "lang", "source", "n_words"]
    tokens = dict(mixed.groupBy("source").agg({"_tokens": "sum"}).collect())
    assert abs(tokens["s0"] - 30_000) <= 100 and abs(tokens["s1"] - 10_000) <= 100
    # More than all sources can give: every document is read in every epoch.
    assert mixing.mix_documents(table(spark, docs), weights=weights, budget=10**9, max_epochs=3).count() == 12_000


def test_empty_tables(spark):
    empty = table(spark, [(1, "a")]).where("doc_id = 2")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        quality.measure_quality(empty),
        similar.similar_groups(empty),
        repeats.without_repeats(empty),
        packing.pack_documents(empty, packing.read_ranks()),
        leaks.find_leaks(empty, benchmark),
        mixing.mix_documents(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)
