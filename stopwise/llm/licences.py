"""Licence statements found by a trained paragraph classifier.

A sparse logistic regression over single words and word pairs assigns each
paragraph (a line of text) to a licence family or to ``none``. It is trained, when
the job starts, on the statements below set into invented surroundings. A held-out
part of that table fixes the confidence below which a paragraph is ``unknown``. The
prediction is confirmed when the paragraph also contains most of one of the family's
statements; one that holds only part of a statement is ``unknown``, with less it is ``none``.

Notices are often wrapped, so each line is also read together with the words that follow
it up to the next blank line, as far as a statement can reach. A statement found only that
way is reported once, at the line where it begins.

Only words and pairs of the training statements have weights, so a paragraph with
none of them is ``none`` without further work; that is what lets whole texts be read.

Defined cases: null and empty texts hold no paragraphs. A paragraph that repeats is
reported each time, by its number. Repeated rows and extra columns change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stopwise.llm.arrays import Slice, Words, bare, distinct, mix, slices, small_latin, words

NONE, UNKNOWN = "none", "unknown"
# Typical statements of each family; ``none`` has sentences with the same words that grant nothing.
STATEMENTS: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "This software is distributed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Content is available under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available for noncommercial use under CC BY-NC-ND 4.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This file is in the public domain.",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright 2021 Example Ltd. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorised copying of this file is strictly prohibited.",
    ),
    NONE: (
        "The new version of the work was released in the spring and is free for any person to use.",
        "You may need a driving licence and a copy of your permission from the general office.",
        "The public library is under the old town hall, and the files are available to all.",
        "Rights and terms were met with free modification of the source by the following author.",
        "All of this is in the text, with or without the international version of the law.",
        "The university at Cambridge and the students of this project use software in the public interest.",
        "She reserved a table under her name for all of the related family.",
        "Common conditions in general use are that the file is not in the way of other work.",
    ),
}
CLASSES = (NONE, *sorted(k for k in STATEMENTS if k != NONE))
BITS = 16
CONFIRMED = 0.6
FILLER = "und the ein de que thing nder ation les esta with ment ung river lo stone para une über walk".split()


class Model(NamedTuple):
    weights: np.ndarray  # (2**BITS, classes)
    bias: np.ndarray
    known: np.ndarray  # which features occur in the statements
    least: float  # lower confidence means unknown
    statements: list[tuple[int, np.ndarray]]  # class and features of each statement


def features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Paragraph number within the slice and feature number of each word and each pair of words."""
    found = words(part._replace(data=small_latin(part.data)), bare(part))
    return _features(found, paragraphs(part)[found.start])


def wrapped(found: Words, line: np.ndarray, reach: int) -> tuple[Words, np.ndarray]:
    """Words around each line break inside a block of lines, up to ``reach`` on both sides, and the line before the break."""
    n = len(line)
    begins = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if n else np.zeros(0, np.int64)
    apart = np.ones(len(begins), dtype=bool)
    apart[1:] = (line[begins[1:]] - line[begins[1:] - 1] > 1) | (found.row[begins[1:]] != found.row[begins[1:] - 1])
    stops = np.append(begins[apart], n)
    breaks = np.flatnonzero(~apart)
    low = np.maximum(begins[breaks - 1], begins[breaks] - reach)
    high = np.minimum(stops[np.searchsorted(stops, begins[breaks], side="right")], begins[breaks] + reach)
    size = high - low
    at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
    return Words(*[x[at] for x in found]), np.repeat(line[begins[breaks - 1]], size)


def _features(found: Words, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    one = found.hash >> np.uint64(64 - BITS)
    pair = mix(found.hash[:-1] * np.uint64(7) + found.hash[1:]) >> np.uint64(64 - BITS)
    joined = line[:-1] == line[1:]
    return np.concatenate([line, line[:-1][joined]]), np.concatenate([one, pair[joined]]).astype(np.int64)


def paragraphs(part: Slice) -> np.ndarray:
    """For each byte the number of its paragraph, counted over the whole slice."""
    starts = np.zeros(len(part.data) + 1, dtype=np.int32)
    starts[1:] = part.data == 10
    # A text starts a paragraph even where the one before does not end in a line break.
    np.add.at(starts, part.offsets[1:-1], 1)
    return np.cumsum(starts, dtype=np.int32)


def _table(lines: list[str]) -> list[np.ndarray]:
    out = []
    for line in lines:
        part = next(slices(pa.array([line])))
        out.append(np.unique(features(part)[1]))
    return out


def train(rounds: int = 300, seed: int = 3) -> Model:
    """Fit by gradient descent; every third variant is held out to calibrate the threshold."""
    rng = np.random.default_rng(seed)
    lines, labels = [], []
    for name, statements in STATEMENTS.items():
        for statement in statements:
            for variant in range(9):
                filler = [" ".join(rng.choice(FILLER, rng.integers(0, 3 * variant + 1))) for _ in range(2)]
                lines.append(f"{filler[0]} {statement} {filler[1]}")
                labels.append(CLASSES.index(name))
    for _ in range(120):
        lines.append(" ".join(rng.choice(FILLER, rng.integers(1, 30))))
        labels.append(0)
    table, labels = _table(lines), np.array(labels)
    statements = [(CLASSES.index(n), f) for n, s in STATEMENTS.items() if n != NONE for f in _table(list(s))]
    known = np.zeros(1 << BITS, dtype=bool)
    known[np.concatenate([f for _, f in statements])] = True
    table = [f[known[f]] for f in table]
    size = np.array([len(f) for f in table])
    row, column = np.repeat(np.arange(len(table)), size), np.concatenate(table)
    weights, bias = np.zeros((1 << BITS, len(CLASSES))), np.zeros(len(CLASSES))
    fitted = np.arange(len(table)) % 3 != 2
    wanted = np.eye(len(CLASSES))[labels]
    share = 1 / np.sqrt(np.maximum(size, 1))
    for _ in range(rounds):
        miss = (_chances(row, column, share, len(table), weights, bias) - wanted) * fitted[:, None]
        np.add.at(weights, column, -0.1 * (miss * share[:, None])[row])
        bias -= 0.02 * miss.sum(axis=0)
    chance = _chances(row, column, share, len(table), weights, bias)
    right = (chance.argmax(axis=1) == labels) & ~fitted & (labels > 0)
    return Model(weights, bias, known, float(np.quantile(chance[right].max(axis=1), 0.02)), statements)


def _chances(row: np.ndarray, column: np.ndarray, share: np.ndarray, n: int, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    total = np.zeros((n, len(bias)))
    np.add.at(total, row, weights[column])
    total = total * share[:, None] + bias
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _judged(line: np.ndarray, feature: np.ndarray, model: Model) -> dict[int, tuple[str, float, float]]:
    """Family, confidence and overlap by line number, for lines that hold a statement or part of one."""
    hit = np.flatnonzero(model.known[feature])
    pairs = distinct(line[hit].astype(np.int64) << BITS | feature[hit])
    line, feature = pairs >> BITS, pairs & (1 << BITS) - 1
    lines, row, size = np.unique(line, return_inverse=True, return_counts=True)
    if not len(lines):
        return {}
    chance = _chances(row, feature, 1 / np.sqrt(size), len(lines), model.weights, model.bias)
    best = chance.argmax(axis=1)
    ends = np.cumsum(size)
    out = {}
    for i in np.flatnonzero(best):
        own = feature[ends[i] - size[i] : ends[i]]
        overlap = max(len(np.intersect1d(own, f, assume_unique=True)) / len(f) for c, f in model.statements if c == best[i])
        sure = float(chance[i, best[i]])
        if overlap >= CONFIRMED:
            out[int(lines[i])] = CLASSES[best[i]] if sure >= model.least else UNKNOWN, sure, overlap
        elif sure >= model.least and overlap >= CONFIRMED / 2:
            out[int(lines[i])] = UNKNOWN, sure, overlap
    return out


def classify(part: Slice, model: Model) -> list[tuple[int, int, str, float, float]]:
    """Row, paragraph in its text, family, confidence and overlap of each licence paragraph."""
    found = words(part._replace(data=small_latin(part.data)), bare(part))
    number = paragraphs(part)
    line = number[found.start]
    judged = _judged(*_features(found, line), model)
    around, first_line = wrapped(found, line, max(len(f) for _, f in model.statements) // 2 + 1)
    joined = {k: v for k, v in _judged(*_features(around, first_line), model).items() if v[0] != UNKNOWN}
    last = dict(zip(first_line.tolist(), number[around.start].tolist()))
    # Matches that share lines are one statement if they agree in the family or one is fuller; of equal ones the latest start holds.
    taken = {k: [v] for k, v in judged.items() if v[0] != UNKNOWN}
    kept = []
    for k in sorted(joined, key=lambda k: (-joined[k][2], -k)):
        own = range(k, last[k] + 1)
        if any(v[0] == joined[k][0] or v[2] > joined[k][2] for at in own for v in taken.get(at, ())):
            continue
        kept.append((k, joined[k]))
        for at in own:
            taken.setdefault(at, []).append(joined[k])
            if at in judged and judged[at][0] == UNKNOWN:
                del judged[at]
    # Number of the first paragraph of each text, to count paragraphs from 0 within it.
    first = number[np.minimum(part.offsets[:-1], len(part.data))]
    out = []
    for k, found_there in sorted([*judged.items(), *kept]):
        text = int(np.searchsorted(first, k, side="right")) - 1
        out.append((text, int(k - first[text]), *found_there))
    return out


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence paragraph: document, paragraph number, family, confidence, overlap."""
    model = docs.sparkSession.sparkContext.broadcast(train())
    rows = docs.select(docs[key], docs[text].alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = classify(part, model.value)
                row, place, family, sure, overlap = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64()) if not found else pa.array([r + part.first for r in row])),
                        pa.array(place, pa.int64()),
                        pa.array(family, pa.string()),
                        pa.array(sure, pa.float64()),
                        pa.array(overlap, pa.float64()),
                    ],
                    names=[key, "paragraph", "licence", "confidence", "overlap"],
                )

    return rows.mapInArrow(scan, f"`{key}` {kind}, paragraph bigint, licence string, confidence double, overlap double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document of ``folder``."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
