"""Spelling variants against edit distances over all pairs of invented words."""

from __future__ import annotations

import random
from collections import Counter

from stopwise.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def all_pairs(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}
    found = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return found


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    letters = "abcé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    for _ in range(240):
        word, i = rng.choice(words), rng.randrange(10)
        words.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + "b" + word[i + 1 :]]))
    drawn = [w for w in words for _ in range(rng.choice([1, 4, 5, 6, 30, 31, 200, 1100]))]
    rng.shuffle(drawn)
    texts = [" ".join(drawn[i : i + 200]) for i in range(0, len(drawn), 200)]
    # Odd rows: null and empty texts, a repeated row, capitals (É stays), a very long text, a run cut by a digit.
    texts += [None, "", texts[0], texts[0], texts[1].upper(), " ".join(drawn * 3), "abcabc1abcabc abcab"]
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    small = str.maketrans(spelling.CAPITALS, spelling.SMALL)
    runs = Counter(w for t in texts if t for w in "".join(c if c in "abcéABCÉ" else " " for c in t).translate(small).split())
    want = all_pairs({w: n for w, n in runs.items() if len(w) >= 6 and n >= 5})
    found = set(map(tuple, spelling.document_variants(docs).collect()))
    assert found == want
    assert sum(root != form for _, form, root, *_ in found if form) > 0  # chains of several forms
    assert spelling.document_variants(docs.limit(0)).count() == 0
