"""Tokens of made-up texts with very long runs of white space."""

from __future__ import annotations

import numpy as np
import pytest

from stopwise.llm.packing import WordCoder, pack_documents, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.mark.parametrize("run", [" " * 20_000, "\n" * 20_001, " \n\n\t" * 5_000, " " * 12_000 + "\n"])
@pytest.mark.parametrize("text", ["{0}", "a b{0}", "{0}c d", "a  b{0}c{0}!{0}", "{0}\x1c7"])
def test_long_runs_give_the_tokenisers_own_ids(ranks, run, text):
    coder = WordCoder(ranks)
    text = text.format(run)
    assert np.frombuffer(coder.encode(text), coder.kind).tolist() == coder.coder.encode_ordinary(text)


def test_a_million_spaces_are_packed(spark, ranks):
    text = "a" + " " * 1_000_000 + "b"
    rows = pack_documents(spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string"), ranks).collect()
    pieces = sorted(
        (doc, at, row.token_ids[2 * a : 2 * b])
        for row in rows
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.segment_ends, row.segment_ends[1:])
    )
    ids = np.frombuffer(b"".join(p[2] for p in pieces if p[0] == 1), np.uint16)
    assert len(pieces[-1][2]) == 2 and len(ids) == 2 * (1_000_000 + 2)
