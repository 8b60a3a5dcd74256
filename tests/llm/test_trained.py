"""Trained operators on held-out rows and small odd cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stopwise.llm import language, licences, pages


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def odd_rows(spark):
    return spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "123 !?", None), (None, "the and", "en")], "doc_id long, text string, lang string")


def test_language_accuracy_on_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(spark):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_rows(spark)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and len(got) == 4


def test_licences(spark):
    # Made-up documents around real licence lines.
    docs = [
        (1, "First line.\nReleased under the MIT License.\nLast line."),
        (2, "All rights reserved."),
        (3, "She reserved a table near the public library and all was well.\nThe software is general."),
        (4, None),
        (5, "x\n\nLicensed under CC BY-NC 4.0."),
    ]
    got = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in got} == {(1, 1, "mit"), (2, 0, "reserved"), (5, 2, "cc-by-nc")}


def test_wrapped_licences(spark):
    # Real notices, wrapped as in source files, in made-up documents.
    gpl = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice."
    )
    docs = [(1, f"A tool.\n\n{gpl}"), (2, f"Some words first.\n{mit}"), (3, bsd), (4, "She said that all\nrights of way were\nreserved for later."), (5, "Released under the\n\nMIT License")]
    docs.append((6, "\n".join([*gpl.split("\n")[:2], "All rights reserved."])))
    got = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string")).where("licence != 'unknown'").collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in got} == {(1, 2, "gpl"), (2, 1, "mit"), (3, 0, "bsd"), (6, 0, "gpl"), (6, 2, "reserved")}


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header class=top><a href=/>Home</a></header>"
        "<nav><ul><li><a href=/a>A</a></li></ul></nav><div class='cookie-notice'>We use cookies on this site to make it better for all.</div>"
        "<article><h1>Title &amp; more</h1><p>First  <b>para</b>graph\nhere.</p><aside>Related things to read about</aside><p>End.</p>"
        "<section id=comments><p>I am a reader and I liked this piece a lot, thank you.</p></section></article>"
        "<form><label>Name</label></form><footer>&copy; Someone</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<article><p>Cut &am"), (4, "w", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    assert got == {1: "Title & more\nFirst paragraph here.\nEnd.", 2: "", 3: "Cut &am", 4: ""}


def test_training_windows_come_from_the_whole_text(spark):
    text = "".join(f"{i:05d} " for i in range(20_000))
    docs = spark.createDataFrame([(k, text, "en") for k in range(12)] + [(99, "short", "de"), (98, None, "de")], "doc_id long, text string, lang string")
    sample = {r.k: r.text for r in language.training_sample(docs, "doc_id", "text", "lang").collect()}
    seen = [int(x) for k in sample if k < 12 for x in sample[k].split() if len(x) == 5]
    assert 99 not in sample or sample[99] == "short"
    assert len(seen) > 1_000 and min(seen) < 2_500 and max(seen) > 17_500
