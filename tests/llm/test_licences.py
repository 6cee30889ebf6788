"""Licence notices against a plain search, and licence expressions."""

from __future__ import annotations

import random
import re

import pytest

from ledgerflow.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_counted_notices_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = [*"under the MIT license apache Version 2 cc by nc Licensé 2.0 CC-BY-NC".split(), "cc by nc by nc", "under the\nMIT License", "İ"]
    texts = [None, "", "...", "under the mit license" * 2, "cc by nc " * 3000]
    texts += [rng.choice([" ", "-", "\n", "/"]).join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    rows = licences.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        want = sorted((i, label) for phrase, label in licences.COUNTED.items()
                      for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert row.licences.n_words == len(words)
        assert [(n.word, n.label) for n in row.licences.notices if n.counted] == want


@pytest.mark.parametrize("text, labels, restriction", [
    ("mit", ["mit"], 0.2),
    ("gpl-3.0-or-later or mit", ["gpl-3", "mit"], 0.2),
    ("gpl-3.0-only and mit", ["gpl-3", "mit"], 0.7),
    ("gpl-2.0+ with classpath-exception-2.0", ["gpl-2"], 0.5),
    ("mit or gpl-3.0 and cc-by-nc-4.0", ["mit", "gpl-3", "cc-by-nc"], 0.2),
    ("(mit or gpl-3.0) and cc-by-nc-4.0", ["mit", "gpl-3", "cc-by-nc"], 0.9),
    ("((apache-2.0))", ["apache-2"], 0.2),
    ("mit and the rest of a sentence", ["mit"], 0.2),
    ("mit or (gpl-3.0", ["mit"], 0.2),
    ("mit) or gpl-3.0", ["mit"], 0.2),
    ("bsd-3-clause */", ["bsd-3-clause"], 0.2),
    ("licenseref-acme", ["licenseref-acme"], 1.0),
])
def test_expressions(text, labels, restriction):
    assert licences.parsed(text)[1:] == (labels, restriction)


@pytest.mark.parametrize("text", ["", "see below", "or mit", "()", "with mit", "(mit"])
def test_no_expression(text):
    assert licences.parsed(text) is None


def test_tags_and_longest_notices(spark):
    # Made-up file heads.
    texts = ["# SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode", '{"license": "GPL-3.0-only", "name": "x"}', "License: see the file",
             "GNU General Public License, version 3", "driver's license: none", "(c) All rights reserved. CC BY-NC-SA 4.0"]
    rows = licences.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    labels = [sorted({n.label for n in r.licences.notices} | {x for e in r.licences.expressions for x in e.labels}) for r in rows]
    assert labels == [["apache-2", "mit"], ["gpl-3"], [], ["gpl-3"], [], ["all-rights-reserved", "cc-by-nc", "cc-by-nc-sa"]]
    assert [r.licences.restriction for r in rows] == [0.2, 0.7, 0.0, 0.7, 0.0, 1.0]


def test_extra_columns_and_no_rows(spark, docs, none):
    assert licences.scanned(none).collect() == []
    again = licences.scanned(licences.scanned(docs))
    assert again.columns == [*docs.columns, "licences"] and again.count() == docs.count()
