"""Licences that a text names: known notices, and expressions that follow an identifier tag.

One Aho-Corasick automaton finds the notices among a text's words, so punctuation and line breaks
inside a notice don't matter. Another finds tags such as ``SPDX-License-Identifier:`` in the text as
written; a shunting-yard parser then reads the and/or/with expression behind the tag.

Every licence has a restriction from 0 (none) to 1 (all rights reserved). Where an expression offers
a choice, the freer side counts; of licences that hold together, the stricter one does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerflow.llm.tables import read

# Notices that are counted place by place.
COUNTED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further notices, as the words they consist of.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache 2 0 license": "apache-2",
    "apache software license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl-1",
    "zlib license": "zlib",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license": "agpl",
    "gnu affero general public license version 3": "agpl-3",
    "mozilla public license": "mpl",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "eclipse public license version 2": "epl-2",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# How much each family of licences restricts use.
RESTRICTION = {
    "cc0": 0.1, "unlicense": 0.1, "public-domain": 0.1, "0bsd": 0.1, "wtfpl": 0.1,
    "mit": 0.2, "apache": 0.2, "bsd": 0.2, "isc": 0.2, "bsl": 0.2, "zlib": 0.2, "cc-by": 0.2,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5, "cddl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.8,
    "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9,
    "licenseref": 1.0, "all-rights-reserved": 1.0,
}
# A strong copyleft licence with an exception binds no more than this.
WITH_EXCEPTION = 0.5

TAGS = ("spdx-license-identifier:", "license-expression:", "license:", "licence:", 'license":', 'licence":')

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)
_APART = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(_UPPER + _APART, _LOWER + b" " * len(_APART))

_TOKEN = re.compile(r"""[ \t"']*([()]|[a-z0-9][a-z0-9.+-]*)""")
_VERSION = re.compile(r"(-only|-or-later|\+)$")
_RANK = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str | None:
    """The label of a licence identifier in lower case, such as ``apache-2`` for ``apache-2.0``; None if unknown."""
    if identifier.startswith("licenseref-"):
        return identifier.rstrip(".")
    name = _VERSION.sub("", identifier.rstrip("."))
    name = re.sub(r"-\d[\d.]*$", "", name) if name.startswith("cc-by") else re.sub(r"(-\d+)\.0$", r"\1", name)
    return name if _family(name) else None


@lru_cache(maxsize=10_000)
def _family(label: str) -> str | None:
    if label in RESTRICTION:
        return label
    head, _, version = label.partition("-")
    return head if head in RESTRICTION and (version[:1].isdigit() or head == "licenseref") else None


def restriction_of(label: str) -> float:
    return RESTRICTION[_family(label)]


def _apply(operator: str, values: list[float]) -> None:
    right, left = values.pop(), values.pop()
    values.append(min(left, right) if operator == "or" else max(left, right) if operator == "and"
                  else min(left, WITH_EXCEPTION))


def parsed(text: str, start: int = 0) -> tuple[str, list[str], float] | None:
    """The licence expression that begins at ``start``: (as written, its labels, its restriction).

    It ends where the text stops being one: at an unknown name, a line's end or a bracket that closes
    nothing. An operator left without its right side, or brackets left open, don't count. None if no
    licence follows.
    """
    values: list[float] = []
    pending: list[str] = []
    labels: list[str] = []
    end, at, operand_next = start, start, True
    best = None
    while token := _TOKEN.match(text, at):
        word, at = token[1], token.end()
        if operand_next:
            if word == "(":
                pending.append(word)
                continue
            if pending and pending[-1] == "with":
                if "exception" not in word:
                    break
                values.append(0.0)
            elif word in _RANK or (label := label_of(word)) is None:
                break
            else:
                labels.append(label)
                values.append(restriction_of(label))
            operand_next = False
        elif word == ")":
            while pending and pending[-1] != "(":
                _apply(pending.pop(), values)
            if not pending:
                break
            pending.pop()
        elif word in _RANK:
            while pending and _RANK.get(pending[-1], 0) >= _RANK[word]:
                _apply(pending.pop(), values)
            pending.append(word)
            operand_next = True
            continue
        else:
            break
        if "(" not in pending:
            end, (rest, best) = at, _settled(pending, values, labels)
    return None if best is None else (text[start:end].strip(" \t\"'"), rest, best)


def _settled(pending: list[str], values: list[float], labels: list[str]) -> tuple[list[str], float]:
    """The labels and the restriction of what has been read so far."""
    left = list(values)
    for operator in reversed(pending):
        _apply(operator, left)
    return list(labels), left[0]


@lru_cache(maxsize=1)
def _automata():
    import ahocorasick

    notices, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **COUNTED}.items():
        notices.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, phrase in COUNTED))
    for tag in TAGS:
        tags.add_word(tag, len(tag))
    notices.make_automaton()
    tags.make_automaton()
    return notices, tags


def _notices(words: str, search) -> list[dict]:
    """Every notice in ``words`` (one space around each); of others than the counted ones, only the longest there."""
    found, seen, until = [], 0, 0
    for end, (size, label, counted) in search.iter(words):
        seen += words.count(" ", until, end + 1)
        until = end + 1
        found.append({"word": seen - 1 - size, "size": size, "label": label, "counted": counted})
    found.sort(key=lambda n: (n["word"], -n["size"]))
    kept, covered = [], 0
    for n in found:
        if n["counted"] or n["word"] + n["size"] > covered:
            kept.append(n)
        covered = max(covered, n["word"] + n["size"])
    return kept


def _expressions(text: str, search) -> list[dict]:
    out, until = [], 0
    for end, size in search.iter(text):
        before = text[end - size:end - size + 1] if end >= size else ""
        if end < until or before.isalnum() or before == "-":
            continue
        if found := parsed(text, end + 1):
            out.append(dict(zip(("expression", "labels", "restriction"), found)))
            until = end + 1 + len(found[0])
    return out


FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("word", pa.int64()), ("size", pa.int32()), ("label", pa.string()), ("counted", pa.bool_())]))),
    ("expressions", pa.list_(pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("restriction", pa.float64())]))),
    ("restriction", pa.float64()),
])


def _scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    notices, tags = _automata()
    for batch in texts:
        rows = []
        for value in batch.cast(pa.large_binary()):
            text = value.as_py() or b""
            words = text.translate(_TO_WORDS).split()
            named = _notices(f" {b' '.join(words).decode()} ", notices)
            tagged = _expressions(text.translate(_TO_LOWER).decode(), tags)
            limits = [restriction_of(n["label"]) for n in named] + [e["restriction"] for e in tagged]
            rows.append({"n_words": len(words), "notices": named, "expressions": tagged, "restriction": max(limits, default=0.0)})
        yield pa.array(rows, FOUND)


def scanned(docs: DataFrame) -> DataFrame:
    """Adds ``licences``: a struct of n_words, notices, expressions and restriction.

    A notice has its first word (from 0), its number of words, its label and whether it is a counted
    one. The restriction is that of the strictest notice or expression, 0 where there is none. A null
    or empty text has no words and no licences. Rows are scanned one by one and all stay.
    """
    scan = F.arrow_udf(_scan, from_arrow_type(FOUND))
    return docs.drop("licences").withColumn("licences", scan(F.col("text").cast("string")))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, the places of counted notices, all licence labels, and how much they restrict use."""
    found = scanned(read(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "licences.*")
    counted = F.filter("notices", lambda n: n["counted"])
    places = F.transform(counted, lambda n: n["word"])
    labels = F.concat(F.transform("notices", lambda n: n["label"]), F.flatten(F.transform("expressions", lambda e: e["labels"])))

    def joined(names):
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", F.size(counted).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(F.transform(counted, lambda n: n["label"])).alias("base_labels"),
        joined(labels).alias("labels"), F.col("restriction").alias("score"))
