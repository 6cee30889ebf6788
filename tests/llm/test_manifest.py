"""Merkle manifests against a direct construction of the trees."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root over ``nodes`` and, for each of them, its place and run on every level."""
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at, node in enumerate(run):
                for i in under[node]:
                    steps[i].append((at, [nodes[j] for j in run]))
        under = [[i for node in run for i in under[node]] for run in runs]
        nodes = [digest("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], steps


def expected(rows, received) -> Counter:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))):
        groups[row.source].append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r.text) for r in groups[s]]) for s in sources]
    root, above = tree([t[0] for t in trees])
    out = Counter()
    for source, (subroot, steps), upper in zip(sources, trees, above):
        for row, own in zip(groups[source], steps):
            path = own + upper
            folded = leaf(row, received(row))
            for at, run in path:
                folded = digest("".join([*run[:at], folded, *run[at + 1:]]))
            proof = digest("".join(h for at, run in path for i, h in enumerate(run) if i != at))
            out[row.doc_id, leaf(row, row.text), subroot, root, proof, folded, folded == root] += 1
    return out


def got(docs, received=None) -> Counter:
    return Counter(map(tuple, manifest.verified(docs, received).collect()))


def test_small_trees_with_odd_rows(spark, docs):
    odd = [(None, "no id", None, None, 5, "x"), (None, "no id", None, None, 5, "x"), (3, "id of another", "é", "", None, "x")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    changed = got(docs, F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    assert changed == expected(docs.collect(), lambda r: r.text.upper() if r.text and r.doc_id is not None and r.doc_id % 2 == 0 else r.text)
    assert {row[-1] for row in changed} == {True, False}
    assert all(row[-1] for row in got(docs))


def test_a_source_larger_than_one_stored_subtree(spark):
    rows = spark.range(5003).select(F.col("id").alias("doc_id"), F.lit("big").alias("source"), F.lit("en").alias("lang"),
                                    F.lit(1).alias("n_chars"), F.concat(F.lit("text "), "id").alias("text"))
    rows = rows.unionByName(rows.where("doc_id < 17").withColumn("source", F.lit("small")))
    assert got(rows) == expected(rows.collect(), lambda r: r.text)


def test_one_row_and_none(spark, docs, none):
    one = docs.where("doc_id = 9")
    assert got(one) == expected(one.collect(), lambda r: r.text)
    assert manifest.verified(none).collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 4095, 4096])
def test_every_node_has_a_place_of_its_own(leaves):
    levels = manifest.levels_of(leaves)
    for height in {levels, manifest.LEVELS}:
        places = np.concatenate([np.atleast_1d(manifest.address(leaves, height, k, np.arange(-(-leaves // 16**k)))) for k in range(height)])
        assert sorted(places) == list(range(len(places))) and places[-1] == 0
