"""Near-copies, repeated passages and near vectors against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ledgerflow.llm.components import components
from ledgerflow.llm.near_copies import Signature, near_copies
from ledgerflow.llm.repeats import without_repeats
from ledgerflow.llm.vectors import linked_vectors

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def groups(ids, linked) -> dict:
    """The smallest id reachable from each id, by trying every pair."""
    label = {i: i for i in ids}
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    for _ in ids:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_copies_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    want = groups(texts, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_chunk_errors_cover_the_distance():
    for distance in range(0, 30):
        how = Signature(distance=distance)
        assert sum(e + 1 for e in how.allowed_errors()) == distance + 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}}


def test_repeated_windows_match_a_count_of_all_windows(docs, texts):
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone)), i
        assert got[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 16))
    x[200:300] = x[:100] + 0.1 * rng.normal(size=(100, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, x[0].tolist()), (501, x[0].tolist())]
    odd = [(600, None), (601, []), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [None] * 16), (605, [1.0, 2.0])]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    near = {(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.9}
    found = sum(got[i].n_links for i in unit)
    assert 0.98 * len(near) <= found <= len(near)
    assert got[501].component_id == 0 and got[0].n_links >= 2
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_index_of_many_cells_finds_the_links(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(10_000, 16))
    x[5000:] = x[:5000] + 0.45 * rng.normal(size=(5000, 16))  # about half of these pairs reach the threshold
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in linked_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.concatenate([(unit[at:at + 1000] @ unit.T >= 0.9).sum(axis=1) - 1 for at in range(0, 10_000, 1000)])
    found = np.array([got[i] for i in range(10_000)])
    assert np.all(found <= want) and found.sum() >= 0.97 * want.sum() > 2000


def test_empty_tables(spark, none):
    assert near_copies(none).count() == 0
    assert without_repeats(none).count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_repeats_of_texts_without_an_id_of_their_own(spark):
    def words(start, n):
        return " ".join(f"w{i}" for i in range(start, start + n))

    shared = words(0, 40)
    rows = [(None, shared + " " + words(100, 5)), (None, words(200, 50)), (7, words(300, 9) + " " + shared), (7, words(400, 50)), (8, None)]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted([(0, 45, 40, words(100, 5)), (0, 50, 0, words(200, 50)), (7, 49, 40, words(300, 9)), (7, 50, 0, words(400, 50)), (8, 0, 0, "")])
