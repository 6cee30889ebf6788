"""Small documents that the tests of text operators share, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the of and river stone light paper garden winter small quiet over under".split())
                    + rng.choice(["", "", "s", "ly", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, blank, one word, copies, near-copies, shared passages, one very long text."""
    rng = random.Random(5)
    base = [sentence(rng, 80) for _ in range(12)]
    shared = sentence(rng, 40)
    out: list[str | None] = [None, "", " \n\t ", "Word", "word", "four words\nare here", base[0], base[0], base[0].upper()]
    out += [b.replace(" the ", " a ", 1) for b in base[:4]] + base[1:]
    out += [f"{sentence(rng, 30)}\n{shared} {sentence(rng, 30)}" for _ in range(4)]
    out += ["again and " * 60, "ha " * 90, "é日本 🎉 " * 20, sentence(rng, 20_000), "x" * 5_000]
    return {3 * i: t for i, t in enumerate(out)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
