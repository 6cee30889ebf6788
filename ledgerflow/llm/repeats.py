"""Passages that occur more than once in a corpus, found by recompression.

Every text is rewritten in passes. A pass first names runs of an equal symbol, then pairs of
neighbouring symbols; the first pass starts from words. A name is a hash of what it stands for,
so the whole corpus shares one naming without any exchange. Which pairs merge depends only on
the two symbols, so a decision depends only on words close by: well inside two equal passages
the symbols are the same, wherever they stand.

Each window of ``window`` words is represented by the longest symbol in its middle part, where
context outside the window has no influence. Only windows whose symbol occurs again are compared
in full, so rare text costs one small row for about ten words and nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored
from ledgerflow.llm.words import EXACT, blocks, mix, owners, ragged, slice_hashes, spans

WINDOW_WORDS = 35
# Most words that a symbol may cover after each pass.
PASSES = (2, 4)
# Words from a window's edge within which outside context can change a symbol: a pass can lose a
# run of up to its limit and then a symbol one word shorter.
MARGIN = sum(2 * most - 1 for most in PASSES)


def _runs(names: np.ndarray, size: np.ndarray, doc: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Names every run of an equal symbol that covers at most ``most`` words; returns (firsts, names)."""
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(names)))
    joined = (times > 1) & (times * size[first] <= most)
    names = names.copy()
    names[first[joined]] = mix(names[first[joined]] + times[joined].astype(np.uint64))
    keep = new | ~np.repeat(joined, times)
    return np.flatnonzero(keep), names


def recompress(words: np.ndarray, doc: np.ndarray, passes: tuple[int, ...] = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """(first word, name) of every symbol left after the passes; symbols never cross documents."""
    at, names = np.arange(len(words)), words
    for level, most in enumerate(passes):
        size = np.diff(np.append(at, len(words)))
        keep, names = _runs(names, size, doc[at], most)
        at, names = at[keep], names[keep]
        if len(at) < 2:
            continue
        size = np.diff(np.append(at, len(words)))
        right = (mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(at), bool)
        pair[:-1] = ~right[:-1] & right[1:] & (doc[at[:-1]] == doc[at[1:]]) & (size[:-1] + size[1:] <= most)
        second = np.zeros(len(at), bool)
        second[1:] = pair[:-1]
        named = names.copy()
        named[pair] = mix(names[pair] * np.uint64(3) + mix(names[second]))
        at, names = at[~second], named[~second]
    return at, names


def _highest(values: np.ndarray, width: int) -> np.ndarray:
    """The maximum of ``values[i:i + width]`` for every i, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.maximum(out[:-step], out[step:])
        have += step
    return out


def anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor name) of every window of a block."""
    doc = owners(first)
    starts = np.flatnonzero(np.arange(len(words)) + window <= first[1:][doc])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    at, names = recompress(words, doc)
    size = np.diff(np.append(at, len(words)))
    middle = window - 2 * MARGIN
    best = np.zeros(len(words) - window + 1, np.uint64)
    for length in range(1, PASSES[-1] + 1):
        rank = np.zeros(len(words), np.uint64)
        of = size == length
        rank[at[of]] = (np.uint64(length) << np.uint64(60)) | (names[of] >> np.uint64(4))
        best = np.maximum(best, _highest(rank, middle - length + 1)[MARGIN:MARGIN + len(best)])
    return starts, best[starts]


def _stretches(window: int):
    """Stretches of neighbouring windows that have the same anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in blocks(batch.column(1)):
                begin, end, first = spans(data, offsets)
                words = slice_hashes(EXACT[data], begin, end)
                starts, names = anchors(words, first, window)
                if not len(starts):
                    continue
                doc = owners(first)[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
                head = np.flatnonzero(new)
                count = np.diff(np.append(head, len(starts)))
                # A stretch that holds a window twice repeats itself.
                stretch = np.repeat(np.arange(len(head), dtype=np.uint64), count)
                whole = slice_hashes(words, starts, starts + window)
                packed = np.sort((stretch << np.uint64(40)) | (whole >> np.uint64(24)))
                again = np.zeros(len(head), bool)
                again[(packed[1:][packed[1:] == packed[:-1]] >> np.uint64(40)).astype(np.int64)] = True
                spell = slice_hashes(words, starts[head], starts[head] + count + window - 1)
                ids = batch.column(0).slice(row).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[head].view(np.int64)), pa.array(spell.view(np.int64)),
                     pa.array(ids[doc[head]]), pa.array((starts[head] - first[doc[head]]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(again)],
                    ["anchor", "spell", "doc_id", "start", "windows", "again"])
    return run


def _windows(window: int):
    """Hashes of the windows of given stretches of each text, one row for each stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column(1)):
                begin, end, first = spans(data, offsets)
                words = slice_hashes(EXACT[data], begin, end)
                part = batch.column(2).slice(row, stop - row)
                asked = part.flatten()
                doc = np.repeat(np.arange(stop - row), [len(x) for x in part])
                start, count = (asked.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
                at = ragged(start + first[doc], count)
                ids = batch.column(0).slice(row).to_numpy()
                ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends), pa.array(slice_hashes(words, at, at + window).view(np.int64))),
                     pa.array(ids[doc]), pa.array(start.astype(np.int32)), asked.field("times")],
                    ["whole", "doc_id", "start", "times"])
    return run


def _without(window: int):
    """Removes the words of given stretches from each text and describes what is left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column(1)):
                begin, end, first = spans(data, offsets)
                part = batch.column(2).slice(row, stop - row)
                asked = part.flatten()
                doc = np.repeat(np.arange(stop - row), [len(x) if x.is_valid else 0 for x in part])
                change = np.zeros(len(begin) + 1, np.int64)
                start = asked.field("start").to_numpy().astype(np.int64) + first[doc]
                np.add.at(change, start, 1)
                np.add.at(change, start + asked.field("windows").to_numpy() + window - 1, -1)
                kept = np.cumsum(change[:-1]) == 0
                # Kept words keep their bytes and the byte after them, as the space to the next kept word.
                left = np.flatnonzero(kept)
                owner = owners(first)[left]
                more = np.zeros(len(left), bool)
                more[:-1] = owner[1:] == owner[:-1]
                size = end[left] - begin[left] + more
                text = data[np.minimum(ragged(begin[left], size), max(len(data) - 1, 0))]
                text[np.cumsum(size)[more] - 1] = 32
                ends = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(left, first)]
                total = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(total),
                     pa.array(total - np.diff(np.searchsorted(left, first))),
                     pa.LargeStringArray.from_buffers(stop - row, pa.py_buffer(ends.astype(np.int64)),
                                                      pa.py_buffer(text)).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])
    return run


def repeated_stretches(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, start, windows): neighbouring windows of a text that each start somewhere else as well.

    ``start`` counts words from 0. ``docs`` has doc_id and text; every text is read whole.
    """
    found = docs.select("doc_id", "text").mapInArrow(
        _stretches(window), "anchor long, spell long, doc_id long, start int, windows int, again boolean")
    shared = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("repeats"))
              .where("n > 1 or repeats").select("anchor"))
    found = stored(found.join(shared, "anchor"), "stretches")

    # Equal stretches repeat each other whole. Where an anchor has several spellings, one stretch
    # for each is opened, and its windows are compared one by one.
    place = F.struct("doc_id", "start", "windows")
    spells = stored(found.groupBy("anchor", "spell").agg(F.count("*").alias("n"), F.max("again").alias("repeats"),
                                                         F.min(place).alias("one")), "spellings")
    mixed = (spells.groupBy("anchor").agg(F.count("*").alias("spellings"), F.max("repeats").alias("repeats"))
             .where("spellings > 1 or repeats").select("anchor"))
    asked = (spells.join(mixed, "anchor").select("one.*", F.col("n").alias("times"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "times")).alias("asked")))
    windows = stored(docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(
        _windows(window), "whole array<long>, doc_id long, start int, times long"), "windows")
    twice = (windows.select(F.explode("whole").alias("whole"), "times").groupBy("whole").agg(F.sum("times").alias("n"))
             .where("n > 1").select("whole"))
    single = (windows.where("times = 1").select("doc_id", "start", F.posexplode("whole").alias("place", "whole")).join(twice, "whole")
              .select("doc_id", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("windows")))
    whole = found.join(spells.where("n > 1").select("anchor", "spell"), ["anchor", "spell"])
    return whole.select("doc_id", "start", "windows").union(single)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): texts without the words of any repeated window.

    A window is ``window`` consecutive words of one text; it is repeated if the same words also
    start anywhere else, the same text included. Every occurrence goes, the first one too. Kept
    words are joined by single spaces. A text that is null, empty, blank or shorter than a window
    loses nothing; a null one gives an empty text. Rows that share a doc_id, or have none, are texts of
    their own. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").limit(1).count():
        # Stored, so that every reading sees the same numbers.
        named = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
        left = _without_repeats(named.select(F.col("row").alias("doc_id"), "text"), window)
        return left.withColumnRenamed("doc_id", "row").join(named.select("row", "doc_id"), "row").select(
            "doc_id", "n_words", "n_removed", "text")
    return _without_repeats(docs, window)


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    # Stored, so that the exchanges that found them are gone before the texts are exchanged.
    gone = stored(repeated_stretches(docs, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("gone")), "gone")
    return docs.join(gone, "doc_id", "left").mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return (without_repeats(read(spark, source_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
