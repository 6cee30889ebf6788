"""Near-copies of documents: MinHash signatures joined by Hamming distance.

A document is the set of its distinct five-word shingles. Its signature holds, for each of
``positions`` hash functions, 16 bits of the smallest shingle hash; two documents agree at a
position with the probability of their Jaccard similarity. The signature is cut into chunks.
When two signatures differ in at most ``distance`` positions, some chunk differs in no more
than its share of them (the pigeonhole principle), so both documents list a common key once
every allowed choice of wrong positions has been left out. Every pair within that distance is
therefore met, and every link is confirmed on the full shingle sets.

Documents with equal shingle sets are one class from the start. Members of a bucket are first
compared with the bucket's smallest member; only documents that this leaves in different
components are compared with each other, in blocks of bounded size that return no more links than
they have members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, smallest_reachable
from ledgerflow.llm.tables import read, stored
from ledgerflow.llm.words import LOWER, blocks, mix, owners, ragged, slice_hashes, spans

SHINGLE_WORDS = 5
# A shingle is named by the upper 52 bits of its hash; the lower bits of a sort key hold its document.
_ROW_BITS = np.uint64(12)


@dataclass(frozen=True)
class Signature:
    """How documents are compared.

    With 48 positions a pair of similarity 0.75 differs in 12 on average; a distance of 23 loses
    fewer than 1 in 3,000 such pairs, before those that the chunks find beyond the distance.
    """

    positions: int = 48
    chunks: int = 12
    distance: int = 23
    block: int = 512

    def allowed_errors(self) -> list[int]:
        """Errors to allow in each chunk so that any pair within ``distance`` is met; -1: no search."""
        share, rest = divmod(self.distance, self.chunks)
        return [share if c <= rest else share - 1 for c in range(self.chunks)]

    def keys(self) -> list[tuple[int, tuple[int, ...]]]:
        """(chunk, positions that must agree) for every key of a signature."""
        bounds = np.linspace(0, self.positions, self.chunks + 1).astype(int)
        out = []
        for chunk, errors in enumerate(self.allowed_errors()):
            places = range(bounds[chunk], bounds[chunk + 1])
            if errors >= 0:
                out += [(chunk, kept) for kept in combinations(places, max(len(places) - errors, 0))]
        return out


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text of a block, and the index of each text's first."""
    starts, ends, first = spans(data, offsets)
    words = slice_hashes(LOWER[data], starts, ends)
    doc = owners(first)
    begin = np.arange(len(words))
    end = np.minimum(begin + SHINGLE_WORDS, first[1:][doc])
    whole = (end - begin == SHINGLE_WORDS) | (begin == first[:-1][doc])
    keys = slice_hashes(words, begin[whole], end[whole]) >> _ROW_BITS
    rows = doc[whole].astype(np.uint64)
    packed = np.sort(keys | (rows << np.uint64(52)))
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    rows = packed >> np.uint64(52)
    return packed & np.uint64((1 << 52) - 1), np.searchsorted(rows, np.arange(len(offsets), dtype=np.uint64))


def signatures(values: np.ndarray, first: np.ndarray, positions: int) -> np.ndarray:
    """One row of 16-bit minima per non-empty set."""
    heads = first[:-1][np.diff(first) > 0]
    out = np.empty((len(heads), positions), np.uint16)
    factors = mix(np.arange(1, 2 * positions + 1)) | np.uint64(1)
    for k in range(positions if len(heads) else 0):
        least = np.minimum.reduceat(values * factors[k] + factors[positions + k], heads)
        out[:, k] = mix(least) >> np.uint64(48)
    return out


def _described(positions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column(1)):
                values, first = shingles(data, offsets)
                size = np.diff(first)
                named = np.zeros((2, len(size)), np.uint64)
                signed = np.full(len(size), None, object)
                if len(values):
                    full = size > 0
                    named[:, full] = [np.add.reduceat(mix(values ^ np.uint64(salt)), first[:-1][full])
                                      for salt in (0, 0x5DEECE66D)]
                    signed[full] = [s.tobytes() for s in signatures(values, first, positions)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(size, pa.int64()),
                     pa.array(named[0].view(np.int64)), pa.array(named[1].view(np.int64)),
                     pa.array(signed, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _keyed(how: Signature):
    plan = how.keys()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
            signed = signed.reshape(batch.num_rows, how.positions).astype(np.uint64)
            keys = np.empty((batch.num_rows, len(plan)), np.uint64)
            for i, (_, kept) in enumerate(plan):
                key = np.full(batch.num_rows, i, np.uint64)
                for place in kept:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signed[:, place])
                keys[:, i] = key
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), len(plan))), pa.array(keys.ravel().view(np.int64)),
                 pa.array(np.tile(np.arange(len(plan), dtype=np.int32), batch.num_rows))], ["doc_id", "key", "number"])
    return run


def _close(rows: pa.StructArray, number: int, how: Signature) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a cell, the later rows of other components within the signature distance.

    A pair belongs to its first common key only, so it is met once however many keys it shares.
    """
    parts, sizes = rows.field("component").to_numpy(), rows.field("n_shingles").to_numpy()
    signed = np.frombuffer(b"".join(rows.field("signature").to_pylist()), np.uint16).reshape(len(parts), how.positions)
    kept = [k for _, k in how.keys()]
    kept = np.array([k + k[-1:] * (max(map(len, kept)) - len(k)) for k in kept])
    for i in range(len(parts) - 1):
        near = np.flatnonzero((parts[i + 1:] != parts[i]) & (4 * sizes[i + 1:] >= 3 * sizes[i])
                              & (3 * sizes[i + 1:] <= 4 * sizes[i])) + i + 1
        same = signed[near] == signed[i]
        fits = how.positions - same.sum(axis=1) <= how.distance
        near, same = near[fits], same[fits]
        near = near[same[:, kept].all(axis=2).argmax(axis=1) == number]
        if len(near):
            yield i, near


def _open_rows(how: Signature):
    """The members of each cell that have a close partner there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell, rows = batch.slice(row, 1), batch.column(4)[row].values
                some = np.zeros(len(rows), bool)
                for i, near in _close(rows, cell.column(1)[0].as_py(), how):
                    some[i] = some[near] = True
                ids = rows.field("doc_id").filter(pa.array(some))
                yield pa.RecordBatch.from_arrays(
                    [*(cell.column(c).take(pa.array(np.zeros(len(ids), int))) for c in range(4)), ids],
                    ["key", "number", "i", "j", "doc_id"])
    return run


def _confirmed_rows(how: Signature):
    """Links of a cell's close pairs whose sets are alike, as one link from each member to its group's smallest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = rows.values.take(pa.compute.sort_indices(rows.values.field("doc_id")))
                sets = rows.field("shingles").flatten().to_numpy()
                sizes = rows.field("n_shingles").to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                links = [np.zeros((2, 0), np.int64)]
                for i, near in _close(rows, number, how):
                    own = sets[bounds[i]:bounds[i + 1]]
                    others = sets[ragged(bounds[near], sizes[near])]
                    hit = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                    both = np.add.reduceat(hit, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                    alike = near[100 * both >= 75 * (sizes[i] + sizes[near] - both)]
                    links.append(np.stack([np.full(len(alike), i), alike]))
                low, high = np.concatenate(links, axis=1)
                group = smallest_reachable(low, high, len(rows))
                moved = np.flatnonzero(group != np.arange(len(rows)))
                ids = rows.field("doc_id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[group[moved]]), pa.array(ids[moved])], ["a", "b"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, data, offsets in blocks(batch.column(1)):
            values, first = shingles(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, stop - row),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))],
                ["doc_id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets share at least three quarters of their union."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= 75 * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def near_copies(docs: DataFrame, how: Signature = Signature()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links of similarity 0.75 or more, and
    ``kept`` marks that document. A text that is null, empty or only white space has no shingles,
    links with nothing and is kept; one of fewer than five words is a single shingle. Other columns
    are ignored; an empty table gives an empty result. Documents without a doc_id are their own
    component with a null component_id and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    about = stored(texts.mapInArrow(_described(how.positions),
                                    "doc_id long, n_shingles long, set_a long, set_b long, signature binary"),
                   "signatures")
    classes = stored(about.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_a", "set_b")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")

    keys = classes.select("doc_id", "signature").mapInArrow(_keyed(how), "doc_id long, key long, number int")
    buckets = (keys.groupBy("key").agg(F.count("*").alias("members"), F.min("doc_id").alias("least"))
               .where("members > 1"))
    members = stored(keys.join(buckets, "key"), "buckets")

    known = members.select("doc_id").distinct()
    sets = stored(texts.join(known, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"),
                  "shingles")
    stars = members.where("doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_confirmed(stars, sets), "star-links")
    parts = components(links)

    placed = (members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    parts_of = F.ceil(F.col("members") / how.block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), parts_of).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts_of - 1))
    about_class = classes.select("doc_id", "n_shingles", "signature")
    cell = ["key", "number", "i", "j"]
    near = (placed.join(open_keys.select("key"), "key").join(about_class, "doc_id")
            .select("key", "number", own.alias("own"), other.alias("other"),
                    F.struct("doc_id", "component", "n_shingles", "signature").alias("row"))
            .groupBy("key", "number", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .agg(F.collect_list("row").alias("rows")).where(F.size("rows") > 1)
            .mapInArrow(_open_rows(how), "key long, number int, i int, j int, doc_id long"))
    near = (near.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(about_class, "doc_id")
            .join(sets, "doc_id").withColumn("component", F.coalesce("component", "doc_id")))
    more = stored(near.groupBy(*cell)
                  .agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "signature", "shingles")).alias("rows"))
                  .select("number", "rows").mapInArrow(_confirmed_rows(how), "a long, b long"), "block-links")
    linked = components(links.union(more)).withColumnRenamed("node", "class_id")

    ids = (classes.select("n_shingles", "set_a", "set_b", F.col("doc_id").alias("class_id"))
           .join(linked, "class_id", "left")
           .select("n_shingles", "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")))
    return (about.drop("signature").join(ids, ["n_shingles", "set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near-copies and whether it is the one to keep."""
    return near_copies(read(spark, source_dir, "documents"))
