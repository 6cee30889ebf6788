"""Short codes for vectors: each quarter of a vector is replaced by the nearest entry of a codebook.

Codebooks are learned by rounds of assignment and averaging on whole numbers, so the result doesn't
depend on how the rows are spread. In a task, the distinct parts are sorted and read as a trie that
is walked depth first: parts that begin alike share the distances summed over their common dimensions.
Only sums per codebook entry leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Scaled components are held within this bound, so that sums of squares stay exact in 64 bits.
LARGEST = 1 << 26
# A subtree with at most so many parts is finished level by level, all its nodes at once.
SUBTREE = 1024


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest row of ``book`` for each of the sorted, distinct ``parts``.

    Of entries equally near, the first counts.
    """
    n, width = parts.shape
    entry, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return entry, error
    differs = parts[1:] != parts[:-1]
    # The first dimension in which a part differs from the one before it.
    branch = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), width)]) if width else np.zeros(n, np.int64)

    def descend(start: int, end: int, depth: int, so_far: np.ndarray) -> None:
        if end - start <= SUBTREE or depth == width:
            finish(start, end, depth, so_far)
            return
        children = start + np.flatnonzero(branch[start + 1:end] <= depth) + 1
        for lo, hi in zip([start, *children], [*children, end]):
            descend(int(lo), int(hi), depth + 1, so_far + (parts[lo, depth] - book[:, depth]) ** 2)

    def finish(start: int, end: int, depth: int, so_far: np.ndarray) -> None:
        nodes, sums = np.zeros(1, np.int64), so_far[None, :]
        for d in range(depth, width):
            begins = branch[start:end] <= d
            begins[0] = True
            below = np.flatnonzero(begins)
            if len(below) > len(nodes):
                sums = sums[np.searchsorted(nodes, below, "right") - 1]
                nodes = below
            step = parts[start + nodes, d, None] - book[None, :, d]
            sums = sums + step * step
        entry[start:end] = sums.argmin(axis=1)
        error[start:end] = sums.min(axis=1)

    descend(0, n, 0, np.zeros(len(book), np.int64))
    return entry, error


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), -1)


def _each_part(vectors: np.ndarray, books: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Per position of a part: the distinct parts, which of them each vector has, their entries and errors."""
    start = 0
    for book in books:
        part = np.ascontiguousarray(vectors[:, start:start + book.shape[1]])
        start += book.shape[1]
        distinct, which = np.unique(part, axis=0, return_inverse=True)
        yield (distinct, which.ravel(), *nearest(distinct, book))


def _averaged(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: every entry becomes the mean, rounded down, of the parts nearest to it."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for t, (distinct, which, entry, _) in zip(total, _each_part(_matrix(batch.column(0)), books)):
                copies = np.bincount(which, minlength=len(distinct))
                np.add.at(t, entry, np.column_stack([copies, distinct * copies[:, None]]))
        for p, t in enumerate(total):
            used = np.flatnonzero(t[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), p, np.int32)), pa.array(used.astype(np.int32)),
                                              pa.array(list(t[used]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    partial = vectors.select("_vector").mapInArrow(sums, "part int, entry int, sums array<bigint>")
    each = partial.select("part", "entry", F.posexplode("sums").alias("place", "value")).groupBy("part", "entry", "place").agg(F.sum("value").alias("value"))
    new = [b.copy() for b in books]
    rows = each.groupBy("part", "entry").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("sums")).collect()
    for part, entry, (count, *values) in rows:
        new[part][entry] = [v // count for v in values]
    return new


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))


def compressed(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """(rows with ``codes`` and ``error``, the final codebooks).

    Rows whose vector is null or holds a null or non-finite component are left out, and so are those of
    another length than the first one's; every other row stays, repeated ones too. Codebooks begin with
    the parts of the ``entries`` smallest keys (null keys last), so there are fewer entries where there are
    fewer rows. A length that ``parts`` doesn't divide makes the last part shorter. ``codes`` has an entry's
    index for each part, ``error`` the squared distances summed. An empty table gives no rows and no codebooks.
    """
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = stored(vectors.where(value.isNotNull() & finite).withColumn("_vector", whole_numbers(value)), "codes-vectors")
    order = [F.col(key).asc_nulls_last(), "_vector"]
    first = whole.select(key, "_vector").orderBy(*order).limit(1).collect()
    if not first:
        return whole.drop("_vector").withColumns({"codes": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}), []
    width = len(first[0]["_vector"])
    whole = whole.where(F.size("_vector") == width)
    start = np.array([r["_vector"] for r in whole.select(key, "_vector").orderBy(*order).limit(entries).collect()], np.int64)
    size = max(1, -(-width // parts))
    books = [start[:, p * size:(p + 1) * size] for p in range(parts)]
    for _ in range(rounds):
        books = _averaged(whole, books)

    @F.arrow_udf("struct<codes: array<int>, error: bigint>")
    def coded(batch: pa.Array) -> pa.Array:
        found = [(entry[which], error[which]) for _, which, entry, error in _each_part(_matrix(batch), books)]
        codes = pa.array(list(np.column_stack([e for e, _ in found]).astype(np.int32)), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([codes, pa.array(sum(e for _, e in found))], ["codes", "error"])

    out = whole.withColumn("_coded", coded("_vector")).withColumns({"codes": F.col("_coded.codes"), "error": F.col("_coded.error")})
    return out.drop("_vector", "_coded"), books


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding: its code in hex, its error, the error of its label, and a digest of all codebooks."""
    rows, books = compressed(read(spark, source_dir, "embeddings").select("vec_id", "embedding", "label"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    coded = stored(rows.select("vec_id", "label", code.alias("code"), "error"), "codes-coded")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(v) for book in books for entry in book for v in entry)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
