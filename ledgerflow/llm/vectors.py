"""Near-copies of embeddings, found with an inverted multi-index.

Each half of a normalised vector has its own codebook; the pairs of codewords form a grid of cells.
A vector lies in one cell and visits the cells nearest to it in the order of the summed distances of
their halves (multi-sequence order). The number of cells to visit is measured: it is the smallest at
which the target recall is met for pairs exactly at the threshold, the hardest ones to find.

Within a cell, visitors are compared with residents in blocks of bounded size, in double precision.
Links are counted there and never listed; only a spanning set of them leaves a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, smallest_reachable
from ledgerflow.llm.tables import read, stored


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the vectors that codebooks are fitted on; every vector is indexed."""

    threshold: float = 0.9
    recall: float = 0.99
    per_cell: int = 200
    sample: int = 20_000
    block: int = 1_000
    rounds: int = 12


def normalised(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def codebook(x: np.ndarray, size: int, rounds: int, seed: int) -> np.ndarray:
    """k-means centres of the rows of ``x``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(rounds):
        near = _distances(x, centres).argmin(axis=1)
        count = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


@dataclass
class Grid:
    """Two codebooks and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of every row, nearest first.

        A cell whose codewords rank i-th and j-th in their halves has i * j cells at least as near,
        so only pairs of ranks with a product up to ``count`` can be among them.
        """
        half = x.shape[1] // 2
        a, b = _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)
        order_a, order_b = a.argsort(axis=1, kind="stable"), b.argsort(axis=1, kind="stable")
        count = min(count, len(self.first) * len(self.second))
        i, j = np.nonzero(np.outer(np.arange(len(self.first)) + 1, np.arange(len(self.second)) + 1) <= count)
        sums = np.take_along_axis(a, order_a, 1)[:, i] + np.take_along_axis(b, order_b, 1)[:, j]
        best = sums.argsort(axis=1, kind="stable")[:, :count]
        return order_a[:, i][np.arange(len(x))[:, None], best] * len(self.second) + \
            order_b[:, j][np.arange(len(x))[:, None], best]

    def nearer(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many cells a row of ``x`` visits before that of the same row of ``y``; one row at a time is ranked."""
        half = x.shape[1] // 2
        a, b = _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)
        i, j = _distances(y[:, :half], self.first).argmin(axis=1), _distances(y[:, half:], self.second).argmin(axis=1)
        return np.array([np.count_nonzero(np.add.outer(a[k], b[k]) < a[k, i[k]] + b[k, j[k]]) for k in range(len(x))])

    @classmethod
    def fitted(cls, sample: np.ndarray, total: int, how: Settings) -> "Grid":
        x = normalised(sample)
        half, size = x.shape[1] // 2, max(1, round((total / how.per_cell) ** 0.5))
        grid = cls(codebook(x[:, :half], size, how.rounds, 1), codebook(x[:, half:], size, how.rounds, 2))
        # Partners of some sample vectors, at exactly the threshold in random directions.
        x = x[:2000]
        aside = np.random.default_rng(3).normal(size=x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        y = how.threshold * x + (1 - how.threshold ** 2) ** 0.5 * normalised(aside + 1e-12)
        rank = np.minimum(grid.nearer(x, y), grid.nearer(y, x))
        grid.visits = 1 + int(np.quantile(rank, how.recall, method="higher"))
        return grid


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _placed(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                cells = grid.nearest(normalised(_matrix(part.column(2), part.num_rows)), grid.visits)
                bounds = np.arange(part.num_rows + 1, dtype=np.int32) * cells.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(cells.ravel()))],
                    ["class_id", "copies", "embedding", "cells"])
    return run


def _linked(threshold: float):
    """Weighted link counts of every vector of a block pair, and a link towards its group's smallest member.

    A pair that both vectors' visits find is met in two cells and counts a half in each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for inner, group in zip(batch.column(0), batch.column(1)):
                rows = group.values
                guest = rows.field("guest").to_numpy(zero_copy_only=False)
                order = np.lexsort((rows.field("class_id").to_numpy(), guest))
                rows = rows.take(pa.array(order))
                ids, copies = rows.field("class_id").to_numpy(), rows.field("copies").to_numpy()
                x, guests = normalised(_matrix(rows.field("embedding"), len(ids))), int(guest.sum())
                hosts = len(ids) - guests
                if inner.as_py():
                    block = rows.field("block").to_numpy()
                    near = np.triu(x @ x.T >= threshold, 1)
                    if block.min() < block.max():  # pairs of one block are compared in its own group
                        near &= block[:, None] != block
                    a, b = np.nonzero(near)
                    weight = np.ones(len(a))
                else:
                    a, b = np.nonzero(x[:hosts] @ x[hosts:].T >= threshold)
                    b = b + hosts
                    own, visited = rows.field("own").to_numpy(), rows.field("cells")
                    visited = _matrix(visited, len(ids))
                    parts = 1 + len(a) * visited.shape[1] // 4_000_000
                    back = np.concatenate([(visited[i] == own[j, None]).any(axis=1)
                                           for i, j in zip(np.array_split(a, parts), np.array_split(b, parts))])
                    weight = np.where(back, 0.5, 1.0)
                count = np.bincount(a, weight * copies[b], len(ids)) + np.bincount(b, weight * copies[a], len(ids))
                some = np.flatnonzero(count)
                label = smallest_reachable(a, b, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(count[some], pa.float64()), pa.array(ids[label[some]])], ["class_id", "links", "towards"])
    return run


def _usable(vector: Column) -> Column:
    """No null and no non-finite component, and not all zero."""
    wrong = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(True)) & F.exists(vector, lambda v: v != 0)


def linked_vectors(vectors: DataFrame, how: Settings = Settings()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least the threshold. Vectors that are null, empty, all
    zero, hold a null or non-finite component or have another length than most of the table link with
    nothing. Equal vectors are indexed once and count as often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = rows.withColumn("usable", F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    common = (rows.where("usable").groupBy(F.size("embedding").alias("size")).count()
              .orderBy(F.desc("count"), "size").first())
    size = common["size"] if common else 0
    spelled = [F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), F.col("embedding")).alias("b")]
    rows = rows.withColumn("usable", F.col("usable") & (F.size("embedding") == size)).select("*", *spelled)
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    classes = stored(rows.where("usable").groupBy("a", "b").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    total = classes.count()
    if total < 2:
        parts = classes.select("a", "b", "copies", F.lit(0).alias("links"), F.col("class_id").alias("component"))
    else:
        share = F.pmod(F.xxhash64("class_id"), F.lit(1 << 20)) < how.sample / total * (1 << 20)
        sample = np.array([r[0] for r in classes.where(share).select("embedding").collect()]
                          or [classes.select("embedding").first()[0]])
        grid = spark.sparkContext.broadcast(Grid.fitted(sample, total, how))
        kind = classes.schema["embedding"].dataType.simpleString()
        placed = stored(classes.select("class_id", "copies", "embedding").mapInArrow(
            _placed(grid), f"class_id long, copies long, embedding {kind}, cells array<long>"), "placed")
        parts = classes.select("a", "b", "class_id", "copies").join(_searched(placed, how), "class_id", "left").select(
            "a", "b", "copies", "links", F.coalesce("component", "class_id").alias("component"))
    found = rows.where("usable").select("vec_id", "a", "b").join(parts, ["a", "b"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        F.col("component").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _searched(placed: DataFrame, how: Settings) -> DataFrame:
    """(class_id, links, component) of every vector that has links."""
    own = F.get("cells", F.lit(0))
    at = placed.select("*", own.alias("own"), F.explode("cells").alias("cell")).withColumn("guest", F.col("own") != F.col("cell"))
    sizes = placed.select(F.explode("cells").alias("cell"), own.alias("own")).groupBy("cell").agg(
        F.sum((F.col("cell") == F.col("own")).cast("int")).alias("hosts"), F.count("*").alias("all"))
    at = at.join(sizes.where("hosts > 0"), "cell")
    inside = F.ceil(F.col("hosts") / how.block).cast("int")
    outside = F.ceil((F.col("all") - F.col("hosts")) / how.block).cast("int")
    mix = F.xxhash64("class_id")
    # Blocks of hosts are numbered from 0, blocks of guests from -1 down.
    block = F.when(F.col("guest"), -1 - F.pmod(mix, F.greatest(outside, F.lit(1)))).otherwise(F.pmod(mix, inside)).cast("int")
    hosts = F.sequence(F.lit(0), inside - 1)
    guests = F.when(outside > 0, F.sequence(-outside, F.lit(-1))).otherwise(F.array().cast("array<int>"))
    against = F.when(F.col("guest"), hosts).otherwise(F.concat(hosts, guests))
    cells = (at.withColumn("block", block).select("cell", "block", F.explode(against).alias("other"),
                       F.struct("class_id", "copies", "embedding", "cells", "own", "guest", "block").alias("row"))
             .groupBy("cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.collect_list("row").alias("rows")).where(F.size("rows") > 1))
    found = stored(cells.select((F.col("i") >= 0).alias("inner"), "rows").mapInArrow(
        _linked(how.threshold), "class_id long, links double, towards long"), "vector-links")
    parts = components(found.select("class_id", "towards")).withColumnRenamed("node", "class_id")
    return found.groupBy("class_id").agg(F.round(F.sum("links")).alias("links")).join(parts, "class_id", "left")


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's number of near-copies, its group and whether it is the one to keep."""
    return linked_vectors(read(spark, source_dir, "embeddings"))
