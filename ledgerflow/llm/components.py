"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def smallest_reachable(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """The smallest member reachable from each of ``size`` items by the given links."""
    label = np.arange(size)
    while len(low):
        least = np.minimum(label[low], label[high])
        new = label.copy()
        np.minimum.at(new, low, least)
        np.minimum.at(new, high, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _large_star(edges: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a node on the smallest member of its neighbourhood."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (edges.join(least, "high")
            .select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least")))
                    .alias("e"))
            .select(F.col("e.high").alias("high"), F.col("e.least").alias("low"))
            .where("high > low").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that is not its component's smallest member.

    ``links`` has two integer columns, in either order; repeats, nulls and links of a node with
    itself are allowed and change nothing. Each pass halves long chains, so the number of passes
    grows with the logarithm of the longest path. Passes are stored, never held by one executor.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
