"""Groups of rows with similar numbers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardized(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Adds each feature scaled to mean 0 and population deviation 1; 0 where it is constant."""
    stats = rows.agg(*(f(c).alias(f"{n}_{k}") for n, c in features.items() for k, f in (("mean", F.mean), ("dev", F.stddev_pop)))).first()
    return rows.withColumns({
        n: (c - stats[f"{n}_mean"]) / stats[f"{n}_dev"] if stats[f"{n}_dev"] else F.lit(0.0) for n, c in features.items()})


def _nearest(point: Column, centres: list[list[float]]) -> Column:
    """The index of the nearest centre and, for each centre, its distance."""
    distances = F.array(*(F.sqrt(sum(((point[i] - x) * (point[i] - x) for i, x in enumerate(c)), F.lit(0.0))) for c in centres))
    return F.struct((F.array_position(distances, F.array_min(distances)) - 1).cast("int").alias("segment"), distances.alias("distances"))


def segmented(rows: DataFrame, features: list[str], k: int, slack: float = 0.05, seed: int = 1, most_rounds: int = 100) -> DataFrame:
    """Adds ``segment`` (0 to k - 1): groups by k-means, none empty where there are ``k`` different points.

    Equal points share a segment. The assignment is checked: measured from the groups' means, no row is
    farther from its own than ``slack`` beyond the nearest; until that holds, rows move to the nearest mean.
    """
    point = F.array(*features)
    # Rows with equal features count as one weighted point, so copies can't take all starting centres.
    points = rows.groupBy(*features).agg(F.count("*").cast("double").alias("weight"))
    model_input = points.select(array_to_vector(point).alias("features"), "weight")
    few = points.select(*features).limit(k + 1).collect()
    if not few:
        return rows.withColumn("segment", F.lit(0))
    if len(few) <= k:
        return rows.withColumn("segment", _nearest(point, [list(p) for p in few])["segment"])
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, weightCol="weight").fit(model_input)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(most_rounds):
        chosen = _nearest(point, centres)
        means = points.withColumn("near", chosen).groupBy("near.segment").agg(
            *((F.sum(F.col(f) * F.col("weight")) / F.sum("weight")).alias(f) for f in features)).collect()
        moved = [[row[f] for f in features] for row in means]
        if len(moved) < k:
            # The point farthest from its group's centre begins a group of its own.
            least = F.array_min(chosen["distances"])
            apart = points.withColumn("far", least).orderBy(F.col("far").desc(), *features).first()
            if apart["far"] > 0:
                centres = [*moved, [apart[f] for f in features]]
                continue
        moved = list(centres)
        for row in means:
            moved[row["segment"]] = [row[f] for f in features]
        own = F.get(F.col("now.distances"), F.col("near.segment"))
        off = points.withColumns({"near": chosen, "now": _nearest(point, moved)}).where(
            own > (1 + slack / 2) * F.array_min("now.distances") + 1e-12).limit(1).count()
        if not off:
            return rows.withColumn("segment", chosen["segment"])
        centres = moved
    raise ArithmeticError(f"segments still move after {most_rounds} rounds")
