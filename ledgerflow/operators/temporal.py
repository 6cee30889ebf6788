"""Interval join of one history with several others.

Given a left history (e.g. items) whose versions point to other histories
through foreign keys (category, pattern), build one history of elementary
time slices:

1. for each left key, every version of every right key it has ever pointed to;
2. the distinct starts and ends of those versions and of the left versions;
3. consecutive points make slices;
4. slices overlapping a left version are kept (gaps and time before the key
   existed drop out);
5. each right history is left-joined on the left version's foreign key and
   the same overlap.

Intervals are half-open with an open end read as 9999-12-31. Equal
neighbouring slices are not merged. The work is partitioned by the left key;
right histories are joined on their own key and broadcast only when checked
small.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import FUTURE_PROOF


def open_end():
    """The open end of an interval, 9999-12-31."""
    return F.lit(FUTURE_PROOF).cast("timestamp_ntz")


@dataclass(frozen=True)
class RightHistory:
    """A history joined through ``left_on`` (left column) = ``right_on`` (its key)."""

    df: DataFrame
    left_on: str
    right_on: str
    fields: list[str] = field(default_factory=list)
    version_alias: str = "right_version_id"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    version_id: str = "version_id"


def _bounds(df: DataFrame, key: str, valid_from: str, valid_to: str) -> DataFrame:
    return df.select(
        F.col(key),
        F.col(valid_from).alias("_from"),
        F.coalesce(F.col(valid_to), open_end()).alias("_to"),
    )


def temporal_join(left: DataFrame, key: str, left_fields: list[str], rights: list[RightHistory],
                  left_version_alias: str = "left_version_id", valid_from: str = "valid_from",
                  valid_to: str = "valid_to", version_id: str = "version_id") -> DataFrame:
    """One row per kept slice: key, slice_from, slice_to (NULL when open), left fields,
    right fields, version ids and version_number (slice order within the key)."""
    lv = left.select(
        F.col(key),
        *[F.col(c) for c in left_fields],
        F.col(valid_from).alias("_lfrom"),
        F.coalesce(F.col(valid_to), open_end()).alias("_lto"),
        F.col(version_id).alias(left_version_alias),
    )
    point_sets = [lv.select(key, F.explode(F.array("_lfrom", "_lto")).alias("_p"))]
    for r in rights:
        held = lv.select(key, F.col(r.left_on).alias("_rk")).filter(F.col("_rk").isNotNull()).distinct()
        rb = _bounds(r.df, r.right_on, r.valid_from, r.valid_to).withColumnRenamed(r.right_on, "_rk")
        point_sets.append(held.join(rb, "_rk").select(key, F.explode(F.array("_from", "_to")).alias("_p")))
    points = reduce(DataFrame.unionByName, point_sets).distinct()
    w = Window.partitionBy(key).orderBy("_p")
    slices = (
        points.withColumn("_next", F.lead("_p").over(w))
        .filter(F.col("_next").isNotNull())
        .select(key, F.col("_p").alias("slice_from"), F.col("_next").alias("_slice_to"))
    )
    out = slices.join(
        lv,
        (slices[key] == lv[key]) & (lv["_lfrom"] < slices["_slice_to"]) & (lv["_lto"] > slices["slice_from"]),
    ).drop(lv[key])
    for r in rights:
        rd = r.df.select(
            F.col(r.right_on).alias("_rk"),
            F.col(r.valid_from).alias("_rfrom"),
            F.coalesce(F.col(r.valid_to), open_end()).alias("_rto"),
            *[F.col(c) for c in r.fields],
            F.col(r.version_id).alias(r.version_alias),
        )
        cond = (
            (F.col(r.left_on) == F.col("_rk"))
            & (F.col("_rfrom") < F.col("_slice_to"))
            & (F.col("_rto") > F.col("slice_from"))
        )
        out = out.join(rd, cond, "left").drop("_rk", "_rfrom", "_rto")
    right_fields = [c for r in rights for c in r.fields]
    right_versions = [r.version_alias for r in rights]
    numbered = out.withColumn(
        "version_number",
        F.row_number().over(Window.partitionBy(key).orderBy("slice_from")).cast("long"),
    )
    return numbered.select(
        key,
        "slice_from",
        F.when(F.col("_slice_to") != open_end(), F.col("_slice_to")).alias("slice_to"),
        *left_fields,
        *right_fields,
        left_version_alias,
        *right_versions,
        "version_number",
    )


def merged_periods(periods: DataFrame, by: list[str], valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Periods of equal ``by`` that overlap or touch become one; a NULL end is open.

    In order of their starts, a period opens a new one where it begins after everything before it has ended.
    """
    end = F.coalesce(F.col(valid_to), open_end())
    order = Window.partitionBy(*by).orderBy(valid_from, end)
    ended = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (ended.isNull() | (F.col(valid_from) > ended)).cast("int")
    grouped = (periods.withColumn("_opens", opens)
               .withColumn("_period", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*by, "_period").agg(F.min(valid_from).alias(valid_from), F.max(end).alias("_end")))
    return grouped.select(*by, valid_from, F.when(F.col("_end") != open_end(), F.col("_end")).alias(valid_to))
