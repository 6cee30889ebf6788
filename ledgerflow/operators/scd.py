"""Type-2 slowly changing dimensions.

Two ways to build the same history:

- ``scd2_from_extracts`` replays every extract at once: per key, extract rows in
  time order are compared with the previous row by window ``lag``; a row that
  differs opens a version and the next version's start closes it. One shuffle
  by key, whatever the number of extracts.
- ``scd2_apply`` folds newer extracts into a stored history (a refresh or a
  stream batch). Only keys present in the batch are touched.

Keys absent from an extract stay open. ``rule_history_from_extracts`` and
``rule_history_apply`` are the hard-delete variant, where the key is the whole
row and a row missing from a (complete) extract is closed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ledgerflow.config import FUTURE_PROOF, PAST_PROOF
from ledgerflow.functions.keys import hash_key, key_part

EXTRACTED_AT = "extracted_at"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
UPDATED_AT = "updated_at"
VERSION_ID = "version_id"


def _all_equal_null_safe(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)], F.lit(True))


def _version_id(keys: list[str], types: dict) -> Column:
    parts = [key_part(F.col(k), types.get(k)) for k in keys]
    parts.append(key_part(F.col(VALID_FROM), TimestampNTZType()))
    return hash_key(*parts)


def _finish(df: DataFrame, key: str, attrs: list[str], with_updated_at: bool = True) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.withColumn(VERSION_ID, _version_id([key], types))
    cols = [key, *attrs, VALID_FROM, VALID_TO]
    if with_updated_at:
        out = out.withColumn(UPDATED_AT, F.col(VALID_FROM))
        cols.append(UPDATED_AT)
    return out.select(*cols, VERSION_ID)


def scd2_from_extracts(extracts: DataFrame, key: str, attrs: list[str],
                       until: dt.datetime | None = None) -> DataFrame:
    """History of ``key`` from all extracts at or before ``until``, applied in time order.

    Columns: key, attrs, valid_from, valid_to (NULL while open), updated_at, version_id.
    """
    rows = extracts if until is None else extracts.filter(F.col(EXTRACTED_AT) <= F.lit(until))
    # Rows equal in (key, extracted_at) are copies.
    rows = rows.select(key, *attrs, EXTRACTED_AT).dropDuplicates([key, EXTRACTED_AT])
    w = Window.partitionBy(key).orderBy(EXTRACTED_AT)
    prev = [F.lag(F.col(a)).over(w) for a in attrs]
    first = F.lag(F.col(EXTRACTED_AT)).over(w).isNull()
    changed = first | ~_all_equal_null_safe([F.col(a) for a in attrs], prev)
    versions = rows.withColumn("_changed", changed).filter("_changed").drop("_changed")
    versions = versions.withColumnRenamed(EXTRACTED_AT, VALID_FROM).withColumn(
        VALID_TO, F.lead(F.col(VALID_FROM)).over(Window.partitionBy(key).orderBy(VALID_FROM))
    )
    return _finish(versions, key, attrs)


def scd2_apply(history: DataFrame | None, batch: DataFrame, key: str, attrs: list[str],
               applied_until: dt.datetime | None = None) -> DataFrame:
    """Folds extracts newer than ``applied_until`` into ``history``.

    Equal to ``scd2_from_extracts`` over all extracts, whatever the split into
    batches. Rows of extracts already applied are ignored, so a replayed batch
    changes nothing.
    """
    new = batch
    if applied_until is not None:
        new = new.filter(F.col(EXTRACTED_AT) > F.lit(applied_until))
    new = new.select(key, *attrs, F.col(EXTRACTED_AT).alias("_t")).dropDuplicates([key, "_t"])
    if history is None:
        return scd2_from_extracts(new.withColumnRenamed("_t", EXTRACTED_AT), key, attrs)

    open_versions = history.filter(F.col(VALID_TO).isNull()).join(
        new.select(key).distinct(), key, "left_semi"
    )
    seeds = open_versions.select(key, *attrs, F.col(VALID_FROM).alias("_t"), F.lit(True).alias("_seed"))
    seq = seeds.unionByName(new.withColumn("_seed", F.lit(False)))
    w = Window.partitionBy(key).orderBy("_t")
    prev = [F.lag(F.col(a)).over(w) for a in attrs]
    first = F.lag(F.col("_t")).over(w).isNull()
    changed = first | ~_all_equal_null_safe([F.col(a) for a in attrs], prev)
    fresh = seq.withColumn("_changed", changed).filter(F.col("_changed") & ~F.col("_seed"))
    fresh = fresh.select(key, *attrs, F.col("_t").alias(VALID_FROM)).withColumn(
        VALID_TO, F.lead(F.col(VALID_FROM)).over(Window.partitionBy(key).orderBy(VALID_FROM))
    )
    closes = fresh.groupBy(key).agg(F.min(VALID_FROM).alias("_close_at"))
    kept = history.join(closes, key, "left").withColumn(
        VALID_TO,
        F.when(F.col(VALID_TO).isNull(), F.col("_close_at")).otherwise(F.col(VALID_TO)),
    ).drop("_close_at")
    cols = [key, *attrs, VALID_FROM, VALID_TO]
    return _finish(kept.select(*cols).unionByName(fresh.select(*cols)), key, attrs)


# ---------------------------------------------------------------------------
# Hard-delete variant: the whole row is the key, complete extracts
# ---------------------------------------------------------------------------


def rule_history_from_extracts(extracts: DataFrame, cols: list[str],
                               until: dt.datetime | None = None) -> DataFrame:
    """History of rows keyed by all of ``cols``; a row missing from an extract is closed.

    Extract times are numbered once (a small distinct set); a rule's presence
    in consecutive extracts forms one version (gaps and islands).
    """
    rows = extracts if until is None else extracts.filter(F.col(EXTRACTED_AT) <= F.lit(until))
    rows = rows.select(*cols, EXTRACTED_AT).dropDuplicates()
    times = rows.select(EXTRACTED_AT).distinct()
    seq = times.withColumn("_seq", F.row_number().over(Window.orderBy(EXTRACTED_AT)))
    numbered = rows.join(F.broadcast(seq), EXTRACTED_AT)
    # Partitioning and grouping put NULL with NULL, so rules compare null-safely.
    w = Window.partitionBy(*cols).orderBy("_seq")
    islands = numbered.withColumn("_island", F.col("_seq") - F.row_number().over(w))
    spans = islands.groupBy(*cols, "_island").agg(
        F.min("_seq").alias("_first"), F.max("_seq").alias("_last")
    )
    starts = seq.select(F.col("_seq").alias("_first"), F.col(EXTRACTED_AT).alias(VALID_FROM))
    ends = seq.select((F.col("_seq") - 1).alias("_last"), F.col(EXTRACTED_AT).alias(VALID_TO))
    out = spans.join(F.broadcast(starts), "_first").join(F.broadcast(ends), "_last", "left")
    return _finish_rules(out, cols)


def _finish_rules(df: DataFrame, cols: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [key_part(F.col(c), types.get(c)) for c in cols]
    parts.append(key_part(F.col(VALID_FROM), TimestampNTZType()))
    return df.withColumn(VERSION_ID, hash_key(*parts)).select(*cols, VALID_FROM, VALID_TO, VERSION_ID)


def rule_history_apply(history: DataFrame | None, extract: DataFrame, cols: list[str],
                       at: dt.datetime) -> DataFrame:
    """Applies one complete extract taken at ``at``: absent open rules close, new ones open."""
    present = extract.select(*cols).dropDuplicates()
    if history is None:
        opened = present.withColumn(VALID_FROM, F.lit(at).cast("timestamp_ntz")).withColumn(
            VALID_TO, F.lit(None).cast("timestamp_ntz")
        )
        return _finish_rules(opened, cols)
    open_rules = history.filter(F.col(VALID_TO).isNull())
    p = present.select(*[F.col(c).alias(f"_p_{c}") for c in cols])
    match = _all_equal_null_safe([F.col(c) for c in cols], [F.col(f"_p_{c}") for c in cols])
    still = open_rules.join(p, match, "left_semi")
    gone = open_rules.join(p, match, "left_anti").withColumn(VALID_TO, F.lit(at).cast("timestamp_ntz"))
    o = open_rules.select(*[F.col(c).alias(f"_p_{c}") for c in cols])
    newly = (
        present.join(o, match, "left_anti")
        .withColumn(VALID_FROM, F.lit(at).cast("timestamp_ntz"))
        .withColumn(VALID_TO, F.lit(None).cast("timestamp_ntz"))
    )
    closed = history.filter(F.col(VALID_TO).isNotNull())
    out_cols = [*cols, VALID_FROM, VALID_TO]
    merged = (
        closed.select(*out_cols)
        .unionByName(still.select(*out_cols))
        .unionByName(gone.select(*out_cols))
        .unionByName(newly.select(*out_cols))
    )
    return _finish_rules(merged, cols)


# ---------------------------------------------------------------------------
# Presenting a history
# ---------------------------------------------------------------------------


def current_versions(history: DataFrame, valid_to: str = VALID_TO) -> DataFrame:
    """Versions that have no end."""
    return history.filter(F.col(valid_to).isNull())


def versions_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Versions valid at ``at``: valid_from <= at < valid_to (open end included)."""
    t = F.lit(at)
    return history.filter((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))


def convert_open_end(history: DataFrame, to_sentinel: bool, col: str = VALID_TO) -> DataFrame:
    """Swaps a NULL end for 9999-12-31 (``to_sentinel``) and back."""
    sentinel = F.lit(FUTURE_PROOF).cast("timestamp_ntz")
    expr = F.coalesce(F.col(col), sentinel) if to_sentinel else F.when(F.col(col) != sentinel, F.col(col))
    return history.withColumn(col, expr)


def dual_view(history: DataFrame, key: str, attrs: list[str], valid_from: str = VALID_FROM,
              valid_to: str = VALID_TO, version_id: str = VERSION_ID) -> DataFrame:
    """One row per version with version numbers, filled bounds and hist_/live_ attributes.

    ``live_x`` comes from the key's open version, found with a window over the
    key (the partitioning that numbering needs anyway), so no self-join.
    """
    ordered = Window.partitionBy(key).orderBy(valid_from)
    whole = Window.partitionBy(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_open = F.col(valid_to).isNull()
    live = F.first(F.when(is_open, F.struct(*[F.col(a).alias(a) for a in attrs])), ignorenulls=True).over(whole)
    out = history.withColumn("version_number", F.row_number().over(ordered).cast("long")).withColumn("_live", live)
    return out.select(
        F.col(key).alias("pk"),
        "version_number",
        F.when(F.col("version_number") == 1, F.lit(PAST_PROOF).cast("timestamp_ntz"))
        .otherwise(F.col(valid_from))
        .alias("effective_from"),
        F.coalesce(F.col(valid_to), F.lit(FUTURE_PROOF).cast("timestamp_ntz")).alias("effective_to"),
        *[F.col(a).alias(f"hist_{a}") for a in attrs],
        *[F.col(f"_live.{a}").alias(f"live_{a}") for a in attrs],
        F.col(valid_from).alias("valid_from"),
        F.col(valid_to).alias("valid_to"),
        F.col(version_id).alias("version_id"),
        hash_key(key_part(F.col(key))).alias("fk"),
    )


def number_versions(history: DataFrame, key: str, valid_from: str = VALID_FROM) -> DataFrame:
    """Adds version_number (1 = oldest) per key."""
    w = Window.partitionBy(key).orderBy(valid_from)
    return history.withColumn("version_number", F.row_number().over(w).cast("long"))


def point_in_time_join(facts: DataFrame, dim: DataFrame, fk: str, at: str, prefix_cols: list[str],
                       bounds: str = "half_open", pk: str = "pk") -> DataFrame:
    """Left join of each fact to the dimension version valid at ``facts[at]``.

    Half-open [effective_from, effective_to) by default; ``bounds='closed'``
    includes both ends, so a fact exactly on a boundary matches two versions.
    The equality on the key is always kept, so Spark plans a hash or
    sort-merge join with a range residual, never a nested loop.
    """
    d = dim.select(
        F.col(pk).alias("_pit_pk"),
        F.col("effective_from").alias("_pit_from"),
        F.col("effective_to").alias("_pit_to"),
        *prefix_cols,
    )
    t = F.col(at)
    upper = t <= F.col("_pit_to") if bounds == "closed" else t < F.col("_pit_to")
    cond = (F.col(fk) == F.col("_pit_pk")) & (F.col("_pit_from") <= t) & upper
    return facts.join(d, cond, "left").drop("_pit_pk", "_pit_from", "_pit_to")
