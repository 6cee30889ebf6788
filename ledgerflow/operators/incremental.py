"""Incremental loading of the header/line fact with hard deletes.

A refresh at run time R over a stored fact:

1. ``mark0`` = latest header or line modification day in the stored fact;
2. transactions with a valid tombstone dated from ``mark0`` to R's day are removed;
3. ``mark1`` = the same maximum over what is left (it can be earlier than mark0);
4. transactions live at R whose latest header or line change is on or after
   ``mark1`` are selected;
5. all their stored lines are replaced by their current lines, so a removed
   line vanishes. Other stored rows stay, even if the source changed them
   earlier (late changes are missed, as the schedule would miss them).

An empty or missing table means a first load. Marks are scalars; everything
else stays in the plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerflow.sources.extracts import FACT_KEY, HEADER_KEY, LINE_KEY
from ledgerflow.sources.store import KeyViolation


def high_water_mark(target: DataFrame, header_col: str = "transaction_last_modified_date",
                    line_col: str = "transaction_line_last_modified_date") -> dt.date | None:
    """Greater of the two maximum modification days already loaded (None when empty)."""
    row = target.agg(
        F.greatest(F.max(F.to_date(header_col)), F.max(F.to_date(line_col))).alias("mark")
    ).first()
    return None if row is None else row["mark"]


def apply_tombstones(target: DataFrame, tombstones: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Removes transactions with a tombstone dated from ``since`` to ``until``."""
    doomed = tombstones.filter(
        (F.col("deleted_date") >= F.lit(since)) & (F.col("deleted_date") <= F.lit(until))
    ).select(HEADER_KEY)
    return target.join(doomed, HEADER_KEY, "left_anti")


def select_changed(source: DataFrame, since: dt.date | None) -> DataFrame:
    """All rows of each source transaction whose latest header or line change is on or after ``since``."""
    if since is None:
        return source
    latest = source.groupBy(HEADER_KEY).agg(
        F.greatest(
            F.max(F.to_date("transaction_last_modified_date")),
            F.max(F.to_date("transaction_line_last_modified_date")),
        ).alias("_last_day")
    )
    changed = latest.filter(F.col("_last_day") >= F.lit(since)).select(HEADER_KEY)
    return source.join(changed, HEADER_KEY, "left_semi")


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str], batch_keys: DataFrame | None = None) -> DataFrame:
    """Delete+insert on ``keys``: every stored row of a touched key goes, the batch comes in.

    ``batch_keys`` lists touched keys when they are not all present in
    ``batch`` (a transaction now without lines still loses its old lines).
    """
    touched = (batch_keys if batch_keys is not None else batch).select(*keys)
    return target.join(touched, keys, "left_anti").unionByName(batch)


def split_loadable(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a line id, headers without lines set aside)."""
    return source.filter(F.col(LINE_KEY).isNotNull()), source.filter(F.col(LINE_KEY).isNull())


def key_violations(df: DataFrame, keys: list[str] = FACT_KEY) -> dict[str, int]:
    """Counts of rows with a NULL key part and of keys stored more than once (one job)."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("repeated_keys"),
    ).first()
    return {"null_keys": int(row["null_keys"]), "repeated_keys": int(row["repeated_keys"])}


def enforce_key(df: DataFrame, keys: list[str] = FACT_KEY, on_violation: str = "raise") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rows set aside) for a table keyed on ``keys``.

    ``raise`` fails on any NULL or repeated key; ``set_aside`` moves rows with
    a NULL key part and every copy of a repeated key aside.
    """
    null_cond = " OR ".join(f"`{c}` IS NULL" for c in keys)
    if on_violation == "raise":
        found = key_violations(df, keys)
        if found["null_keys"] or found["repeated_keys"]:
            raise KeyViolation(f"key {keys} violated: {found}")
        return df, df.limit(0)
    counted = df.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    bad = F.expr(null_cond) | (F.col("_copies") > 1)
    return counted.filter(~bad).drop("_copies"), counted.filter(bad).drop("_copies")


@dataclass
class FactChanges:
    """What a refresh does to the stored fact.

    ``deleted`` holds tombstoned transaction ids (None for a first load) and
    ``changed`` the source rows of the transactions to reload (headers
    without lines included). Touched transactions lose all stored rows; the
    changed rows with a line come in; the others are set aside.
    """

    deleted: DataFrame | None
    changed: DataFrame
    marks: dict

    @property
    def touched(self) -> DataFrame | None:
        if self.deleted is None:
            return None
        return self.deleted.unionByName(self.changed.select(HEADER_KEY)).distinct()

    @property
    def rows(self) -> DataFrame:
        return split_loadable(self.changed)[0]

    @property
    def aside(self) -> DataFrame:
        return split_loadable(self.changed)[1]

    def with_changed(self, changed: DataFrame) -> "FactChanges":
        return FactChanges(self.deleted, changed, self.marks)


@dataclass
class ReplayedChanges:
    """What a replayed run does: its second mark, the transactions deleted, and the states that it loads."""

    since: dt.date | None
    deleted: int
    doomed: DataFrame
    changed: DataFrame

    @property
    def touched(self) -> DataFrame:
        """Transactions whose stored rows go."""
        return self.doomed.unionByName(self.changed.select(HEADER_KEY)).distinct()


def incremental_changes(target: DataFrame | None, source: DataFrame | Callable[[dt.date | None], DataFrame],
                        tombstones: DataFrame, run_at: dt.datetime) -> FactChanges:
    """The changes of a refresh at ``run_at``.

    ``source`` is the live source at ``run_at`` with FACT_COLUMNS (loaded_at
    already set to the run), or a function of the mark day giving the source
    restricted to transactions that may have changed since that day (None:
    all of them).
    """
    source_since = source if callable(source) else (lambda since: source)
    mark0 = high_water_mark(target) if target is not None else None
    if mark0 is None:
        return FactChanges(None, source_since(None), {"mark0": None, "mark1": None, "first_load": True})
    deleted = tombstones.filter(
        (F.col("deleted_date") >= F.lit(mark0)) & (F.col("deleted_date") <= F.lit(run_at.date()))
    ).select(HEADER_KEY)
    mark1 = high_water_mark(target.join(deleted, HEADER_KEY, "left_anti"))
    changed = select_changed(source_since(mark1), mark1)
    return FactChanges(deleted, changed, {"mark0": mark0, "mark1": mark1, "first_load": False})


def incremental_step(target: DataFrame | None, source: DataFrame | Callable[[dt.date | None], DataFrame],
                     tombstones: DataFrame, run_at: dt.datetime) -> tuple[DataFrame, DataFrame, dict]:
    """Next fact (as a whole) after a refresh at ``run_at``: (fact, headers set aside, marks)."""
    ch = incremental_changes(target, source, tombstones, run_at)
    if ch.touched is None:
        return ch.rows, ch.aside, ch.marks
    return replace_by_key(target, ch.rows, [HEADER_KEY], batch_keys=ch.touched), ch.aside, ch.marks


def changed_candidates(headers: DataFrame, lines: DataFrame, since: dt.date, until: dt.datetime) -> DataFrame:
    """Transactions with a header or line row modified on or after ``since`` in extracts up to ``until``.

    A transaction whose live state at ``until`` has a change on or after
    ``since`` is necessarily among them. Both filters are plain ranges on
    stored columns, so they reach the Parquet scan.
    """
    start = F.lit(dt.datetime.combine(since, dt.time())).cast("timestamp_ntz")
    end = F.lit(until).cast("timestamp_ntz")
    h = headers.filter((F.col("transaction_last_modified_date") >= start) & (F.col("extracted_at") <= end))
    ln = lines.filter((F.col("transaction_line_last_modified_date") >= start) & (F.col("extracted_at") <= end))
    return h.select(HEADER_KEY).unionByName(ln.select(HEADER_KEY)).distinct()


def snapshot_due(newest: dt.date | None, run_at: dt.datetime) -> dt.date | None:
    """Snapshot label due at ``run_at`` (previous month end), or None when already taken."""
    first = run_at.date().replace(day=1)
    label = first - dt.timedelta(days=1)
    if newest is None or label > newest:
        return label
    return None


def sync_columns(batch_schema_df: DataFrame, target: DataFrame) -> DataFrame:
    """Target rows shaped like the batch: new columns NULL, dropped ones gone, types cast.

    Rows are not backfilled; only a reload fills new columns.
    """
    tcols = set(target.columns)
    return target.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in tcols else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in batch_schema_df.schema.fields
        ]
    )


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union where new batch columns are added and columns missing from the batch are kept as NULL."""
    return target.unionByName(batch, allowMissingColumns=True)


def typed_null(data_type: DataType):
    return F.lit(None).cast(data_type)
