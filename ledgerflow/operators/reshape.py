"""Projection, union and reshaping operators that keep new columns flowing upward."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def select_except(df: DataFrame, excluded: list[str]) -> DataFrame:
    """All columns but ``excluded``, so attributes added upstream still flow through."""
    return df.drop(*excluded)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Positional union that keeps duplicates."""
    return reduce(DataFrame.union, frames)


def union_aligned(named: list[tuple[str, DataFrame]], lineage: str | None = "source_relation") -> DataFrame:
    """Union by name with NULL padding and a lineage column naming each input."""
    tagged = [df.withColumn(lineage, F.lit(name)) if lineage else df for name, df in named]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def unpivot(df: DataFrame, keep: list[str], name: str, value: str, remove: list[str] = (),
            cast_to: str | None = None) -> DataFrame:
    """Every column not kept or removed becomes a (name, value) row; NULL cells stay.

    Column names are matched case-insensitively against ``keep`` and ``remove``.
    """
    lower_keep = {c.lower() for c in keep}
    lower_remove = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in lower_keep]
    values = [c for c in df.columns if c.lower() not in lower_keep | lower_remove]
    src = df.select(*ids, *[(F.col(c).cast(cast_to) if cast_to else F.col(c)).alias(c) for c in values])
    return src.unpivot(ids, values, name, value)


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    rx = re.compile(pattern, re.IGNORECASE)
    return [c for c in df.columns if rx.fullmatch(c)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def zero_fill_numeric(df: DataFrame, like: DataFrame) -> DataFrame:
    """NULL -> 0 in the columns that are numeric in ``like``."""
    targets = set(numeric_columns(like))
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def with_audit_columns(df: DataFrame, loaded_at, run_id: str, loaded_col: str = "loaded_at",
                       run_col: str = "run_id") -> DataFrame:
    """Stamps each row with the load time and the id of the run that wrote it."""
    return df.withColumns({
        loaded_col: F.lit(loaded_at).cast("timestamp_ntz"),
        run_col: F.lit(run_id),
    })
