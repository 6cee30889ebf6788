"""Text helpers: comma lists and concatenation with explicit NULL rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_trim(col: Column, sep: str = ",") -> Column:
    """Array of the list's elements, trimmed of surrounding spaces, empty ones dropped.

    A NULL list gives NULL, which voids whatever is exploded from it.
    """
    parts = F.transform(F.split(col, sep), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))


def concat_fields(df: DataFrame, cols: list[str], null_as_empty: bool = True) -> Column:
    """Concatenation of ``cols``: NULL reads as empty text, or makes the result NULL."""
    parts = [F.col(c).cast("string") for c in cols]
    if not parts:
        return F.lit("")
    return F.concat_ws("", *parts) if null_as_empty else F.concat(*parts)
