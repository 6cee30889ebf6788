"""Calendar arithmetic as column expressions.

The fiscal year is named for the calendar year in which it starts; with a
start month ``s``, a date in month ``m`` belongs to fiscal year ``year`` when
``m >= s`` and to ``year - 1`` otherwise, and its fiscal month is
``(m + 12 - s) % 12 + 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fiscal-year offsets from the run date's fiscal year, by flag suffix.
FISCAL_PERIODS = {"prev_2y": -2, "prev_1y": -1, "current": 0, "next_1y": 1}


def previous_month_end(col: Column) -> Column:
    """Last day of the month before the date."""
    return F.last_day(F.add_months(F.to_date(col), -1))


def month_end(col: Column) -> Column:
    return F.last_day(F.to_date(col))


def fiscal_year(col: Column, start_month: int) -> Column:
    d = F.to_date(col)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def fiscal_month(col: Column, start_month: int) -> Column:
    return F.pmod(F.month(F.to_date(col)) + 12 - start_month, F.lit(12)) + 1


def fiscal_year_start(col: Column, start_month: int) -> Column:
    return F.make_date(fiscal_year(col, start_month), F.lit(start_month), F.lit(1))


def fiscal_year_end(col: Column, start_month: int) -> Column:
    return F.date_sub(F.add_months(fiscal_year_start(col, start_month), 12), 1)


def fiscal_year_of(day: dt.date, start_month: int) -> int:
    return day.year if day.month >= start_month else day.year - 1


def calendar_end(run_date: dt.date, years_ahead: int) -> Column:
    return F.add_months(F.lit(run_date), 12 * years_ahead)


def fiscal_period_flag(col: Column, run_date: dt.date, start_month: int, offset: int,
                       calendar_start: dt.date, years_ahead: int) -> Column:
    """1 when the date falls in the fiscal year at ``offset`` from the run date's, else 0.

    Dates outside the calendar (before its start or after run date + N years)
    and NULL dates give 0, as a left join to the calendar would.
    """
    d = F.to_date(col)
    in_calendar = (d >= F.lit(calendar_start)) & (d <= calendar_end(run_date, years_ahead))
    target = fiscal_year_of(run_date, start_month) + offset
    hit = in_calendar & (fiscal_year(d, start_month) == F.lit(target))
    return F.coalesce(hit.cast("int"), F.lit(0))


def date_spine(spark: SparkSession, start: dt.date, run_date: dt.date, years_ahead: int) -> DataFrame:
    """One row per day from ``start`` to run date + N years, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), calendar_end(run_date, years_ahead))).alias("date")
    )


def date_parts(col: Column) -> dict[str, Column]:
    """Calendar parts; ``date_int`` is yyyyMMdd text and Monday is weekday 1."""
    return {
        "date_int": F.date_format(col, "yyyyMMdd"),
        "year": F.year(col),
        "month": F.month(col),
        "day": F.dayofmonth(col),
        "weekday": F.weekday(col) + 1,
    }


def period_bounds(col: Column) -> dict[str, Column]:
    return {
        "month_start": F.trunc(col, "month"),
        "month_end": F.last_day(col),
        "year_start": F.make_date(F.year(col), F.lit(1), F.lit(1)),
        "year_end": F.make_date(F.year(col), F.lit(12), F.lit(31)),
    }


def fiscal_attributes(col: Column, start_month: int) -> dict[str, Column]:
    return {
        "fiscal_year": fiscal_year(col, start_month),
        "fiscal_month": fiscal_month(col, start_month),
        "fiscal_year_start": fiscal_year_start(col, start_month),
        "fiscal_year_end": fiscal_year_end(col, start_month),
    }


def relative_date_flags(col: Column, run_date: dt.date, start_month: int) -> dict[str, Column]:
    """0/1 flags against the run date and its fiscal year."""
    run = F.lit(run_date)
    flags = {
        "is_run_date": (col == run).cast("int"),
        "is_after_run_date": (col > run).cast("int"),
        "is_on_or_after_run_date": (col >= run).cast("int"),
    }
    current = fiscal_year_of(run_date, start_month)
    for name, offset in FISCAL_PERIODS.items():
        flags[f"is_{name}_fiscal_year"] = (fiscal_year(col, start_month) == F.lit(current + offset)).cast("int")
    return flags


def dim_date(spark: SparkSession, run_date: dt.date, start: dt.date, years_ahead: int,
             fiscal_start_month: int) -> DataFrame:
    """Calendar with calendar, fiscal and run-relative attributes; 21 columns."""
    days = date_spine(spark, start, run_date, years_ahead)
    d = F.col("date")
    cols = {}
    cols.update(date_parts(d))
    cols.update(period_bounds(d))
    cols.update(fiscal_attributes(d, fiscal_start_month))
    cols.update(relative_date_flags(d, run_date, fiscal_start_month))
    return days.withColumns(cols)
