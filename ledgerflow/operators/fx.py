"""Currency conversion: long monthly rates, latest rates, cross rates and lookups.

Rates are values of one unit of a currency in USD, one per month end. The
second reporting ("dynamic") currency E is reached by cross rate:
rate_to_E = rate_to_USD / E's rate_to_USD for the same month. A month without
a rate falls back to the currency's latest known rate, separately for the USD
and the E rate. Rate tables are bounded by currencies x months, so they are
broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.reshape import columns_matching

# Month columns of the wide extract: rate_yyyy_mm_dd, named by the month's last day.
MONTH_COLUMN = r"rate_[0-9]{4}_[0-9]{2}_[0-9]{2}"


def fx_rates_long(wide: DataFrame, base: str = "USD") -> DataFrame:
    """One row per (currency, month column), NULL cells kept, plus the base at rate 1.

    The base currency gets one row per month column unless the extract
    already has a row for it. Columns: currency, target_currency, month_end, rate.
    """
    months = columns_matching(wide, MONTH_COLUMN)
    src = wide.select(
        F.col("original_currency").alias("currency"),
        F.col("target_currency"),
        *[F.col(c).cast("double").alias(c) for c in months],
    )
    long = src.unpivot(["currency", "target_currency"], months, "_month_col", "rate").select(
        "currency",
        "target_currency",
        F.to_date(F.substring(F.col("_month_col"), 6, 10), "yyyy_MM_dd").alias("month_end"),
        "rate",
    )
    per_month = long.groupBy("month_end").agg(F.max(F.col("currency") == F.lit(base)).alias("_has_base"))
    base_rows = per_month.filter(~F.col("_has_base")).select(
        F.lit(base).alias("currency"),
        F.lit(base).alias("target_currency"),
        "month_end",
        F.lit(1.0).alias("rate"),
    )
    return long.unionByName(base_rows)


def latest_rate(long: DataFrame) -> DataFrame:
    """Per currency, the latest month (as a date) with a non-NULL rate, and that rate."""
    return (
        long.filter(F.col("rate").isNotNull())
        .groupBy("currency")
        .agg(F.max("month_end").alias("month_end"), F.max_by("rate", "month_end").alias("rate"))
    )


def dated_cross_rates(long: DataFrame, dynamic: str = "EUR") -> DataFrame:
    """Per (currency, month): usd_rate and dynamic_rate = usd_rate / E's usd_rate that month."""
    e = long.filter(F.col("currency") == F.lit(dynamic)).select("month_end", F.col("rate").alias("_e_rate"))
    joined = long.join(e, "month_end", "left")
    return joined.select(
        "currency",
        "month_end",
        F.col("rate").alias("usd_rate"),
        F.try_divide(F.col("rate"), F.col("_e_rate")).alias("dynamic_rate"),
    )


def latest_cross_rates(latest: DataFrame, dynamic: str = "EUR") -> DataFrame:
    """Per currency: latest usd_rate and its cross rate to E from E's latest rate.

    A missing E leaves usd_rate in place and only dynamic_rate NULL. The
    latest table holds one row per currency, so E's rate is spread with a
    window over that small table instead of a cross join.
    """
    e_rate = F.max(F.when(F.col("currency") == F.lit(dynamic), F.col("rate"))).over(Window.partitionBy())
    return latest.select(
        "currency",
        "month_end",
        F.col("rate").alias("usd_rate"),
        F.try_divide(F.col("rate"), e_rate).alias("dynamic_rate"),
    )


def fx_rate_lookup(currencies: DataFrame, dated: DataFrame, latest: DataFrame,
                   first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Rates for every (currency, month end) in a range, falling back to the latest rate.

    ``currencies`` has one column ``currency``. Months come from a generated
    sequence per currency (a generator, no join).
    """
    months = F.sequence(
        F.lit(first_month.replace(day=1)), F.lit(last_month.replace(day=1)), F.expr("INTERVAL 1 MONTH")
    )
    grid = (
        currencies.select("currency").distinct()
        .select("currency", F.explode(months).alias("_month"))
        .select("currency", F.last_day("_month").alias("month_end"))
    )
    return resolve_rates(grid, "currency", F.col("month_end"), dated, latest).select(
        "currency", "month_end", "usd_rate", "dynamic_rate"
    )


def resolve_rates(df: DataFrame, currency: str, when: Column, dated: DataFrame, latest: DataFrame,
                  usd_name: str = "usd_rate", dynamic_name: str = "dynamic_rate") -> DataFrame:
    """Adds the rate of the row's month, each rate falling back to the latest one separately."""
    d = dated.select(
        F.col("currency").alias("_d_cur"),
        F.col("month_end").alias("_d_month"),
        F.col("usd_rate").alias("_d_usd"),
        F.col("dynamic_rate").alias("_d_dyn"),
    )
    lt = latest.select(
        F.col("currency").alias("_l_cur"),
        F.col("usd_rate").alias("_l_usd"),
        F.col("dynamic_rate").alias("_l_dyn"),
    )
    out = df.withColumn("_month", F.last_day(F.to_date(when)))
    # There are few currencies and months: sent to every task, their rates spare the rows an exchange.
    out = out.join(F.broadcast(d), (F.col(currency) == F.col("_d_cur")) & (F.col("_month") == F.col("_d_month")), "left")
    out = out.join(F.broadcast(lt), F.col(currency) == F.col("_l_cur"), "left")
    return out.withColumn(usd_name, F.coalesce("_d_usd", "_l_usd")).withColumn(
        dynamic_name, F.coalesce("_d_dyn", "_l_dyn")
    ).drop("_month", "_d_cur", "_d_month", "_d_usd", "_d_dyn", "_l_cur", "_l_usd", "_l_dyn")


def convert_amounts(df: DataFrame, amount: str, usd_rate: str, dynamic_rate: str,
                    usd_name: str, dynamic_name: str) -> DataFrame:
    """Amount times each rate as doubles; a missing rate or amount gives NULL."""
    a = F.col(amount).cast("double")
    return df.withColumn(usd_name, a * F.col(usd_rate)).withColumn(dynamic_name, a * F.col(dynamic_rate))
