"""Currency queries: long monthly rates, latest rates, cross rates and the rate lookup.

Every query takes ``(spark, source_dir)``: the folder holding the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.warehouse import Warehouse


def fx_rates_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide monthly rate extract as one row per currency and month, plus USD at rate 1."""
    return Warehouse(spark, source_dir).fx_long()


def latest_rate_per_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each currency's latest month with a known rate to USD, and that rate."""
    return Warehouse(spark, source_dir).latest_rates()


def dated_cross_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rate to USD and, by cross rate, to the second reporting currency (EUR)."""
    return Warehouse(spark, source_dir).dated_cross_rates()


def latest_cross_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest rate to USD per currency and its cross rate to EUR from the latest rates."""
    return Warehouse(spark, source_dir).latest_cross_rates()


def fx_rate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD and EUR rates for every BU or budget currency and month end, falling back to the latest."""
    return Warehouse(spark, source_dir).fx_lookup()


# Reference SQL (DuckDB dialect) over the raw extracts, used by the tests.

FX_RATES_LONG_SQL = """
WITH u AS (
  FROM fx_avg_rate UNPIVOT INCLUDE NULLS (rate FOR month_col IN (COLUMNS('^rate_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), l AS (
  SELECT original_currency AS currency, target_currency,
         strptime(substr(month_col, 6), '%Y_%m_%d')::DATE AS month_end, CAST(rate AS DOUBLE) AS rate
  FROM u
)
SELECT * FROM l
UNION ALL
SELECT 'USD', 'USD', month_end, 1.0 FROM (SELECT DISTINCT month_end FROM l)
WHERE NOT EXISTS (SELECT 1 FROM l WHERE currency = 'USD')
"""

LATEST_RATE_PER_CURRENCY_SQL = f"""
SELECT currency, max(month_end) AS month_end, arg_max(rate, month_end) AS rate
FROM ({FX_RATES_LONG_SQL}) WHERE rate IS NOT NULL GROUP BY currency
"""

DATED_CROSS_RATES_SQL = f"""
WITH l AS ({FX_RATES_LONG_SQL}), e AS (SELECT month_end, rate AS e_rate FROM l WHERE currency = 'EUR')
SELECT l.currency, l.month_end, l.rate AS usd_rate,
       CASE WHEN e.e_rate = 0 THEN NULL ELSE l.rate / e.e_rate END AS dynamic_rate
FROM l LEFT JOIN e USING (month_end)
"""

LATEST_CROSS_RATES_SQL = f"""
WITH l AS ({LATEST_RATE_PER_CURRENCY_SQL})
SELECT currency, month_end, rate AS usd_rate,
       CASE WHEN (SELECT rate FROM l WHERE currency = 'EUR') = 0 THEN NULL
            ELSE rate / (SELECT rate FROM l WHERE currency = 'EUR') END AS dynamic_rate
FROM l
"""

FX_RATE_LOOKUP_SQL = f"""
WITH c AS (SELECT DISTINCT bu_currency AS currency FROM erp_subsidiary WHERE bu_currency IS NOT NULL
           UNION SELECT DISTINCT bu_currency FROM sales_budget WHERE bu_currency IS NOT NULL),
m AS (SELECT last_day(d::DATE) AS month_end
      FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(d)),
d AS ({DATED_CROSS_RATES_SQL}),
lt AS ({LATEST_CROSS_RATES_SQL})
SELECT c.currency, m.month_end,
       coalesce(d.usd_rate, lt.usd_rate) AS usd_rate,
       coalesce(d.dynamic_rate, lt.dynamic_rate) AS dynamic_rate
FROM c CROSS JOIN m
LEFT JOIN d ON d.currency = c.currency AND d.month_end = m.month_end
LEFT JOIN lt ON lt.currency = c.currency
"""
