"""Dimension queries: SCD2 histories, dual-view dimensions and access rules.

Every query takes ``(spark, source_dir)``: the folder holding the extracts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import text_part_sql
from ledgerflow.operators import quality, scd, security, temporal
from ledgerflow.plans.warehouse import DIMENSIONS, ITEM_DIM_ATTRS, Warehouse

# Instant of the access-rule lookback example.
GRANTS_AS_OF = dt.datetime(2024, 3, 1)


def _history(spark: SparkSession, source_dir: str, dim: str, until: dt.datetime | None) -> DataFrame:
    return Warehouse(spark, source_dir).history(dim, until)


def business_unit_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Type-2 history of business units from the subsidiary extracts."""
    return _history(spark, source_dir, "business_unit", until)


def customer_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Type-2 history of customers from the customer extracts."""
    return _history(spark, source_dir, "customer", until)


def item_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Type-2 history of items from the item extracts."""
    return _history(spark, source_dir, "item", until)


def item_category_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Type-2 history of item categories."""
    return _history(spark, source_dir, "item_category", until)


def item_pattern_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Type-2 history of item patterns."""
    return _history(spark, source_dir, "item_pattern", until)


def access_rule_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """History of access rules; a rule missing from a later (complete) extract is closed."""
    return Warehouse(spark, source_dir).rule_history(until)


def combined_item_history(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Item, category and pattern histories joined into one history of time slices."""
    return Warehouse(spark, source_dir).combined_item_history(until)


def item_history_of_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items joined to the category and pattern current at each item extract, then versioned.

    An independent check on the combined item history: category or pattern
    changes are seen only at the next item extract holding the item.
    """
    wh = Warehouse(spark, source_dir)
    items = wh.extract("erp_item").dropDuplicates(["item_nsid", "extracted_at"])
    cats = wh.history("item_category")
    pats = wh.history("item_pattern")

    def state_at(rows: DataFrame, hist: DataFrame, key: str, attrs: list[str]) -> DataFrame:
        h = hist.select(
            F.col(key).alias("_k"), F.col("valid_from").alias("_f"), F.col("valid_to").alias("_t"), *attrs
        )
        t = F.col("extracted_at")
        cond = (F.col(key) == F.col("_k")) & (F.col("_f") <= t) & (F.col("_t").isNull() | (t < F.col("_t")))
        return rows.join(h, cond, "left").drop("_k", "_f", "_t")

    joined = state_at(items, cats, "item_category_nsid", ["item_category", "item_sub_category"])
    joined = state_at(joined, pats, "item_pattern_nsid", ["item_pattern"])
    attrs = list(DIMENSIONS["item"].attrs) + ["item_category", "item_sub_category", "item_pattern"]
    hist = scd.scd2_from_extracts(joined, "item_nsid", attrs)
    return hist.select("item_nsid", *attrs, "valid_from", "valid_to")


def dim_business_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business units with version numbers, filled bounds and hist_/live_ attributes."""
    return Warehouse(spark, source_dir).dimension("business_unit")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with version numbers, filled bounds and hist_/live_ attributes."""
    return Warehouse(spark, source_dir).dimension("customer")


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items (combined with category and pattern) with version numbers and hist_/live_ attributes."""
    return Warehouse(spark, source_dir).dimension("item")


def latest_per_bu_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """One business unit per current BU code, since codes repeat across units."""
    return Warehouse(spark, source_dir).latest_per_bu_code()


def normalize_grants(spark: SparkSession, source_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Current access rules as one row per user and allowed (BU, customer, item type)."""
    return Warehouse(spark, source_dir).grants(until)


def grants_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = GRANTS_AS_OF) -> DataFrame:
    """Who could see which BU, customer and item type at a past instant."""
    rules = scd.versions_at(Warehouse(spark, source_dir).rule_history(), at)
    return security.normalize_grants(rules)


def access_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every full period in which a user could see a BU, customer and item type, whatever rules granted it."""
    versions = Warehouse(spark, source_dir).rule_history()
    grants = security.normalize_grants(versions, keep=("valid_from", "valid_to"))
    return temporal.merged_periods(grants, security.GRANT_COLUMNS).withColumnsRenamed(
        {"valid_from": "access_from", "valid_to": "access_to"})


# Texts that budgets and access rules match on.
MATCHED_TEXTS = {"business_unit": "bu_code", "customer": "customer_name"}


def dimension_inconsistencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current business units, customers and items with missing attributes, or with texts that others share or nearly share."""
    wh = Warehouse(spark, source_dir)
    found = []
    for dim in ("business_unit", "customer", "item"):
        attrs = wh.item_attrs() if dim == "item" else wh.attrs(dim)
        current = wh.dimension(dim).where("valid_to IS NULL").select("pk", *(F.col(f"live_{a}").alias(a) for a in attrs))
        issues = quality.missing_attributes(current, "pk", attrs)
        if dim in MATCHED_TEXTS:
            issues = issues.unionByName(quality.unreliable_texts(current, "pk", MATCHED_TEXTS[dim]))
        found.append(issues.select(F.lit(dim).alias("dimension"), "pk", "attribute", "issue", "value"))
    return reduce(DataFrame.unionByName, found)


def number_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's current access rules numbered in a stable order."""
    return security.number_rules(Warehouse(spark, source_dir).current_rules())


def max_rules_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest number of current access rules held by one user, and the number of users."""
    return security.max_rules_per_user(Warehouse(spark, source_dir).current_rules())


def point_in_time_closed_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows joined to customer versions with both bounds included (a boundary row matches twice)."""
    wh = Warehouse(spark, source_dir)
    fact = wh.full_load().select("transaction_nsid", "transaction_line_nsid", "transaction_date", "customer_nsid")
    dim = wh.dimension("customer").withColumn("_version", F.col("version_number")).withColumn(
        "_name", F.col("hist_customer_name")
    )
    joined = scd.point_in_time_join(fact, dim, "customer_nsid", "transaction_date",
                                    ["_version", "_name"], bounds="closed")
    return joined.select(
        "transaction_nsid", "transaction_line_nsid", "transaction_date", "customer_nsid",
        F.col("_version").alias("version_number"), F.col("_name").alias("hist_customer_name"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw extracts, used by the tests.
# ---------------------------------------------------------------------------

TS_TEXT = "'%Y-%m-%d %H:%M:%S.%f'"


def _history_sql(table: str, key: str, attrs: list[str], until: str | None = None) -> str:
    a = ", ".join(attrs)
    where = f"WHERE extracted_at <= TIMESTAMP '{until}'" if until else ""
    prev = ", ".join(f"lag({x}) OVER w AS _p_{x}" for x in attrs)
    diff = " OR ".join(f"{x} IS DISTINCT FROM _p_{x}" for x in attrs)
    return f"""
WITH r AS (SELECT DISTINCT ON ({key}, extracted_at) {key}, {a}, extracted_at FROM {table} {where}),
c AS (SELECT *, lag(extracted_at) OVER w AS _pt, {prev} FROM r WINDOW w AS (PARTITION BY {key} ORDER BY extracted_at)),
v AS (SELECT {key}, {a}, extracted_at AS valid_from FROM c WHERE _pt IS NULL OR {diff})
SELECT {key}, {a}, valid_from,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to,
       valid_from AS updated_at,
       md5(coalesce(CAST({key} AS VARCHAR), '_null_') || '-' || strftime(valid_from, {TS_TEXT})) AS version_id
FROM v
"""


def _dim_sql(history_sql: str, key: str, attrs: list[str]) -> str:
    hist = ", ".join(f"h.{x} AS hist_{x}" for x in attrs)
    live = ", ".join(f"o.{x} AS live_{x}" for x in attrs)
    return f"""
WITH h AS ({history_sql}),
o AS (SELECT * FROM h WHERE valid_to IS NULL),
n AS (SELECT h.*, row_number() OVER (PARTITION BY h.{key} ORDER BY h.valid_from) AS version_number FROM h)
SELECT n.{key} AS pk, n.version_number,
       CASE WHEN n.version_number = 1 THEN TIMESTAMP '1900-01-01' ELSE n.valid_from END AS effective_from,
       coalesce(n.valid_to, TIMESTAMP '9999-12-31') AS effective_to,
       {hist.replace('h.', 'n.')}, {live},
       n.valid_from, n.valid_to, n.version_id,
       md5(coalesce(CAST(n.{key} AS VARCHAR), '_null_')) AS fk
FROM n LEFT JOIN o ON o.{key} = n.{key}
"""


def history_sql(dim: str, until: str | None = None) -> str:
    """Reference SQL of a dimension history from its extracts at or before ``until``."""
    return _history_sql(*_spec(dim), until)


def dim_sql(dim: str, until: str | None = None) -> str:
    """Reference SQL of a dual-view dimension (not the item one) at ``until``."""
    spec = DIMENSIONS[dim]
    return _dim_sql(history_sql(dim, until), spec.key, list(spec.attrs))


def _spec(dim: str) -> tuple[str, str, list[str]]:
    s = DIMENSIONS[dim]
    return s.extract, s.key, list(s.attrs)


BUSINESS_UNIT_HISTORY_SQL = _history_sql(*_spec("business_unit"))
CUSTOMER_HISTORY_SQL = _history_sql(*_spec("customer"))
ITEM_HISTORY_SQL = _history_sql(*_spec("item"))
ITEM_CATEGORY_HISTORY_SQL = _history_sql(*_spec("item_category"))
ITEM_PATTERN_HISTORY_SQL = _history_sql(*_spec("item_pattern"))
DIM_BUSINESS_UNIT_SQL = _dim_sql(BUSINESS_UNIT_HISTORY_SQL, "bu_nsid", list(DIMENSIONS["business_unit"].attrs))
DIM_CUSTOMER_SQL = _dim_sql(CUSTOMER_HISTORY_SQL, "customer_nsid", list(DIMENSIONS["customer"].attrs))

RULE_COLS_SQL = "user_email, authorized_bu_code, authorized_customer_name, authorized_item_type"

ACCESS_RULE_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {RULE_COLS_SQL}, extracted_at FROM user_rls),
x AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS seq
      FROM (SELECT DISTINCT extracted_at FROM user_rls)),
n AS (SELECT r.*, x.seq,
             x.seq - row_number() OVER (PARTITION BY {RULE_COLS_SQL} ORDER BY x.seq) AS island
      FROM r JOIN x USING (extracted_at)),
s AS (SELECT {RULE_COLS_SQL}, min(seq) AS f, max(seq) AS l FROM n GROUP BY {RULE_COLS_SQL}, island)
SELECT {RULE_COLS_SQL}, a.extracted_at AS valid_from, b.extracted_at AS valid_to,
       md5({text_part_sql('user_email')} || '-' || {text_part_sql('authorized_bu_code')} || '-' ||
           {text_part_sql('authorized_customer_name')} || '-' || {text_part_sql('authorized_item_type')} || '-' ||
           strftime(a.extracted_at, {TS_TEXT})) AS version_id
FROM s JOIN x a ON a.seq = s.f LEFT JOIN x b ON b.seq = s.l + 1
"""


def _rules_in_extract_sql(extract_filter: str) -> str:
    return f"""
SELECT DISTINCT {RULE_COLS_SQL} FROM user_rls
WHERE extracted_at = (SELECT max(extracted_at) FROM user_rls {extract_filter})
"""


def _grants_sql(rules_sql: str) -> str:
    return f"""
WITH r AS ({rules_sql}),
b AS (SELECT user_email, trim(unnest(string_split(authorized_bu_code, ','))) AS bu_code,
             authorized_customer_name, authorized_item_type FROM r),
c AS (SELECT user_email, bu_code, trim(unnest(string_split(authorized_customer_name, ','))) AS customer_name,
             authorized_item_type FROM b),
i AS (SELECT user_email, bu_code, customer_name,
             trim(unnest(string_split(authorized_item_type, ','))) AS item_type FROM c)
SELECT DISTINCT user_email, bu_code, customer_name, item_type FROM i
WHERE bu_code <> '' AND customer_name <> '' AND item_type <> ''
"""


NORMALIZE_GRANTS_SQL = _grants_sql(_rules_in_extract_sql(""))
GRANTS_AS_OF_SQL = _grants_sql(_rules_in_extract_sql("WHERE extracted_at <= TIMESTAMP '2024-03-01 00:00:00'"))

NUMBER_RULES_SQL = f"""
SELECT {RULE_COLS_SQL},
       row_number() OVER (PARTITION BY user_email ORDER BY authorized_bu_code NULLS FIRST,
                          authorized_customer_name NULLS FIRST, authorized_item_type NULLS FIRST) AS rule_number
FROM ({_rules_in_extract_sql("")})
"""

MAX_RULES_PER_USER_SQL = f"""
SELECT coalesce(max(n), 0)::BIGINT AS max_rules, count(*)::BIGINT AS users
FROM (SELECT user_email, count(*) AS n FROM ({_rules_in_extract_sql("")}) GROUP BY user_email)
"""

LATEST_PER_BU_CODE_SQL = f"""
SELECT live_bu_code, pk, version_number FROM ({DIM_BUSINESS_UNIT_SQL}) d
WHERE live_bu_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY live_bu_code ORDER BY valid_from DESC, pk DESC, version_number DESC) = 1
"""

ITEM_HISTORY_OF_JOIN_SQL = f"""
WITH i AS (SELECT DISTINCT ON (item_nsid, extracted_at) * FROM erp_item),
c AS (SELECT DISTINCT ON (item_category_nsid, extracted_at) * FROM erp_item_category),
p AS (SELECT DISTINCT ON (item_pattern_nsid, extracted_at) * FROM erp_item_pattern),
j AS (
  SELECT i.item_nsid, i.item_name, i.item_code, i.item_type, i.project_code, i.item_category_nsid,
         i.item_pattern_nsid, c.item_category, c.item_sub_category, p.item_pattern, i.extracted_at
  FROM i
  ASOF LEFT JOIN c ON i.item_category_nsid = c.item_category_nsid AND i.extracted_at >= c.extracted_at
  ASOF LEFT JOIN p ON i.item_pattern_nsid = p.item_pattern_nsid AND i.extracted_at >= p.extracted_at
)
SELECT item_nsid, item_name, item_code, item_type, project_code, item_category_nsid, item_pattern_nsid,
       item_category, item_sub_category, item_pattern, valid_from, valid_to
FROM ({_history_sql("j", "item_nsid", ["item_name", "item_code", "item_type", "project_code",
                                       "item_category_nsid", "item_pattern_nsid", "item_category",
                                       "item_sub_category", "item_pattern"])})
"""

def combined_item_history_sql(until: str | None = None) -> str:
    """Reference SQL of the combined item history from extracts at or before ``until``."""
    return f"""
WITH iv AS (SELECT item_nsid, item_name, item_code, item_type, project_code, item_category_nsid, item_pattern_nsid,
                   valid_from AS f, coalesce(valid_to, TIMESTAMP '9999-12-31') AS t, version_id
            FROM ({history_sql('item', until)})),
cv AS (SELECT item_category_nsid AS k, item_category, item_sub_category, valid_from AS f,
              coalesce(valid_to, TIMESTAMP '9999-12-31') AS t, version_id FROM ({history_sql('item_category', until)})),
pv AS (SELECT item_pattern_nsid AS k, item_pattern, valid_from AS f,
              coalesce(valid_to, TIMESTAMP '9999-12-31') AS t, version_id FROM ({history_sql('item_pattern', until)})),
hc AS (SELECT DISTINCT item_nsid, item_category_nsid AS k FROM iv WHERE item_category_nsid IS NOT NULL),
hp AS (SELECT DISTINCT item_nsid, item_pattern_nsid AS k FROM iv WHERE item_pattern_nsid IS NOT NULL),
pts AS (
  SELECT item_nsid, f AS p FROM iv UNION SELECT item_nsid, t FROM iv
  UNION SELECT hc.item_nsid, cv.f FROM hc JOIN cv USING (k) UNION SELECT hc.item_nsid, cv.t FROM hc JOIN cv USING (k)
  UNION SELECT hp.item_nsid, pv.f FROM hp JOIN pv USING (k) UNION SELECT hp.item_nsid, pv.t FROM hp JOIN pv USING (k)
),
sl AS (SELECT item_nsid, p AS sf, lead(p) OVER (PARTITION BY item_nsid ORDER BY p) AS st FROM pts)
SELECT sl.item_nsid, sl.sf AS slice_from, CASE WHEN sl.st = TIMESTAMP '9999-12-31' THEN NULL ELSE sl.st END AS slice_to,
       iv.item_name, iv.item_code, iv.item_type, iv.project_code, iv.item_category_nsid, iv.item_pattern_nsid,
       cv.item_category, cv.item_sub_category, pv.item_pattern,
       iv.version_id AS item_version_id, cv.version_id AS category_version_id, pv.version_id AS pattern_version_id,
       row_number() OVER (PARTITION BY sl.item_nsid ORDER BY sl.sf) AS version_number
FROM sl
JOIN iv ON iv.item_nsid = sl.item_nsid AND iv.f < sl.st AND iv.t > sl.sf
LEFT JOIN cv ON cv.k = iv.item_category_nsid AND cv.f < sl.st AND cv.t > sl.sf
LEFT JOIN pv ON pv.k = iv.item_pattern_nsid AND pv.f < sl.st AND pv.t > sl.sf
WHERE sl.st IS NOT NULL
"""

def dim_item_sql(until: str | None = None) -> str:
    """Reference SQL of the item dimension from extracts at or before ``until``."""
    return f"""
WITH h AS (SELECT *, slice_from AS valid_from, slice_to AS valid_to,
                  md5(CAST(item_nsid AS VARCHAR) || '-' || strftime(slice_from, {TS_TEXT})) AS version_id2
           FROM ({combined_item_history_sql(until)})),
o AS (SELECT * FROM h WHERE valid_to IS NULL)
SELECT h.item_nsid AS pk, h.version_number,
       CASE WHEN h.version_number = 1 THEN TIMESTAMP '1900-01-01' ELSE h.valid_from END AS effective_from,
       coalesce(h.valid_to, TIMESTAMP '9999-12-31') AS effective_to,
       h.item_name AS hist_item_name, h.item_code AS hist_item_code, h.item_type AS hist_item_type,
       h.project_code AS hist_project_code, h.item_category AS hist_item_category,
       h.item_sub_category AS hist_item_sub_category, h.item_pattern AS hist_item_pattern,
       o.item_name AS live_item_name, o.item_code AS live_item_code, o.item_type AS live_item_type,
       o.project_code AS live_project_code, o.item_category AS live_item_category,
       o.item_sub_category AS live_item_sub_category, o.item_pattern AS live_item_pattern,
       h.valid_from, h.valid_to, h.version_id2 AS version_id,
       md5(coalesce(CAST(h.item_nsid AS VARCHAR), '_null_')) AS fk
FROM h LEFT JOIN o ON o.item_nsid = h.item_nsid
"""


COMBINED_ITEM_HISTORY_SQL = combined_item_history_sql()
DIM_ITEM_SQL = dim_item_sql()


def _closed_bounds_sql() -> str:
    from ledgerflow.plans.transactions import TRANSACTION_FACT_FULL_LOAD_SQL

    return f"""
SELECT f.transaction_nsid, f.transaction_line_nsid, f.transaction_date, f.customer_nsid,
       d.version_number, d.hist_customer_name
FROM ({TRANSACTION_FACT_FULL_LOAD_SQL}) f
LEFT JOIN ({DIM_CUSTOMER_SQL}) d
  ON d.pk = f.customer_nsid AND f.transaction_date BETWEEN d.effective_from AND d.effective_to
"""


POINT_IN_TIME_CLOSED_BOUNDS_SQL = _closed_bounds_sql()


# Periods as the moments at which access begins and ends, which needs no comparison of periods with each other.
ACCESS_PERIODS_SQL = f"""
WITH v AS (SELECT *, coalesce(valid_to, TIMESTAMP '9999-12-31') AS until FROM ({ACCESS_RULE_HISTORY_SQL})),
g AS (SELECT user_email, trim(b) AS bu_code, trim(c) AS customer_name, trim(i) AS item_type, valid_from, until
      FROM v, unnest(string_split(authorized_bu_code, ',')) x(b), unnest(string_split(authorized_customer_name, ',')) y(c),
           unnest(string_split(authorized_item_type, ',')) z(i) WHERE trim(b) <> '' AND trim(c) <> '' AND trim(i) <> ''),
e AS (SELECT user_email, bu_code, customer_name, item_type, t, sum(d) AS d
      FROM (SELECT *, valid_from AS t, 1 AS d FROM g UNION ALL SELECT *, until, -1 FROM g) GROUP BY ALL),
n AS (SELECT *, sum(d) OVER w AS granted, coalesce(sum(d) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM e WINDOW w AS (PARTITION BY user_email, bu_code, customer_name, item_type ORDER BY t)),
s AS (SELECT *, lead(t) OVER (PARTITION BY user_email, bu_code, customer_name, item_type ORDER BY t) AS ends
      FROM n WHERE (granted = 0) <> (before = 0))
SELECT user_email, bu_code, customer_name, item_type, t AS access_from,
       CASE WHEN ends < TIMESTAMP '9999-12-31' THEN ends END AS access_to
FROM s WHERE granted > 0
"""


def _inconsistencies_sql() -> str:
    parts = []
    for dim, sql, attrs in (("business_unit", DIM_BUSINESS_UNIT_SQL, list(DIMENSIONS["business_unit"].attrs)),
                            ("customer", DIM_CUSTOMER_SQL, list(DIMENSIONS["customer"].attrs)), ("item", DIM_ITEM_SQL, ITEM_DIM_ATTRS)):
        now = f"(SELECT * FROM ({sql}) WHERE valid_to IS NULL)"
        parts += [f"SELECT '{dim}' AS dimension, pk, '{a}' AS attribute, 'missing' AS issue, NULL AS value FROM {now} WHERE live_{a} IS NULL"
                  for a in attrs]
        if text := MATCHED_TEXTS.get(dim):
            same, alike = f"a.live_{text} = b.live_{text}", f"lower(trim(a.live_{text}, ' ')) = lower(trim(b.live_{text}, ' '))"
            parts += [f"SELECT DISTINCT '{dim}', a.pk, '{text}', '{issue}', a.live_{text} FROM {now} a JOIN {now} b ON a.pk <> b.pk AND {on}"
                      for issue, on in (("shared", same), ("variant", f"{alike} AND NOT {same}"))]
    return " UNION ALL ".join(parts)


DIMENSION_INCONSISTENCIES_SQL = _inconsistencies_sql()
