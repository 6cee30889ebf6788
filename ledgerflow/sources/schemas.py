"""Declared schemas of the raw ERP extracts.

Extracts are read with these schemas rather than inferred ones, so a changed
or mistyped source fails at the edge instead of deep inside a refresh.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TRANSACTION = _schema(
    ("transaction_nsid", LongType()),
    ("transaction_type", StringType()),
    ("transaction_number", StringType()),
    ("transaction_status", StringType()),
    ("transaction_date", TimestampNTZType()),
    ("expected_delivery_date", DateType()),
    ("transaction_last_modified_date", TimestampNTZType()),
    ("bu_nsid", LongType()),
    ("customer_nsid", LongType()),
    ("extracted_at", TimestampNTZType()),
)

TRANSACTION_LINE = _schema(
    ("transaction_nsid", LongType()),
    ("transaction_line_nsid", LongType()),
    ("transaction_line_last_modified_date", TimestampNTZType()),
    ("item_nsid", LongType()),
    ("quantity", DecimalType(18, 2)),
    ("foreign_amount", DecimalType(18, 2)),
    ("foreign_currency", StringType()),
    ("bu_rate", DecimalType(12, 6)),
    ("extracted_at", TimestampNTZType()),
)

CUSTOMER = _schema(
    ("customer_nsid", LongType()),
    ("customer_name", StringType()),
    ("customer_tier", StringType()),
    ("extracted_at", TimestampNTZType()),
)

ITEM = _schema(
    ("item_nsid", LongType()),
    ("item_name", StringType()),
    ("item_code", StringType()),
    ("item_type", StringType()),
    ("project_code", StringType()),
    ("item_category_nsid", LongType()),
    ("item_pattern_nsid", LongType()),
    ("extracted_at", TimestampNTZType()),
)

ITEM_CATEGORY = _schema(
    ("item_category_nsid", LongType()),
    ("item_category", StringType()),
    ("item_sub_category", StringType()),
    ("extracted_at", TimestampNTZType()),
)

ITEM_PATTERN = _schema(
    ("item_pattern_nsid", LongType()),
    ("item_pattern", StringType()),
    ("extracted_at", TimestampNTZType()),
)

SUBSIDIARY = _schema(
    ("bu_nsid", LongType()),
    ("bu_code", StringType()),
    ("bu_country_code", StringType()),
    ("bu_currency", StringType()),
    ("bu_legal_name", StringType()),
    ("bu_commercial_group", StringType()),
    ("extracted_at", TimestampNTZType()),
)

DELETED_RECORDS = _schema(
    ("transaction_nsid", LongType()),
    ("deleted_date", StringType()),
)

SALES_BUDGET = _schema(
    ("budget_year", IntegerType()),
    ("budget_version", StringType()),
    ("budget_date", DateType()),
    ("customer_name", StringType()),
    ("bu_code", StringType()),
    ("bu_currency", StringType()),
    ("sales_amount_bu_currency", DecimalType(18, 2)),
)

USER_RLS = _schema(
    ("user_email", StringType()),
    ("authorized_bu_code", StringType()),
    ("authorized_customer_name", StringType()),
    ("authorized_item_type", StringType()),
    ("extracted_at", TimestampNTZType()),
)

# Extract name -> declared schema. The FX extract is wide with one column per
# month and is read as it is; its month columns are found by name.
EXTRACTS = {
    "erp_transaction": TRANSACTION,
    "erp_transaction_line": TRANSACTION_LINE,
    "erp_customer": CUSTOMER,
    "erp_item": ITEM,
    "erp_item_category": ITEM_CATEGORY,
    "erp_item_pattern": ITEM_PATTERN,
    "erp_subsidiary": SUBSIDIARY,
    "deleted_records": DELETED_RECORDS,
    "sales_budget": SALES_BUDGET,
    "user_rls": USER_RLS,
}
