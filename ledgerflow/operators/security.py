"""Row-level security expressed as data.

Access rules give comma lists of BU codes, customer names and item types;
``All`` (exact case) is a wildcard. Conditions within a rule are ANDed and a
user's rules are ORed. A NULL row attribute matches only ``All``.

Matching is an equi join, never a nested loop: the dataset's distinct
attribute combinations are expanded into every masked form (each attribute
kept or replaced by ``All``; 2^k forms for k attributes), equi-joined to the
grants, reduced to distinct (combination, user), and joined back to the rows
once with null-safe equality. Overlapping rules collapse on the narrow side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import split_trim

WILDCARD = "All"
RULE_COLUMNS = ["user_email", "authorized_bu_code", "authorized_customer_name", "authorized_item_type"]
GRANT_COLUMNS = ["user_email", "bu_code", "customer_name", "item_type"]


def normalize_grants(rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (user, BU, customer, item type) granted by the rules, with their columns ``keep``.

    Each list is split and trimmed; a rule grants the product of its own lists
    only. A NULL list voids its rule; empty elements are dropped.
    """
    return (
        rules.select(
            "user_email",
            F.explode(split_trim(F.col("authorized_bu_code"))).alias("bu_code"),
            "authorized_customer_name",
            "authorized_item_type",
            *keep,
        )
        .select(
            "user_email",
            "bu_code",
            F.explode(split_trim(F.col("authorized_customer_name"))).alias("customer_name"),
            "authorized_item_type",
            *keep,
        )
        .select(
            "user_email",
            "bu_code",
            "customer_name",
            F.explode(split_trim(F.col("authorized_item_type"))).alias("item_type"),
            *keep,
        )
        .distinct()
    )


def number_rules(rules: DataFrame) -> DataFrame:
    """rule_number from 1 per user, ordered by the three lists (binary text, NULLs first)."""
    distinct = rules.select(*RULE_COLUMNS).distinct()
    w = Window.partitionBy("user_email").orderBy(
        F.col("authorized_bu_code").asc_nulls_first(),
        F.col("authorized_customer_name").asc_nulls_first(),
        F.col("authorized_item_type").asc_nulls_first(),
    )
    return distinct.withColumn("rule_number", F.row_number().over(w).cast("long"))


def max_rules_per_user(rules: DataFrame) -> DataFrame:
    """One row: the largest rule count of one user (0 without rules) and the number of users."""
    per_user = rules.select(*RULE_COLUMNS).distinct().groupBy("user_email").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_rules"),
        F.count(F.lit(1)).cast("long").alias("users"),
    )


def grants_for(grants: DataFrame, wildcard_only: list[str]) -> DataFrame:
    """Grants whose ``wildcard_only`` columns are all ``All`` (the only ones that apply)."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(WILDCARD) for c in wildcard_only], F.lit(True))
    return grants.filter(cond)


def entitled_combinations(ds: DataFrame, grants: DataFrame, match: dict[str, str],
                          user_col: str = "user_email") -> DataFrame:
    """Distinct (dataset attribute combination, user) pairs that some grant allows.

    ``match`` maps dataset columns to grant columns.
    """
    ds_cols = list(match)
    combos = ds.select(*ds_cols).distinct()
    forms = [
        F.struct(*[(F.col(c) if mask >> i & 1 else F.lit(WILDCARD)).alias(f"_m_{i}") for i, c in enumerate(ds_cols)])
        for mask in range(2 ** len(ds_cols))
    ]
    masked = combos.select(*ds_cols, F.explode(F.array(*forms)).alias("_form")).select(*ds_cols, "_form.*")
    g = grants.select(user_col, *[F.col(gc).alias(f"_m_{i}") for i, gc in enumerate(match.values())]).distinct()
    keys = [f"_m_{i}" for i in range(len(ds_cols))]
    return masked.join(g, keys).select(*ds_cols, user_col).distinct()


def secure(ds: DataFrame, grants: DataFrame, match: dict[str, str], dedupe_on: list[str] | None = None,
           user: str | None = None, user_col: str = "user_email") -> DataFrame:
    """Dataset rows once per entitled user, with ``user_col`` first.

    Rows no one may see are absent. ``dedupe_on`` collapses rows sharing a key
    (a key that is not unique in the dataset) before the join, so each user
    gets one of them. ``user`` limits the result to one user, filtering grants
    before any join.
    """
    if user is not None:
        grants = grants.filter(F.col(user_col) == F.lit(user))
    if dedupe_on:
        ds = ds.dropDuplicates(dedupe_on)
    pairs = entitled_combinations(ds, grants, match, user_col)
    renamed = pairs.select(*[F.col(c).alias(f"_e_{c}") for c in match], F.col(user_col))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in match])
    out = ds.join(renamed, cond).drop(*[f"_e_{c}" for c in match])
    return out.select(user_col, *[c for c in ds.columns if c != user_col])


# The grant columns each securing scenario matches on, and those that must be ``All``.
SCENARIOS = {
    "customer_bu_item": ({"live_customer_name": "customer_name", "live_bu_code": "bu_code",
                          "live_item_type": "item_type"}, []),
    "customer_bu": ({"live_customer_name": "customer_name", "live_bu_code": "bu_code"}, ["item_type"]),
    "bu": ({"live_bu_code": "bu_code"}, ["customer_name", "item_type"]),
    "customer": ({"live_customer_name": "customer_name"}, ["bu_code", "item_type"]),
}


def secure_scenario(ds: DataFrame, grants: DataFrame, scenario: str, dedupe_on: list[str] | None = None,
                    user: str | None = None) -> DataFrame:
    """``secure`` with one of the four matching scenarios."""
    match, wildcard_only = SCENARIOS[scenario]
    return secure(ds, grants_for(grants, wildcard_only), match, dedupe_on=dedupe_on, user=user)
