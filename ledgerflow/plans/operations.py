"""Warehouse operations: a full rebuild and one scheduled refresh.

A rebuild builds every history, the current fact, the monthly history and the
datasets from the raw extracts with no prior state, into a new store. A
refresh starts from the stored tables of the previous run and applies only
what changed: new dimension extracts are folded into the histories, the fact
is loaded incrementally, the month is frozen when due, then the datasets and
quality checks are rebuilt. Stored history is never dropped: each run writes
new versions into its own store.

Both return one row per stored table with its row count and location.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.operators import incremental, scd, security
from ledgerflow.plans.checks import quality_report_of
from ledgerflow.plans.transactions import FIRST_RUN
from ledgerflow.plans.warehouse import DIMENSIONS, Warehouse
from ledgerflow.sources import extracts as ex
from ledgerflow.sources.store import TableStore


def stored_state(wh: Warehouse, at: dt.datetime) -> dict[str, str]:
    """Name and location of every table that the next refresh goes on from, building those not stored yet."""
    tables = {}
    for dim in DIMENSIONS:
        wh.history(dim, at)
        tables[f"{dim}_history"] = wh.store.location(wh.table_name(f"{dim}_history", at))
    wh.rule_history(at)
    tables["access_rule_history"] = wh.store.location(wh.table_name("access_rule_history", at))
    tables["transaction_fact"] = wh.fact_table(at).path
    tables["transaction_fact_history"] = wh.monthly_snapshots(at).path
    return tables


def _inventory(wh: Warehouse, at: dt.datetime, tables: dict[str, DataFrame]) -> DataFrame:
    places = stored_state(wh, at)
    for name in tables:
        if name not in places:
            places[name] = wh.store.location(STORED_AS.get(name) or wh.table_name(name, at))
    rows = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(places[name]).alias("location")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


# Tables that a store keeps under their plain names.
STORED_AS = {name: name for name in ("pipeline_monitoring_secured", "data_quality_report")}


def build_all(wh: Warehouse, at: dt.datetime | None = None, rebuilt: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every stored table of the warehouse at ``at`` (default: the settings' run).

    ``rebuilt``: see ``quality_report_of``.
    """
    at = at or wh.settings.run_at
    tables = {f"{dim}_history": wh.history(dim, at) for dim in DIMENSIONS}
    tables["access_rule_history"] = wh.rule_history(at)
    tables["combined_item_history"] = wh.combined_item_history(at)
    tables["transaction_fact"] = wh.full_load(at)
    tables["transaction_fact_history"] = wh.monthly_history(at)
    tables["all_transactions_fact"] = wh.all_transactions_fact(at)
    tables["sales_pipeline"] = wh.sales_dataset(at)
    tables["pipeline_monitoring"] = wh.monitoring_dataset(at)
    secured = wh.store.write("pipeline_monitoring_secured", wh.secured_monitoring_lines(at, rules_until=at))
    tables["pipeline_monitoring_secured"] = wh.per_snapshot(secured)
    tables["data_quality_report"] = wh.store.write("data_quality_report", quality_report_of(wh, at, rebuilt))
    return tables


def warehouse_rebuild(spark: SparkSession, source_dir: str, settings: Settings | None = None) -> DataFrame:
    """Rebuild every table from the raw extracts into a new location; returns the table inventory."""
    wh = Warehouse(spark, source_dir, settings)
    return _inventory(wh, wh.settings.run_at, build_all(wh))


def refresh(prior: Warehouse, prior_run: dt.datetime, run_at: dt.datetime) -> Warehouse:
    """The warehouse after one scheduled refresh at ``run_at`` over the tables of ``prior_run``.

    The new warehouse shares the prior store (new versions, nothing dropped)
    and starts with its refreshed tables in place of rebuilt ones.
    """
    s = prior.settings.with_run(run_at)
    wh = Warehouse(prior.spark, prior.source_dir, s, store=prior.store)

    def new_since(df: DataFrame) -> DataFrame:
        return df.filter((F.col(ex.EXTRACTED_AT) > F.lit(prior_run)) & (F.col(ex.EXTRACTED_AT) <= F.lit(run_at)))

    # Dimension snapshots: fold the new extracts into each stored history.
    for dim, spec in DIMENSIONS.items():
        before = prior.history(dim, prior_run)
        after = scd.scd2_apply(before, new_since(wh.extract(spec.extract)), spec.key, wh.attrs(dim), prior_run)
        name = wh.table_name(f"{dim}_history", run_at)
        wh.adopt(("history", dim, run_at), wh.store.write(name, after, sort_by=[spec.key, scd.VALID_FROM]))
    name = wh.table_name("access_rule_history", run_at)
    rules = prior.rule_history(prior_run)
    wh.store.adopt(name, wh.store.location(wh.table_name("access_rule_history", prior_run)))
    fresh_rules = new_since(wh.extract("user_rls"))
    times = [r[0] for r in fresh_rules.select(ex.EXTRACTED_AT).distinct().orderBy(ex.EXTRACTED_AT).collect()]
    for t in times:
        step = scd.rule_history_apply(rules, fresh_rules.filter(F.col(ex.EXTRACTED_AT) == F.lit(t)),
                                      security.RULE_COLUMNS, t)
        rules = wh.store.write(name, step)
    wh.adopt(("rules", None), rules)
    wh.adopt(("rules", run_at), rules)
    # Incremental fact load.
    table = prior.fact_table(prior_run)
    fact = wh.refresh_fact(table, wh.changed_source(run_at), run_at)
    wh.adopt(("fact_table", run_at), table)
    # Monthly freeze when due: one more partition, the others stay as they are.
    history = prior.monthly_snapshots(prior_run)
    label = incremental.snapshot_due(history.newest(), run_at)
    if label is not None:
        rows = fact.filter(F.col("transaction_type").isin(list(s.snapshot_types)))
        history.append(label, run_at, rows.drop("loaded_at"), whole=True)
    wh.adopt(("monthly", run_at), history)
    return wh


def reopened(spark: SparkSession, source_dir: str, root: str, settings: Settings) -> tuple[Warehouse, dt.datetime]:
    """(the warehouse that the last finished run left under ``root``, the time of that run).

    If a later run was stopped half-way, the fact may hold part of its changes and is loaded again.
    """
    store = TableStore(spark, root)
    last = store.last_run()
    if last is None:
        raise ValueError(f"no finished run under {root}")
    at, tables = last
    wh = Warehouse(spark, source_dir, settings.with_run(at), store=store)
    for dim in DIMENSIONS:
        wh.adopt(("history", dim, at), store.adopt(wh.table_name(f"{dim}_history", at), tables[f"{dim}_history"]))
    wh.adopt(("rules", at), store.adopt(wh.table_name("access_rule_history", at), tables["access_rule_history"]))
    if not store.was_stopped():
        wh.adopt(("fact_table", at), wh.fact_at(tables["transaction_fact"]))
    wh.adopt(("monthly", at), wh.snapshots_at(tables["transaction_fact_history"]))
    return wh, at


def first_run(spark: SparkSession, source_dir: str, settings: Settings) -> str:
    """Stores a warehouse as of ``settings.run_at`` in a new place and returns that place."""
    wh = Warehouse(spark, source_dir, settings)
    wh.store.start_run(settings.run_at)
    wh.stored_fact_lines()
    wh.monitoring_lines()
    wh.store.finish_run(settings.run_at, stored_state(wh, settings.run_at))
    return wh.store.root


def next_run(spark: SparkSession, source_dir: str, root: str, settings: Settings) -> Warehouse:
    """Refreshes the warehouse stored under ``root`` to ``settings.run_at``; any process can make this run."""
    prior, prior_run = reopened(spark, source_dir, root, settings)
    prior.store.start_run(settings.run_at)
    wh = refresh(prior, prior_run, settings.run_at)
    wh.stored_fact_lines()
    wh.monitoring_lines()
    wh.store.finish_run(settings.run_at, stored_state(wh, settings.run_at))
    return wh


INVENTORY_TABLES = ("business_unit_history", "customer_history", "item_history", "item_category_history", "item_pattern_history",
                    "access_rule_history", "transaction_fact", "transaction_fact_monthly_snapshot", "all_transactions_fact",
                    "sales_pipeline", "pipeline_monitoring")


def _row_counts(wh: Warehouse, at: dt.datetime, counted_as: str) -> DataFrame:
    tables = [*(wh.history(name.removesuffix("_history"), at) for name in INVENTORY_TABLES[:5]), wh.rule_history(at),
              wh.full_load(at), wh.monthly_history(at), wh.all_transactions_fact(at), wh.sales_dataset(at), wh.monitoring_dataset(at)]
    return reduce(DataFrame.unionByName, (
        table.agg(F.count("*").alias(counted_as)).select(F.lit(name).alias("table_name"), counted_as)
        for name, table in zip(INVENTORY_TABLES, tables)))


def warehouse_refresh_inventory(spark: SparkSession, source_dir: str, first: dt.datetime = FIRST_RUN,
                                settings: Settings | None = None) -> DataFrame:
    """Rows of every table after a refresh of what an earlier run stored, beside those of a rebuild at the same time."""
    s = settings or Settings()
    root = first_run(spark, source_dir, s.with_run(first))
    refreshed = next_run(spark, source_dir, root, s)
    rebuilt = Warehouse(spark, source_dir, s)
    return _row_counts(refreshed, s.run_at, "refresh_rows").join(_row_counts(rebuilt, s.run_at, "rebuild_rows"), "table_name")


def warehouse_refresh(spark: SparkSession, source_dir: str, settings: Settings | None = None) -> DataFrame:
    """One scheduled refresh: the previous run's warehouse, then the refresh at the run time.

    Returns the inventory of the tables as the refresh leaves them.
    """
    s = settings or Settings()
    prior_run = s.run_at - s.schedule_every
    prior = Warehouse(spark, source_dir, s.with_run(prior_run))
    # The state the previous run left: histories, rules, current fact, monthly history.
    for dim in DIMENSIONS:
        prior.history(dim, prior_run)
    prior.rule_history(prior_run)
    prior.full_load(prior_run)
    prior.monthly_history(prior_run)
    wh = refresh(prior, prior_run, s.run_at)
    return _inventory(wh, s.run_at, build_all(wh, s.run_at, Warehouse(spark, source_dir, s).full_load(s.run_at)))
