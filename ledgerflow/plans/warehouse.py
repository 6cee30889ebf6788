"""The warehouse: operators composed into stored tables and datasets.

``Warehouse`` wires the extracts of one source folder through the operators.
Each table is built once per instance: tables the datasets reuse (histories,
the current fact, the monthly history, the all-transactions fact and the sales
datasets) are written to the instance's ``TableStore`` and read back, which
also cuts their lineage; small derived tables (rates, grants) stay lazy.

Monthly snapshots repeat most lines of the ones before. The monthly history and
what is built on it are therefore computed and stored with every line once,
beside the snapshots that have it (``SNAPSHOTS``), and repeated when they are read.

Data flow::

    headers + lines + tombstones -> current fact -> monthly history
    extracts -> SCD2 histories -> dual-view dimensions
    item + category + pattern histories -> combined item history -> item dimension
    FX extract -> long rates -> dated and latest cross rates -> lookups
    current fact + monthly history + BU dimension + rates -> all-transactions fact
    all-transactions fact + calendar + customer and item dimensions -> sales dataset
    sales dataset + budget -> monitoring dataset -> secured datasets (with grants)
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ledgerflow.config import Settings
from ledgerflow.functions import dates
from ledgerflow.functions.keys import hash_key, key_part, surrogate_key
from ledgerflow.operators import fx, incremental, reshape, scd, security, temporal
from ledgerflow.sources import extracts as ex
from ledgerflow.sources.store import RangeTable, SnapshotTable, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionSpec:
    extract: str
    key: str
    attrs: tuple[str, ...]


DIMENSIONS = {
    "business_unit": DimensionSpec(
        "erp_subsidiary", "bu_nsid",
        ("bu_code", "bu_country_code", "bu_currency", "bu_legal_name", "bu_commercial_group"),
    ),
    "customer": DimensionSpec("erp_customer", "customer_nsid", ("customer_name", "customer_tier")),
    "item": DimensionSpec(
        "erp_item", "item_nsid",
        ("item_name", "item_code", "item_type", "project_code", "item_category_nsid", "item_pattern_nsid"),
    ),
    "item_category": DimensionSpec("erp_item_category", "item_category_nsid", ("item_category", "item_sub_category")),
    "item_pattern": DimensionSpec("erp_item_pattern", "item_pattern_nsid", ("item_pattern",)),
}

# Attributes of the item dimension (a combined history of item, category and pattern).
ITEM_DIM_ATTRS = ["item_name", "item_code", "item_type", "project_code", "item_category",
                  "item_sub_category", "item_pattern"]
AMOUNTS = ["bu_amount", "usd_amount", "dynamic_amount"]
SNAPSHOT_COLUMNS = ["snapshot_date", *ex.FACT_COLUMNS]
RECONCILE_COLUMNS = [c for c in ex.FACT_COLUMNS if c != "loaded_at"]
# Date and rank of every snapshot that has a line; see ``Warehouse.per_snapshot``.
SNAPSHOTS = "_snapshots"
FACT_PK = "pk_all_transactions_with_line"


def _stamp(at: dt.datetime | None) -> str:
    return "all" if at is None else at.strftime("%Y%m%d%H%M%S")


def type_prefix(transaction_type: str) -> str:
    return transaction_type.lower().replace(" ", "_")


class Warehouse:
    """All tables of one warehouse build over the extracts in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings | None = None,
                 store: TableStore | None = None, extracts: dict[str, DataFrame] | None = None):
        """``extracts`` gives extracts by name that are read in place of those in ``source_dir``."""
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings or Settings()
        self.store = store or TableStore.fresh(spark)
        self.extracts = dict(extracts or {})
        self._memo: dict = {}
        self.set_aside: dict[str, DataFrame] = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def adopt(self, key: tuple, table: DataFrame) -> None:
        """Uses an already stored table (e.g. one refreshed incrementally) in place of building it."""
        self._memo[key] = table

    @staticmethod
    def table_name(name: str, at: dt.datetime | None) -> str:
        """What a store calls the table ``name`` as of ``at``."""
        return f"{name}_{_stamp(at)}"

    def extract(self, name: str) -> DataFrame:
        if name not in self.extracts:
            self.extracts[name] = ex.read_extract(self.spark, self.source_dir, name)
        return self.extracts[name]

    def attrs(self, dim: str) -> list[str]:
        """Attributes of a dimension: the known ones, then those that its extract has gained."""
        spec = DIMENSIONS[dim]
        known = [spec.key, *spec.attrs, ex.EXTRACTED_AT]
        return [*spec.attrs, *ex.added_columns(self.extract(spec.extract), known)]

    def item_attrs(self) -> list[str]:
        """Attributes of the item dimension, those gained by items, categories and patterns included."""
        return [*ITEM_DIM_ATTRS, *(c for dim in ("item", "item_category", "item_pattern")
                                   for c in self.attrs(dim)[len(DIMENSIONS[dim].attrs):])]

    # ------------------------------------------------------------------
    # Tombstones and the transaction source
    # ------------------------------------------------------------------

    def staged_tombstones(self) -> tuple[DataFrame, DataFrame]:
        """(valid tombstones, quarantined rows)."""
        return self._once("tombstones", lambda: ex.stage_deleted_records(self.extract("deleted_records")))

    def tombstones(self) -> DataFrame:
        return self.staged_tombstones()[0]

    def source_lines(self, at: dt.datetime | None = None) -> DataFrame:
        """Live transactions at ``at`` joined to their lines (FACT_COLUMNS + extracted_at)."""
        at = at or self.settings.run_at
        return ex.source_lines_at(
            self.extract("erp_transaction"), self.extract("erp_transaction_line"), self.tombstones(), at
        )

    def fact_at(self, location: str) -> RangeTable:
        """The current fact stored at ``location``, in ranges of the transaction id."""
        return RangeTable(self.spark, location, ex.HEADER_KEY, ex.FACT_KEY, self.settings.fact_ids_per_range)

    def _set_aside(self, name: str, headers: DataFrame) -> None:
        """Stores and counts headers without lines."""
        self.set_aside[name] = stored = self.store.write(f"{name}_headers_without_lines", headers)
        log.info("%s: headers without lines set aside: %d", name, stored.count())

    def fact_table(self, at: dt.datetime | None = None) -> RangeTable:
        """Current fact at ``at`` built from scratch, stored in key order; key enforced."""
        at = at or self.settings.run_at

        def build():
            # The stored states feed the key check and two writes.
            states, _ = self.extract_states(at)
            live = ex.live_at(states, F.lit(at).cast("timestamp_ntz"))
            loadable, aside = incremental.split_loadable(ex.fact_lines_of(live, at, F.explode_outer))
            incremental.enforce_key(loadable)
            name = f"transaction_fact_{_stamp(at)}"
            table = self.fact_at(self.store.new_folder(name))
            # States are stored in parts of close ids, so the fact needs no exchange.
            table.write_all(loadable, dealt=True)
            self._set_aside(name, aside)
            return table

        return self._once(("fact_table", at), build)

    def full_load(self, at: dt.datetime | None = None) -> DataFrame:
        """Rows of the current fact at ``at`` built from scratch."""
        return self.fact_table(at).read()

    def incremental_load(self, first_run: dt.datetime, next_run: dt.datetime) -> DataFrame:
        """Stored fact after a full load at ``first_run`` and a refresh at ``next_run``."""
        def build():
            # Both runs read the states up to the later one.
            self.extract_states(next_run)
            table = self.fact_table(first_run)
            # The refresh changes the stored table, which then no longer shows the first run.
            del self._memo["fact_table", first_run]
            return self.refresh_fact(table, self.changed_source(next_run), next_run)

        return self._once(("incremental", first_run, next_run), build)

    def changed_source(self, run_at: dt.datetime):
        """Source at ``run_at`` as a function of the mark day: only transactions that may have changed.

        It comes from the stored states if they reach ``run_at``, otherwise from the extracts.
        """
        headers, lines = self.extract("erp_transaction"), self.extract("erp_transaction_line")
        stored = self._states_reaching(run_at)

        def since(day: dt.date | None) -> DataFrame:
            if stored is not None:
                live = ex.live_at(stored[0], F.lit(run_at).cast("timestamp_ntz"))
                changed = live if day is None else live.filter(F.col("_last_day") >= F.lit(day))
                return ex.fact_lines_of(changed, run_at, F.explode_outer)
            if day is None:
                return self.source_lines(run_at).drop(ex.EXTRACTED_AT)
            ids = incremental.changed_candidates(headers, lines, day, run_at)
            return ex.source_lines_at(
                headers.join(ids, ex.HEADER_KEY, "left_semi"), lines.join(ids, ex.HEADER_KEY, "left_semi"),
                self.tombstones(), run_at,
            ).drop(ex.EXTRACTED_AT)

        return since

    def refresh_fact(self, table: RangeTable, source, run_at: dt.datetime) -> DataFrame:
        """Applies a refresh at ``run_at`` to the stored fact ``table`` and returns its rows.

        ``source`` is a DataFrame or a function of the mark day (see
        ``incremental.incremental_changes``). Only the id ranges holding
        touched transactions are rewritten. When the source schema differs
        from the stored one, every stored row follows it (new columns NULL,
        dropped ones gone) and the whole table moves to a new folder.
        """
        name = f"fact_refresh_{_stamp(run_at)}"
        probe = source if not callable(source) else source(None).limit(0)
        cols = probe.columns
        target = table.read()
        same = target is None or set(cols) == set(target.columns)
        synced = target if same else incremental.sync_columns(probe, target)
        ch = incremental.incremental_changes(synced, source, self.tombstones(), run_at)
        # The changed transactions feed the key check, the range choice and the write: compute them once.
        changed = ch.changed.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        ch = ch.with_changed(changed)
        incremental.enforce_key(ch.rows)
        if ch.touched is None or not same:
            first = ch.touched is None
            merged = ch.rows if first else table.replaced(synced.select(*cols), ch.touched, ch.rows)
            table.path = self.store.new_folder(name)
            rows = table.write_all(merged, dealt=not first)
        else:
            rows = table.replace(ch.touched, ch.rows)
        self._set_aside(name, ch.aside)
        changed.unpersist()
        return rows

    def _states_reaching(self, until: dt.datetime) -> tuple[DataFrame, DataFrame] | None:
        """Stored ``extract_states`` up to ``until`` or later, if there are any."""
        ends = [key[1] for key in self._memo if key[0] == "states" and key[1] >= until]
        return self._memo["states", min(ends)] if ends else None

    def extract_states(self, until: dt.datetime) -> tuple[DataFrame, DataFrame]:
        """(every state that the extracts gave a transaction up to ``until``, the valid tombstones), both stored.

        Runs read the states that are live then, instead of all extracts again. States stored up to a later time serve as well.
        """
        def build():
            tombstones = self.store.write(f"tombstones_{_stamp(until)}", self.tombstones())
            return self.store.write(f"transaction_states_{_stamp(until)}", ex.transaction_states(
                self.extract("erp_transaction"), self.extract("erp_transaction_line"), tombstones, until)), tombstones

        return self._states_reaching(until) or self._once(("states", until), build)

    def replayed_changes(self, fact: DataFrame, mark: dt.date, run: dt.datetime, until: dt.datetime) -> incremental.ReplayedChanges:
        """What the refresh at ``run`` does to ``fact``, whose high-water mark is ``mark``; see ``extract_states``."""
        states, tombstones = self.extract_states(until)
        live = ex.live_at(states, F.lit(run).cast("timestamp_ntz"))
        doomed = tombstones.filter(F.col("deleted_date").between(mark, run.date())).select(ex.HEADER_KEY).distinct()
        deleted = fact.join(doomed, ex.HEADER_KEY, "left_semi").agg(F.count_distinct(ex.HEADER_KEY)).first()[0]
        since = incremental.high_water_mark(fact.join(doomed, ex.HEADER_KEY, "left_anti")) if deleted else mark
        changed = live if since is None else live.filter(F.col("_last_day") >= F.lit(since))
        return incremental.ReplayedChanges(since, deleted, doomed, changed)

    def weekly_runs(self, until: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
        """The scheduled weekly refresh replayed from the first run to ``until``: (the stored fact, a log of the runs).

        Every run follows the rule of ``operators.incremental``, rewrites the stored fact once and stamps the
        rows that it writes with its id. The next mark and the log's counts are observed during that write.
        """
        until = until or self.settings.run_at

        def build():
            name = f"weekly_fact_{_stamp(until)}"
            states, _ = self.extract_states(until)
            fact, mark, size, runs = None, None, 0, []
            for turn, run in enumerate(self.settings.scheduled_runs(until)):
                run_id = f"weekly-{_stamp(run)}"
                if mark is None:
                    since, deleted, kept = None, 0, None
                    changed = ex.live_at(states, F.lit(run).cast("timestamp_ntz"))
                else:
                    ch = self.replayed_changes(fact, mark, run, until)
                    since, deleted, changed = ch.since, ch.deleted, ch.changed
                    kept = fact.join(ch.touched, ex.HEADER_KEY, "left_anti")
                rows = reshape.with_audit_columns(ex.fact_lines_of(changed, run), run, run_id)
                rows = rows if kept is None else kept.unionByName(rows)
                seen = Observation()
                fact = self.store.rewrite(name, rows.observe(
                    seen, F.count("*").alias("rows"), F.count_if(F.col("run_id") == run_id).alias("written"),
                    *(F.max(F.unix_date(F.to_date(c))).alias(c) for c in ex.MODIFIED)), turn)
                got = seen.get
                runs.append((run, run_id, mark, since, deleted, size + got["written"] - got["rows"], got["written"], got["rows"]))
                size = got["rows"]
                days = [got[c] for c in ex.MODIFIED if got[c] is not None]
                mark = dt.date(1970, 1, 1) + dt.timedelta(days=max(days)) if days else None
            found = incremental.key_violations(fact)
            if any(found.values()):
                raise incremental.KeyViolation(f"{name}: {found}")
            log_rows = self.spark.createDataFrame(runs, (
                "run_at timestamp_ntz, run_id string, mark0 date, mark1 date, deleted_transactions long, "
                "lines_removed long, lines_written long, fact_rows long"))
            chosen = self._selected(states, runs)
            self._set_aside(name, chosen.filter(F.col("lines").isNull()).select("run_at", ex.HEADER_KEY, ex.EXTRACTED_AT))
            per_run = chosen.groupBy("run_at").agg(F.count("lines").alias("reloaded_transactions"),
                                                   F.count_if(F.col("lines").isNull()).alias("headers_set_aside"))
            surviving = fact.groupBy("run_id").agg(F.count("*").alias("surviving_rows"))
            runs_log = log_rows.join(per_run, "run_at", "left").join(surviving, "run_id", "left").fillna(0)
            return fact, self.store.write(f"{name}_log", runs_log)

        return self._once(("weekly", until), build)

    def weekly_replay(self, until: dt.datetime | None = None) -> DataFrame:
        """The fact as the scheduled weekly refreshes leave it at ``until``."""
        return self.weekly_runs(until)[0].drop("run_id")

    @staticmethod
    def _selected(states: DataFrame, runs: list[tuple]) -> DataFrame:
        """The states that each run selected, with ``run_at``; ``runs`` has a run's time first and its mark fourth."""
        times = F.array(*(F.struct(F.lit(run[0]).cast("timestamp_ntz").alias("run_at"), F.lit(run[3]).cast("date").alias("since"))
                          for run in runs))
        chosen = F.filter(times, lambda r: (r["run_at"] >= F.col(ex.EXTRACTED_AT))
                          & (r["since"].isNull() | (F.col("_last_day") >= r["since"])))
        each = states.select("*", F.explode(chosen).alias("_run")).select("*", "_run.run_at")
        return ex.live_at(each, F.col("run_at"))

    # ------------------------------------------------------------------
    # Monthly history (append-only)
    # ------------------------------------------------------------------

    def due_snapshots(self, until: dt.datetime | None = None, newest: dt.date | None = None) -> list[tuple[dt.datetime, dt.date]]:
        """(run, label) of the scheduled runs that append a snapshot, in order."""
        due = []
        for run in self.settings.scheduled_runs(until):
            label = incremental.snapshot_due(newest, run)
            if label is not None:
                due.append((run, label))
                newest = label
        return due

    def snapshot_rows(self, due: list[tuple[dt.datetime, dt.date]], until: dt.datetime | None = None) -> DataFrame:
        """Current fact at each due run, in scope, labelled with its snapshot date.

        All runs read the transaction states stored up to ``until`` (default: the last due run).
        """
        states, _ = self.extract_states(until or max(run for run, _ in due))
        in_scope = states.filter(F.col("transaction_type").isin(list(self.settings.snapshot_types)))
        rows = ex.lines_at_many(in_scope, [run for run, _ in due]).filter(F.col(ex.LINE_KEY).isNotNull())
        labels = F.create_map(*[x for run, label in due for x in (F.lit(run).cast("timestamp_ntz"), F.lit(label))])
        label = labels[F.col("run_at")].alias("snapshot_date")
        return rows.select(label, *ex.added_columns(rows, ["run_at", ex.EXTRACTED_AT]))

    def snapshot_changes(self, before: dt.datetime, run: dt.datetime, until: dt.datetime) -> DataFrame:
        """What the snapshot at ``run`` changes in the one at ``before``.

        Lines that are new in it, and a row without a line for each transaction whose earlier lines are not in it.
        """
        then, now = (ex.is_live(F.lit(at).cast("timestamp_ntz")) for at in (before, run))
        states, _ = self.extract_states(until)
        in_scope = states.filter(F.col("transaction_type").isin(list(self.settings.snapshot_types)) & F.col("lines").isNotNull())
        changed = in_scope.filter(then != now).withColumn("lines", F.when(now, F.col("lines")))
        return ex.fact_lines_of(changed, run, F.explode_outer)

    def snapshots_at(self, location: str) -> SnapshotTable:
        """The monthly history stored at ``location``."""
        return SnapshotTable(self.spark, location, ex.HEADER_KEY, ex.LINE_KEY)

    def append_snapshots(self, table: SnapshotTable, due: list[tuple[dt.datetime, dt.date]], until: dt.datetime,
                         shaped: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Appends the snapshot of every due run, ``shaped`` first, to ``table``; the first one whole."""
        before = None
        for run, label in due:
            rows = self.snapshot_rows([(run, label)], until) if before is None else self.snapshot_changes(before, run, until)
            table.append(label, run, shaped(rows).drop("snapshot_date", "loaded_at"), whole=before is None)
            before = run

    def monthly_snapshots(self, until: dt.datetime | None = None) -> SnapshotTable:
        """The stored monthly history appended by the schedule up to ``until``."""
        until = until or self.settings.run_at

        def build():
            table = self.snapshots_at(self.store.new_folder(self.table_name("transaction_fact_history", until)))
            self.append_snapshots(table, self.due_snapshots(until), until)
            return table

        return self._once(("monthly", until), build)

    def monthly_history(self, until: dt.datetime | None = None) -> DataFrame:
        """The rows of every monthly snapshot up to ``until``."""
        rows = self.monthly_snapshots(until).read()
        return rows.select(*SNAPSHOT_COLUMNS, *ex.added_columns(rows, SNAPSHOT_COLUMNS))

    # ------------------------------------------------------------------
    # Histories and dimensions
    # ------------------------------------------------------------------

    def history(self, dim: str, until: dt.datetime | None = None) -> DataFrame:
        """Stored SCD2 history of a dimension from its extracts at or before ``until``."""
        spec = DIMENSIONS[dim]

        def build():
            h = scd.scd2_from_extracts(self.extract(spec.extract), spec.key, self.attrs(dim), until)
            return self.store.write(f"{dim}_history_{_stamp(until)}", h, sort_by=[spec.key, scd.VALID_FROM])

        return self._once(("history", dim, until), build)

    def rule_history(self, until: dt.datetime | None = None) -> DataFrame:
        def build():
            h = scd.rule_history_from_extracts(self.extract("user_rls"), security.RULE_COLUMNS, until)
            return self.store.write(f"access_rule_history_{_stamp(until)}", h)

        return self._once(("rules", until), build)

    def current_rules(self, until: dt.datetime | None = None) -> DataFrame:
        return scd.current_versions(self.rule_history(until))

    def grants(self, until: dt.datetime | None = None) -> DataFrame:
        return security.normalize_grants(self.current_rules(until))

    def combined_item_history(self, until: dt.datetime | None = None) -> DataFrame:
        def build():
            items = self.history("item", until)
            cats = self.history("item_category", until)
            pats = self.history("item_pattern", until)
            joined = temporal.temporal_join(
                items,
                "item_nsid",
                self.attrs("item"),
                [
                    temporal.RightHistory(cats, "item_category_nsid", "item_category_nsid",
                                          self.attrs("item_category"), "category_version_id"),
                    temporal.RightHistory(pats, "item_pattern_nsid", "item_pattern_nsid",
                                          self.attrs("item_pattern"), "pattern_version_id"),
                ],
                left_version_alias="item_version_id",
            )
            return self.store.write(f"combined_item_history_{_stamp(until)}", joined,
                                    sort_by=["item_nsid", "slice_from"])

        return self._once(("combined_item", until), build)

    def dimension(self, dim: str, until: dt.datetime | None = None) -> DataFrame:
        """Dual view of a dimension: version numbers, filled bounds, hist_ and live_ attributes."""
        if dim == "item":
            return self._once(("dim", dim, until), lambda: self._dim_item(until))
        spec = DIMENSIONS[dim]
        return self._once(
            ("dim", dim, until), lambda: scd.dual_view(self.history(dim, until), spec.key, self.attrs(dim))
        )

    def _dim_item(self, until: dt.datetime | None) -> DataFrame:
        slices = self.combined_item_history(until).withColumn(
            "version_id",
            hash_key(key_part(F.col("item_nsid")), key_part(F.col("slice_from"), TimestampNTZType())),
        )
        return scd.dual_view(slices, "item_nsid", self.item_attrs(), valid_from="slice_from", valid_to="slice_to")

    def latest_per_bu_code(self, until: dt.datetime | None = None) -> DataFrame:
        """Per current BU code, the business unit last updated (ties: highest pk, then version)."""
        dim = self.dimension("business_unit", until).filter(F.col("live_bu_code").isNotNull())
        w = Window.partitionBy("live_bu_code").orderBy(
            F.col("valid_from").desc(), F.col("pk").desc(), F.col("version_number").desc()
        )
        return (
            dim.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .select("live_bu_code", "pk", "version_number")
        )

    # ------------------------------------------------------------------
    # Currency
    # ------------------------------------------------------------------

    def fx_long(self) -> DataFrame:
        return self._once("fx_long", lambda: fx.fx_rates_long(self.extract("fx_avg_rate"), self.settings.base_currency))

    def latest_rates(self) -> DataFrame:
        return fx.latest_rate(self.fx_long())

    def dated_cross_rates(self) -> DataFrame:
        return fx.dated_cross_rates(self.fx_long(), self.settings.dynamic_currency)

    def latest_cross_rates(self) -> DataFrame:
        return fx.latest_cross_rates(self.latest_rates(), self.settings.dynamic_currency)

    def fx_lookup(self) -> DataFrame:
        currencies = (
            self.extract("erp_subsidiary").select(F.col("bu_currency").alias("currency"))
            .unionByName(self.extract("sales_budget").select(F.col("bu_currency").alias("currency")))
            .filter(F.col("currency").isNotNull())
        )
        return fx.fx_rate_lookup(
            currencies, self.dated_cross_rates(), self.latest_cross_rates(),
            self.settings.fx_first_month, self.settings.fx_last_month,
        )

    def _with_rates(self, df: DataFrame, currency: str, when) -> DataFrame:
        return fx.resolve_rates(
            df, currency, when, self.dated_cross_rates(), self.latest_cross_rates(),
            usd_name="fx_rate_original_to_usd", dynamic_name="fx_rate_original_to_dynamic",
        )

    # ------------------------------------------------------------------
    # Facts and datasets
    # ------------------------------------------------------------------

    def _in_scope(self, rows: DataFrame, snapshots: Column, relation: str) -> DataFrame:
        """Fact rows of the kept types and years, with the dates of their snapshots and whether they are live or frozen."""
        kept = rows.filter(F.col("transaction_type").isin(list(self.settings.fact_types))
                           & (F.col("transaction_date") >= F.lit(dt.datetime(self.settings.fact_from_year, 1, 1))))
        return kept.select(snapshots.alias(SNAPSHOTS), F.lit(relation).alias("source_relation"),
                           *ex.added_columns(rows, ["loaded_at", SnapshotTable.HELD]))

    def _converted(self, scoped: DataFrame, at: dt.datetime, dates: list[dt.datetime]) -> DataFrame:
        """Adds the BU valid at the transaction date, the rates and the converted amounts.

        Snapshots are ranked by their place in ``dates``, which has the newest first.
        """
        known = [SNAPSHOTS, "source_relation", *RECONCILE_COLUMNS]
        added = ex.added_columns(scoped, known)
        newest_first = F.array(*(F.lit(d).cast("timestamp_ntz") for d in dates))
        ranked = scoped.withColumn(SNAPSHOTS, F.transform(SNAPSHOTS, lambda d: F.struct(
            d.alias("snapshot_date"), F.array_position(newest_first, d).cast("long").alias("snapshot_date_order"))))
        bu_attrs = self.attrs("business_unit")
        bu_cols = [f"hist_{a}" for a in bu_attrs] + [f"live_{a}" for a in bu_attrs]
        # A company has few business units: sent to every task, they spare the lines an exchange.
        units = F.broadcast(self.dimension("business_unit", at))
        with_bu = scd.point_in_time_join(ranked, units, "bu_nsid", "transaction_date", bu_cols)
        rated = self._with_rates(with_bu, "hist_bu_currency", F.col("transaction_date"))
        converted = fx.convert_amounts(
            rated, "bu_amount", "fx_rate_original_to_usd", "fx_rate_original_to_dynamic",
            "usd_amount", "dynamic_amount",
        )
        return converted.select(
            *known, *bu_cols, "fx_rate_original_to_usd", "fx_rate_original_to_dynamic",
            F.lit(self.settings.dynamic_currency).alias("dynamic_target_currency"),
            "usd_amount", "dynamic_amount", F.lit(None).cast("string").alias(FACT_PK), *added,
        )

    @staticmethod
    def per_snapshot(rows: DataFrame) -> DataFrame:
        """Repeats each row for every snapshot that has it, with the snapshot's date and rank and the row's key."""
        each = rows.select(F.inline(SNAPSHOTS), "*")
        key = surrogate_key(each, ["transaction_nsid", "transaction_line_nsid", "snapshot_date"])
        places = {SNAPSHOTS: ["snapshot_date"], "source_relation": ["source_relation", "snapshot_date_order"]}
        return each.withColumn(FACT_PK, F.coalesce(FACT_PK, key)).select(*(c for name in rows.columns for c in places.get(name, [name])))

    def live_transactions(self, at: dt.datetime | None = None) -> DataFrame:
        """The live rows of ``all_transactions_fact`` alone, computed without any monthly snapshot."""
        at = at or self.settings.run_at
        return self.per_snapshot(self._converted(self._live(at), at, [at]))

    def _live(self, at: dt.datetime) -> DataFrame:
        return self._in_scope(self.full_load(at), F.array(F.lit(at).cast("timestamp_ntz")), "live")

    def fact_lines(self, at: dt.datetime | None = None, shaped: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Live and frozen lines in scope with the BU valid at the transaction date and rates, each once with its snapshots.

        They are read from the stored table if there is one, and computed otherwise. ``shaped`` chooses lines and
        adds columns to them; computed lines get their BU and rates after that.
        """
        at = at or self.settings.run_at
        if ("all_tx", at) in self._memo:
            return shaped(self._memo["all_tx", at])
        dates = F.transform(SnapshotTable.HELD, lambda s: s["snapshot_date"].cast("timestamp_ntz"))
        frozen = self._in_scope(self.monthly_snapshots(at).held(), dates, "history")
        scoped = self._live(at).unionByName(frozen, allowMissingColumns=True)
        # There are few snapshots, so their dates are put in order outside of the rows.
        dates = [d for d, in scoped.select(F.explode(SNAPSHOTS)).distinct().collect()]
        return self._converted(shaped(scoped), at, sorted(dates, reverse=True) or [at])

    def stored_fact_lines(self, at: dt.datetime | None = None) -> DataFrame:
        """The stored table of ``fact_lines``."""
        at = at or self.settings.run_at
        return self._once(("all_tx", at), lambda: self.store.write(f"all_transactions_fact_{_stamp(at)}", self.fact_lines(at)))

    def all_transactions_fact(self, at: dt.datetime | None = None) -> DataFrame:
        """Every live and frozen line in scope, once for each snapshot, from the stored table."""
        return self.per_snapshot(self.stored_fact_lines(at))

    def fact_columns(self, *columns: str) -> DataFrame:
        """Some columns of ``all_transactions_fact`` at the settings' run; for them alone no table is stored."""
        return self.per_snapshot(self.fact_lines()).select(*columns)

    def budget_for_union(self, at: dt.datetime | None = None) -> DataFrame:
        """Budget rows shaped like fact rows, with a BU found by code and converted amounts."""
        at = at or self.settings.run_at
        raw = self.extract("sales_budget")
        keyed = raw.withColumn("pk_all_transactions_with_line", surrogate_key(raw, raw.columns))
        code = self.latest_per_bu_code(at).select(
            F.col("live_bu_code").alias("_code"), F.col("pk").alias("_bu_pk"), F.col("version_number").alias("_bu_v")
        )
        dim = self.dimension("business_unit", at).select(
            F.col("pk").alias("_bu_pk"), F.col("version_number").alias("_bu_v"), "pk",
            "hist_bu_code", "live_bu_code", "hist_bu_currency", "live_bu_currency",
        )
        bu = code.join(dim, ["_bu_pk", "_bu_v"]).drop("_bu_pk", "_bu_v")
        joined = keyed.join(bu, F.col("bu_code") == F.col("_code"), "left").drop("_code")
        rated = self._with_rates(joined, "bu_currency", F.col("budget_date"))
        converted = fx.convert_amounts(
            rated, "sales_amount_bu_currency", "fx_rate_original_to_usd", "fx_rate_original_to_dynamic",
            "budget_sales_amount_usd_currency", "budget_sales_amount_dynamic_currency",
        )
        return converted.select(
            F.lit("Budget").alias("transaction_type"),
            "pk_all_transactions_with_line",
            "budget_year",
            "budget_version",
            F.col("customer_name").alias("live_customer_name"),
            F.col("customer_name").alias("hist_customer_name"),
            "pk",
            "hist_bu_code",
            "live_bu_code",
            "hist_bu_currency",
            "live_bu_currency",
            F.col("sales_amount_bu_currency").alias("budget_sales_amount_bu_currency"),
            F.col("budget_date").alias("calculation_date"),
            "fx_rate_original_to_usd",
            "fx_rate_original_to_dynamic",
            F.lit(self.settings.dynamic_currency).alias("dynamic_target_currency"),
            "budget_sales_amount_usd_currency",
            "budget_sales_amount_dynamic_currency",
        )

    def calendar(self) -> DataFrame:
        s = self.settings
        return dates.dim_date(self.spark, s.run_date, s.calendar_start, s.calendar_years_ahead, s.fiscal_start_month)

    def sales_rows(self, fact: DataFrame, at: dt.datetime | None = None) -> DataFrame:
        """Invoices and open documents of ``fact`` with fiscal measures."""
        at = at or self.settings.run_at
        s = self.settings.with_run(at)
        calc = F.when(
            F.col("transaction_type").isin(list(s.forecast_types)), F.col("expected_delivery_date")
        ).otherwise(F.to_date("transaction_date"))
        rows = fact.filter(self._sales_scope(s)).withColumn("calculation_date", calc)
        # Period flags are computed once per row, then every measure reads them.
        flag_cols = {
            f"_in_{p}": dates.fiscal_period_flag(F.col("calculation_date"), s.run_date, s.fiscal_start_month,
                                                 off, s.calendar_start, s.calendar_years_ahead)
            for p, off in dates.FISCAL_PERIODS.items()
        }
        rows = rows.withColumns(flag_cols)
        flags = {p: F.col(f"_in_{p}") for p in dates.FISCAL_PERIODS}
        measures = []
        for amount in AMOUNTS:
            for p, flag in flags.items():
                measures.append(
                    F.when(flag == 1, F.col(amount)).otherwise(F.lit(0.0)).cast("double")
                    .alias(f"total_{amount}_{p}_fiscal_year")
                )
        for amount in AMOUNTS:
            for t in s.sales_types:
                for p, flag in flags.items():
                    hit = (flag == 1) & (F.col("transaction_type") == F.lit(t))
                    measures.append(
                        F.when(hit, F.col(amount)).otherwise(F.lit(0.0)).cast("double")
                        .alias(f"{type_prefix(t)}_{amount}_{p}_fiscal_year")
                    )
        return rows.select("*", *measures).drop(*flag_cols)

    def _sales_attributes(self) -> dict[str, list[str]]:
        """The attributes that sales rows take from the customer and item dimensions."""
        return {dim: [f"{view}_{a}" for view in ("hist", "live") for a in attrs]
                for dim, attrs in (("customer", self.attrs("customer")), ("item", self.item_attrs()))}

    def with_attributes(self, lines: DataFrame, at: dt.datetime | None = None) -> DataFrame:
        """Those of the fact ``lines`` that are sales rows, with the attributes of their customers and items."""
        at = at or self.settings.run_at
        rows = lines.filter(self._sales_scope(self.settings.with_run(at)))
        for dim, names in self._sales_attributes().items():
            rows = scd.point_in_time_join(rows, self.dimension(dim, at), f"{dim}_nsid", "transaction_date", names)
        return rows

    def sales_lines(self, at: dt.datetime | None = None) -> DataFrame:
        """The stored table of all sales rows with their attributes, each once with its snapshots."""
        at = at or self.settings.run_at

        def build():
            # Customers and items can be many, so lines are exchanged for them: that comes first, while lines are narrow.
            rows = self.sales_rows(self.fact_lines(at, lambda lines: self.with_attributes(lines, at)), at)
            attributes = [name for names in self._sales_attributes().values() for name in names]
            others = [c for c in rows.columns if c not in attributes]
            place = others.index("calculation_date") + 1
            return self.store.write(f"sales_pipeline_{_stamp(at)}", rows.select(*others[:place], *attributes, *others[place:]))

        return self._once(("sales", at), build)

    def sales_dataset(self, at: dt.datetime | None = None) -> DataFrame:
        """All sales rows, live and frozen, with their attributes."""
        return self.per_snapshot(self.sales_lines(at))

    def _sales_scope(self, s: Settings):
        in_types = F.col("transaction_type").isin(list(s.sales_types))
        open_rule = ~F.col("transaction_type").isin(list(s.open_statuses))
        for t, statuses in s.open_statuses.items():
            open_rule = open_rule | (
                (F.col("transaction_type") == F.lit(t)) & F.col("transaction_status").isin(list(statuses))
            )
        return in_types & F.coalesce(open_rule, F.lit(False))

    def monitoring_lines(self, at: dt.datetime | None = None) -> DataFrame:
        """Sales and budget rows stacked (not joined), each once; NULL sales measures on budget rows become 0."""
        at = at or self.settings.run_at

        def build():
            sales = self.sales_lines(at)
            # Budget rows are in no snapshot and occur once.
            none = F.array(F.struct(F.lit(None).cast("timestamp_ntz").alias("snapshot_date"), F.lit(0).cast("long").alias("snapshot_date_order")))
            stacked = sales.unionByName(self.budget_for_union(at).withColumn(SNAPSHOTS, none), allowMissingColumns=True)
            return self.store.write(f"pipeline_monitoring_{_stamp(at)}", reshape.zero_fill_numeric(stacked, sales))

        return self._once(("monitoring", at), build)

    def monitoring_dataset(self, at: dt.datetime | None = None) -> DataFrame:
        """Sales rows of every snapshot and budget rows."""
        return self.per_snapshot(self.monitoring_lines(at))

    def secured_sales(self, at: dt.datetime | None = None, user: str | None = None) -> DataFrame:
        """Sales dataset once per entitled user (customer, BU and item type rules)."""
        return self.per_snapshot(security.secure_scenario(self.sales_lines(at), self.grants(), "customer_bu_item", user=user))

    def secured_monitoring_lines(self, at: dt.datetime | None = None, user: str | None = None,
                                 rules_until: dt.datetime | None = None) -> DataFrame:
        """Monitoring lines once per entitled user; budget rows have no item type.

        The rules are those in force at ``rules_until``, by default those of the latest extract.

        Identical budget rows share a key and reach each user once; sales
        rows have unique keys, so only the (small) budget side is deduplicated.
        """
        ds = self.monitoring_lines(at)
        is_budget = F.col("transaction_type") == F.lit("Budget")
        budget = ds.filter(is_budget).dropDuplicates([FACT_PK])
        rows = ds.filter(~is_budget).unionByName(budget)
        return security.secure_scenario(rows, self.grants(rules_until), "customer_bu_item", user=user)

    def secured_monitoring(self, at: dt.datetime | None = None, user: str | None = None) -> DataFrame:
        """Monitoring dataset once per entitled user."""
        return self.per_snapshot(self.secured_monitoring_lines(at, user))


__all__ = ["Warehouse", "DIMENSIONS", "DimensionSpec"]
