"""Streaming folds equal their batch forms, also after a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import incremental, scd
from ledgerflow.operators.security import RULE_COLUMNS
from ledgerflow.sources import extracts as ex
from ledgerflow.sources import schemas
from ledgerflow.sources.store import storage_root
from ledgerflow.streaming.loads import KIND, FactStream, HistoryStream, RuleHistoryStream, control_rows

SPLIT = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


HISTORY = ["customer_nsid", "customer_name", "customer_tier", "valid_from", "valid_to", "version_id"]
FACT = [c for c in ex.FACT_COLUMNS if c != "loaded_at"]


def _work(spark) -> str:
    return f"{storage_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"


def _customers(spark, work) -> HistoryStream:
    return HistoryStream(spark, f"{work}/target", "erp_customer", schemas.CUSTOMER, "customer_nsid", ["customer_name", "customer_tier"], width=100)


def _batch(**tables):
    """One micro-batch with rows of several tables."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (df.withColumn(KIND, F.lit(k)) for k, df in tables.items()))


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_customer_history_from_files_in_any_order(spark, odd_dir):
    work = _work(spark)
    sent = {"erp_customer": ex.read_extract(spark, odd_dir, "erp_customer")}
    sent["control"] = control_rows(sent)
    landings = {name: f"{work}/landing/{name}" for name in sent}
    fold = _customers(spark, work)
    # Later extracts arrive first; nothing may be applied until the earlier ones are there.
    for late in (True, False):
        for name, rows in sent.items():
            part = rows.where((F.col("extracted_at") > F.lit(SPLIT)) == F.lit(late))
            part.repartition(3).write.mode("append").parquet(landings[name])
        fold.start(landings, f"{work}/checkpoint", max_files_per_trigger=2).awaitTermination()
        assert (fold.result() is None) == late
    # A restart with nothing new changes nothing.
    fold.start(landings, f"{work}/checkpoint").awaitTermination()
    batch = scd.scd2_from_extracts(sent["erp_customer"], "customer_nsid", ["customer_name", "customer_tier"])
    assert _sorted(fold.result(), HISTORY) == _sorted(batch, HISTORY)


def test_half_an_extract_is_never_applied(spark, odd_dir):
    rows = ex.read_extract(spark, odd_dir, "erp_customer")
    control = control_rows({"erp_customer": rows})
    times = [r[0] for r in control.orderBy("number").select("extracted_at").limit(2).collect()]
    first, second = (rows.where(F.col("extracted_at") == F.lit(t)) for t in times)
    fold = _customers(spark, _work(spark))
    odd_ids = F.col("customer_nsid") % 2 == 1
    attrs = ["customer_name", "customer_tier"]
    fold.fold(_batch(control=control, erp_customer=first.where(odd_ids)), 0)
    assert fold.result() is None
    # Rows sent again don't make up for missing ones.
    fold.fold(_batch(erp_customer=first.where(odd_ids).unionByName(second)), 1)
    assert fold.result() is None
    fold.fold(_batch(erp_customer=first.where(~odd_ids)), 2)
    both = scd.scd2_from_extracts(rows, "customer_nsid", attrs, times[1])
    assert _sorted(fold.result(), HISTORY) == _sorted(both, HISTORY)
    # A batch that is repeated, or sent again under a new number, changes nothing.
    fold.fold(_batch(erp_customer=first), 2)
    fold.fold(_batch(erp_customer=first), 3)
    assert _sorted(fold.result(), HISTORY) == _sorted(both, HISTORY)


def test_rule_stream_equals_batch(spark, odd_dir):
    rows = ex.read_extract(spark, odd_dir, "user_rls")
    control = control_rows({"user_rls": rows})
    fold = RuleHistoryStream(spark, _work(spark))
    half = F.length("user_email") % 2 == 0
    cols = [*RULE_COLUMNS, "valid_from", "valid_to"]
    fold.fold(_batch(control=control, user_rls=rows.where(half)), 0)
    assert fold.result() is None
    fold.fold(_batch(user_rls=rows.where(~half)), 1)
    assert _sorted(fold.result(), cols) == _sorted(scd.rule_history_from_extracts(rows, RULE_COLUMNS), cols)


@pytest.fixture(scope="module")
def fact_extracts(spark, odd_dir):
    tables = {name: ex.read_extract(spark, odd_dir, name) for name in ("erp_transaction", "erp_transaction_line")}
    return tables, control_rows(tables), ex.read_extract(spark, odd_dir, "deleted_records")


def _fact_at(fact_extracts, at):
    tables, _, tombstones = fact_extracts
    valid, _ = ex.stage_deleted_records(tombstones)
    return incremental.split_loadable(ex.source_lines_at(*tables.values(), valid, at))


def test_fact_stream_applies_extracts_with_all_their_lines(spark, fact_extracts):
    tables, control, tombstones = fact_extracts
    headers, lines = tables.values()
    times = [r[0] for r in control.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    fold = FactStream(spark, _work(spark), width=2000)
    before, last = times[-2], times[-1]
    early = F.col("extracted_at") <= F.lit(before)
    fold.fold(_batch(control=control, erp_transaction=headers, erp_transaction_line=lines.where(early)), 0)
    # The last extract has its headers only: the fact stays at the one before, and tombstones arrive later.
    assert fold.progress().until == before
    fold.fold(_batch(tombstones=tombstones), 1)
    expected, aside = _fact_at(fact_extracts, before)
    assert _sorted(fold.result(), FACT) == _sorted(expected, FACT)
    assert fold.targets["set_aside"].read().count() == aside.count()
    fold.fold(_batch(erp_transaction_line=lines.where(~early)), 2)
    expected, aside = _fact_at(fact_extracts, last)
    assert _sorted(fold.result(), FACT) == _sorted(expected, FACT)
    assert fold.targets["set_aside"].read().count() == aside.count()
    assert fold.result().count() > 0
