"""Physical plans of the main queries: no Python UDFs, no nested-loop or
cartesian joins, no single-partition window over fact rows, and filters on
the extract time reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources import extracts as ex

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def warehouse(spark, sf_small):
    return Warehouse(spark, sf_small)


def test_source_state_plan_pushes_the_extract_filter(warehouse):
    text = plan_text(warehouse.source_lines().select(*ex.FACT_COLUMNS))
    assert "LessThanOrEqual(extracted_at" in text
    assert "WindowGroupLimit" in text  # partial top-1 before the shuffle
    for op in FORBIDDEN:
        assert op not in text


@pytest.mark.parametrize("build", ["sales_dataset", "secured_sales", "combined_item_history"])
def test_dataset_plans_use_equi_joins_only(warehouse, build):
    df = getattr(warehouse, build)()
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{op} in {build}"


def test_monthly_snapshots_scan_once_for_all_runs(warehouse):
    due = warehouse.due_snapshots()
    text = plan_text(warehouse.snapshot_rows(due))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE)
    assert len(scans) <= 3  # headers, lines, tombstones
    for op in FORBIDDEN:
        assert op not in text


def test_stored_states_become_a_snapshot_without_an_exchange(warehouse):
    run = warehouse.due_snapshots()[:1]
    warehouse.extract_states(warehouse.settings.run_at)
    text = plan_text(warehouse.snapshot_rows(run, warehouse.settings.run_at))
    assert "Exchange" not in text and "Sort" not in text
