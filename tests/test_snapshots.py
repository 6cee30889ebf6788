"""Monthly snapshots repeat lines that stay; the stored history does not."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from ledgerflow.config import INVOICE, Settings
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources import schemas

JANUARY, FEBRUARY = dt.datetime(2023, 1, 2, 6), dt.datetime(2023, 2, 6, 6)


def rows(spark, schema, *given: dict):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in given], schema)


def warehouse(spark) -> Warehouse:
    """Transaction 1 stays, 2 changes in February, 3 is deleted in March."""
    sent = [(1, JANUARY), (2, JANUARY), (3, JANUARY), (2, FEBRUARY)]
    headers = [{"transaction_nsid": n, "extracted_at": at, "transaction_type": INVOICE, "transaction_number": f"{n}/{at.month}"} for n, at in sent]
    lines = [{"transaction_nsid": n, "extracted_at": at, "transaction_line_nsid": line} for n, at in sent for line in (10, 20)]
    return Warehouse(spark, "", replace(Settings(), run_at=dt.datetime(2023, 4, 3, 6, 30)), extracts={
        "erp_transaction": rows(spark, schemas.TRANSACTION, *headers),
        "erp_transaction_line": rows(spark, schemas.TRANSACTION_LINE, *lines),
        "deleted_records": rows(spark, schemas.DELETED_RECORDS, {"transaction_nsid": 3, "deleted_date": "01/03/2023"}),
    })


def test_a_line_is_stored_once_and_read_for_every_snapshot(spark):
    wh = warehouse(spark)
    found = sorted((str(r.snapshot_date), r.transaction_number, r.transaction_line_nsid, r.loaded_at.month) for r in wh.monthly_history().collect())
    held = {"2022-12-31": ["1/1", "2/1", "3/1"], "2023-01-31": ["1/1", "2/2", "3/1"], "2023-02-28": ["1/1", "2/2"], "2023-03-31": ["1/1", "2/2"]}
    assert found == sorted((day, number, line, month) for month, (day, numbers) in enumerate(held.items(), 1)
                           for number in numbers for line in (10, 20))
    stored = spark.read.parquet(f"{wh.monthly_snapshots().path}/rows")
    assert stored.where("transaction_line_nsid IS NOT NULL").count() == 8


def test_a_whole_snapshot_ends_what_was_stored_before(spark):
    table = warehouse(spark).monthly_snapshots()
    kept = table.read().where("snapshot_date = '2023-03-31' AND transaction_nsid = 1").drop("snapshot_date", "loaded_at")
    table.append(dt.date(2023, 4, 30), dt.datetime(2023, 5, 1, 6, 30), kept, whole=True)
    counts = {str(day): n for day, n in table.read().groupBy("snapshot_date").count().collect()}
    assert table.newest() == dt.date(2023, 4, 30)
    assert counts == {"2022-12-31": 6, "2023-01-31": 6, "2023-02-28": 4, "2023-03-31": 4, "2023-04-30": 2}


def test_the_fact_is_loaded_from_states_stored_for_a_later_run(spark):
    wh = warehouse(spark)
    wh.extract_states(wh.settings.run_at)
    wh.extracts.clear()
    found = {(r.transaction_number, r.transaction_line_nsid) for r in wh.full_load(dt.datetime(2023, 1, 9, 6, 30)).collect()}
    assert found == {(f"{n}/1", line) for n in (1, 2, 3) for line in (10, 20)}
