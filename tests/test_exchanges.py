"""Large tables are exchanged no more often than their steps need."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import functions as F

from ledgerflow.operators import fx
from ledgerflow.sources import extracts as ex
from ledgerflow.sources import schemas
from ledgerflow.sources.store import RangeTable


@contextmanager
def no_table_is_small(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def exchanges(df, kind: str = "hashpartitioning") -> int:
    return df._jdf.queryExecution().executedPlan().toString().count(f"Exchange {kind}")


def test_rows_are_not_exchanged_for_their_rates(spark):
    rates = spark.createDataFrame([("EUR", 1.5)], "currency string, usd_rate double").select(
        "*", F.lit(1.0).alias("dynamic_rate"), F.date_from_unix_date(F.lit(30)).alias("month_end"))
    rows = spark.createDataFrame([("EUR",), (None,)], "currency string")
    with no_table_is_small(spark):
        rated = fx.resolve_rates(rows, "currency", F.date_from_unix_date(F.lit(3)), rates, rates)
        assert exchanges(rated) == 0
        assert sorted(r.usd_rate or 0 for r in rated.collect()) == [0, 1.5]


def test_a_replaced_key_loses_all_its_stored_rows(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path / "fact"), "id", ["id", "part"], 10)
    schema = "id long, part long, name string"
    table.write_all(spark.createDataFrame([(1, 1, "old"), (1, 2, "old"), (2, 1, "old"), (15, 1, "old")], schema))
    fresh = spark.createDataFrame([(1, 1, "new"), (3, 1, "new")], schema)
    keys = spark.createDataFrame([(1,), (3,), (15,), (15,)], "id long")
    assert sorted(map(tuple, table.replace(keys, fresh).collect())) == [(1, 1, "new"), (2, 1, "old"), (3, 1, "new")]


def test_headers_lines_and_deletions_meet_in_one_exchange(spark):
    headers, lines = (spark.createDataFrame([], schema) for schema in (schemas.TRANSACTION, schemas.TRANSACTION_LINE))
    deleted = spark.createDataFrame([], "transaction_nsid long, deleted_date date")
    with no_table_is_small(spark):
        states = ex.transaction_states(headers, lines, deleted, dt.datetime(2024, 1, 1))
        assert (exchanges(states), exchanges(states, "rangepartitioning")) == (0, 1)


def test_a_table_that_moves_is_exchanged_once(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path / "fact"), "id", ["id", "part"], 10)
    schema = "id long, part long, name string"
    stored = spark.createDataFrame([(1, 1, "old"), (1, 2, "old"), (2, 1, "old"), (None, 1, "old")], schema)
    keys = spark.createDataFrame([(1,), (3,), (3,)], "id long")
    with no_table_is_small(spark):
        merged = table.replaced(stored, keys, spark.createDataFrame([(1, 1, "new")], schema))
        assert (exchanges(merged), exchanges(merged, "rangepartitioning")) == (0, 1)
        assert sorted(tuple(row)[1:] + (row.id or 0,) for row in merged.collect()) == [(1, "new", 1), (1, "old", 0), (1, "old", 2)]
