"""Operator tests on small hand-built rows, including odd rows (NULLs, repeats, boundaries)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.operators import fx, incremental, reshape, scd, security, temporal
from ledgerflow.sources import extracts as ex
from ledgerflow.sources import schemas

T = dt.datetime


def day(d: int) -> dt.datetime:
    return T(2020, 1, d)


def _order(values: tuple) -> tuple:
    return tuple((v is None, 0 if v is None else v) for v in values)


def rows(df, *cols):
    """Rows of ``cols`` in a stable order (NULLs last within a column)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_temporal_join_worked_example(spark):
    left = spark.createDataFrame(
        [(1, "L1", 10, day(1), day(5), "l1"), (1, "L2", 10, day(5), None, "l2")],
        "k long, name string, fk long, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string",
    )
    right = spark.createDataFrame(
        [(10, "R1", day(3), day(7), "r1"), (10, "R2", day(7), None, "r2")],
        "rk long, label string, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string",
    )
    out = temporal.temporal_join(left, "k", ["name", "fk"], [temporal.RightHistory(right, "fk", "rk", ["label"], "rv")])
    assert rows(out, "slice_from", "slice_to", "name", "label", "version_number") == [
        (day(1), day(3), "L1", None, 1),
        (day(3), day(5), "L1", "R1", 2),
        (day(5), day(7), "L2", "R1", 3),
        (day(7), None, "L2", "R2", 4),
    ]


def test_temporal_join_equals_plain_join_at_any_instant(spark):
    left = spark.createDataFrame(
        [(1, 10, day(2), day(9), "a"), (1, 20, day(9), None, "b"), (2, None, day(1), None, "c")],
        "k long, fk long, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string",
    )
    right = spark.createDataFrame(
        [(10, "x", day(1), day(4), "r1"), (10, "y", day(4), None, "r2"), (20, "z", day(12), None, "r3")],
        "rk long, label string, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string",
    )
    out = temporal.temporal_join(left, "k", ["fk"], [temporal.RightHistory(right, "fk", "rk", ["label"], "rv")])
    sliced = out.collect()
    lv, rv = left.collect(), right.collect()
    for d in range(1, 15):
        t = day(d)
        for k in (1, 2):
            lefts = [r for r in lv if r.k == k and r.valid_from <= t and (r.valid_to is None or t < r.valid_to)]
            expected = None
            if lefts:
                fk = lefts[0].fk
                match = [r.label for r in rv if r.rk == fk and r.valid_from <= t and (r.valid_to is None or t < r.valid_to)]
                expected = ("in", match[0] if match else None)
            got = [s for s in sliced if s.k == k and s.slice_from <= t and (s.slice_to is None or t < s.slice_to)]
            assert (("in", got[0].label) if got else None) == expected, (k, t)
            assert len(got) <= 1


def test_scd2_keeps_absent_keys_open_and_hard_delete_closes_them(spark):
    schema = "k long, a long, extracted_at timestamp_ntz"
    run1, run2 = T(2024, 1, 1), T(2024, 2, 1)
    extracts = spark.createDataFrame(
        [(1, 1, run1), (2, 1, run1), (3, None, run1), (3, None, run1),  # a repeated row
         (1, 2, run2), (3, None, run2), (4, 1, run2)],
        schema,
    )
    hist = scd.scd2_from_extracts(extracts, "k", ["a"])
    got = rows(hist, "k", "a", "valid_from", "valid_to")
    assert got == [(1, 1, run1, run2), (1, 2, run2, None), (2, 1, run1, None), (3, None, run1, None), (4, 1, run2, None)]
    # Hard-delete variant keyed by (k, a): key 2 is closed when it disappears.
    rules = scd.rule_history_from_extracts(extracts, ["k", "a"])
    assert (2, 1, run1, run2) in rows(rules, "k", "a", "valid_from", "valid_to")


def test_scd2_fold_equals_bulk_for_any_batch_split(spark):
    schema = "k long, a string, extracted_at timestamp_ntz"
    data = [(k, f"v{(k * m) % 3}", T(2024, m, 1)) for m in range(1, 7) for k in range(1, 6) if (k + m) % 4]
    data += [(9, None, T(2024, 1, 1)), (9, None, T(2024, 3, 1)), (9, "x", T(2024, 4, 1))]
    df = spark.createDataFrame(data, schema)
    bulk = rows(scd.scd2_from_extracts(df, "k", ["a"]), "k", "a", "valid_from", "valid_to", "version_id")
    history, applied = None, None
    for cut in (T(2024, 2, 1), T(2024, 2, 1), T(2024, 5, 1), T(2024, 6, 1)):
        batch = df.filter(F.col("extracted_at") <= F.lit(cut))
        history = scd.scd2_apply(history, batch, "k", ["a"], applied)
        history = spark.createDataFrame(history.collect(), history.schema)
        applied = cut
    assert rows(history, "k", "a", "valid_from", "valid_to", "version_id") == bulk


def test_rule_history_apply_equals_bulk(spark):
    data = [
        ("u1", "A", "All", "All", T(2023, 1, 1)), ("u1", "A", "All", "All", T(2023, 7, 1)),
        ("u2", None, "All", "All", T(2023, 1, 1)), ("u2", None, "All", "All", T(2023, 1, 1)),
        ("u4", "Z", "All", "All", T(2024, 1, 1)),
        ("u1", "A", "All", "All", T(2024, 7, 1)), ("u3", "B", "C", "X", T(2023, 7, 1)),
    ]
    df = spark.createDataFrame(data, schemas.USER_RLS)
    cols = [*security.RULE_COLUMNS, "valid_from", "valid_to", "version_id"]
    bulk = rows(scd.rule_history_from_extracts(df, security.RULE_COLUMNS), *cols)
    hist = None
    for t in (T(2023, 1, 1), T(2023, 7, 1), T(2024, 1, 1), T(2024, 7, 1)):
        hist = scd.rule_history_apply(hist, df.filter(F.col("extracted_at") == F.lit(t)), security.RULE_COLUMNS, t)
    assert rows(hist, *cols) == bulk
    assert ("u1", "A", "All", "All", T(2023, 1, 1), T(2024, 1, 1)) in [b[:6] for b in bulk]
    assert ("u2", None, "All", "All", T(2023, 1, 1), T(2023, 7, 1)) in [b[:6] for b in bulk]


def test_dual_view_and_point_in_time_bounds(spark):
    t = T(2024, 3, 1)
    hist = spark.createDataFrame(
        [(1, "old", T(2024, 1, 1), t, "v1"), (1, "new", t, None, "v2")],
        "k long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string",
    )
    dim = scd.dual_view(hist, "k", ["name"])
    assert rows(dim, "version_number", "effective_from", "hist_name", "live_name") == [
        (1, T(1900, 1, 1), "old", "new"), (2, t, "new", "new")]
    facts = spark.createDataFrame([(10, 1, t), (11, 1, T(2000, 1, 1)), (12, None, t)],
                                  "id long, k long, at timestamp_ntz")
    dim2 = dim.withColumn("v", F.col("version_number"))
    half = scd.point_in_time_join(facts, dim2, "k", "at", ["v"])
    assert rows(half, "id", "v") == [(10, 2), (11, 1), (12, None)]
    closed = scd.point_in_time_join(facts, dim2, "k", "at", ["v"], bounds="closed")
    assert rows(closed, "id", "v") == [(10, 1), (10, 2), (11, 1), (12, None)]


def _fact_row(tx, line, mod, status="Ongoing"):
    return Row(transaction_nsid=tx, transaction_type="Sales Order", transaction_number=f"T{tx}",
               transaction_status=status, transaction_date=mod, expected_delivery_date=mod.date(),
               transaction_last_modified_date=mod, bu_nsid=1, customer_nsid=1, transaction_line_nsid=line,
               transaction_line_last_modified_date=mod, item_nsid=1, quantity=Decimal("1.00"),
               foreign_amount=Decimal("10.00"), foreign_currency="EUR", bu_rate=Decimal("1.000000"),
               bu_amount=Decimal("10.00000000"), loaded_at=mod)


def _facts(spark, data):
    fields = schemas.TRANSACTION.fields[:-1] + schemas.TRANSACTION_LINE.fields[1:-1]
    from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType

    schema = StructType(list(fields) + [StructField("bu_amount", DecimalType(31, 8)),
                                        StructField("loaded_at", TimestampNTZType())])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in data], schema)


def test_incremental_reload_removes_dropped_line(spark):
    target = _facts(spark, [_fact_row(1, 1, T(2024, 3, 1)), _fact_row(1, 2, T(2024, 3, 1))])
    source = _facts(spark, [_fact_row(1, 1, T(2024, 3, 10))])
    tombstones = spark.createDataFrame([], "transaction_nsid long, deleted_date date")
    out, aside, marks = incremental.incremental_step(target, source, tombstones, T(2024, 3, 11))
    assert rows(out, "transaction_nsid", "transaction_line_nsid") == [(1, 1)]
    assert marks["mark1"] == dt.date(2024, 3, 1)


def test_empty_target_means_first_load(spark):
    source = _facts(spark, [_fact_row(1, 1, T(2024, 3, 10))])
    empty = source.limit(0)
    tombstones = spark.createDataFrame([], "transaction_nsid long, deleted_date date")
    out, _, marks = incremental.incremental_step(empty, source, tombstones, T(2024, 3, 11))
    assert marks["first_load"] and out.count() == 1


def test_snapshot_labels_follow_first_run_of_month():
    newest, labels = None, []
    for run in (T(2024, 3, 5), T(2024, 3, 20), T(2024, 5, 2)):
        label = incremental.snapshot_due(newest, run)
        if label:
            labels.append(label)
            newest = label
    assert labels == [dt.date(2024, 2, 29), dt.date(2024, 4, 30)]


def test_fiscal_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2024, 2, 1),)], "d date")
    out = df.select("d", *[c.alias(n) for n, c in dates.fiscal_attributes(F.col("d"), 2).items()])
    assert rows(out, "d", "fiscal_year", "fiscal_month", "fiscal_year_end") == [
        (dt.date(2024, 1, 31), 2023, 12, dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 1), 2024, 1, dt.date(2025, 1, 31)),
    ]


def test_calendar_has_weekday_monday_one_and_21_columns(spark):
    cal = dates.dim_date(spark, dt.date(2024, 6, 15), dt.date(2024, 6, 1), 1, 2)
    assert len(cal.columns) == 21
    monday = cal.filter(F.col("date") == F.lit(dt.date(2024, 6, 3))).first()
    assert monday["weekday"] == 1 and monday["date_int"] == "20240603"
    assert cal.agg(F.max("date")).first()[0] == dt.date(2025, 6, 15)


def test_cross_rates_and_latest_fallback(spark):
    wide = spark.createDataFrame(
        [("GBP", "USD", 1.5, 3.0), ("EUR", "USD", 1.25, None), ("JPY", "USD", None, None)],
        "original_currency string, target_currency string, rate_2024_03_31 double, rate_2024_04_30 double",
    )
    long = fx.fx_rates_long(wide)
    assert long.count() == 8  # NULL cells kept; USD added per month
    dated = fx.dated_cross_rates(long)
    got = {(r.currency, r.month_end.month): r.dynamic_rate for r in dated.collect()}
    assert abs(got[("GBP", 3)] - 1.2) < 1e-12 and abs(got[("USD", 3)] - 0.8) < 1e-12 and got[("EUR", 3)] == 1.0
    assert got[("GBP", 4)] is None  # EUR has no rate in April
    latest = fx.latest_rate(long)
    assert rows(latest, "currency", "rate") == [("EUR", 1.25), ("GBP", 3.0), ("USD", 1.0)]
    cross = fx.latest_cross_rates(latest)
    facts = spark.createDataFrame([("GBP", dt.date(2024, 3, 15)), ("GBP", dt.date(2024, 1, 15)),
                                   ("GBP", dt.date(2024, 6, 1))], "cur string, d date")
    resolved = fx.resolve_rates(facts, "cur", F.col("d"), dated, cross)
    assert rows(resolved, "d", "usd_rate") == [(dt.date(2024, 1, 15), 3.0), (dt.date(2024, 3, 15), 1.5),
                                               (dt.date(2024, 6, 1), 3.0)]


def test_unpivot_keeps_nulls_and_matches_names_case_insensitively(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "Id string, m1 double, m2 double")
    out = reshape.unpivot(df, ["id"], "name", "value")
    assert rows(out, "Id", "name", "value") == [("a", "m1", 1.0), ("a", "m2", None)]


def test_zero_fill_only_numeric_columns_of_the_sales_side(spark):
    sales = spark.createDataFrame([(1.0, "s")], "amount double, label string")
    budget = spark.createDataFrame([(5.0, "b")], "budget double, label string")
    stacked = sales.unionByName(budget, allowMissingColumns=True)
    out = reshape.zero_fill_numeric(stacked, sales)
    assert rows(out, "label", "amount", "budget") == [("b", 0.0, 5.0), ("s", 1.0, None)]


def test_normalize_grants_product_within_rule(spark):
    rules = spark.createDataFrame(
        [("u", "A, B", "All", "X,Y"), ("v", None, "All", "All"), ("w", "A,,", "All", "All")],
        "user_email string, authorized_bu_code string, authorized_customer_name string, authorized_item_type string",
    )
    grants = security.normalize_grants(rules)
    assert rows(grants.filter("user_email = 'u'"), "bu_code", "item_type") == [("A", "X"), ("A", "Y"), ("B", "X"), ("B", "Y")]
    assert grants.filter("user_email = 'v'").count() == 0
    assert rows(grants.filter("user_email = 'w'"), "bu_code") == [("A",)]


def test_secure_matches_or_join_including_null_attributes(spark):
    grants = spark.createDataFrame(
        [("u", "A", "All", "All"), ("u", "All", "C", "All"), ("v", "A", "All", "X"), ("w", "all", "All", "All")],
        "user_email string, bu_code string, customer_name string, item_type string",
    )
    ds = spark.createDataFrame(
        [(1, "A", "C", "X"), (2, "A", "D", "X"), (3, "B", "C", "X"), (4, "B", "D", "X"), (5, "A", None, None),
         (6, None, "C", "X")],
        "id long, live_bu_code string, live_customer_name string, live_item_type string",
    )
    out = security.secure_scenario(ds, grants, "customer_bu_item")
    got = rows(out, "user_email", "id")
    expected = []
    for g in grants.collect():
        for r in ds.collect():
            ok = all(
                gv == "All" or (rv is not None and rv == gv)
                for gv, rv in ((g.bu_code, r.live_bu_code), (g.customer_name, r.live_customer_name),
                               (g.item_type, r.live_item_type))
            )
            if ok:
                expected.append((g.user_email, r.id))
    assert got == sorted(set(expected), key=_order)
    assert ("u", 4) not in got and ("w", 1) not in got  # 'all' is not the wildcard


def test_stage_deleted_records_rejects_bad_dates(spark):
    # Made-up tombstones covering valid, ISO, padded, impossible and NULL dates.
    raw = spark.createDataFrame(
        [(1, "15/03/2024"), (1, "15/03/2024"), (1, "16/03/2024"), (2, "2024-03-15"), (3, " 15/03/2024"),
         (4, "31/02/2024"), (5, None), (6, "5/03/2024")],
        schemas.DELETED_RECORDS,
    )
    valid, aside = ex.stage_deleted_records(raw)
    assert rows(valid, "transaction_nsid", "deleted_date") == [(1, dt.date(2024, 3, 15)), (1, dt.date(2024, 3, 16))]
    assert aside.count() == 5


def test_source_state_follows_latest_extract_and_tombstones(spark):
    e1, e2 = T(2024, 1, 1, 6), T(2024, 1, 8, 6)
    headers = spark.createDataFrame([
        (1, "Invoice", "T1", "Open", e1, None, e1, 1, 1, e1),
        (1, "Invoice", "T1", "Paid", e1, None, e1, 1, 1, e2),
        (2, "Invoice", "T2", "Open", e1, None, e1, 1, 1, e1),
        (3, "Invoice", "T3", "Open", e1, None, e1, 1, 1, e1),
    ], schemas.TRANSACTION)
    lines = spark.createDataFrame([
        (1, 1, e1, 7, Decimal("1"), Decimal("2.00"), "EUR", Decimal("1.5"), e1),
        (1, 1, e1, 7, Decimal("1"), Decimal("4.00"), "EUR", Decimal("1.5"), e2),
        (1, 1, e1, 7, Decimal("1"), Decimal("4.00"), "EUR", Decimal("1.5"), e2),
        (2, 1, e1, 7, None, None, "EUR", None, e1),
        (9, 1, e1, 7, None, None, "EUR", None, e1),
    ], schemas.TRANSACTION_LINE)
    tomb = spark.createDataFrame([(3, dt.date(2024, 1, 5))], "transaction_nsid long, deleted_date date")
    out = ex.source_lines_at(headers, lines, tomb, T(2024, 1, 8, 7))
    assert rows(out, "transaction_nsid", "transaction_status", "transaction_line_nsid", "bu_amount") == [
        (1, "Paid", 1, Decimal("6.00000000")), (2, "Open", 1, None)]
    many = ex.source_lines_at_many(headers, lines, tomb, [T(2024, 1, 2), T(2024, 1, 8, 7)])
    assert rows(many.filter(F.col("run_at") == F.lit(T(2024, 1, 2))), "transaction_nsid", "transaction_status") == [
        (1, "Open"), (2, "Open"), (3, "Open")]


def test_staging_reader_keeps_commas_and_reads_day_first_dates(spark, tmp_path):
    from ledgerflow.sources.staging import read_staging
    from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

    path = tmp_path / "subsidiary.csv"
    # Made-up business units for the test.
    path.write_text("bu_nsid;bu_legal_name;opened\n1;Acme, Inc.;31/01/2024\n2;Beta;01/02/2024\n")
    schema = StructType([StructField("bu_nsid", LongType()), StructField("bu_legal_name", StringType()),
                         StructField("opened", DateType())])
    out = read_staging(spark, str(path), schema)
    assert rows(out, "bu_nsid", "bu_legal_name", "opened") == [
        (1, "Acme, Inc.", dt.date(2024, 1, 31)), (2, "Beta", dt.date(2024, 2, 1))]


def test_audit_columns_stamp_rows(spark):
    df = spark.createDataFrame([(1,)], "id long")
    out = reshape.with_audit_columns(df, T(2024, 6, 17, 6, 30), "run-1")
    assert rows(out, "id", "loaded_at", "run_id") == [(1, T(2024, 6, 17, 6, 30), "run-1")]


def test_enforce_key_fails_or_sets_aside_null_and_repeated_keys(spark):
    import pytest

    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (2, None, "d")],
                               "transaction_nsid long, transaction_line_nsid long, v string")
    with pytest.raises(incremental.KeyViolation):
        incremental.enforce_key(df)
    assert incremental.key_violations(df) == {"null_keys": 1, "repeated_keys": 1}
    good, aside = incremental.enforce_key(df, on_violation="set_aside")
    assert rows(good, "v") == [("c",)]
    assert rows(aside, "v") == [("a",), ("b",), ("d",)]
