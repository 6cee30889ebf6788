"""Operators and plans on rows that each test makes up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerflow.operators import segments, temporal
from ledgerflow.sources import schemas
from ledgerflow.sources.staging import read_staging


def test_periods_that_overlap_or_touch_become_one(spark):
    def day(n):
        return None if n is None else dt.datetime(2024, 1, n)

    rows = [("a", 1, 5), ("a", 2, 3), ("a", 5, 7), ("a", 8, 9), ("b", 1, None), ("b", 3, 4), (None, 2, 3), (None, 2, 3)]
    df = spark.createDataFrame([(k, day(f), day(t)) for k, f, t in rows], "k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {tuple(r) for r in temporal.merged_periods(df, ["k"]).collect()}
    assert got == {("a", day(1), day(7)), ("a", day(8), day(9)), ("b", day(1), None), (None, day(2), day(3))}


@pytest.mark.parametrize("points, groups", [
    ([(float(x), float(y)) for x, y in np.random.default_rng(2).normal(size=(300, 2))] + [(9.0, 9.0)] * 200, 5),
    ([(0.0, 0.0)] * 500 + [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (3.1, 0.0)], 5),
    ([(1.0, 1.0)] * 3, 1),
    ([], 0),
])
def test_segments_have_their_members_nearest(spark, points, groups):
    rows = segments.segmented(spark.createDataFrame(points, "x double, y double"), ["x", "y"], 5).collect()
    assert len(rows) == len(points) and len({r.segment for r in rows}) == groups
    assert len({(r.x, r.y, r.segment) for r in rows}) == len(set(points))
    place = {s: np.mean([(r.x, r.y) for r in rows if r.segment == s], axis=0) for s in {r.segment for r in rows}}
    for r in rows:
        far = {s: np.hypot(*(np.array([r.x, r.y]) - c)) for s, c in place.items()}
        assert far[r.segment] <= 1.05 * min(far.values()) + 1e-9


def test_staged_text_survives_unchanged(spark, tmp_path):
    # A made-up budget file with every character that a delimited file could lose.
    head = "budget_year;budget_version;budget_date;customer_name;bu_code;bu_currency;sales_amount_bu_currency\n"
    path = tmp_path / "budget.csv"
    path.write_text(head + '2024;V1;03/02/2024;"a;""b""\\\r\nc\nd";0012; EUR ;12.50\n2024;"";01/02/2024;O\'Née, Inc.\\;null;;\n', newline="")
    rows = sorted(map(tuple, read_staging(spark, str(path), schemas.SALES_BUDGET).collect()), key=lambda r: r[2])
    assert [[str(v) for v in r] for r in rows] == [
        ["2024", "", "2024-02-01", "O'Née, Inc.\\", "null", "", "None"],
        ["2024", "V1", "2024-02-03", 'a;"b"\\\r\nc\nd', "0012", " EUR ", "12.50"]]


@pytest.mark.parametrize("line", ["x;V1;01/02/2024;a;b;EUR;1", "2024;V1;2024-02-01;a;b;EUR;1", "2024;V1;01/02/2024;a;b;EUR;1,5", "2024;V1;01/02/2024;a;b;EUR;1.234", "2024;V1;01/02/2024;a"])
def test_a_line_of_another_type_stops_the_load(spark, tmp_path, line):
    path = tmp_path / "budget.csv"
    path.write_text(";".join(schemas.SALES_BUDGET.fieldNames()) + "\n" + line + "\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_RECORD|is not a decimal"):
        read_staging(spark, str(path), schemas.SALES_BUDGET).collect()
