"""Each query against its reference SQL (run by DuckDB over the same extracts).

The odd tables carry NULLs, repeated rows and repeated keys; the smallest
scale carries the regular shape of the data.
"""

from __future__ import annotations

import os
import uuid

import pytest
from ledgerflow.plans import currency


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_a_range_that_loses_its_last_row_is_empty(spark):
    from ledgerflow.sources.store import RangeTable, storage_root

    table = RangeTable(spark, f"{storage_root(spark)}/ranges-{uuid.uuid4().hex}", "id", ["id"], 10)
    table.write_all(spark.createDataFrame([(1, "a"), (2, "b"), (15, "c"), (25, "d")], "id long, v string"))
    gone = spark.createDataFrame([(15,), (2,)], "id long")
    left = table.replace(gone, spark.createDataFrame([(2, "B")], "id long, v string"))
    assert sorted(map(tuple, left.collect())) == [(1, "a"), (2, "B"), (25, "d")]
    back = table.replace(gone, spark.createDataFrame([(15, "C")], "id long, v string"))
    assert sorted(map(tuple, back.collect())) == [(1, "a"), (15, "C"), (25, "d")]
