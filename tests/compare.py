"""Compare a Spark result with reference SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _alike(a: tuple, b: tuple) -> bool:
    """Equal but for the rounding of floating-point sums."""
    return all(
        x == y or (isinstance(x, float) or isinstance(y, float)) and isinstance(x, (float, int, Decimal))
        and isinstance(y, (float, int, Decimal)) and math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
        for x, y in zip(a, b)
    )


def _pair_off(left: Counter, right: Counter) -> tuple[list[tuple], list[tuple]]:
    """Rows of either side that no row of the other side is alike to, each row used once."""
    def exact(row: tuple) -> tuple:
        return tuple(v for v in row if not isinstance(v, (float, Decimal)))

    waiting: dict[tuple, list[tuple]] = {}
    for row in right.elements():
        waiting.setdefault(exact(row), []).append(row)
    missing = []
    for row in left.elements():
        rest = waiting.get(exact(row), [])
        match = next((i for i, other in enumerate(rest) if _alike(row, other)), None)
        missing.append(row) if match is None else rest.pop(match)
    return missing, [row for rest in waiting.values() for row in rest]


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, source_dir: str, sql: str, columns: list[str] | None = None):
    """The Spark frame and the SQL give the same rows (as multisets) on ``columns``."""
    cols, expected = duckdb_rows(source_dir, sql)
    use = columns or cols
    idx = [cols.index(c) for c in use]
    exp = multiset([tuple(r[i] for i in idx) for r in expected])
    got = multiset([tuple(r[c] for c in use) for r in df.select(*use).collect()])
    missing, extra = _pair_off(exp - got, got - exp)
    assert not missing and not extra, (
        f"{len(missing)} rows only in SQL, e.g. {missing[:3]}; {len(extra)} rows only in Spark, e.g. {extra[:3]}"
    )
