"""Row-set comparison of a Spark result with a DuckDB result, tolerant only for doubles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) or isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def _sort_key(row):
    return tuple((v is None, str(_norm(v)) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same_rows(spark_df, duck_rows, columns=None, rel: float = 1e-9, abs_: float = 1e-9):
    """Both results hold the same rows (as multisets), in the Spark result's column order."""
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    return rel.select(*columns).fetchall() if columns else rel.fetchall()
