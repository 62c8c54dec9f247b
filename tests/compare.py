"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()], rel.columns


def assert_same(df, con, sql, ignore=()):
    """Spark DataFrame ``df`` equals DuckDB ``sql`` (columns by name, any order)."""
    expected, columns = duck_rows(con, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    got = sorted((tuple(r[i] for i in keep) for r in spark_rows(df)), key=_key)
    want = sorted((tuple(r[i] for i in keep) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
