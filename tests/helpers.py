"""Comparing Spark results with expected rows as multisets (NULL and NaN kept apart)."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("2nan",)
        return ("1num", f)
    if isinstance(v, dict):
        return ("3seq", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("3seq", tuple(_norm(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("6time", v.isoformat())
    return ("4val", str(v))


def _key(row):
    # Sort numbers coarsely so that float noise does not reorder rows.
    return tuple((p[0], round(p[1], 4)) if p[0] == "1num" else p for p in row)


def normalized(rows, columns, order) -> list:
    idx = [columns.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], list(df.columns)


def assert_same_rows(actual, actual_cols, expected, expected_cols, rel: float = 1e-6) -> None:
    assert sorted(actual_cols) == sorted(expected_cols), (actual_cols, expected_cols)
    a = normalized(actual, actual_cols, expected_cols)
    e = normalized(expected, expected_cols, expected_cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y or _close(x, y, rel), f"{x} != {y}"


def _close(x, y, rel):
    for p, q in zip(x, y):
        if p == q:
            continue
        if p[0] == q[0] == "1num" and math.isclose(p[1], q[1], rel_tol=rel, abs_tol=1e-6):
            continue
        return False
    return True
