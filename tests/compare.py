"""Order-insensitive comparison of two result tables."""

import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(want, cols), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
