"""Comparison of a Spark result with a pandas frame, keyed and tolerant on floats."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9):
    """Rows must match one to one on ``key``; floats within tolerance, nulls equal."""
    a = _norm(actual)
    e = _norm(expected)
    assert sorted(a.columns) == sorted(e.columns), (list(a.columns), list(e.columns))
    e = e[list(a.columns)]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key:
        assert not a.duplicated(key).any(), "duplicate keys in actual"
    a = a.sort_values(key or list(a.columns)).reset_index(drop=True)
    e = e.sort_values(key or list(e.columns)).reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if _isnull(x) and _isnull(y):
                continue
            assert not (_isnull(x) or _isnull(y)), f"{c} row {i}: {x!r} vs {y!r}; key={a.loc[i, key].tolist() if key else ''}"
            if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (
                    f"{c} row {i}: {x!r} vs {y!r}; key={a.loc[i, key].tolist() if key else ''}"
                )
            elif isinstance(x, (list, np.ndarray)) or isinstance(y, (list, np.ndarray)):
                assert list(x) == list(y), f"{c} row {i}: {x!r} vs {y!r}"
            else:
                assert x == y, f"{c} row {i}: {x!r} vs {y!r}; key={a.loc[i, key].tolist() if key else ''}"


def _isnull(v) -> bool:
    if v is None:
        return True
    if isinstance(v, (list, np.ndarray)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
