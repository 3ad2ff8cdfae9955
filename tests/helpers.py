"""Comparison helpers shared by the tests."""

from __future__ import annotations

import pandas as pd


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two frames compared as multisets of rows."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns {list(actual.columns)} != {list(expected.columns)}"]
    if len(actual) != len(expected):
        return [f"row count {len(actual)} != {len(expected)}"]
    a = actual.copy()
    b = expected.copy()
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            a[c] = a[c].astype(float).round(6)
            b[c] = b[c].astype(float).round(6)
        else:
            a[c] = a[c].astype(str)
            b[c] = b[c].astype(str)
    a = a.sort_values(list(a.columns)).reset_index(drop=True)
    b = b.sort_values(list(b.columns)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x):
            bad = ~((x.isna() & y.isna()) | ((x - y).abs() <= rel * (1 + y.abs()) + 1e-6))
        else:
            bad = x != y
        if bad.any():
            i = bad.idxmax()
            problems.append(f"{c}: {int(bad.sum())} differ, e.g. {x[i]!r} vs {y[i]!r}")
    return problems
