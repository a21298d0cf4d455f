"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (pd.Timestamp, _dt.date)):
        return pd.Timestamp(v)
    return v


def _is_num(series: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(series) and not pd.api.types.is_bool_dtype(series)


def _is_vector(series: pd.Series) -> bool:
    first = next((v for v in series if v is not None), None)
    if not isinstance(first, (list, tuple, np.ndarray)) or len(first) == 0:
        return False
    return isinstance(first[0], (int, float, np.number)) and not isinstance(first[0], bool)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9, check_columns: bool = True):
    if check_columns:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows: {len(actual)} != {len(expected)}"
    if keys:
        assert not actual.duplicated(keys).any(), "duplicate keys in result"
    a = actual.sort_values(keys).reset_index(drop=True) if keys else actual
    e = expected[list(actual.columns)].sort_values(keys).reset_index(drop=True) if keys else expected
    for c in actual.columns:
        if _is_num(a[c]) and _is_num(e[c]):
            av = a[c].astype("float64").to_numpy()
            ev = e[c].astype("float64").to_numpy()
            both_nan = np.isnan(av) & np.isnan(ev)
            close = np.isclose(av, ev, rtol=rtol, atol=atol) | both_nan
            if not close.all():
                i = int(np.argmin(close))
                raise AssertionError(f"column {c}: {int((~close).sum())} mismatches, "
                                     f"first at {a.loc[i, keys].to_dict() if keys else i}: {av[i]} vs {ev[i]}")
        elif _is_vector(a[c]):
            for i, (x, y) in enumerate(zip(a[c], e[c])):
                if x is None or y is None:
                    assert x is None and y is None, f"column {c} row {i}: {x!r} vs {y!r}"
                    continue
                x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
                assert x.shape == y.shape and np.allclose(x, y, rtol=rtol, atol=atol), \
                    f"column {c} row {i}: vectors differ"
        else:
            av = [_norm(x) for x in a[c]]
            ev = [_norm(x) for x in e[c]]
            bad = [i for i, (x, y) in enumerate(zip(av, ev)) if x != y]
            if bad:
                i = bad[0]
                raise AssertionError(f"column {c}: {len(bad)} mismatches, first {av[i]!r} vs {ev[i]!r}")
