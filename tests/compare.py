"""Row-set comparison of Spark results with DuckDB results. Decimals must agree to their last digit."""

from __future__ import annotations

import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(seq) -> list[tuple]:
    return sorted((norm(tuple(r)) for r in seq), key=_key)


def same_rows(got, want) -> tuple[bool, str]:
    g, w = rows(got), rows(want)
    if g == w:
        return True, ""
    gs, ws = set(g), set(w)
    return False, f"got {len(g)} want {len(w)}; extra {[r for r in g if r not in ws][:3]}; missing {[r for r in w if r not in gs][:3]}"
