"""Order-insensitive comparison of a Spark result with rows from another engine.

Used by the tests to check each query against its reference SQL run on
DuckDB over the same Parquet tables.  Numbers compare with a relative
tolerance, everything else exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6):
    """Rows as hashable tuples with numbers rounded to ``places`` decimals."""
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(left_rows, right_rows, places: int = 6, limit: int = 5,
         rel: float = 1e-9, abs_tol: float = 1e-6):
    """Multiset difference of two row lists.

    Returns (left-only sample, right-only sample, left-only count, right-only
    count).  Rows left over after exact matching are paired when every number
    agrees within the tolerance.
    """
    lc, rc = Counter(normalise(left_rows, places)), Counter(normalise(right_rows, places))
    only_l = list((lc - rc).elements())
    only_r = list((rc - lc).elements())
    if only_l and only_r and len(only_l) * len(only_r) <= 4_000_000:
        rest_r = list(only_r)
        unmatched = []
        for row in only_l:
            for i, cand in enumerate(rest_r):
                if len(cand) == len(row) and all(_close(a, b, rel, abs_tol) for a, b in zip(row, cand)):
                    del rest_r[i]
                    break
            else:
                unmatched.append(row)
        only_l, only_r = unmatched, rest_r
    return only_l[:limit], only_r[:limit], len(only_l), len(only_r)
