import math
from decimal import Decimal

import pandas as pd


def norm(v, places=5):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{places + 4}g}") if abs(v) >= 1e4 else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return norm(v.tolist(), places)
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def same_rows(spark_rows, duck_rows, places=5):
    """Multiset equality; floats equal within 1e-9 (relative or absolute)."""
    def key(r):
        return repr(tuple(norm(x, 3) for x in r))
    a = sorted((tuple(norm(x, 12) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(norm(x, 12) for x in r) for r in duck_rows), key=key)
    ok = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return ok, a[:3], b[:3]
