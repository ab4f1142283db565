"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, 0 if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9):
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for i, (x, y) in enumerate(zip(s, d)):
        for c, a, b in zip(columns, x, y):
            assert close(a, b, rel), f"row {i} column {c}: spark {a!r} duckdb {b!r}\n{x}\n{y}"
