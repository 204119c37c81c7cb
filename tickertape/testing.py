"""Helpers to check Spark results against reference SQL run by DuckDB.

Rows are compared as multisets: floats to a relative tolerance (sums of doubles may
be added in another order), everything else exactly.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from pathlib import Path


def duckdb_over(data_dir: str):
    """A DuckDB connection with every Parquet table of `data_dir` as a view named after it."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if value is None:
        return ("n", None)
    if isinstance(value, bool):
        return ("o", value)
    if isinstance(value, int):
        return ("i", value)
    return ("s", value)


def _exact_key(row):
    return tuple((k, round(v, 6) if k == "f" and math.isfinite(v) else v) if k == "f" else (k, v) for k, v in row)


def _sort_key(row):
    return tuple((k, repr(v)) for k, v in _exact_key(row))


def _close(a, b, rel):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    if {a[0], b[0]} == {"i", "f"}:
        return float(a[1]) == float(b[1])
    return a == b


def compare_rows(actual, expected, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists as multisets; an empty list means they match."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(p, q, rel) for p, q in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
