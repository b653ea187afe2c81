"""Compare a Spark query's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("bookings", "properties", "channels", "booking_statuses", "agencies", "holiday_calendar",
          "products", "outlets", "monthly_volumes")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19] if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((1, "") if v is None else (0, str(round(v, 2)) if isinstance(v, float) else str(v)) for v in row)


def compare(spark_df, sql: str, root: str, digits: int = 6, rel: float = 1e-7) -> tuple[bool, str]:
    """Multiset equality of the two results; floats agree to a relative ``rel``."""
    cols, expected = duckdb_rows(sql, root)
    got = spark_df.select(*cols).collect()
    a = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in expected), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return True, f"{len(a)} rows match"
    ma, mb = multiset(got, digits), multiset(expected, digits)
    missing = list((mb - ma).elements())[:3]
    extra = list((ma - mb).elements())[:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)}; missing {missing}; extra {extra}"
