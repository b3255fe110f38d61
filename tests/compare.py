"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("hotel_booking", "customer_reservations", "extract_lines", "code_map")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def _close(some: Counter, others: Counter) -> bool:
    """Whether rows differ only in the last digits of floating-point sums."""
    same = lambda a, b: math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
    pairs = zip(sorted(some.elements(), key=str), sorted(others.elements(), key=str))
    return some.total() == others.total() and all(all(map(same, a, b)) for a, b in pairs)


def assert_same(spark_df, sql: str, folder: str) -> None:
    con = duck(folder)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols]
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(duck_rows)
    if got != want and not _close(got - want, want - got):
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
