"""Compare a Spark result with reference SQL run in DuckDB.

Used by the test-suite: the raw parquet tables are registered in DuckDB as
views under their own names, the SQL runs there, and both results are
compared as multisets of rows with a relative tolerance on doubles.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

from regimeflow.schema import AMENDMENTS_TABLE, FEAR_GREED_TABLE, TRADE_FILLS_TABLE

RAW_TABLES = (FEAR_GREED_TABLE, TRADE_FILLS_TABLE, AMENDMENTS_TABLE)


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a, 0) == _norm(b, 0)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-6) -> str | None:
    """None when the two row multisets agree within ``rel``; else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"

    def key(row):
        return tuple((0, "") if v is None else (1, repr(_norm(v, 6))) for v in row)

    ls, rs = sorted(left, key=key), sorted(right, key=key)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(
            (x is None and (y is None or (isinstance(y, float) and math.isnan(y))))
            or (y is None and isinstance(x, float) and math.isnan(x))
            or (x is not None and y is not None and _close(x, y, rel))
            for x, y in zip(a, b)
        ):
            return f"first differing row: {a} vs {b}"
    return None


def multiset(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v, 9) for v in r) for r in rows)
