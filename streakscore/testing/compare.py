"""Compare a Spark result with the result of SQL run by DuckDB on the same tables.

Rows are compared as multisets after normalising values (floats rounded,
timestamps as UTC instants), or in order when the order is part of the result.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<folder>/<name>.parquet`` registered as view ``name``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df: DataFrame, folder: str, sql: str, ordered: bool = False,
         digits: int = 6) -> str | None:
    """None when the results agree; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    if ordered:
        if a != b:
            first = next(i for i, (x, y) in enumerate(zip(a + [None] * len(b), b + [None] * len(a))) if x != y)
            return f"order or values differ at row {first}: {a[first:first + 1]} vs {b[first:first + 1]}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return (f"{len(a)} vs {len(b)} rows; {sum((ca - cb).values())} only in Spark, e.g. {only_a}; "
            f"{sum((cb - ca).values())} only in SQL, e.g. {only_b}")
