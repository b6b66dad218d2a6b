"""Helpers for tests: DuckDB over the same Parquet tables, and order-free
comparison of result tables with a tolerance for doubles."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `folder` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int = 9):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [{c: (list(r[c]) if isinstance(r[c], (list, tuple)) else r[c]) for c in columns} for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        rec = {}
        for n, v in zip(names, row):
            if isinstance(v, float) and math.isnan(v):
                v = float("nan")
            if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
                v = float(v)
            rec[n] = list(v) if isinstance(v, (list, tuple)) else v
        out.append(rec)
    return out, names


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    """The Spark result equals the SQL result as a multiset of rows, doubles
    rounded to `digits` places, columns matched by name."""
    expected, names = duck_rows(con, sql)
    assert sorted(names) == sorted(spark_df.columns), (names, spark_df.columns)
    got = spark_rows(spark_df, names)
    a, b = rows_of(got, names, digits), rows_of(expected, names, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
