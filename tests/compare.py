"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb

REL_TOL = 1e-6


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "timestamp"):
        return ("t", round(v.timestamp() * 1e6))
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _sort_key(row):
    def k(v):
        tag = v[0]
        if tag == "f":
            return ("f", round(v[1], 5))
        if tag == "l":
            return ("l", tuple(k(x) for x in v[1]))
        return v
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        if {a[0], b[0]} <= {"f", "i"}:
            return _close(("f", float(a[1])), ("f", float(b[1])))
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=REL_TOL, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Both sides give the same multiset of rows, columns in the Spark order."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_df = spark_df.select(*cols) if set(cols) == set(spark_df.columns) else spark_df
    assert set(cols) == set(spark_df.columns), (cols, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from DuckDB"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark  {g}\n duckdb {e}"
    return len(got)
