"""Result comparison between a Spark DataFrame and DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits=6, ordered=False):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def assert_same(df, sql, tables_dir, tables, digits=6, ordered=False):
    cols, expected = duck_rows(sql, tables_dir, tables)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g = normalized(got, digits, ordered)
    e = normalized(expected, digits, ordered)
    assert len(g) == len(e), (len(g), len(e))
    if g != e:
        bad = [(a, b) for a, b in zip(g, e) if a != b][:5]
        raise AssertionError(f"first differences: {bad}")
