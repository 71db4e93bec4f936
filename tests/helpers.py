"""Helpers shared by the tests: value canonicalisation and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def canon(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def spark_rows(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(x) for x in r) for r in cur.fetchall()]


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    """The DataFrame and the SQL give the same columns and rows (in order if ``ordered``)."""
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols
    got = spark_rows(df)
    if not ordered:
        got, expected = sorted(got, key=_row_key), sorted(expected, key=_row_key)
    assert len(got) == len(expected)
    assert got == expected
