"""Helpers that compare a Spark result with a DuckDB statement over the same raw Parquet feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))) if isinstance(v, decimal.Decimal) \
            and v.as_tuple().exponent >= -2 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_df, sf_dir: str, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB, compared on DuckDB's columns."""
    cols, drows = duck_rows(sf_dir, sql)
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    from collections import Counter

    cs, cd = Counter(srows), Counter(drows)
    only_s = sorted((cs - cd).elements(), key=_key)
    only_d = sorted((cd - cs).elements(), key=_key)
    return cols, len(srows), len(drows), only_s[:limit], only_d[:limit], len(only_s), len(only_d)
