"""Comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(records, columns, places: int = 6):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], places) for c in columns))
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


def spark_rows(df, places: int = 6):
    return rows_of([r.asDict(recursive=False) for r in df.collect()], df.columns, places)


def duck_rows(con, sql: str, columns, places: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(recs, columns, places)


def diff(a, b, limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"


def duck_connection(data_dir: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
