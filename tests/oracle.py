"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from skillscope import schemas
from skillscope.plans import oracle_sql

SQL_DIR = Path(__file__).resolve().parent.parent / "skillscope" / "plans" / "sql"


def sql_text(name: str) -> str:
    if not (SQL_DIR / f"{name}.sql").exists():
        raise FileNotFoundError(name)
    return oracle_sql.sql(name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in schemas.LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def compare(df, con, sql):
    """Return None when equal, else a short description of the first difference."""
    cols = duck_columns(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark={df.columns} duckdb={cols}"
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"rows differ: spark={len(a)} duckdb={len(b)}; only spark={only_a}; only duckdb={only_b}"
