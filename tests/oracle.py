"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("enseignant", "etudiant", "cours", "planning", "inscription", "etudiant_import",
          "demande_run", "emargement_raw", "fichier_recu", "enseignant_import", "cours_import",
          "planning_import", "inscription_import")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def diff(df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when the two results hold the same rows (as multisets) and columns."""
    con = duck(tables_dir)
    columns, expected = rows_of_duck(con, sql)
    if list(columns) != list(df.columns):
        return f"columns differ: spark {df.columns} vs sql {columns}"
    actual = rows_of_spark(df)
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    if a == e:
        return None
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    extra, missing = list((ca - ce).elements()), list((ce - ca).elements())
    return (f"{len(actual)} spark rows vs {len(expected)} sql rows; "
            f"only in spark: {extra[:limit]}; only in sql: {missing[:limit]}")
