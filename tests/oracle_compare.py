"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["ratings", "movies", "rating_lines", "movie_lines", "archives"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    spark_rows = normalise([tuple(r) for r in spark_df.collect()])
    rel = con.sql(sql)
    duck_rows = normalise(rel.fetchall())
    if list(spark_df.columns) != list(rel.columns):
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    if spark_rows == duck_rows:
        return True, f"{len(spark_rows)} rows equal"
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=str)[:5]
    only_d = sorted(b - a, key=str)[:5]
    return False, f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)}; only spark {only_s}; only duckdb {only_d}"
