"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["chart_rows", "track_features", "chart_redelivery", "style_names"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 6):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.{digits}g}"))
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, datetime.date) or isinstance(y, datetime.date):
        return x == y
    return x == y


def _same(ra, rb) -> bool:
    return len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    ka = sorted(spark_rows, key=lambda r: tuple(_norm(v) for v in r))
    kb = sorted(duck_rows, key=lambda r: tuple(_norm(v) for v in r))
    if len(ka) == len(kb) and all(_same(x, y) for x, y in zip(ka, kb)):
        return ""
    a, b = normalise(spark_rows), normalise(duck_rows)
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} duckdb={len(b)}\n only spark: {only_a}\n only duckdb: {only_b}"
