"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

FLOAT_TOLERANCE = 1e-9


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _canon(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v).normalize())
    return v


def _sort_key(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return ("f", round(v[1], 2))
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return v


def canon_rows(rows) -> list:
    return sorted((tuple(_canon(x) for x in r) for r in rows), key=lambda r: repr(_sort_key(r)))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(got: list, want: list) -> bool:
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def spark_rows(df) -> list:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        out.append(vals)
    return out


def assert_same(df, sql: str, tables_dir: str, columns: list[str] | None = None) -> None:
    con = duck(tables_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    if columns is not None:
        assert duck_cols == columns, (duck_cols, columns)
    assert df.columns == duck_cols, (df.columns, duck_cols)
    got = canon_rows(spark_rows(df))
    want = canon_rows(expected)
    if not rows_match(got, want):
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
