"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "agency", "basin", "province", "quality_flag", "station", "station_rule",
    "rainfall_15min", "water_level_hourly", "datum_offset",
)


def duckdb_rows(sql: str, root: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_matches(df, sql: str, root: str, ordered: bool = False):
    names, expected = duckdb_rows(sql, root)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
        if g != e:
            gs, es = set(g), set(e)
            raise AssertionError(
                f"rows differ: {len(g)} vs {len(e)}; only spark {sorted(gs - es, key=_key)[:5]}; "
                f"only duckdb {sorted(es - gs, key=_key)[:5]}"
            )
