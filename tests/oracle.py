"""Compare a Spark result with DuckDB SQL over the same landing tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["employee_lines", "department_lines", "extract_drops", "entity_columns"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sql, tables_dir, cols):
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def assert_same(df, sql, tables_dir, ignore=("row_hash",)):
    cols, got = spark_rows(df, ignore)
    names, want = duck_rows(sql, tables_dir, cols)
    assert [c for c in names if c not in ignore] == cols, (names, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(got.values())
