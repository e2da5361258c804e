"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("eval_scores", "model_meta", "prompts", "raw_replies", "sse_lines", "run_results", "eval_uploads")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if json_text:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def normalise(rows, json_columns: tuple[int, ...] = ()) -> list[tuple]:
    out = [tuple(_norm(v, i in json_columns) for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=_sort_key)


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int) or isinstance(b, float) and isinstance(a, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(g: list[tuple], e: list[tuple]) -> bool:
    return len(g) == len(e) and all(_same_value(x, y) for x, y in zip(g, e))


def assert_same(spark_df, folder: str, sql: str, json_columns: tuple[str, ...] = (), ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    idx = tuple(cols.index(c) for c in json_columns)
    if ordered:
        g = [tuple(_norm(v, i in idx) for i, v in enumerate(r)) for r in got]
        e = [tuple(_norm(v, i in idx) for i, v in enumerate(r)) for r in expected]
        assert same_rows(g, e), (g[:5], e[:5])
        return
    g, e = normalise(got, idx), normalise(expected, idx)
    assert len(g) == len(e), (len(g), len(e))
    if not same_rows(g, e):
        pairs = [(x, y) for x, y in zip(g, e) if not _same_value(x, y)][:5]
        missing = [y for _, y in pairs]
        extra = [x for x, _ in pairs]
        raise AssertionError(f"rows differ; expected but missing: {missing}; unexpected: {extra}")
