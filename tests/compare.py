"""Compare a Spark result with the same statement run by DuckDB over the raw tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    return v


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)

    def key_of(r):
        return tuple((x is None, x if x is not None else 0) for x in (_norm(r[k]) for k in keys))

    g = sorted(got.to_dict("records"), key=key_of)
    e = sorted(expected.to_dict("records"), key=key_of)
    bad = []
    for a, b in zip(g, e):
        for c in cols:
            x, y = _norm(a[c]), _norm(b[c])
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = abs(x - y) <= tol * max(1.0, abs(y))
            else:
                ok = x == y
            if not ok:
                bad.append((c, a, b))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
